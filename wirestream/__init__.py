"""wirestream: Spark-native analytics for a feed of news headlines.

Producers drop line-delimited JSON files into a watched folder, one headline
per line. wirestream reads that folder as a table or as a stream and computes
the feed's standing results -- counts by source, event-time windows per
category, keyword frequencies and a breaking-news feed -- persists them, and
shapes them into the rankings, pivots and series a report needs.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so the same code serves batch backfills and
Structured Streaming queries and stays inside whole-stage code generation.

Subpackages:

- ``functions``: column expressions (tokens, markers, event time, JSON lines).
- ``sources``: feed readers (table, files, stream), snapshot readers.
- ``sinks``: CSV / Parquet snapshots, versioned live tables, console.
- ``operators``: counts, keywords, rankings, report shaping, quality, sketches.
- ``plans``: whole batch jobs (backfill, report from snapshots).
- ``streaming``: the streaming queries, the application and its audits.
"""

__version__ = "0.1.0"
