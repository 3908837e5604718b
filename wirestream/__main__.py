"""Command line: ``python -m wirestream <backfill|stream|report> ...``.

- ``backfill --tables ROOT --out OUT``: the four results from the feed table,
  written as Parquet under OUT; prints their row counts.
- ``stream --feed FOLDER --stopwords PATH --out OUT --checkpoints CK``: the
  streaming application over a watched folder. Drains what is there and stops,
  or with ``--live`` keeps running on the refresh cadence until interrupted.
- ``report --snapshots DIR``: the report's chart arrays from the snapshot
  folders the application keeps under its output folder.
"""

from __future__ import annotations

import argparse

from wirestream.plans import jobs
from wirestream.session import build_session
from wirestream.streaming.app import FeedApp


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m wirestream", description=__doc__.splitlines()[0])
    p.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default: from spark-submit")
    sub = p.add_subparsers(dest="command", required=True)

    b = sub.add_parser("backfill", help="write the four results from the feed table as Parquet")
    b.add_argument("--tables", required=True, help="folder with feed_records.parquet and stopwords.parquet")
    b.add_argument("--out", required=True)

    s = sub.add_parser("stream", help="run the streaming application over a feed folder")
    s.add_argument("--feed", required=True, help="watched folder of JSON-lines files")
    s.add_argument("--stopwords", required=True, help="Parquet table with one column word")
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoints", required=True)
    s.add_argument("--files-per-batch", type=int, default=5)
    s.add_argument("--live", action="store_true", help="keep running on the 5 s / 10 s cadence")
    s.add_argument("--console", action="store_true", help="print the ranking and breaking rows per batch")

    r = sub.add_parser("report", help="chart arrays from the application's snapshots")
    r.add_argument("--snapshots", required=True, help="the application's output folder")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session("wirestream", master=args.master)
    if args.command == "backfill":
        jobs.backfill_job(spark, args.tables, out=args.out).show(truncate=False)
    elif args.command == "stream":
        stopwords = spark.read.parquet(args.stopwords)
        app = FeedApp(
            spark, args.feed, stopwords, args.out, args.checkpoints,
            max_files_per_trigger=args.files_per_batch, console=args.console,
        )
        if args.live:
            app.start_live()
            app.await_live()
        else:
            app.run_available()
            app.persisted_counts().show(truncate=False)
    elif args.command == "report":
        jobs.report_from_snapshots(spark, args.snapshots).show(truncate=False)


if __name__ == "__main__":
    main()
