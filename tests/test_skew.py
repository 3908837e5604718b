"""Hot keys stay exact: one outlet sends a third of the rows, one word is in every headline."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

import pytest

from wirestream.operators import counts, keywords, quality, ranking

N = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up feed for the test: outlet "Hot Wire" sends a third of all rows,
    # "officials" appears in every headline, and ids repeat in bursts.
    rng = random.Random(7)
    vocab = ["w" + "".join(chr(97 + (i // 26 ** k) % 26) for k in range(3)) for i in range(500)]
    t0 = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(N):
        source = "Hot Wire" if i % 3 == 0 else f"outlet {rng.randrange(200)}"
        words = " ".join(rng.choice(vocab) for _ in range(rng.randrange(1, 6)))
        headline = f"Officials {words} officials"
        rid = "hot-id" if i % 5 == 0 else f"id-{i // 2}"
        ts = t0 + dt.timedelta(seconds=rng.randrange(86_400))
        rows.append((rid, ts, source, rng.choice(["tech", "world"]), headline, None, f"f{i % 97}", ts))
    schema = (
        "id string, timestamp timestamp, source string, category string, headline string, url string, "
        "file_name string, file_time timestamp"
    )
    return spark.createDataFrame(rows, schema).repartition(8), rows


def test_hot_source_count_is_exact(skewed):
    df, rows = skewed
    got = {r["source"]: r["headline_count"] for r in counts.source_counts(df).collect()}
    assert got == dict(Counter(r[2] for r in rows))
    assert got["Hot Wire"] == N // 3


def test_hot_word_frequency_is_exact(spark, skewed):
    df, rows = skewed
    stop = spark.createDataFrame([("the",)], "word string")
    got = {r["word"]: r["freq"] for r in keywords.keyword_counts(df, stop).collect()}
    want = Counter(w for r in rows for w in re.findall("[a-z]+", r[4].lower()) if len(w) > 2 and w != "the")
    assert got == dict(want)
    assert got["officials"] == 2 * N
    top = ranking.top_k(keywords.keyword_counts(df, stop), 1, "freq", ["word"]).collect()
    assert top[0]["word"] == "officials"


def test_hot_id_is_flagged_and_summarised(skewed):
    df, rows = skewed
    dup = {r["id"]: r for r in quality.duplicate_ids(df).collect()}
    per_id = Counter(r[0] for r in rows)
    assert {k for k, v in per_id.items() if v >= 2} == set(dup)
    assert dup["hot-id"]["n_rows"] == per_id["hot-id"]
    flags = quality.validate_records(df).groupBy("repeated_id").count().collect()
    assert {r["repeated_id"]: r["count"] for r in flags}[True] == sum(v for v in per_id.values() if v >= 2)
