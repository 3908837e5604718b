"""Estimates from stored hourly summaries against exact counts."""

from __future__ import annotations

from tests.compare import duck
from wirestream.plans.jobs import headlines_in_range_job


def test_headlines_in_any_range_are_close(spark, data_dir, scratch):
    ranges = (("2026-03-03 06:00", "2026-03-05 18:00"), ("2026-03-02 00:00", "2026-03-09 00:00"), ("2026-03-04 09:00", "2026-03-04 10:00"))
    got = {(r.range_start.strftime("%Y-%m-%d %H:%M"), r.source): r.n_ids_est for r in headlines_in_range_job(spark, f"{data_dir}/sf0.01", scratch, ranges).collect()}
    for start, end in ranges:
        exact = duck(f"{data_dir}/sf0.01").sql(
            "SELECT source, count(DISTINCT id) FROM feed_records WHERE id IS NOT NULL"
            f" AND coalesce(\"timestamp\", file_time) >= '{start}:00+00' AND coalesce(\"timestamp\", file_time) < '{end}:00+00' GROUP BY source"
        ).fetchall()
        assert exact and {s for a, s in got if a == start} == {s for s, _ in exact}
        assert all(abs(got[start, s] - n) <= max(1, 0.05 * n) for s, n in exact)
