"""Physical plans: built-in expressions only, no pairwise joins, bounded top-k, pruned scans."""

from __future__ import annotations

import pytest

from wirestream.plans import reference_sql, results

NAMES = sorted(set(reference_sql.REFERENCE_SQL) | {"approx_top_keywords", "approx_distinct_keywords",
                                                   "arrival_delay_quantiles", "category_series",
                                                   "report_payload", "headline_sentiment_filter"})


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", NAMES)
def test_no_python_and_no_pairwise_join(spark, folder, name):
    plan = physical(getattr(results, name)(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, f"{name}: {bad}"


def test_global_top_k_is_a_bounded_heap(spark, folder):
    plan = physical(results.trending_keywords(spark, folder))
    assert "TakeOrderedAndProject" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, folder):
    df = results.top_keywords_per_category(spark, folder)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_keyword_scan_reads_only_the_headline(spark, folder):
    plan = physical(results.keyword_counts(spark, folder))
    assert "ReadSchema: struct<headline:string>" in plan


def test_stopwords_become_a_literal_set(spark, folder):
    plan = physical(results.keyword_counts(spark, folder))
    assert "INSET" in plan.upper() or " IN (" in plan.upper()
    assert "Join" not in plan
