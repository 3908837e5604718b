"""Report shaping on Spark: top lists, the window x category matrix and chart arrays.

The inputs are the three standing results (source counts, keyword counts and
window counts), whether freshly computed or read back from snapshots. All
shaping stays on the executors; only the final one-row-per-chart payload is
small enough to read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirestream.functions.time import utc_hh_mm
from wirestream.operators.ranking import rank_order, top_k

TOP_SOURCES = 10
TOP_KEYWORDS = 15


def category_matrix(window_counts: DataFrame) -> DataFrame:
    """Long-form window x category matrix: ``window_start, category, count``.

    ``window_counts`` has one row per window and category. Rows with a null
    category are left out. Every observed window (one with a remaining row)
    gets one row per category, 0 where it had none; minutes without rows get
    none. One shuffle by window gathers a window's counts; the categories it
    lacks are added from the list of all categories, a scalar subquery.
    """
    # Both uses read ``count``, so that Spark computes the window counts once for the two.
    wc = window_counts.where(F.col("category").isNotNull() & (F.col("count") > 0))
    every_category = wc.agg(F.collect_set("category")).scalar()
    cell = F.struct("category", F.col("count").cast("long").alias("count"))
    per_window = wc.groupBy("window_start").agg(F.collect_list(cell).alias("cells"))
    names = F.concat("cells.category", F.array_except(every_category, F.col("cells.category")))
    filled = per_window.select("window_start", names.alias("category"), F.col("cells.count").alias("count"))
    # Zipping pads the shorter list of counts with nulls: the absent categories.
    return filled.select("window_start", F.inline(F.arrays_zip("category", "count"))).select(
        "window_start", "category", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def _points(matrix: DataFrame) -> DataFrame:
    """``category, points``: each category's (window_start, count) in time order."""
    points = F.array_sort(F.collect_list(F.struct("window_start", "count")))
    return matrix.groupBy("category").agg(points.alias("points"))


def _labels(points: Column) -> Column:
    return F.transform(points, lambda p: utc_hh_mm(p["window_start"]))


def category_series(matrix: DataFrame) -> DataFrame:
    """``category, labels, data``: one time-ordered count series per category.

    ``labels`` are the observed windows as UTC ``HH:mm`` (the same array for
    every category); ``data`` the counts in that order.
    """
    return _points(matrix).select("category", _labels(F.col("points")).alias("labels"), F.col("points.count").alias("data"))


def _in_rank_order(value: Column) -> Column:
    """``value`` collected in ``__rank`` order (used on a top-k, so the list is short)."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col("__rank"), value.alias("v"))))
    return F.transform(pairs, lambda x: x["v"])


def _ranked_arrays(df: DataFrame, k: int, count_col: str, key_col: str, prefix: str) -> DataFrame:
    """Two rows ``(<prefix>_labels, json)`` and ``(<prefix>_counts, json)`` for the top k."""
    top = top_k(df.select(key_col, count_col), k, count_col, [key_col])
    top = top.withColumn("__rank", F.row_number().over(Window.orderBy(*rank_order(count_col, [key_col]))))
    arrays = top.agg(
        F.to_json(_in_rank_order(F.col(key_col))).alias("labels"),
        F.to_json(_in_rank_order(F.col(count_col).cast("long"))).alias("counts"),
    )
    return arrays.select(
        F.inline(
            F.array(
                F.struct(F.lit(f"{prefix}_labels").alias("name"), F.col("labels").alias("payload")),
                F.struct(F.lit(f"{prefix}_counts").alias("name"), F.col("counts").alias("payload")),
            )
        )
    )


def window_chart(window_counts: DataFrame) -> DataFrame:
    """Two rows: ``window_labels`` and ``window_datasets`` as JSON text.

    All series share their windows, so the labels come from any one of them.
    """
    series = F.struct(F.col("category").alias("label"), F.col("points.count").alias("data"))
    chart = _points(category_matrix(window_counts)).agg(
        F.first("points").alias("points"), F.array_sort(F.collect_list(series)).alias("datasets")
    )
    return chart.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("window_labels").alias("name"),
                    F.coalesce(F.to_json(_labels(F.col("points"))), F.lit("[]")).alias("payload"),
                ),
                F.struct(F.lit("window_datasets").alias("name"), F.to_json("datasets").alias("payload")),
            )
        )
    )


def report_payload(
    by_source: DataFrame,
    keywords: DataFrame,
    window_counts: DataFrame,
    k_sources: int = TOP_SOURCES,
    k_keywords: int = TOP_KEYWORDS,
) -> DataFrame:
    """``name, payload``: the six chart arrays as compact JSON text.

    ``source_labels``/``source_counts`` (top sources), ``keyword_labels``/
    ``keyword_counts`` (top keywords), ``window_labels`` (observed windows as
    ``HH:mm``) and ``window_datasets`` (``{"label":category,"data":[...]}`` per
    category ascending). Empty inputs give empty arrays.
    """
    src = _ranked_arrays(by_source, k_sources, "headline_count", "source", "source")
    kw = _ranked_arrays(keywords, k_keywords, "freq", "word", "keyword")
    return src.unionByName(kw).unionByName(window_chart(window_counts))


def report_summary(
    by_source: DataFrame,
    keywords: DataFrame,
    window_counts: DataFrame,
    k_sources: int = TOP_SOURCES,
    k_keywords: int = TOP_KEYWORDS,
) -> DataFrame:
    """One row ``n_sources, n_keywords, n_windows``: what the charts show."""
    tagged = (
        by_source.select(F.lit("s").alias("kind"))
        .unionByName(keywords.select(F.lit("k").alias("kind")))
        .unionByName(
            window_counts.where(F.col("category").isNotNull())
            .select("window_start")
            .distinct()
            .select(F.lit("w").alias("kind"))
        )
    )
    counted = tagged.agg(
        F.count(F.when(F.col("kind") == "s", 1)).alias("s"),
        F.count(F.when(F.col("kind") == "k", 1)).alias("k"),
        F.count(F.when(F.col("kind") == "w", 1)).alias("w"),
    )
    return counted.select(
        F.least(F.col("s"), F.lit(k_sources)).cast("long").alias("n_sources"),
        F.least(F.col("k"), F.lit(k_keywords)).cast("long").alias("n_keywords"),
        F.col("w").cast("long").alias("n_windows"),
    )
