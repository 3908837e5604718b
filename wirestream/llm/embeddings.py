"""All pairs of embeddings above a cosine, by a dual traversal of a cover tree.

On the unit sphere a cosine threshold is a distance. Each label's vectors form
a tree: a node has a centre and a radius that covers its vectors, and its
children have centres that are at least the level's radius apart, which halves
from level to level. Two nodes are compared by their centres alone: if they are
farther apart than radii and threshold allow, no pair of theirs is a link; if
they are near enough, every pair is. Only what remains between leaves is
compared vector by vector, in blocks of bounded size.

Groups of near copies are thus counted and connected without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirestream.llm.components import connected_components
from wirestream.llm.storage import Workspace

LEAF = 1024  # vectors in a block; larger nodes are split while their radius allows
SAMPLE = 1024  # vectors of a node among which its children's centres are chosen
CHILDREN = 64  # at most; smaller nodes get fewer, so that leaves stay worth a task
LEVELS = 6
MARGIN = 1e-9  # kept from every bound, so that rounding never decides a link
POINT = "id long, node string, unit array<double>"


def unit_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id, node, unit``; vectors that cannot link to anything are left out."""
    v = F.transform(vector_col, lambda x: x.cast("double"))
    finite = F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    # Scaled by the largest component first, so that squares neither overflow nor vanish.
    top = F.array_max(F.transform("v", lambda x: F.abs(x)))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    rows = vectors.where(finite & F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.concat(F.col(label_col).cast("string"), F.lit("/"), F.size(v)).alias("node"), v.alias("v"))
    scaled = rows.where(top > 0).select("id", "node", F.transform("v", lambda x: x / top).alias("v"))
    return scaled.select("id", "node", F.transform("v", lambda x: x / norm).alias("unit"))


def _stack(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy())


def _choose_centres(radius: float):
    """Greedily pick vectors at least ``radius`` apart as centres of a node's children."""

    def run(sample: pd.DataFrame) -> pd.DataFrame:
        units = _stack(sample.sort_values("id")["unit"])
        most = min(CHILDREN, max(2, 4 * int(sample["n"].iloc[0]) // LEAF))
        chosen, distance = [0], np.linalg.norm(units - units[0], axis=1)
        while len(chosen) < most and distance.max() >= radius:
            chosen.append(int(distance.argmax()))
            distance = np.minimum(distance, np.linalg.norm(units - units[chosen[-1]], axis=1))
        node = sample["node"].iloc[0]
        return pd.DataFrame({"parent": node, "node": [f"{node}.{i}" for i in range(len(chosen))], "centre": list(units[chosen])})

    return run


def _to_nearest(points: pd.DataFrame, centres: pd.DataFrame) -> pd.DataFrame:
    units, middle = _stack(points["unit"]), _stack(centres["centre"])
    nearest = (units @ middle.T).argmax(axis=1)
    return pd.DataFrame(
        {
            "id": points["id"],
            "node": centres["node"].to_numpy()[nearest],
            "unit": points["unit"],
            "distance": np.linalg.norm(units - middle[nearest], axis=1),
        }
    )


def build_tree(points: DataFrame, reach: float, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """Leaves' vectors (``id, node, unit``) and all nodes (``level, parent, node, centre, radius, n, leaf, low``)."""
    roots = points.groupBy("node").agg(F.count("*").alias("n"), F.min("id").alias("low"), F.min_by("unit", "id").alias("centre"))
    roots = roots.select(F.lit(0).alias("level"), F.lit(None).cast("string").alias("parent"), "node", "centre", F.lit(2.0).alias("radius"), "n", (F.col("n") <= LEAF).alias("leaf"), "low")
    nodes, leaves, current, level = [work.save(roots, "nodes")], [], points, 0
    while True:
        here = current.join(nodes[-1].select("node", "leaf", "n"), "node")
        leaves.append(here.where("leaf").select("id", "node", "unit"))
        inner = here.where("not leaf").drop("leaf")
        if level == LEVELS or nodes[-1].where("not leaf").isEmpty():
            break
        level += 1
        chance = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.ceil(F.lit(float(SAMPLE << 20)) / F.col("n"))
        centres = inner.where(chance).select("id", "node", "unit", "n").groupBy("node")
        centres = work.save(centres.applyInPandas(_choose_centres(2.0 ** (1 - level)), "parent string, node string, centre array<double>"), "centres")
        # Vectors of a large node are dealt to several tasks, each with a copy of the node's few centres.
        tasks = F.ceil(F.col("n") / (8 * LEAF)).cast("int")
        sizes = nodes[-1].where("not leaf").select(F.col("node").alias("parent"), tasks.alias("tasks"))
        copies = centres.join(sizes, "parent").withColumn("task", F.explode(F.expr("sequence(0, tasks - 1)")))
        dealt = inner.withColumn("task", F.pmod(F.xxhash64(F.lit("task"), "id"), tasks).cast("int"))
        moved = dealt.groupBy("node", "task").cogroup(copies.groupBy("parent", "task")).applyInPandas(
            lambda p, c: _to_nearest(p, c), f"{POINT}, distance double"
        )
        moved = work.save(moved, "points")
        reached = moved.groupBy("node").agg(F.count("*").alias("n"), F.max("distance").alias("radius"), F.min("id").alias("low"))
        # A node whose vectors are all linked to each other needs no children.
        done = (F.col("n") <= LEAF) | (2 * F.col("radius") <= reach - MARGIN) | F.lit(level == LEVELS)
        nodes.append(work.save(centres.join(reached, "node").select(F.lit(level).alias("level"), "parent", "node", "centre", "radius", "n", done.alias("leaf"), "low"), "nodes"))
        current = moved.select("id", "node", "unit")
    return work.save(reduce(DataFrame.union, leaves), "leaves"), reduce(DataFrame.union, nodes)


def _judge_pairs(reach: float):
    """Compare node pairs by centres and radii: drop hopeless ones, mark those with all pairs linked."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            if pairs.empty:
                continue
            apart = np.linalg.norm(_stack(pairs["centre_a"]) - _stack(pairs["centre_b"]), axis=1)
            radii = np.where(pairs["a"] == pairs["b"], 2 * pairs["radius_a"], pairs["radius_a"] + pairs["radius_b"])
            pairs = pairs.drop(columns=["centre_a", "centre_b", "radius_a", "radius_b"])
            pairs["every"] = apart + radii <= reach - MARGIN
            yield pairs[apart <= radii + reach + MARGIN]

    return run


def near_nodes(nodes: DataFrame, reach: float, work: Workspace) -> DataFrame:
    """Pairs of leaves ``a <= b`` that may hold links; ``every`` if all their pairs are links."""
    side = lambda s: nodes.select(*[F.col(c).alias(f"{c}_{s}") for c in ("centre", "radius", "n", "leaf", "low")], F.col("node").alias(s))
    schema = "a string, b string, n_a long, leaf_a boolean, low_a long, n_b long, leaf_b boolean, low_b long, every boolean"
    roots = nodes.where("level = 0").select(F.col("node").alias("a"), F.col("node").alias("b"))
    below = nodes.where("parent is not null").select("parent", F.col("node").alias("child"))
    found, pairs = [], roots
    while True:
        full = pairs.join(side("a"), "a").join(side("b"), "b")
        judged = work.save(full.select("a", "b", *[f"{c}_{s}" for s in "ab" for c in ("n", "leaf", "low", "centre", "radius")]).mapInPandas(_judge_pairs(reach), schema), "pairs")
        found.append(judged.where("leaf_a and leaf_b"))
        inner = judged.where("not (leaf_a and leaf_b)")
        if inner.isEmpty():
            return reduce(DataFrame.union, found)
        # A leaf stays as it is while the other side goes down.
        left = inner.join(below.withColumnsRenamed({"parent": "a", "child": "next_a"}), "a", "left")
        both = left.join(below.withColumnsRenamed({"parent": "b", "child": "next_b"}), "b", "left")
        down = both.select(F.coalesce("next_a", "a").alias("x"), F.coalesce("next_b", "b").alias("y"))
        pairs = down.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _compare_blocks(cosine: float):
    """Links between two blocks: each vector's number of links, and the smallest id its links lead to."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = rows[rows["side"] == 0], rows[rows["side"] == 1]
        same = b.empty
        b = a if same else b
        if a.empty:
            return pd.DataFrame({"id": [], "links": [], "low": []})
        linked = _stack(a["unit"]) @ _stack(b["unit"]).T >= cosine
        if same:
            np.fill_diagonal(linked, False)
        ids_a, ids_b = a["id"].to_numpy(), b["id"].to_numpy()
        low_a, low_b, far = ids_a.copy(), ids_b.copy(), np.iinfo(np.int64).max
        hit_a, hit_b = linked.any(axis=1), linked.any(axis=0)
        small, low, other = linked[np.ix_(hit_a, hit_b)], low_a[hit_a], low_b[hit_b]
        while small.size:
            new = np.minimum(low, np.where(small, other, far).min(axis=1))
            new_other = np.minimum(other, np.where(small, new[:, None], far).min(axis=0))
            if same:
                new = new_other = np.minimum(new, new_other)
            if (new == low).all() and (new_other == other).all():
                break
            low, other = new, new_other
        low_a[hit_a], low_b[hit_b] = low, other
        out = pd.DataFrame({"id": ids_a, "links": linked.sum(axis=1), "low": low_a})
        if not same:
            out = pd.concat([out, pd.DataFrame({"id": ids_b, "links": linked.sum(axis=0), "low": low_b})])
        return out[out["links"] > 0]

    return run


def near_embeddings(
    vectors: DataFrame,
    work: Workspace,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = 0.93,
) -> DataFrame:
    """``<id_col>, n_links, component_id``, one row per input row.

    Two vectors are linked if they have the same label and length and their
    cosine, in double precision, is at least ``cosine``. Null and zero vectors,
    those with null or non-finite components, and rows without a label link
    with nothing and are their own component. Ids are integers and must be
    distinct; other columns are ignored, and no rows give no rows.
    """
    reach = float(np.sqrt(2 - 2 * cosine))
    points = work.save(unit_vectors(vectors, id_col, vector_col, label_col), "units")
    leaves, nodes = build_tree(points, reach, work)
    pairs = work.save(near_nodes(nodes, reach, work), "near")

    # Pairs of nodes with every pair linked: their sizes are counts, and two ids connect them.
    every = pairs.where("every")
    counts = every.select(F.col("a").alias("node"), F.when(F.col("a") == F.col("b"), F.col("n_a") - 1).otherwise(F.col("n_b")).alias("links"), F.least("low_a", "low_b").alias("low"))
    counts = counts.union(every.where("a <> b").select("b", "n_a", F.least("low_a", "low_b")))
    counts = counts.groupBy("node").agg(F.sum("links").alias("links"), F.collect_set("low").alias("lows"))
    whole = leaves.select("id", "node").join(counts, "node").select("id", "links", F.explode("lows").alias("low"))

    blocks = lambda n: F.ceil(F.col(n) / LEAF).cast("int")
    some = pairs.where("not every").select("a", "b", F.explode(F.sequence(F.lit(0), blocks("n_a") - 1)).alias("i"), blocks("n_b").alias("m"))
    some = some.select("a", "b", "i", F.explode(F.expr("sequence(0, m - 1)")).alias("j")).where("a <> b or i <= j")
    some = work.save(some.withColumn("pair", F.monotonically_increasing_id()), "blocks")
    sides = some.select("pair", F.lit(0).alias("side"), F.col("a").alias("node"), F.col("i").alias("block"))
    sides = sides.union(some.where("a <> b or i <> j").select("pair", F.lit(1), "b", "j"))
    sized = leaves.join(nodes.where("leaf").select("node", blocks("n").alias("m")), "node")
    blocked = sized.withColumn("block", F.pmod(F.xxhash64(F.lit("block"), "id"), F.col("m")).cast("int"))
    compared = blocked.join(sides, ["node", "block"]).select("pair", "side", "id", "unit").groupBy("pair")
    compared = work.save(compared.applyInPandas(_compare_blocks(cosine), "id long, links long, low long"), "links")

    joined = compared.select("id", "low").union(whole.select("id", "low"))
    classes = connected_components(joined, work).groupBy("node").agg(F.min("component").alias("component"))
    once = whole.select("id", "links").distinct()
    links = compared.select("id", "links").union(once).groupBy("id").agg(F.sum("links").alias("links"))
    found = links.join(classes.withColumnRenamed("node", "id"), "id", "left").withColumnRenamed("id", "__id")
    rows = vectors.select(F.col(id_col)).join(found, F.col(id_col) == F.col("__id"), "left")
    return rows.select(
        id_col, F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component", F.col(id_col).cast("bigint")).alias("component_id")
    )
