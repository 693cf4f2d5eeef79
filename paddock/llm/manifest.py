"""Merkle manifest of a dataset: one hash for all of it, and a proof for every row.

The rows of each group are the leaves of a tree in which every eight neighbours make a
node; the roots of the groups are the leaves of a last tree. Only every third level is
stored. A proof needs all siblings on the way up: the levels in between are computed
again from the stored nodes below them, one aligned subtree at a time, and dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.config import checkpoint_root, materialize
from paddock.llm.running import running_totals

WIDTH = 8  # nodes below a node
STRIDE = 3  # levels from one stored level to the next
SUBTREE = WIDTH ** STRIDE


def leaf_hash(*columns: str | Column) -> Column:
    """SHA-256 of a row: of each value its length in bytes, a colon and the value; null is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and the siblings in ``path`` lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(
        F.concat(step["left"], node, step["right"]), 256))


def siblings(path: Column) -> Column:
    """All hashes of a ``path`` in one text, from the leaf's siblings up."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def subtrees(nodes: DataFrame) -> DataFrame:
    """The ``nodes`` of a stored level, in the subtrees that the next stored level stands for.

    ``place`` is that of the subtree's top, ``below`` holds the stored nodes in order, and
    ``levels`` the hashes of every level from theirs to the top.
    """
    climb = sum((F.col("size") > WIDTH ** level).cast("int") for level in range(STRIDE))

    def above(level: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / WIDTH).cast("int"))
        return F.transform(runs, lambda i: F.sha2(
            F.array_join(F.slice(level, i * WIDTH + 1, WIDTH), ""), 256))

    top = F.floor(F.col("place") / SUBTREE).cast("long")
    return (nodes.groupBy("tree", "size", top.alias("top"))
            .agg(F.sort_array(F.collect_list(F.struct("place", "hash", "row"))).alias("below"))
            .withColumn("levels", F.aggregate(
                F.array_repeat(F.lit(0), climb), F.array("below.hash"),
                lambda levels, _: F.array_append(levels, above(F.element_at(levels, -1)))))
            .withColumnRenamed("top", "place"))


def store_levels(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """Write every third level of the trees of ``leaves``; the last one holds their roots.

    ``leaves`` has ``tree`` (a struct), ``hash`` and ``row`` (a struct), by which the
    leaves of a tree are ordered.
    """
    spark = leaves.sparkSession
    nodes = running_totals(leaves.withColumn("one", F.lit(1)), "tree", ["row", "hash"], "one") \
        .select("tree", F.col("total").alias("size"), F.col("before").alias("place"), "hash", "row")
    levels: list[DataFrame] = []
    while True:
        path = f"{folder}/level={len(levels) * STRIDE}"
        nodes.write.parquet(path)
        levels.append(spark.read.parquet(path))
        if levels[-1].where("size > 1").isEmpty():
            return levels
        nodes = subtrees(levels[-1]).select(
            "tree", F.ceil(F.col("size") / SUBTREE).alias("size"), "place",
            F.element_at("levels", -1)[0].alias("hash"), F.struct("place").alias("row"))


def step(level: Column, height: Column, place: Column) -> Column:
    """The siblings, ``height`` levels up in a subtree, of the node above the leaf at ``place``."""
    at = F.floor(place / F.pow(F.lit(WIDTH), height)).cast("int")
    inside = at % WIDTH
    return F.struct(F.array_join(F.slice(level, at - inside + 1, inside), "").alias("left"),
                    F.array_join(F.slice(level, at + 2, WIDTH - 1 - inside), "").alias("right"))


def paths(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The path of every leaf: its own siblings, then those of the nodes above it.

    ``roots`` has ``tree``, ``path`` (how the tree's root goes on) and ``found`` (a
    struct that all leaves of the tree get).
    """
    known = roots.withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(levels[:-1]):
        own = F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), lambda level, height: step(
            level, height, F.col("node.place") % SUBTREE))
        known = (subtrees(nodes).join(known, ["tree", "place"])
                 .select("tree", "levels", "path", "found", F.explode("below").alias("node"))
                 .select("tree", F.col("node.place").alias("place"), F.col("node.hash").alias("hash"),
                         F.col("node.row").alias("row"), F.concat(own, "path").alias("path"), "found"))
    return known if len(levels) > 1 else levels[0].join(known, ["tree", "place"])


def prove(rows: DataFrame, id: str, group: str, leaf: str, folder: str | None = None) -> DataFrame:
    """Store the manifest of ``rows`` and return them with their proofs.

    ``leaf`` names the column with a row's hash. The rows of a ``group`` are ordered by
    ``id``, nulls first; groups by their name's bytes, null first. Repeated rows are
    leaves of their own, and rows that share an id are ordered by their other columns.
    Adds ``path`` (steps from the leaf to the root, each with the hashes ``left`` and
    ``right`` of the node), ``subroot`` (of the group) and ``root``. An empty table
    gives an empty result. ``folder`` must be new; by default it lies beside the
    checkpoints.
    """
    folder = folder or checkpoint_root(rows.sparkSession, f"manifest-{uuid.uuid4()}")
    others = [c for c in rows.columns if c != id]
    leaves = materialize(rows.select(
        F.struct(F.col(group).alias("name")).alias("tree"), F.col(leaf).alias("hash"),
        F.struct(id, *others).alias("row")))
    groups = store_levels(leaves, f"{folder}/groups")
    subroots = groups[-1].select("tree", "hash")
    whole = store_levels(subroots.select(F.struct(F.lit(0).alias("name")).alias("tree"), "hash",
                                         F.struct("tree").alias("row")), f"{folder}/whole")
    end = whole[-1].select("tree", F.struct(F.col("hash").alias("root")).alias("found"), F.expr(
        "cast(array() as array<struct<left: string, right: string>>)").alias("path"))
    tops = paths(whole, end).select(
        "row.tree", "path", F.struct(F.col("hash").alias("subroot"), "found.root").alias("found"))
    return paths(groups, tops).select("row.*", "path", "found.subroot", "found.root") \
        .select(*rows.columns, "path", "subroot", "root")
