"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.config import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (long columns ``a`` and ``b``) with its component.

    Returns ``node`` and ``component``, the smallest node of the component, one
    row per node; no links give no rows. Nulls and links of a node to itself are
    ignored. Each round merges a node into the lowest of its neighbours and itself
    and keeps the links between merged nodes. Odd rounds go by the nodes' ids,
    which folds stars around a smallest node at once; even rounds by a random
    rank, so that long chains shrink by a constant factor. Every round is
    checkpointed.
    """
    links = materialize(links.select(F.col("a").cast("long"), F.col("b").cast("long"))
                        .where("a != b").distinct())
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct() \
        .withColumn("component", F.col("node"))
    rounds = 0
    while not links.isEmpty():
        rounds += 1

        def rank(node: str):
            by = F.col(node) if rounds % 2 else F.xxhash64(F.col(node), F.lit(rounds))
            return F.struct(by.alias("rank"), F.col(node).alias("node"))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merge = (both.groupBy(F.col("a").alias("old"))
                 .agg(F.min(F.least(rank("a"), rank("b")))["node"].alias("new")))
        merge = materialize(merge)
        labels = materialize(
            labels.join(merge, labels["component"] == merge["old"], "left")
            .select("node", F.coalesce("new", "component").alias("component")))
        for end in ("a", "b"):
            links = links.join(merge, links[end] == merge["old"]).drop(end, "old") \
                .withColumnRenamed("new", end)
        links = materialize(
            links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .where("a != b").distinct())
    smallest = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return labels.join(smallest, "component").select("node", F.col("smallest").alias("component"))
