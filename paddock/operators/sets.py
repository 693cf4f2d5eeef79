"""Bag unions and vertical stacking of differently shaped sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    if not dfs:
        raise ValueError("no batches")
    return reduce(lambda a, b: a.unionByName(b), dfs)


def stack_sources(**sources: DataFrame) -> DataFrame:
    """Stack sources vertically over the union of their columns.

    Each keyword names a source; its rows get that ``record_type``. Columns a
    source lacks are null. This is not a join.
    """
    tagged = [df.withColumn("record_type", F.lit(name)) for name, df in sources.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
