"""Joins with tables that are usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEW = 200_000


def broadcast_if_few(rows: DataFrame, few: int = FEW) -> DataFrame:
    """Mark narrow, already computed ``rows`` for broadcast if there are at most ``few``.

    More are joined by a shuffle, as Spark sees fit.
    """
    return F.broadcast(rows) if rows.limit(few + 1).count() <= few else rows
