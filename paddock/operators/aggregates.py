"""Counts and load-state aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rounds_per_season(schedule: DataFrame) -> DataFrame:
    """Distinct championship rounds (RoundNumber > 0) and the last one, per series and season."""
    rnd = F.when(F.col("RoundNumber") > 0, F.col("RoundNumber"))
    return (schedule.groupBy("series", "season_year")
            .agg(F.count_distinct(rnd).alias("rounds"), F.max(rnd).alias("last_round")))


def load_watermark(target: DataFrame, date_col: str) -> DataFrame:
    """'Full' with a null watermark when ``target`` is empty, else 'Incremental'
    with the latest ``date_col``. Later loads keep rows strictly after it."""
    return target.agg(F.max(date_col).alias("watermark"), F.count(F.lit(1)).alias("n")).select(
        F.when(F.col("n") == 0, F.lit("Full")).otherwise(F.lit("Incremental")).alias("load_mode"),
        "watermark")


def distinct_counts(df: DataFrame, keys: list[str], name: str, distinct_on: list[str]) -> DataFrame:
    """Per ``keys``, the number of distinct ``distinct_on`` tuples, as column ``name``."""
    return (df.select(*keys, *distinct_on).distinct()
            .groupBy(*keys).agg(F.count(F.lit(1)).alias(name)))
