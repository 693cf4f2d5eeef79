"""Lap analysis: tyre stints and qualifying pace against the pole lap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.windows import session_pole_lap
from paddock.schemas import CAR_KEY, SESSION_KEY


def stint_summary(laps: DataFrame) -> DataFrame:
    """One row per session, car and stint of distinct laps.

    compound is that of the stint's first lap with a known compound (null
    when no lap has one); best and mean lap times skip
    untimed laps (null when none is timed); tyre_life_end is the largest tyre
    age seen in the stint. Grouped aggregation, pre-aggregated map side.
    """
    return (laps.groupBy(*CAR_KEY, "Stint")
            .agg(F.min_by("Compound", F.when(F.col("Compound").isNotNull(), F.col("LapNumber")))
                 .alias("compound"),
                 F.count(F.lit(1)).alias("laps"),
                 F.min("LapNumber").alias("first_lap"),
                 F.max("LapNumber").alias("last_lap"),
                 F.min("LapTime").alias("best_lap_ms"),
                 F.avg("LapTime").alias("mean_lap_ms"),
                 F.max("TyreLife").alias("tyre_life_end"))
            .withColumnRenamed("Stint", "stint"))


def lap_gap_to_pole(laps: DataFrame) -> DataFrame:
    """Every timed lap of qualifying sessions with its gap to the session's pole lap.

    gap_ms is the lap time minus the pole lap time; gap_pct is that gap in
    percent of the pole lap time.
    """
    q = laps.filter((F.col("session_type") == "Q") & F.col("LapTime").isNotNull())
    pole = session_pole_lap(q).select(*SESSION_KEY, "pole_lap_ms")
    gap = F.col("LapTime") - F.col("pole_lap_ms")
    return (q.join(pole, SESSION_KEY)
            .select("series", "season_year", "race_round", "DriverNumber", "LapNumber",
                    F.col("LapTime").alias("lap_time"), "pole_lap_ms", gap.alias("gap_ms"),
                    (gap * 100.0 / F.col("pole_lap_ms")).alias("gap_pct")))


def lap_positions(laps: DataFrame) -> DataFrame:
    """Race position of every car at the end of each lap of race sessions.

    Among the cars that completed lap n (a lap end time is recorded), the one
    whose lap ended earliest on the session clock is first; equal times share
    a position. The ranking window holds one row per car of one lap of one
    session, whatever the size of the table.
    """
    done = laps.filter((F.col("session_type") == "R") & F.col("Time").isNotNull())
    order = Window.partitionBy(*SESSION_KEY, "LapNumber").orderBy("Time")
    return done.select("series", "season_year", "race_round", "LapNumber", "DriverNumber",
                       F.col("Time").alias("lap_end_ms"),
                       F.rank().over(order).cast("int").alias("position"))
