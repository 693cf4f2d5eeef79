"""Changes of order in races, and pit stops that won a place.

Cars are compared at the end of laps with the same number. Ordered windows hold the
laps of one car or of one pair of cars in one race, and pairs are made among the cars
of one lap, so the work per group is bounded by the grid and the race's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.schemas import RACE_KEY


def _race_laps(laps: DataFrame) -> DataFrame:
    return laps.filter(F.col("session_type") == "R").select(
        *RACE_KEY, F.col("DriverNumber").alias("car"), F.col("LapNumber").alias("lap"),
        F.col("Time").alias("time"), "PitInTime", "PitOutTime")


def race_overtakes(laps: DataFrame) -> DataFrame:
    """Every change of order between two cars from one lap that both ended to the next.

    ``laps`` hold distinct laps. Laps with a missing or equal end time are skipped. The
    cause is 'pit' if either car was in the pits since the lap compared before, else
    'track'.
    """
    cars = _race_laps(laps)
    so_far = (Window.partitionBy(*RACE_KEY, "car").orderBy("lap")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_pits = F.coalesce("PitInTime", "PitOutTime").isNotNull()
    ends = (cars.withColumn("pits", F.sum(in_pits.cast("int")).over(so_far))
            .filter(F.col("time").isNotNull()).groupBy(*RACE_KEY, "lap")
            .agg(F.collect_list(F.struct("car", "time", "pits")).alias("cars")))
    pairs = (ends.select(*RACE_KEY, "lap", "cars", F.explode("cars").alias("a"))
             .select(*RACE_KEY, "lap", "a", F.explode("cars").alias("b"))
             .filter("a.car < b.car and a.time != b.time"))
    pair = Window.partitionBy(*RACE_KEY, "a.car", "b.car").orderBy("lap")
    ahead, pits = F.col("a.time") < F.col("b.time"), F.col("a.pits") + F.col("b.pits")
    changed = (pairs.withColumn("ahead", ahead).withColumn("before", F.lag(ahead).over(pair))
               .withColumn("stopped", pits > F.lag(pits).over(pair)).filter("ahead != before"))
    first = F.when(F.col("ahead"), F.col("a")).otherwise(F.col("b"))
    second = F.when(F.col("ahead"), F.col("b")).otherwise(F.col("a"))
    return changed.select(
        *RACE_KEY, F.col("lap").alias("lap_no"), first["car"].alias("car_no"),
        second["car"].alias("passed_car_no"),
        F.when(F.col("stopped"), "pit").otherwise("track").alias("cause"),
        (second["time"] - first["time"]).alias("margin_ms"))


def undercut_report(laps: DataFrame) -> DataFrame:
    """Pit stops made before the car ahead made its own, and whether they won the place.

    The rival is the car directly ahead one lap before the stop; cars with the same end
    time there are each one. Both are compared again one lap after the rival's stop,
    unless either lacks that lap or stops again. ``laps`` hold distinct laps.
    """
    cars = _race_laps(laps).withColumn("stops", F.col("PitInTime").isNotNull())
    later = (Window.partitionBy(*RACE_KEY, "car").orderBy(F.desc("lap"))
             .rowsBetween(Window.unboundedPreceding, -1))
    cars = cars.withColumn("next_stop", F.min(F.when(F.col("stops"), F.col("lap"))).over(later)) \
        .select(*RACE_KEY, "car", "lap", "time", "stops", "next_stop")
    order = Window.partitionBy(*RACE_KEY, "lap").orderBy("time")
    places = (cars.filter(F.col("time").isNotNull()).groupBy(*RACE_KEY, "lap", "time")
              .agg(F.collect_list(F.struct("car", "next_stop")).alias("cars"))
              .withColumn("ahead", F.lag(F.struct("time", "cars")).over(order)))
    before = (places.filter(F.col("ahead").isNotNull()).select(
        *RACE_KEY, (F.col("lap") + 1).alias("stop_lap"), F.explode("cars.car").alias("car"),
        (F.col("time") - F.col("ahead.time")).alias("gap_before_ms"), "ahead.cars"))
    stops = cars.filter("stops").select(*RACE_KEY, "car", F.col("lap").alias("stop_lap"),
                                        F.col("next_stop").alias("own_next"))
    tries = (stops.join(before, [*RACE_KEY, "car", "stop_lap"])
             .withColumn("rival", F.explode("cars")).withColumn("lap", F.col("rival.next_stop") + 1)
             .filter((F.col("lap") > F.col("stop_lap") + 1)
                     & (F.col("own_next").isNull() | (F.col("own_next") > F.col("lap")))))
    own = cars.select(*RACE_KEY, "car", "lap", F.col("time").alias("own_time"))
    rival = cars.filter(~F.col("stops")).select(*RACE_KEY, F.col("car").alias("rival_no"), "lap",
                                                F.col("time").alias("rival_time"))
    gap = F.col("own_time") - F.col("rival_time")
    return (tries.withColumn("rival_no", F.col("rival.car")).join(own, [*RACE_KEY, "car", "lap"])
            .join(rival, [*RACE_KEY, "rival_no", "lap"]).filter(gap.isNotNull())
            .select(*RACE_KEY, F.col("car").alias("car_no"), "stop_lap", "rival_no",
                    (F.col("lap") - 1).alias("rival_stop_lap"), "gap_before_ms", gap.alias("gap_after_ms"),
                    (gap < 0).alias("worked")))
