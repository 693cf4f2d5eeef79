"""Laps with a summary of their telemetry, and fastest laps traced over their distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.asof import lap_samples, lap_weather
from paddock.operators.windows import session_pole_lap
from paddock.schemas import CAR_KEY, LAP_KEY, SESSION_KEY

MARKS = range(10, 101, 10)  # percent of a lap's distance


def sample_summary(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Per lap with car samples: their number, speeds, throttle, brake and gear changes.

    Samples are summed up by minute first, so a lap with corrupt times puts no more
    into an ordered window than a minute's samples, then one row per minute. Each
    minute knows its first and last gear, from which changes between minutes follow.
    Samples already stand by car and minute when they have met their laps, so only the
    minutes' sums are shuffled again.
    """
    found = lap_samples(laps, samples, fields=("Speed", "Throttle", "nGear", "Brake"),
                        with_bucket=True).withColumnRenamed("bucket", "minute")
    order = Window.partitionBy(*LAP_KEY, "minute").orderBy("SessionTime")
    before = F.last("nGear", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    geared = F.when(F.col("nGear").isNotNull(), F.col("SessionTime"))
    minutes = (found.withColumn("changed", F.col("nGear") != before)
               .groupBy(*LAP_KEY, "minute").agg(
                   F.count("*").alias("n"), F.max("Speed").alias("top"), F.sum("Speed").alias("speed"),
                   F.count("Speed").alias("speeds"), F.count_if(F.col("Throttle") >= 100).alias("full"),
                   F.count("Throttle").alias("throttles"), F.count_if("Brake").alias("braked"),
                   F.count("Brake").alias("brakes"), F.count_if("changed").alias("changes"),
                   F.min_by("nGear", geared).alias("first_gear"),
                   F.max_by("nGear", geared).alias("last_gear")))
    order = Window.partitionBy(*LAP_KEY).orderBy("minute")
    before = F.last("last_gear", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (minutes.withColumn("shifted", F.col("first_gear") != before).groupBy(*LAP_KEY).agg(
        F.sum("n").alias("samples"), F.max("top").alias("top_speed"),
        F.try_divide(F.sum("speed"), F.sum("speeds")).alias("mean_speed"),
        F.try_divide(F.sum("full"), F.sum("throttles")).alias("full_throttle_share"),
        F.try_divide(F.sum("braked"), F.sum("brakes")).alias("brake_share"),
        (F.sum("changes") + F.count_if("shifted")).alias("gear_changes")))


def telemetry_dashboard(laps: DataFrame, weather: DataFrame, samples: DataFrame) -> DataFrame:
    """Every lap with its tyre, weather and a summary of the car's sensor readings.

    ``laps`` and ``weather`` hold distinct rows. Laps without weather or samples stay,
    with nulls and with 0 samples and gear changes.
    """
    laps = laps.select(*LAP_KEY, "LapStartTime", "Time", "LapTime", "Compound")
    weathered = lap_weather(laps, weather, fields=("TrackTemp", "Rainfall"), carry=("LapTime", "Compound"))
    return weathered.join(sample_summary(laps, samples), LAP_KEY, "left").select(
        *LAP_KEY, F.col("LapTime").alias("lap_time"), F.col("Compound").alias("compound"),
        F.col("TrackTemp").alias("track_temp"), F.col("Rainfall").alias("rainfall"),
        F.coalesce("samples", F.lit(0)).alias("samples"), "top_speed", "mean_speed",
        "full_throttle_share", "brake_share", F.coalesce("gear_changes", F.lit(0)).alias("gear_changes"))


def fastest_lap_trace(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Time of each car's fastest qualifying lap at every tenth of its distance, against pole.

    A speed holds until the next reading, the first one also from the lap's start and
    the last one to its end; distance is the sum of speed times time. ``elapsed_ms`` is
    when a share of the lap's own distance is first covered, ``gap_ms`` its difference
    to the pole lap. Laps without distance give nothing, nor do sessions whose pole
    lap has none. ``laps`` hold distinct laps.
    """
    laps = laps.filter(F.col("session_type") == "Q")
    start = F.col("LapStartTime")
    best = F.min(F.struct("LapTime", start.isNull().alias("no_start"), start.alias("lap_start"),
                          "LapNumber", F.col("Time").alias("lap_end")))
    fastest = (laps.filter(F.col("LapTime").isNotNull()).groupBy(*CAR_KEY).agg(best.alias("best"))
               .select(*CAR_KEY, "best.LapNumber", "best.lap_start", "best.lap_end",
                       F.col("best.lap_start").alias("LapStartTime"), F.col("best.lap_end").alias("Time")))
    readings = lap_samples(fastest, samples.filter(F.col("Speed").isNotNull()), fields=("Speed",),
                           carry=("lap_start", "lap_end"))
    order = Window.partitionBy(*CAR_KEY).orderBy("SessionTime")
    since = F.when(F.lag("SessionTime").over(order).isNull(), F.col("lap_start")).otherwise(F.col("SessionTime"))
    until = F.coalesce(F.lead("SessionTime").over(order), "lap_end")
    pieces = (readings.withColumn("since", since).withColumn("until", until)
              .withColumn("driven", F.col("Speed") * (F.col("until") - F.col("since")))
              .withColumn("covered", F.sum("driven").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("before", F.coalesce(F.lag("covered").over(order), F.lit(0.0)))
              .withColumn("lap", F.max("covered").over(Window.partitionBy(*CAR_KEY))))

    def goal(mark):
        return F.col("lap") * (mark / 100)

    reached = F.filter(F.array(*[F.lit(m) for m in MARKS]),
                       lambda m: (goal(m) > F.col("before")) & (goal(m) <= F.col("covered")))
    traces = pieces.withColumn("mark", F.explode(reached)).select(
        *CAR_KEY, F.col("LapNumber").alias("lap_no"), "mark",
        (F.col("since") - F.col("lap_start") + (goal(F.col("mark")) - F.col("before")) / F.col("Speed"))
        .alias("elapsed_ms"))
    pole = session_pole_lap(laps).select(*SESSION_KEY, F.col("car_no").alias("pole_car"))
    pole_time = F.max(F.when(F.col("DriverNumber") == F.col("pole_car"), F.col("elapsed_ms"))) \
        .over(Window.partitionBy(*SESSION_KEY, "mark"))
    return (traces.join(pole, SESSION_KEY).withColumn("gap_ms", F.col("elapsed_ms") - pole_time)
            .filter(F.col("gap_ms").isNotNull())
            .select("series", "season_year", "race_round", F.col("DriverNumber").alias("car_no"),
                    "lap_no", "mark", "elapsed_ms", "gap_ms"))
