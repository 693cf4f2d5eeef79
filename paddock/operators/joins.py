"""Lookups between session tables: events, drivers, availability and gaps.

All are equi joins on session keys. The looked-up sides (schedule, driver
listings, per-session or per-car key sets) are small and de-duplicated before
the join; Spark broadcasts them when their measured size is under the
broadcast threshold and sort-merge joins them otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.schemas import CAR_KEY, LAP_KEY, SESSION_KEY


def events_by_round(schedule: DataFrame) -> DataFrame:
    """Schedule rows keyed like session tables: series, season_year, race_round."""
    return schedule.select("series", "season_year",
                           F.col("RoundNumber").alias("race_round"),
                           F.col("EventName").alias("race_name"),
                           F.col("EventDate").alias("race_date"))


def attach_event(df: DataFrame, schedule: DataFrame) -> DataFrame:
    """Tag rows with their event's ``race_name`` and ``race_date``.

    Rows with no scheduled event are dropped.
    """
    return df.join(events_by_round(schedule), ["series", "season_year", "race_round"])


def driver_listing(results: DataFrame) -> DataFrame:
    """One row per car listed in a session's results, with its full name."""
    return results.select(*CAR_KEY, F.col("FullName").alias("driver_name")).distinct()


def attach_driver(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Laps of the cars listed in the same session's results, with the driver's name."""
    return laps.join(driver_listing(results), CAR_KEY)


def sessions_with_weather(weather: DataFrame) -> DataFrame:
    return weather.select(*SESSION_KEY).distinct()


def cars_with_samples(samples: DataFrame) -> DataFrame:
    return samples.select(*CAR_KEY).distinct()


def available_laps(laps: DataFrame, weather: DataFrame, samples: DataFrame) -> DataFrame:
    """Laps of sessions with weather and of cars with at least one sample there."""
    return (laps.join(sessions_with_weather(weather), SESSION_KEY, "left_semi")
            .join(cars_with_samples(samples), CAR_KEY, "left_semi"))


def telemetry_gaps(laps: DataFrame, weather: DataFrame, samples: DataFrame) -> DataFrame:
    """What telemetry skips, and why.

    'no_weather': a session with laps but no weather (DriverNumber null, laps
    the session's lap count); 'no_samples': a car with laps but no samples in
    a session with weather; 'no_laps': a car with samples but no laps (laps 0).
    ``laps`` must hold distinct laps.
    """
    per_car = laps.groupBy(*CAR_KEY).agg(F.count(F.lit(1)).alias("laps"))
    weather_sessions = sessions_with_weather(weather)
    sampled_cars = cars_with_samples(samples)
    no_weather = (per_car.join(weather_sessions, SESSION_KEY, "left_anti")
                  .groupBy(*SESSION_KEY).agg(F.sum("laps").alias("laps"))
                  .select(*SESSION_KEY, F.lit(None).cast("string").alias("DriverNumber"),
                          F.lit("no_weather").alias("reason"), "laps"))
    no_samples = (per_car.join(weather_sessions, SESSION_KEY, "left_semi")
                  .join(sampled_cars, CAR_KEY, "left_anti")
                  .select(*CAR_KEY, F.lit("no_samples").alias("reason"), "laps"))
    no_laps = (sampled_cars.join(per_car.select(*CAR_KEY), CAR_KEY, "left_anti")
               .select(*CAR_KEY, F.lit("no_laps").alias("reason"), F.lit(0).cast("bigint").alias("laps")))
    return no_weather.unionByName(no_samples).unionByName(no_laps)


def distinct_laps(laps: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct laps projected to ``columns`` (which must include the lap key)."""
    missing = [c for c in LAP_KEY if c not in columns]
    if missing:
        raise ValueError(f"lap key columns missing: {missing}")
    return laps.select(*columns).distinct()
