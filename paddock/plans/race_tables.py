"""Season, qualifying and results tables from payloads and session results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import (
    blank_to_zero,
    format_duration,
    lap_text_to_ms,
    number_to_int,
    plain_text,
    position_change,
    strip_utc_suffix,
    to_date,
    to_int,
)
from paddock.operators.filters import after_watermark
from paddock.sources.payloads import flatten_entries, race_rows

SEASON_COLUMNS = ["series", "season_year", "race_name", "track_name", "race_round",
                  "race_date", "race_time", "country", "city"]


def _race_fields() -> list:
    race = F.col("race")
    return [
        race["raceName"].alias("race_name"),
        race["Circuit"]["circuitName"].alias("track_name"),
        to_date(race["date"]).alias("race_date"),
        strip_utc_suffix(race["time"]).alias("race_time"),
        race["Circuit"]["Location"]["country"].alias("country"),
        race["Circuit"]["Location"]["locality"].alias("city"),
    ]


def season_calendar(current: DataFrame) -> DataFrame:
    """One row per race of the current results payloads.

    Season and round come from the payload's RaceTable; text is kept as given
    except that the race time loses its 'Z'. Every round is kept.
    """
    races = race_rows(current.filter(F.col("endpoint") == "results"))
    cols = _race_fields()
    return races.select(
        "series", "season_year", cols[0], cols[1], "race_round",
        cols[2], cols[3], cols[4], cols[5])


def qualifying_results(current: DataFrame) -> DataFrame:
    """One row per qualifying entry, with race, driver and team details.

    Q1..Q3 become milliseconds, each null when its own key is absent.
    """
    entries = flatten_entries(current.filter(F.col("endpoint") == "qualifying"),
                              "QualifyingResults")
    race, e = F.col("race"), F.col("entry")
    drv, con = e["Driver"], e["Constructor"]
    return entries.select(
        "series", "season_year",
        race["raceName"].alias("race_name"),
        race["Circuit"]["circuitName"].alias("track_name"),
        "race_round",
        to_date(race["date"]).alias("quali_date"),
        strip_utc_suffix(race["time"]).alias("quali_time"),
        race["Circuit"]["Location"]["country"].alias("country"),
        race["Circuit"]["Location"]["locality"].alias("city"),
        to_int(e["position"]).alias("quali_pos"),
        drv["permanentNumber"].alias("car_no"),
        drv["code"].alias("driver_id"),
        drv["givenName"].alias("forename"),
        drv["familyName"].alias("surname"),
        drv["nationality"].alias("driver_nationality"),
        to_date(drv["dateOfBirth"]).alias("date_of_birth"),
        con["name"].alias("team_name"),
        con["nationality"].alias("team_nationality"),
        lap_text_to_ms(e["Q1"]).alias("best_q1_ms"),
        lap_text_to_ms(e["Q2"]).alias("best_q2_ms"),
        lap_text_to_ms(e["Q3"]).alias("best_q3_ms"),
    )


RACE_RESULT_INPUT = ["series", "season_year", "race_round", "session_type", "DriverNumber",
                     "TeamName", "FirstName", "LastName", "Position", "GridPosition", "Time",
                     "Status", "Points"]


def race_result_rows(results: DataFrame, schedule: DataFrame) -> DataFrame:
    """``race_results`` plus ``position_text``, the finish as landed."""
    races = (results.filter(F.col("session_type") == "R")
             .select(*RACE_RESULT_INPUT).drop("session_type").distinct())
    events = schedule.select("series", "season_year",
                             F.col("RoundNumber").alias("race_round"),
                             F.col("EventName").alias("race_name"))
    joined = races.join(events, ["series", "season_year", "race_round"])
    finish = number_to_int("Position")
    return joined.select(
        "series", "season_year", "race_round", "race_name",
        F.col("DriverNumber").alias("car_number"),
        F.col("TeamName").alias("team_name"),
        F.col("FirstName").alias("forename"),
        F.col("LastName").alias("surname"),
        finish.alias("finish_pos"),
        F.col("GridPosition").alias("start_pos"),
        F.col("Time").alias("race_time_ms"),
        F.col("Status").alias("driver_status_update"),
        F.col("Points").alias("race_points"),
        (F.col("GridPosition") - finish).alias("pos_change"),
        F.col("Position").alias("position_text"),
    )


def race_results(results: DataFrame, schedule: DataFrame) -> DataFrame:
    """One row per race and car of 'R' sessions that match a scheduled event.

    ``results`` are session_results rows; exact repeats count once. The
    finish is Position read as a number ('3.0' is 3), null when not numeric;
    pos_change is grid minus finish, so a gain is positive.
    """
    return race_result_rows(results, schedule).drop("position_text")


RESULTS_EXPORT_COLUMNS = ["series", "season_year", "race_round", "race_name", "car_number",
                          "team_name", "forename", "surname", "finish_pos", "start_pos",
                          "race_time", "driver_status_update", "race_points", "pos_change"]


def results_export(results: DataFrame) -> DataFrame:
    """Render ``race_result_rows`` in the exported text layout.

    Durations become text, missing time and points become '0.0', and any
    blank text becomes '0.0'.
    """
    finish = (F.when(F.col("finish_pos").isNotNull(), plain_text("finish_pos"))
              .otherwise(F.col("position_text")))
    cols = {
        "series": F.col("series"),
        "season_year": plain_text("season_year"),
        "race_round": plain_text("race_round"),
        "race_name": F.col("race_name"),
        "car_number": F.col("car_number"),
        "team_name": F.col("team_name"),
        "forename": F.col("forename"),
        "surname": F.col("surname"),
        "finish_pos": finish,
        "start_pos": plain_text("start_pos"),
        "race_time": format_duration("race_time_ms", "0.0"),
        "driver_status_update": F.col("driver_status_update"),
        "race_points": F.coalesce(plain_text("race_points"), F.lit("0.0")),
        "pos_change": position_change(F.col("start_pos"), F.col("position_text")),
    }
    return results.select(*[blank_to_zero(cols[c], "0.0").alias(c)
                            for c in RESULTS_EXPORT_COLUMNS])


INCREMENTAL_QUALIFYING_COLUMNS = [
    "series", "race_id", "quali_date", "season_year", "race_round", "driver_name", "driver_no",
    "driver_identifier", "quali_pos", "team_name", "q1_ms", "q2_ms", "q3_ms"]


def incremental_qualifying(current: DataFrame, watermark=None,
                           keep_version: bool = False) -> DataFrame:
    """Qualifying entries of races dated strictly after ``watermark``.

    A null watermark keeps every race. Uses the entry's car ``number``.
    ``keep_version`` adds the payload's fetched_at and fetch_id.
    """
    races = race_rows(current.filter(F.col("endpoint") == "qualifying"))
    races = after_watermark(races.withColumn("quali_date", to_date("race.date")),
                            "quali_date", watermark)
    entries = races.select("*", F.explode("race.QualifyingResults").alias("entry"))
    race, e = F.col("race"), F.col("entry")
    cols = [
        "series",
        race["raceName"].alias("race_id"),
        "quali_date", "season_year", "race_round",
        e["Driver"]["familyName"].alias("driver_name"),
        e["number"].alias("driver_no"),
        e["Driver"]["code"].alias("driver_identifier"),
        to_int(e["position"]).alias("quali_pos"),
        e["Constructor"]["constructorId"].alias("team_name"),
        lap_text_to_ms(e["Q1"]).alias("q1_ms"),
        lap_text_to_ms(e["Q2"]).alias("q2_ms"),
        lap_text_to_ms(e["Q3"]).alias("q3_ms"),
    ]
    if keep_version:
        cols += ["fetched_at", "fetch_id"]
    return entries.select(*cols)


INCREMENTAL_RESULTS_COLUMNS = [
    "series", "race_id", "track_name", "quali_date", "season_year", "race_round", "driver_name",
    "driver_no", "driver_identifier", "team_name", "start_pos", "finishing_pos",
    "fastest_lap_ms", "points", "race_status"]


def incremental_results(current: DataFrame, watermark=None, keep_version: bool = False) -> DataFrame:
    """Result entries of races dated strictly after ``watermark``.

    A null watermark keeps every race. ``keep_version`` adds the payload's
    fetched_at and fetch_id, which upserts use to order versions.
    """
    races = race_rows(current.filter(F.col("endpoint") == "results"))
    races = after_watermark(races.withColumn("quali_date", to_date("race.date")),
                            "quali_date", watermark)
    entries = races.select("*", F.explode("race.Results").alias("entry"))
    race, e = F.col("race"), F.col("entry")
    cols = [
        "series",
        race["raceName"].alias("race_id"),
        race["Circuit"]["circuitName"].alias("track_name"),
        "quali_date", "season_year", "race_round",
        e["Driver"]["familyName"].alias("driver_name"),
        e["Driver"]["permanentNumber"].alias("driver_no"),
        e["Driver"]["code"].alias("driver_identifier"),
        e["Constructor"]["constructorId"].alias("team_name"),
        to_int(e["grid"]).alias("start_pos"),
        to_int(e["position"]).alias("finishing_pos"),
        lap_text_to_ms(e["FastestLap"]["Time"]["time"]).alias("fastest_lap_ms"),
        e["points"].try_cast("decimal(6,1)").alias("points"),
        e["status"].alias("race_status"),
    ]
    if keep_version:
        cols += ["fetched_at", "fetch_id"]
    return entries.select(*cols)
