"""Job entry points. Each takes ``(spark, root)``, where ``root`` is the
folder holding the landed tables, and returns a DataFrame.

Jobs that write (snapshots, staging, warehouse) put their output below
``paddock.config.output_root`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.config import (
    apply_job_conf,
    checkpoint_root,
    job_area,
    materialize,
    output_root,
    run_date,
    source_tag,
)
from paddock.functions import (
    blank_to_zero as _blank_to_zero,
    default_missing_time as _default_missing_time,
    format_duration as _format_duration,
    position_change as _position_change,
    season_of as _season_of,
    strip_utc_suffix as _strip_utc_suffix,
    to_date,
    to_int,
)
from paddock.operators import aggregates, asof, filters, joins, sets, windows
from paddock.plans import (
    checks,
    forecasts,
    lap_analysis,
    lap_telemetry,
    loads,
    model,
    race_analysis,
    race_tables,
    season_reports,
    staged_races,
    telemetry,
    warehouse,
)
from paddock.schemas import CAR_KEY, LAP_KEY, SESSION_KEY
from paddock.sources import payloads as pl
from paddock.sources import snapshots
from paddock.sources.store import table_generation
from paddock.sources.tables import read_table, scan_session_tables, table_path
from paddock.streaming.ingest import PayloadIngest

# Default parameters of the jobs; callers pass their own.
DEFAULT_WATERMARK = _dt.date(2021, 7, 1)
DEFAULT_SEASONS = (2022, 2024)

LOAD_REPORT = ("table_name string, load_mode string, inserted bigint, updated bigint,"
               " row_count bigint")


# ---------------------------------------------------------------- payloads

def classified_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed fetches, parsed, each with its reject reason (null when good)."""
    apply_job_conf(spark)
    return pl.classify_payloads(pl.landed_payloads(spark, root))


def _current(spark: SparkSession, root: str) -> DataFrame:
    return pl.current_payloads(pl.good_payloads(classified_payloads(spark, root)))


def _good(spark: SparkSession, root: str) -> DataFrame:
    return pl.good_payloads(classified_payloads(spark, root))


def scan_race_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Per landed fetch: whether the body parses, and how many races and entries it holds."""
    apply_job_conf(spark)
    parsed = pl.parse_payloads(pl.landed_payloads(spark, root))
    mr = F.col("doc.MRData")
    races = mr["RaceTable"]["Races"]

    def entries(r):
        def size(arr):
            return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))
        return (F.when(F.col("endpoint") == "qualifying", size(r["QualifyingResults"]))
                .when(F.col("endpoint") == "results", size(r["Results"])))

    ok = F.col("parsed")
    # Repeated landings of a fetch give identical rows; collapse the narrow
    # report rows rather than the bodies.
    return parsed.select(
        "fetch_id", "endpoint", "http_status", "parsed",
        F.when(ok, mr["series"]).alias("body_series"),
        F.when(ok, mr["RaceTable"]["season"]).alias("season"),
        F.when(ok, mr["RaceTable"]["round"]).alias("round"),
        F.when(ok & races.isNotNull(), F.size(races)).alias("n_races"),
        F.when(ok & races.isNotNull(),
               F.aggregate(races, F.lit(0), lambda acc, r: acc + entries(r))).alias("n_entries"),
    ).distinct()


def quarantine_payloads(spark: SparkSession, root: str, area: str | None = None,
                        extract_date: _dt.date | None = None) -> DataFrame:
    """Bad landed fetches, each with the first reject reason that applies.

    They are kept in the quarantine table (partitioned by extract date, a
    rerun on the same day replaces that day) and returned as read back.
    """
    area = area or job_area(spark, "quarantine", root)
    extract_date = extract_date or run_date()
    folder = loads.quarantine(classified_payloads(spark, root), area, extract_date)
    return spark.read.parquet(folder).select(
        "fetch_id", "series", "season", "round", "endpoint", "fetched_at", "reject_reason")


def current_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The payload version in force per race and endpoint."""
    return _current(spark, root).select("series", "season_year", "race_round", "endpoint",
                                        "fetch_id", "fetched_at")


def flatten_entries(spark: SparkSession, root: str) -> DataFrame:
    """One row per race entry of the current payloads of both endpoints."""
    rows = pl.flatten_entries(_current(spark, root))
    e = F.col("entry")
    return rows.select(
        "series", "season_year", "race_round", "endpoint", "entry_index",
        F.col("race.raceName").alias("race_name"),
        to_date("race.date").alias("race_date"),
        e["Driver"]["driverId"].alias("driver_ref"),
        e["Constructor"]["constructorId"].alias("constructor_ref"),
        to_int(e["position"]).alias("position"),
    )


def season_calendar(spark: SparkSession, root: str) -> DataFrame:
    """One row per championship race of the current results payloads."""
    return race_tables.season_calendar(_current(spark, root))


def qualifying_results(spark: SparkSession, root: str) -> DataFrame:
    """One row per race and driver of the current qualifying payloads."""
    return race_tables.qualifying_results(_current(spark, root))


def default_missing_time(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying segment texts with '0:00.000' for each absent segment."""
    rows = pl.flatten_entries(_current(spark, root).filter(F.col("endpoint") == "qualifying"),
                              "QualifyingResults")
    e = F.col("entry")
    return rows.select(
        "series", "season_year", "race_round",
        e["Driver"]["permanentNumber"].alias("car_no"),
        _default_missing_time(e["Q1"]).alias("best_q1"),
        _default_missing_time(e["Q2"]).alias("best_q2"),
        _default_missing_time(e["Q3"]).alias("best_q3"),
    )


def _good_race_field(spark: SparkSession, root: str, field: str) -> DataFrame:
    races = pl.race_rows(_good(spark, root))
    return races.select(F.col("race")[field].alias("v")).distinct()


def strip_utc_suffix(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct race time text of good payloads, with its 'Z' removed."""
    return _good_race_field(spark, root, "time").select(
        F.col("v").alias("raw_time"), _strip_utc_suffix("v").alias("stripped"))


def season_of(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct race date text of good payloads, with its season year."""
    return _good_race_field(spark, root, "date").select(
        F.col("v").alias("date_text"), _season_of("v").alias("season"))


def incremental_qualifying(spark: SparkSession, root: str,
                           watermark=DEFAULT_WATERMARK) -> DataFrame:
    """Qualifying rows of races after the watermark, incremental layout."""
    return race_tables.incremental_qualifying(_current(spark, root), watermark)


def incremental_results(spark: SparkSession, root: str,
                        watermark=DEFAULT_WATERMARK) -> DataFrame:
    """Result rows of races after the watermark, incremental layout."""
    return race_tables.incremental_results(_current(spark, root), watermark)


# ---------------------------------------------------------- session results

def race_results(spark: SparkSession, root: str) -> DataFrame:
    """One row per race and car of race sessions with a scheduled event."""
    apply_job_conf(spark)
    return race_tables.race_results(read_table(spark, root, "session_results"),
                                    read_table(spark, root, "event_schedule"))


def results_export(spark: SparkSession, root: str) -> DataFrame:
    """Race results rendered in the exported text layout."""
    apply_job_conf(spark)
    rows = race_tables.race_result_rows(read_table(spark, root, "session_results"),
                                        read_table(spark, root, "event_schedule"))
    return race_tables.results_export(rows)


def format_duration(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct race time of session results, as exported duration text."""
    times = read_table(spark, root, "session_results", ["Time"]).distinct()
    return times.select(F.col("Time").alias("ms"), _format_duration("Time").alias("text"))


def blank_to_zero(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct status text, with blanks replaced by '0.0'."""
    st = read_table(spark, root, "session_results", ["Status"]).distinct()
    return st.select(F.col("Status").alias("status"),
                     _blank_to_zero("Status", "0.0").alias("filled"))


def position_change(spark: SparkSession, root: str) -> DataFrame:
    """Places gained from grid to finish of each race result, as text."""
    rows = scan_session_tables(spark, root, "session_results", "R",
                               ["series", "season_year", "race_round", "DriverNumber",
                                "GridPosition", "Position"]).distinct()
    return rows.select("series", "season_year", "race_round", "DriverNumber",
                       _position_change("GridPosition", "Position").alias("pos_change"))


# ------------------------------------------------------------------ schedule

def championship_rounds(spark: SparkSession, root: str,
                        start: int = DEFAULT_SEASONS[0], end: int = DEFAULT_SEASONS[1]) -> DataFrame:
    """Scheduled championship events of seasons in ``[start, end)``."""
    sched = read_table(spark, root, "event_schedule",
                       ["series", "season_year", "RoundNumber", "EventName", "EventDate",
                        "Country", "Location", "EventFormat"])
    return filters.championship_rounds(sched, start, end)


def after_watermark(spark: SparkSession, root: str, watermark=DEFAULT_WATERMARK) -> DataFrame:
    """Scheduled events dated strictly after the watermark."""
    sched = read_table(spark, root, "event_schedule",
                       ["series", "season_year", "RoundNumber", "EventName", "EventDate"])
    return filters.after_watermark(sched, "EventDate", watermark)


def conform_lap_columns(spark: SparkSession, root: str) -> DataFrame:
    """Laps projected to the telemetry layout by name."""
    return filters.conform_lap_columns(read_table(spark, root, "laps"))


# ----------------------------------------------------------------- telemetry

def _session_tables(spark: SparkSession, root: str):
    apply_job_conf(spark)
    return (read_table(spark, root, "laps"), read_table(spark, root, "weather"),
            read_table(spark, root, "samples"), read_table(spark, root, "event_schedule"))


def _distinct_laps(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    return joins.distinct_laps(read_table(spark, root, "laps"), [*LAP_KEY, *extra])


def attach_event(spark: SparkSession, root: str) -> DataFrame:
    """Session results tagged with their event's name and date."""
    res = read_table(spark, root, "session_results", CAR_KEY).distinct()
    return joins.attach_event(res, read_table(spark, root, "event_schedule")).select(
        *CAR_KEY, "race_name", "race_date")


def attach_driver(spark: SparkSession, root: str) -> DataFrame:
    """Laps of listed cars with the driver's full name."""
    laps = _distinct_laps(spark, root, "LapTime")
    return joins.attach_driver(laps, read_table(spark, root, "session_results")).select(
        *LAP_KEY, F.col("LapTime").alias("lap_time"), "driver_name")


def available_laps(spark: SparkSession, root: str) -> DataFrame:
    """Laps of sessions with weather and of cars with car samples."""
    laps = _distinct_laps(spark, root, "LapTime")
    return joins.available_laps(laps, read_table(spark, root, "weather"),
                                read_table(spark, root, "samples")).select(
        *LAP_KEY, F.col("LapTime").alias("lap_time"))


def telemetry_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and cars that telemetry skips, with the reason."""
    laps = _distinct_laps(spark, root)
    return joins.telemetry_gaps(laps, read_table(spark, root, "weather"),
                                read_table(spark, root, "samples"))


def lap_weather(spark: SparkSession, root: str) -> DataFrame:
    """Each lap with the weather reading that applies to it."""
    laps = _distinct_laps(spark, root, "LapStartTime", "Time")
    weather = read_table(spark, root, "weather",
                         [*SESSION_KEY, "Time", *asof.WEATHER_FIELDS]).distinct()
    out = asof.lap_weather(laps, weather)
    return out.select(*LAP_KEY, F.col("reading_time").alias("weather_time"),
                      F.col("AirTemp").alias("air_temp"), F.col("Humidity").alias("humidity"),
                      F.col("Rainfall").alias("rainfall"), F.col("TrackTemp").alias("track_temp"))


def lap_samples(spark: SparkSession, root: str) -> DataFrame:
    """Each car sample with the lap that covers it."""
    laps = _distinct_laps(spark, root, "LapStartTime", "Time")
    samples = read_table(spark, root, "samples", [*CAR_KEY, "SessionTime", *asof.SAMPLE_FIELDS])
    return asof.lap_samples(laps, samples)


def driver_fastest_lap(spark: SparkSession, root: str) -> DataFrame:
    """Each lap with its driver's fastest lap of the session."""
    laps = _distinct_laps(spark, root, "LapTime")
    return windows.driver_fastest_lap(laps).select(
        *LAP_KEY, F.col("LapTime").alias("lap_time"), "fastest_lap_ms")


def session_pole_lap(spark: SparkSession, root: str) -> DataFrame:
    """The fastest lap of each qualifying session."""
    laps = scan_session_tables(spark, root, "laps", "Q",
                               [*LAP_KEY, "LapTime", "LapStartTime"]).distinct()
    return windows.session_pole_lap(laps).drop("session_type")


def pit_duration(spark: SparkSession, root: str) -> DataFrame:
    """Each pit stop: this lap's pit exit minus the previous lap's pit entry."""
    laps = _distinct_laps(spark, root, "PitInTime", "PitOutTime")
    out = windows.pit_duration(laps).filter(F.col("pit_duration_ms").isNotNull())
    return out.select(*LAP_KEY, F.col("prev_time_in").alias("time_in"),
                      F.col("PitOutTime").alias("time_out"), "pit_duration_ms")


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """Race results of every season, repeated rows included.

    The seasons of one landed table need no union: a single scan gives the same
    bag. ``sets.union_batches`` joins batches that landed apart.
    """
    cols = ["series", "season_year", "race_round", "DriverNumber", "Position", "Points"]
    return scan_session_tables(spark, root, "session_results", "R", cols)


def stack_sources(spark: SparkSession, root: str) -> DataFrame:
    """Distinct laps, weather readings and samples stacked vertically."""
    laps = read_table(spark, root, "laps",
                      [*LAP_KEY, "LapStartTime", "LapTime"]).distinct()
    weather = read_table(spark, root, "weather",
                         [*SESSION_KEY, "Time", "TrackTemp", "Humidity"]).distinct()
    samples = asof.distinct_samples(read_table(spark, root, "samples"), ("Speed", "RPM")).drop("bucket")
    out = sets.stack_sources(
        lap=laps.withColumnRenamed("LapStartTime", "t_ms"),
        weather=weather.withColumnRenamed("Time", "t_ms"),
        sample=samples.withColumnRenamed("SessionTime", "t_ms"))
    return out.select(*SESSION_KEY, "record_type", "DriverNumber", "t_ms", "LapNumber",
                      "LapTime", "TrackTemp", "Humidity", "Speed", "RPM")


def rounds_per_season(spark: SparkSession, root: str) -> DataFrame:
    """Championship rounds and the last round of each series and season."""
    return aggregates.rounds_per_season(read_table(spark, root, "event_schedule"))


def session_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every session found in the session tables, with distinct row counts per table."""
    apply_job_conf(spark)
    # Rows equal in these keys are exact copies, so counting distinct keys
    # counts distinct rows without hashing whole rows.
    counted = {
        "session_results": ("results_rows", ["DriverNumber"]),
        "laps": ("lap_rows", ["DriverNumber", "LapNumber"]),
        "weather": ("weather_rows", ["Time"]),
        "samples": ("sample_rows", ["DriverNumber", "SessionTime"]),
    }
    counts = None
    for table, (name, cols) in counted.items():
        c = aggregates.distinct_counts(read_table(spark, root, table), SESSION_KEY, name, cols)
        counts = c if counts is None else counts.join(c, SESSION_KEY, "full")
    events = joins.events_by_round(read_table(spark, root, "event_schedule")).select(
        "series", "season_year", "race_round", F.col("race_name").alias("event_name"))
    out = counts.join(events, ["series", "season_year", "race_round"], "left")
    return out.select(*SESSION_KEY, "event_name",
                      *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
                        for n, _ in counted.values()])


def quali_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Laps, lap weather and samples of qualifying sessions, stacked."""
    return telemetry.quali_telemetry(*_session_tables(spark, root))


def race_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Laps, lap weather and samples of race sessions, stacked, with pit times."""
    return telemetry.race_telemetry(*_session_tables(spark, root))


def incremental_quali_telemetry(spark: SparkSession, root: str,
                                watermark=DEFAULT_WATERMARK) -> DataFrame:
    """Qualifying telemetry of events after the watermark, of listed drivers."""
    laps, weather, samples, sched = _session_tables(spark, root)
    return telemetry.incremental_quali_telemetry(
        laps, weather, samples, sched, read_table(spark, root, "session_results"), watermark)


def incremental_race_telemetry(spark: SparkSession, root: str,
                               watermark=DEFAULT_WATERMARK) -> DataFrame:
    """Race telemetry of events after the watermark."""
    return telemetry.race_telemetry(*_session_tables(spark, root), watermark=watermark)


def race_telemetry_export(spark: SparkSession, root: str) -> DataFrame:
    """Race telemetry rendered in the exported text layout."""
    return telemetry.race_telemetry_export(race_telemetry(spark, root))


# --------------------------------------------------------------------- model

def _calendar_and_current(spark: SparkSession, root: str):
    current = _current(spark, root)
    return race_tables.season_calendar(current), current


def normalize_circuits(spark: SparkSession, root: str) -> DataFrame:
    """Circuit entity table, one row per circuit id."""
    return model.normalize_circuits(_current(spark, root))


def normalize_races(spark: SparkSession, root: str) -> DataFrame:
    """Race entity table with each race's circuit id."""
    return model.normalize_races(_current(spark, root))


def normalize_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Driver entity table, one row per driver id."""
    return model.normalize_drivers(_current(spark, root))


def normalize_teams(spark: SparkSession, root: str) -> DataFrame:
    """Team entity table, one row per constructor id."""
    return model.normalize_teams(_current(spark, root))


def link_driver_qualifying(spark: SparkSession, root: str) -> DataFrame:
    """Link table between drivers and qualifying sessions."""
    return model.link_driver_qualifying(_current(spark, root))


def link_race_team(spark: SparkSession, root: str) -> DataFrame:
    """Link table of the teams in each race."""
    return model.link_race_team(_current(spark, root))


def driver_standings(spark: SparkSession, root: str) -> DataFrame:
    """Drivers' championship as of each race."""
    return model.driver_standings(*_calendar_and_current(spark, root))


def constructor_standings(spark: SparkSession, root: str) -> DataFrame:
    """Constructors' championship as of each race."""
    return model.constructor_standings(*_calendar_and_current(spark, root))


def payload_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled rounds lacking a payload, and payload races the schedule lacks."""
    return checks.payload_coverage(_current(spark, root), read_table(spark, root, "event_schedule"))


def result_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Result values that changed between successive fetches of a race."""
    return checks.result_corrections(_good(spark, root))


# ----------------------------------------------------------- loads and sinks

def full_race_load(spark: SparkSession, root: str, area: str | None = None,
                   extract_date: _dt.date | None = None) -> DataFrame:
    """Full load of season, qualifying and results: snapshots, then staging."""
    # Parse once for the quarantine and all three tables; the raw body text
    # is not carried into the copy.
    classified = materialize(classified_payloads(spark, root).drop("body"))
    current = pl.current_payloads(pl.good_payloads(classified))
    return loads.full_race_load(
        spark, classified, current, read_table(spark, root, "session_results"),
        read_table(spark, root, "event_schedule"),
        area or job_area(spark, "race_load", root), extract_date or run_date())


def full_then_incremental_load(spark: SparkSession, root: str, area: str | None = None,
                               extract_date: _dt.date | None = None,
                               until: _dt.date = _dt.date(2021, 7, 1)) -> DataFrame:
    """Load races up to ``until`` in full, then newer ones into the same staging tables."""
    classified = materialize(classified_payloads(spark, root).drop("body"))
    current = pl.current_payloads(pl.good_payloads(classified))
    area = area or job_area(spark, "continued_race_load", root)
    extract_date = extract_date or run_date()
    staged_races.load_full(spark, classified, current, read_table(spark, root, "session_results"),
                           read_table(spark, root, "event_schedule"), area, extract_date, until)
    staged_races.load_newer(spark, current, area, extract_date)
    return staged_races.staged_entries(spark, area).drop("race_date")


def race_load(spark: SparkSession, root: str, area: str | None = None,
              extract_date: _dt.date | None = None) -> DataFrame:
    """The daily race load: bring the tables that the last run left up to what has landed."""
    classified = materialize(classified_payloads(spark, root).drop("body"))
    extract_date = extract_date or run_date()
    counts = loads.scheduled_race_load(spark, classified, area or job_area(spark, "daily_race_load", root),
                                       extract_date)
    return spark.createDataFrame(counts, LOAD_REPORT)


def scheduled_loads(spark: SparkSession, root: str, area: str | None = None) -> DataFrame:
    """Replay the race load as it would have run at the end of each year of fetches.

    Starts with empty tables; each run sees what had landed by then.
    """
    area = area or f"{job_area(spark, 'scheduled_loads', root)}/{uuid.uuid4().hex}"
    classified = materialize(classified_payloads(spark, root).drop("body"))
    years = sorted(r[0] for r in classified.select(F.year("fetched_at")).distinct().collect())
    counts = []
    for year in years:
        seen = classified.filter(F.year("fetched_at") <= year)
        counts += [(year, *row) for row in
                   loads.scheduled_race_load(spark, seen, area, _dt.date(year, 12, 31))]
    return spark.createDataFrame(counts, f"run_year int, {LOAD_REPORT}")


def write_snapshot(spark: SparkSession, root: str, area: str | None = None,
                   extract_date: _dt.date | None = None) -> DataFrame:
    """Write the qualifying table as a dated Full snapshot and read it back as text."""
    area = area or job_area(spark, "qualifying_snapshot", root)
    extract_date = extract_date or run_date()
    table = loads.qualifying_export(race_tables.qualifying_results(_current(spark, root)))
    snap_root = f"{area}/snapshots"
    snapshots.write_snapshot(table, snap_root, "qualifying", "Full", extract_date)
    back = (spark.read.options(**snapshots.CSV_OPTIONS).option("basePath", snap_root)
            .csv(snapshots.snapshot_path(snap_root, "qualifying", "Full", extract_date)))
    return back.select(*loads.QUALIFYING_EXPORT_COLUMNS, "table_name", "load_type",
                       F.col("extract_date").cast("date"))


def snapshot_manifest(spark: SparkSession, root: str, area: str | None = None,
                      extract_date: _dt.date | None = None) -> DataFrame:
    """Run the full race load, then list the snapshots it wrote for the run date."""
    area = area or job_area(spark, "race_load", root)
    extract_date = extract_date or run_date()
    full_race_load(spark, root, area, extract_date)
    return snapshots.snapshot_manifest(spark, f"{area}/snapshots", extract_date)


def load_staging(spark: SparkSession, root: str, area: str | None = None,
                 extract_date: _dt.date | None = None) -> DataFrame:
    """Snapshot the season table, then load that Full snapshot into typed staging."""
    area = area or job_area(spark, "season_staging", root)
    extract_date = extract_date or run_date()
    season = loads.season_export(race_tables.season_calendar(_current(spark, root)))
    snapshots.write_snapshot(season, f"{area}/snapshots", "season", "Full", extract_date)
    return loads.stage_snapshot(spark, area, "season", "Full", extract_date, loads.SEASON_SCHEMA)


def publish_standings(spark: SparkSession, root: str, area: str | None = None) -> DataFrame:
    """Publish driver standings to the warehouse and read them back."""
    area = area or job_area(spark, "warehouse", root)
    return loads.publish_standings(spark, driver_standings(spark, root), area)


def model_refresh(spark: SparkSession, root: str, area: str | None = None) -> DataFrame:
    """Write entity, link and standings tables and publish the standings."""
    area = area or job_area(spark, "model", root)
    return loads.model_refresh(spark, materialize(_current(spark, root)), area)


def warehouse_load(spark: SparkSession, root: str, area: str | None = None) -> DataFrame:
    """Load the dashboards' warehouse and return each driver's race weekends."""
    area = area or job_area(spark, "dashboards", root)
    return warehouse.load_warehouse(spark, materialize(_current(spark, root)), area)


def full_telemetry_load(spark: SparkSession, root: str, area: str | None = None,
                        extract_date: _dt.date | None = None) -> DataFrame:
    """Build both telemetry tables for every session and write Full snapshots."""
    tables = {"quali_telemetry": quali_telemetry(spark, root),
              "race_telemetry": race_telemetry(spark, root)}
    return loads.telemetry_load(spark, tables, telemetry_gaps(spark, root),
                                area or job_area(spark, "telemetry_load", root), "Full",
                                extract_date or run_date())


def incremental_telemetry_load(spark: SparkSession, root: str, watermark=DEFAULT_WATERMARK,
                               area: str | None = None,
                               extract_date: _dt.date | None = None) -> DataFrame:
    """Build both telemetry tables for events after the watermark; write Incremental snapshots."""
    tables = {"quali_telemetry": incremental_quali_telemetry(spark, root, watermark),
              "race_telemetry": incremental_race_telemetry(spark, root, watermark)}
    return loads.telemetry_load(spark, tables, None,
                                area or job_area(spark, "telemetry_load", root), "Incremental",
                                extract_date or run_date())


def payload_stream_ingest(spark: SparkSession, root: str, area: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Stream the landed payloads into keyed result and qualifying tables; return results."""
    apply_job_conf(spark)
    area = area or output_root(spark, "payload_stream", source_tag(root))
    # The checkpoint belongs to the tables it fills: it is named after a
    # generation id kept inside the table folder, so tables that are created
    # afresh (or recreated after removal) are loaded from the first landed
    # file on, never from a checkpoint of tables that no longer exist.
    checkpoint = checkpoint or checkpoint_root(spark, "payload_stream", source_tag(area),
                                               table_generation(spark, area))
    ingest = PayloadIngest(spark, table_path(root, "race_payloads"), area, checkpoint)
    ingest.run_available()
    return ingest.read_results()


# -------------------------------------------------------------- lap analysis

def stint_summary(spark: SparkSession, root: str) -> DataFrame:
    """Tyre stints of every car in every session."""
    laps = _distinct_laps(spark, root, "Stint", "Compound", "LapTime", "TyreLife")
    return lap_analysis.stint_summary(laps)


def lap_gap_to_pole(spark: SparkSession, root: str) -> DataFrame:
    """Every timed qualifying lap against the session's pole lap."""
    laps = scan_session_tables(spark, root, "laps", "Q",
                               [*LAP_KEY, "LapTime", "LapStartTime"]).distinct()
    return lap_analysis.lap_gap_to_pole(laps)


def driver_season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per driver and season: races, wins, podiums, points, best finish, finishes."""
    return season_reports.driver_season_summary(_current(spark, root))


def lap_positions(spark: SparkSession, root: str) -> DataFrame:
    """Race position of every car at the end of each lap."""
    laps = scan_session_tables(spark, root, "laps", "R", [*LAP_KEY, "Time"]).distinct()
    return lap_analysis.lap_positions(laps)


def telemetry_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Each lap with its tyre, weather and a summary of the car's sensor readings."""
    apply_job_conf(spark)
    laps = _distinct_laps(spark, root, "LapStartTime", "Time", "LapTime", "Compound")
    weather = read_table(spark, root, "weather", [*SESSION_KEY, "Time", "TrackTemp", "Rainfall"]).distinct()
    return lap_telemetry.telemetry_dashboard(laps, weather, read_table(spark, root, "samples"))


def fastest_lap_trace(spark: SparkSession, root: str) -> DataFrame:
    """Where around the track each car loses time to the pole lap."""
    apply_job_conf(spark)
    laps = scan_session_tables(spark, root, "laps", "Q",
                               [*LAP_KEY, "LapTime", "LapStartTime", "Time"]).distinct()
    samples = scan_session_tables(spark, root, "samples", "Q", [*CAR_KEY, "SessionTime", "Speed"])
    return lap_telemetry.fastest_lap_trace(laps, samples)


def _race_laps(spark: SparkSession, root: str) -> DataFrame:
    apply_job_conf(spark)
    return scan_session_tables(spark, root, "laps", "R",
                               [*LAP_KEY, "Time", "PitInTime", "PitOutTime"]).distinct()


def race_overtakes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of order between two cars in every race."""
    return race_analysis.race_overtakes(_race_laps(spark, root))


def undercut_report(spark: SparkSession, root: str) -> DataFrame:
    """Pit stops before the car ahead made its own, and whether they won the place."""
    return race_analysis.undercut_report(_race_laps(spark, root))


# ------------------------------------------------------------------- reports

def standings_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Championship standings that post-race corrections changed."""
    return season_reports.standings_restatement(materialize(_good(spark, root)))


def driver_team_history(spark: SparkSession, root: str) -> DataFrame:
    """Which team each driver raced for, and when."""
    return season_reports.driver_team_history(_current(spark, root))


def teammate_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Finish and qualifying position of every driver against each team-mate."""
    return season_reports.teammate_comparison(_current(spark, root))


def lap_record_history(spark: SparkSession, root: str) -> DataFrame:
    """Race lap records of each circuit and series."""
    return season_reports.lap_record_history(_current(spark, root))


def reconcile_result_sources(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the results API and the timing feed."""
    return checks.reconcile_result_sources(_current(spark, root),
                                           read_table(spark, root, "session_results"))


def podium_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every driver's chance of a podium before each race, and whether it came."""
    return forecasts.podium_forecast(_current(spark, root))


def driver_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Strength of drivers across teams and series, from qualifying against team-mates."""
    return forecasts.driver_ratings(_current(spark, root))
