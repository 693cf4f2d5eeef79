"""Load pipelines: full and incremental race loads, telemetry loads and the
model refresh.

Each pipeline writes under one *area* folder:

* ``{area}/snapshots``: dated CSV snapshots (``sources.snapshots``);
* ``{area}/staging/<table>``: typed staging tables, versioned
  (``sources.store``), loaded from the snapshots;
* ``{area}/tables``: entries and standings that race loads keep from run to
  run, by season, with one record of what is current;
* ``{area}/quarantine``: bad payloads with their reasons, by extract date;
* ``{area}/model/<table>`` and ``{area}/warehouse/driver_standings``.

Errors in writes and loads propagate; snapshots are never deleted.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.config import materialize
from paddock.functions import format_lap_time, plain_text
from paddock.operators.aggregates import load_watermark
from paddock.operators.changes import capture_changes, upsert
from paddock.plans import model, race_tables
from paddock.sources import snapshots
from paddock.sources.payloads import current_payloads, good_payloads, quarantine_payloads
from paddock.sources.store import SeasonTables, VersionedTable
from paddock.sources.warehouse import publish, replace_partition

RESULT_KEY = ["series", "season_year", "race_round", "driver_no"]

SEASON_SCHEMA = T.StructType([
    T.StructField("series", T.StringType()), T.StructField("season_year", T.IntegerType()),
    T.StructField("race_name", T.StringType()), T.StructField("track_name", T.StringType()),
    T.StructField("race_round", T.IntegerType()), T.StructField("race_date", T.DateType()),
    T.StructField("race_time", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
])

QUALIFYING_EXPORT_COLUMNS = [
    "series", "season_year", "race_name", "track_name", "race_round", "quali_date", "quali_time",
    "country", "city", "quali_pos", "car_no", "driver_id", "forename", "surname",
    "driver_nationality", "date_of_birth", "team_name", "team_nationality", "best_q1",
    "best_q2", "best_q3"]

_TYPED = {"season_year": T.IntegerType(), "race_round": T.IntegerType(),
          "quali_date": T.DateType(), "quali_pos": T.IntegerType(),
          "date_of_birth": T.DateType(), "start_pos": T.IntegerType()}


def text_schema(columns: list[str], typed: dict | None = None) -> T.StructType:
    """A staging schema: ``typed`` columns get their type, others are text."""
    typed = _TYPED if typed is None else typed
    return T.StructType([T.StructField(c, typed.get(c, T.StringType())) for c in columns])


QUALIFYING_SCHEMA = text_schema(QUALIFYING_EXPORT_COLUMNS)
RESULTS_SCHEMA = text_schema(race_tables.RESULTS_EXPORT_COLUMNS)

INCREMENTAL_QUALIFYING_SCHEMA = T.StructType([
    T.StructField("series", T.StringType()), T.StructField("race_id", T.StringType()),
    T.StructField("quali_date", T.DateType()), T.StructField("season_year", T.IntegerType()),
    T.StructField("race_round", T.IntegerType()), T.StructField("driver_name", T.StringType()),
    T.StructField("driver_no", T.StringType()), T.StructField("driver_identifier", T.StringType()),
    T.StructField("quali_pos", T.IntegerType()), T.StructField("team_name", T.StringType()),
    T.StructField("q1_ms", T.LongType()), T.StructField("q2_ms", T.LongType()),
    T.StructField("q3_ms", T.LongType()),
])

INCREMENTAL_RESULTS_SCHEMA = T.StructType([
    T.StructField("series", T.StringType()), T.StructField("race_id", T.StringType()),
    T.StructField("track_name", T.StringType()), T.StructField("quali_date", T.DateType()),
    T.StructField("season_year", T.IntegerType()), T.StructField("race_round", T.IntegerType()),
    T.StructField("driver_name", T.StringType()), T.StructField("driver_no", T.StringType()),
    T.StructField("driver_identifier", T.StringType()), T.StructField("team_name", T.StringType()),
    T.StructField("start_pos", T.IntegerType()), T.StructField("finishing_pos", T.IntegerType()),
    T.StructField("fastest_lap_ms", T.LongType()), T.StructField("points", T.DecimalType(6, 1)),
    T.StructField("race_status", T.StringType()),
])

STANDINGS_COLUMNS = ["series", "season_year", "race_round", "race_date", "driver_ref",
                     "points", "wins", "position"]
CONSTRUCTOR_STANDINGS_COLUMNS = ["series", "season_year", "race_round", "race_date", "team_ref",
                                 "points", "wins", "position"]
PUBLISHED = {"driver_standings": STANDINGS_COLUMNS,
             "constructor_standings": CONSTRUCTOR_STANDINGS_COLUMNS}


def season_export(calendar: DataFrame) -> DataFrame:
    """The season table as text."""
    return calendar.select(*[plain_text(c).alias(c) for c in calendar.columns])


def qualifying_export(quali: DataFrame) -> DataFrame:
    """The qualifying table as text; best times 'm:ss.SSS', '0:00.000' when absent."""
    cols = []
    for c in QUALIFYING_EXPORT_COLUMNS:
        if c.startswith("best_q"):
            cols.append(format_lap_time(f"{c}_ms").alias(c))
        else:
            cols.append(plain_text(c).alias(c))
    return quali.select(*cols)


def stage_snapshot(spark: SparkSession, area: str, table: str, load_type: str,
                   extract_date: _dt.date, schema: T.StructType) -> DataFrame:
    """Load one snapshot into its staging table with declared types, replacing
    the table's content with a new version. Returns the staging table."""
    typed = snapshots.read_snapshot(spark, f"{area}/snapshots", table, load_type, extract_date,
                                    schema, failfast=True)
    store = VersionedTable(spark, f"{area}/staging/{table}")
    version = store.write(typed)
    return spark.read.parquet(store.path(version))


def quarantine(classified: DataFrame, area: str, extract_date: _dt.date) -> str:
    """Keep bad payloads and their reasons, by extract date; returns the date's folder."""
    return replace_partition(quarantine_payloads(classified), f"{area}/quarantine",
                             extract_date=extract_date.isoformat())


def full_race_load(spark: SparkSession, classified: DataFrame, current: DataFrame,
                   results: DataFrame, schedule: DataFrame, area: str,
                   extract_date: _dt.date) -> DataFrame:
    """Full load of the season, qualifying and results tables.

    Quarantines bad payloads, writes a Full snapshot per table for the run
    date, loads each staging table from its snapshot and returns the staging
    row counts. A same-day rerun replaces the snapshots and staging content.
    """
    quarantine(classified, area, extract_date)
    tables = {
        "season": (season_export(race_tables.season_calendar(current)), SEASON_SCHEMA),
        "qualifying": (qualifying_export(race_tables.qualifying_results(current)),
                       QUALIFYING_SCHEMA),
        "results": (race_tables.results_export(race_tables.race_result_rows(results, schedule)),
                    RESULTS_SCHEMA),
    }
    counts = []
    for name, (df, schema) in tables.items():
        snapshots.write_snapshot(df, f"{area}/snapshots", name, "Full", extract_date)
        staged = stage_snapshot(spark, area, name, "Full", extract_date, schema)
        counts.append((name, "Full", extract_date, staged.count()))
    return spark.createDataFrame(
        counts, "table_name string, load_type string, extract_date date, row_count bigint")


ENTRY_EXTRACTS = {
    "qualifying": (race_tables.incremental_qualifying, INCREMENTAL_QUALIFYING_SCHEMA),
    "results": (race_tables.incremental_results, INCREMENTAL_RESULTS_SCHEMA),
}


def race_load_tables(spark: SparkSession, area: str) -> SeasonTables:
    """The staging and standings tables that race loads keep from run to run."""
    return SeasonTables(spark, f"{area}/tables")


def incremental_race_load(spark: SparkSession, current: DataFrame, area: str,
                          extract_date: _dt.date) -> DataFrame:
    """Incremental load of the qualifying and results staging tables.

    For each table: the watermark is the latest race date already staged;
    newer rows are extracted, written as an Incremental snapshot, read back
    typed and compared with staging by key. Both tables and the standings of
    affected seasons become current together (``commit_changes``). Returns one
    row per table and change kind with a non-zero count; a replay returns none.
    """
    current = materialize(current)
    tables = race_load_tables(spark, area)
    changed: dict[str, DataFrame] = {}
    counts: list[tuple[str, str, int]] = []
    for name, (extract, schema) in ENTRY_EXTRACTS.items():
        state = tables.read(name, schema)
        watermark = load_watermark(state, "quali_date").first()["watermark"]
        snapshots.write_snapshot(extract(current, watermark), f"{area}/snapshots", name,
                                 "Incremental", extract_date)
        incoming = snapshots.read_snapshot(spark, f"{area}/snapshots", name, "Incremental",
                                           extract_date, schema, failfast=True)
        changes = materialize(capture_changes(incoming, state, RESULT_KEY))
        per_kind = changes.groupBy("change").count().collect()
        if per_kind:
            counts += [(name, r["change"], r["count"]) for r in per_kind]
            changed[name] = changes.drop("change")
    commit_changes(tables, changed, current)
    return spark.createDataFrame(counts, "table_name string, change string, rows bigint")


def upserted(tables: SeasonTables, name: str, schema: T.StructType, changes: DataFrame,
             keys: list[str], order_by: list[str] | None = None) -> DataFrame:
    """The seasons of table ``name`` that ``changes`` touch, with the changes applied."""
    seasons = [r[0] for r in changes.select("season_year").distinct().collect()]
    return upsert(tables.read(name, schema, seasons), changes, keys, order_by)


def commit_changes(tables: SeasonTables, changed: dict[str, DataFrame], current: DataFrame) -> None:
    """Upsert changed entries and make them current together with their standings.

    Both standings tables are recomputed for the seasons whose results changed.
    Without changes nothing is written. A load that stops before the commit has
    changed nothing; repeating it makes it good.
    """
    new = {name: upserted(tables, name, ENTRY_EXTRACTS[name][1], rows, RESULT_KEY)
           for name, rows in changed.items()}
    if "results" in changed:
        seasons = changed["results"].select("season_year").distinct()
        scoped = current.join(seasons, "season_year", "left_semi")
        calendar = race_tables.season_calendar(scoped)
        new["driver_standings"] = model.driver_standings(calendar, scoped)
        new["constructor_standings"] = model.constructor_standings(calendar, scoped)
    if new:
        tables.commit(new)


def scheduled_race_load(spark: SparkSession, classified: DataFrame, area: str,
                        extract_date: _dt.date) -> list[tuple[str, str, int, int, int]]:
    """One run of the race load on the tables that the last run left.

    ``classified`` are all payloads landed by then. Both entry tables are brought
    up to the current payloads, whatever the date of a race, so that late races
    and corrections to earlier ones are not lost; nothing is deleted. The load is
    Full if both tables were empty. Bad payloads are quarantined, and changes
    written as a snapshot before they are applied. Returns per table: name, load
    type, inserted, updated and stored rows.
    """
    quarantine(classified, area, extract_date)
    current = materialize(current_payloads(good_payloads(classified)))
    tables = race_load_tables(spark, area)
    found = {name: materialize(capture_changes(extract(current), tables.read(name, schema), RESULT_KEY))
             for name, (extract, schema) in ENTRY_EXTRACTS.items()}
    stored = {name for name, _ in tables.parts()}
    load_type = "Incremental" if stored & found.keys() else "Full"
    counts = {name: {r["change"]: r["count"] for r in rows.groupBy("change").count().collect()}
              for name, rows in found.items()}
    changed = {name: rows.drop("change") for name, rows in found.items() if counts[name]}
    for name, rows in changed.items():
        snapshots.write_snapshot(rows, f"{area}/snapshots", name, load_type, extract_date)
    commit_changes(tables, changed, current)
    return [(name, load_type, counts[name].get("insert", 0), counts[name].get("update", 0),
             tables.read(name, schema).count()) for name, (_, schema) in ENTRY_EXTRACTS.items()]


def build_model(current: DataFrame) -> dict[str, DataFrame]:
    """Entity, link and standings tables from the current payloads."""
    calendar = race_tables.season_calendar(current)
    return {
        "normalize_circuits": model.normalize_circuits(current),
        "normalize_races": model.normalize_races(current),
        "normalize_drivers": model.normalize_drivers(current),
        "normalize_teams": model.normalize_teams(current),
        "link_driver_qualifying": model.link_driver_qualifying(current),
        "link_race_team": model.link_race_team(current),
        "driver_standings": model.driver_standings(calendar, current),
        "constructor_standings": model.constructor_standings(calendar, current),
    }


def model_refresh(spark: SparkSession, current: DataFrame, area: str) -> DataFrame:
    """Write every model table as a new version, publish both standings
    tables to the warehouse, and return each table's row count.

    The tables are independent and small next to their inputs, so they are
    written by concurrent Spark jobs (each to its own folder); an error in
    any of them fails the refresh.
    """
    from concurrent.futures import ThreadPoolExecutor

    def refresh(name: str, df: DataFrame) -> tuple[str, int]:
        store = VersionedTable(spark, f"{area}/model/{name}")
        version = store.write(df)
        written = spark.read.parquet(store.path(version))
        if name in PUBLISHED:
            publish(written.select(*PUBLISHED[name]), f"{area}/warehouse/{name}")
        return name, written.count()

    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [pool.submit(refresh, n, df) for n, df in build_model(current).items()]
        counts = [f.result() for f in futures]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def publish_standings(spark: SparkSession, standings: DataFrame, area: str) -> DataFrame:
    """Publish driver standings partitioned by season and race date; read back."""
    path = f"{area}/warehouse/driver_standings"
    publish(standings.select(*STANDINGS_COLUMNS), path)
    return spark.read.parquet(path).select(*STANDINGS_COLUMNS)


RECORD_TYPES = ("lap", "weather", "sample")


def telemetry_load(spark: SparkSession, tables: dict[str, DataFrame], gaps: DataFrame | None,
                   area: str, load_type: str, extract_date: _dt.date) -> DataFrame:
    """Write each telemetry table as a snapshot and count what was written,
    per table and record type. Gaps (skipped sessions and cars) are kept
    beside the snapshots.

    The counts are observed while the snapshot is written (one pass over the
    data), not by reading the snapshot back. The files are gzipped: most of their
    text repeats, and they hold a row per sensor reading.
    """
    from pyspark.sql import Observation

    for name in tables:
        snapshots.check_snapshot_name(name, load_type)
    if gaps is not None:
        replace_partition(gaps, f"{area}/telemetry_gaps", load_type=load_type,
                          extract_date=extract_date.isoformat())
    counts = []
    for name, df in tables.items():
        seen = Observation(f"{name}_rows")
        observed = df.observe(seen, *[F.count_if(F.col("record_type") == t).alias(t)
                                      for t in RECORD_TYPES])
        snapshots.write_snapshot(observed, f"{area}/snapshots", name, load_type, extract_date,
                                 compression="gzip")
        metrics = seen.get
        counts += [(name, t, int(metrics[t])) for t in RECORD_TYPES if metrics[t]]
    return spark.createDataFrame(counts, "table_name string, record_type string, rows bigint")
