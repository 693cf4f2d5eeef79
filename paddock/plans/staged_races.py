"""Staged race entries that full and incremental loads share.

Both loads stage qualifying and result entries in one typed layout, so that an
incremental load continues from whatever was staged before it. Missing values are
null; text renderings belong to exports alone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.config import materialize
from paddock.operators.changes import capture_changes
from paddock.operators.joins import events_by_round
from paddock.plans import loads, race_tables
from paddock.sources import snapshots

ENTRY_KEY = ["series", "season_year", "race_round", "car_no"]
ENTRY_SCHEMA = T.StructType([
    T.StructField("series", T.StringType()), T.StructField("season_year", T.IntegerType()),
    T.StructField("race_round", T.IntegerType()), T.StructField("car_no", T.StringType()),
    T.StructField("race_date", T.DateType()), T.StructField("position", T.IntegerType()),
    T.StructField("start_pos", T.IntegerType()), T.StructField("points", T.DecimalType(6, 1)),
])
TABLES = ("qualifying", "results")


def _entries(rows: DataFrame, **source: str) -> DataFrame:
    """``rows`` in the staged layout; ``source`` names the columns that are called otherwise."""
    return rows.select(*[
        F.col(source.get(f.name, f.name)).cast(f.dataType).alias(f.name)
        if f.name in source or f.name in ENTRY_KEY else F.lit(None).cast(f.dataType).alias(f.name)
        for f in ENTRY_SCHEMA])


def load_full(spark: SparkSession, classified: DataFrame, current: DataFrame, results: DataFrame,
              schedule: DataFrame, area: str, extract_date: _dt.date, until: _dt.date) -> None:
    """Stage all races dated on or before ``until``, replacing what was staged."""
    loads.quarantine(classified, area, extract_date)
    events = events_by_round(schedule).select(*ENTRY_KEY[:3], "race_date")
    finished = race_tables.race_results(results, schedule).join(events, ENTRY_KEY[:3])
    tables = {
        "season": (loads.season_export(race_tables.season_calendar(current)
                                       .filter(F.col("race_date") <= until)), loads.SEASON_SCHEMA),
        "qualifying": (_entries(race_tables.qualifying_results(current), race_date="quali_date",
                                position="quali_pos").filter(F.col("race_date") <= until),
                       ENTRY_SCHEMA),
        "results": (_entries(finished, car_no="car_number", race_date="race_date",
                             position="finish_pos", start_pos="start_pos", points="race_points")
                    .filter(F.col("race_date") <= until), ENTRY_SCHEMA),
    }
    staged = {name: _snapshot(spark, rows, area, name, "Full", extract_date, schema)
              for name, (rows, schema) in tables.items()}
    loads.race_load_tables(spark, area).commit(staged, whole=True)


def _snapshot(spark: SparkSession, rows: DataFrame, area: str, name: str, load_type: str,
              extract_date: _dt.date, schema: T.StructType) -> DataFrame:
    """Write ``rows`` as a snapshot and read it back typed."""
    snapshots.write_snapshot(rows, f"{area}/snapshots", name, load_type, extract_date)
    return snapshots.read_snapshot(spark, f"{area}/snapshots", name, load_type, extract_date, schema,
                                   failfast=True)


def load_newer(spark: SparkSession, current: DataFrame, area: str, extract_date: _dt.date) -> None:
    """Upsert the races after the latest one staged in either table.

    Both tables become current together, so a load stopped halfway is repeated with
    the same watermark. With nothing staged every race is loaded; without changes
    nothing is written to staging, so a repeated load leaves it as it is.
    """
    latest = staged_entries(spark, area).agg(F.max("race_date")).first()[0]
    newer = {
        "qualifying": _entries(race_tables.incremental_qualifying(current, latest),
                               car_no="driver_no", race_date="quali_date", position="quali_pos"),
        "results": _entries(race_tables.incremental_results(current, latest), car_no="driver_no",
                            race_date="quali_date", position="finishing_pos",
                            start_pos="start_pos", points="points"),
    }
    tables = loads.race_load_tables(spark, area)
    changed = {}
    for name, rows in newer.items():
        incoming = _snapshot(spark, rows, area, name, "Incremental", extract_date, ENTRY_SCHEMA)
        changes = materialize(capture_changes(incoming, tables.read(name, ENTRY_SCHEMA), ENTRY_KEY))
        if not changes.isEmpty():
            changed[name] = loads.upserted(tables, name, ENTRY_SCHEMA, changes.drop("change"), ENTRY_KEY)
    if changed:
        tables.commit(changed)


def staged_entries(spark: SparkSession, area: str) -> DataFrame:
    """Both staged tables, with ``table_name``."""
    tables = loads.race_load_tables(spark, area)
    qualifying, results = (tables.read(name, ENTRY_SCHEMA).select(F.lit(name).alias("table_name"), "*")
                           for name in TABLES)
    return qualifying.unionByName(results)
