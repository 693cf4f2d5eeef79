"""The dashboards' warehouse: race weekends as facts, with their dimensions.

A load writes dimensions and facts to a new folder, checks that every key of a fact
occurs in its dimension, and only then makes the folder current.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import lap_text_to_ms, to_date, to_int
from paddock.plans import model, race_tables
from paddock.schemas import RACE_KEY
from paddock.sources.payloads import flatten_entries
from paddock.sources.store import VersionedTable

FACTS = "race_weekends"
#: The dimension of each key of a fact.
DIMENSION_KEYS = {"driver_ref": "drivers", "team_ref": "teams", "circuit_ref": "circuits"}
DRIVER_RACE = [*RACE_KEY, "driver_ref"]


def _per_driver(current: DataFrame, endpoint: str, array_field: str, fields: dict) -> DataFrame:
    """``fields`` of each driver's entry, as struct ``endpoint``; the best placed if listed twice."""
    rows = flatten_entries(current.filter(F.col("endpoint") == endpoint), array_field)
    entry, race = F.col("entry"), F.col("race")
    place = to_int(entry["position"])
    common = {"team_ref": entry["Constructor"]["constructorId"],
              "circuit_ref": race["Circuit"]["circuitId"], "race_date": to_date(race["date"])}
    best = F.min(F.struct(place.isNull(), place.alias("place"), "entry_index",
                          F.struct(*[c.alias(n) for n, c in {**common, **fields}.items()]).alias("entry")))
    return (rows.groupBy(*RACE_KEY, entry["Driver"]["driverId"].alias("driver_ref"))
            .agg(best.alias("best"))
            .select(*DRIVER_RACE, F.struct("best.place", "best.entry.*").alias(endpoint)))


def race_weekends(current: DataFrame, standings: DataFrame) -> DataFrame:
    """One row per race and driver, from qualifying to championship standing.

    Team, circuit and date come from the results entry if there is one, else from
    qualifying; fields of an absent entry are null.
    """
    entry = F.col("entry")
    times = [lap_text_to_ms(entry[q]) for q in ("Q1", "Q2", "Q3")]
    quali = _per_driver(current, "qualifying", "QualifyingResults",
                        {"best_quali_ms": F.least(*times)})
    results = _per_driver(current, "results", "Results", {
        "start_pos": to_int(entry["grid"]),
        "fastest_lap_ms": lap_text_to_ms(entry["FastestLap"]["Time"]["time"]),
        "points": entry["points"].try_cast("decimal(6,1)"), "race_status": entry["status"]})
    table = standings.select(*DRIVER_RACE, F.col("points").alias("season_points"),
                             F.col("position").alias("season_position"))

    def either(name: str):
        return (F.when(F.col("results").isNotNull(), F.col("results")[name])
                .otherwise(F.col("qualifying")[name]).alias(name))

    return (results.join(quali, DRIVER_RACE, "full").join(table, DRIVER_RACE, "left").select(
        *DRIVER_RACE, either("team_ref"), either("circuit_ref"), either("race_date"),
        F.col("qualifying.place").alias("quali_pos"), "qualifying.best_quali_ms",
        "results.start_pos", F.col("results.place").alias("finish_pos"), "results.fastest_lap_ms",
        "results.points", "results.race_status", "season_points", "season_position"))


def check_keys(facts: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Raise an error that names a key of ``facts`` without a row in its dimension."""
    for key, name in DIMENSION_KEYS.items():
        orphan = (facts.select(key).filter(F.col(key).isNotNull()).distinct()
                  .join(dimensions[name], key, "left_anti").first())
        if orphan:
            raise ValueError(f"{key} {orphan[0]!r} is not in {name}")


def load_warehouse(spark: SparkSession, current: DataFrame, area: str) -> DataFrame:
    """Load dimensions and facts as one new version of the warehouse; returns the facts.

    ``current`` is read by several tables and should be materialized. Until the keys
    of all facts are found in the dimensions, readers see the version before.
    """
    calendar = race_tables.season_calendar(current)
    tables = {"circuits": model.normalize_circuits(current),
              "races": model.normalize_races(current),
              "drivers": model.normalize_drivers(current), "teams": model.normalize_teams(current),
              FACTS: race_weekends(current, model.driver_standings(calendar, current))}
    folder = f"{area}/loads/{uuid.uuid4().hex}"
    written = {}
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}")
        written[name] = spark.read.parquet(f"{folder}/{name}")
    check_keys(written[FACTS], written)
    VersionedTable(spark, f"{area}/current").write(
        spark.createDataFrame([(folder,)], "folder string").coalesce(1))
    return written[FACTS]


def read_warehouse(spark: SparkSession, area: str, table: str) -> DataFrame:
    """A table of the current version: ``race_weekends`` or a dimension."""
    current = VersionedTable(spark, f"{area}/current").read()
    if current is None:
        raise ValueError(f"nothing loaded below {area}")
    return spark.read.parquet(f"{current.first()['folder']}/{table}")
