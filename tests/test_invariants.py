"""Invariants that hold whatever the data: totals agree, partitioning does not matter."""

import pytest
from pyspark.sql import functions as F

from paddock import jobs
from tests.helpers import assert_same_bag, data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_driver_and_constructor_points_agree(spark, folder):
    root = data_root(folder)
    key = ["series", "season_year", "race_round"]
    drivers = jobs.driver_standings(spark, root).groupBy(*key).agg(F.sum("points").alias("d"))
    teams = jobs.constructor_standings(spark, root).groupBy(*key).agg(F.sum("points").alias("t"))
    rows = drivers.join(teams, key, "full").collect()
    assert rows and all(r["d"] == r["t"] for r in rows)


def test_standings_last_race_totals_equal_season_points(spark):
    root = data_root("sf0.01")
    links = jobs.link_race_team(spark, root).groupBy("series", "season_year") \
                .agg(F.sum("points").alias("scored"))
    st = jobs.constructor_standings(spark, root)
    last = st.groupBy("series", "season_year").agg(F.max("race_round").alias("race_round"))
    final = st.join(last, ["series", "season_year", "race_round"]) \
              .groupBy("series", "season_year").agg(F.sum("points").alias("total"))
    rows = final.join(links, ["series", "season_year"]).collect()
    assert rows and all(r["total"] == r["scored"] for r in rows)


@pytest.mark.parametrize("name", ["race_telemetry", "lap_weather", "driver_standings",
                                  "current_payloads", "pit_duration"])
def test_results_do_not_depend_on_partitioning(spark, name):
    root = data_root("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = getattr(jobs, name)(spark, root).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = getattr(jobs, name)(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_bag(one, many)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_model_has_no_orphan_keys(spark, folder):
    root = data_root(folder)
    drivers = jobs.normalize_drivers(spark, root).select("driver_ref")
    teams = jobs.normalize_teams(spark, root).select("team_ref")
    circuits = jobs.normalize_circuits(spark, root).select("circuit_ref")
    checks = [
        (jobs.link_driver_qualifying(spark, root), drivers, "driver_ref"),
        (jobs.link_driver_qualifying(spark, root), teams, "team_ref"),
        (jobs.link_race_team(spark, root), teams, "team_ref"),
        (jobs.driver_standings(spark, root), drivers, "driver_ref"),
        (jobs.constructor_standings(spark, root), teams, "team_ref"),
        (jobs.normalize_races(spark, root), circuits, "circuit_ref"),
    ]
    for child, parent, key in checks:
        assert child.join(parent, key, "left_anti").count() == 0, key
