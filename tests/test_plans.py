"""Physical plans: no Python UDFs, no cartesian products, filters reach the scans."""

import re

import pytest

from paddock import jobs
from tests.helpers import data_root

PLANNED_JOBS = [
    "season_calendar", "qualifying_results", "race_results", "results_export",
    "incremental_qualifying", "incremental_results", "driver_fastest_lap", "session_pole_lap",
    "pit_duration", "stack_sources", "flatten_entries", "lap_weather", "lap_samples",
    "available_laps", "telemetry_gaps", "attach_driver", "attach_event", "session_inventory",
    "normalize_circuits", "normalize_races", "normalize_drivers", "normalize_teams",
    "link_driver_qualifying", "link_race_team", "driver_standings", "constructor_standings",
    "payload_coverage", "result_corrections", "scan_race_payloads", "quarantine_payloads",
    "current_payloads", "stint_summary", "lap_gap_to_pole", "driver_season_summary",
    "lap_positions", "quali_telemetry", "race_telemetry",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffled_plan(spark, name) -> str:
    """The plan as for tables too large to broadcast, without column numbers."""
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return re.sub(r"#\d+L?", "", _plan(getattr(jobs, name)(spark, data_root("sf0.001"))))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_samples_are_shuffled_once_to_meet_their_laps(spark):
    # Two more shuffles are for the laps: to drop repeats, and to place them.
    assert _shuffled_plan(spark, "lap_samples").count("Exchange hashpartitioning") == 3


@pytest.mark.parametrize("name", PLANNED_JOBS)
def test_plan_has_no_python_and_no_cartesian(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_root("sf0.001")))
    assert not [f for f in FORBIDDEN if f in plan]


def test_season_range_reaches_the_scan(spark):
    plan = _plan(jobs.championship_rounds(spark, data_root("sf0.001")))
    assert "GreaterThanOrEqual(season_year,2022)" in plan
    assert "LessThan(season_year,2024)" in plan


def test_watermark_reaches_the_scan(spark):
    plan = _plan(jobs.after_watermark(spark, data_root("sf0.001")))
    assert "GreaterThan(EventDate,2021-07-01)" in plan


def test_session_type_reaches_every_telemetry_scan(spark):
    plan = _plan(jobs.race_telemetry(spark, data_root("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line
             and "event_schedule" not in line]
    assert scans and all("EqualTo(session_type,R)" in s for s in scans)


def test_sample_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.lap_samples(spark, data_root("sf0.001")))
    sample_scans = [line for line in plan.splitlines() if "samples.parquet" in line]
    assert sample_scans
    for line in sample_scans:
        schema = line.split("ReadSchema: ")[1]
        assert "Brake" not in schema and "Source" not in schema and "Date" not in schema


def test_dashboard_sums_up_minutes_where_samples_met_their_laps(spark):
    plan = _shuffled_plan(spark, "telemetry_dashboard")
    assert "minute" in plan
    assert not re.search(r"Exchange hashpartitioning\([^)]*minute", plan)


def test_stacked_samples_are_not_hashed_before_they_are_placed(spark):
    # Laps and weather readings have two aggregations each, samples none.
    assert _shuffled_plan(spark, "stack_sources").count("HashAggregate") == 4
