"""Load pipelines: reruns replace, snapshots are kept, unknown names fail."""

import datetime as dt

import pytest

from paddock import jobs
from paddock.plans import loads
from tests.helpers import data_root

DAY = dt.date(2024, 6, 1)


def test_telemetry_load_rejects_unknown_tables(spark, tmp_path):
    df = spark.createDataFrame([("lap",)], "record_type string")
    with pytest.raises(ValueError):
        loads.telemetry_load(spark, {"RaceTelem": df}, None, str(tmp_path), "Full", DAY)


def test_incremental_telemetry_rerun_replaces(spark, tmp_path):
    root, area = data_root("sf0.001"), str(tmp_path / "tel")
    first = sorted(tuple(r) for r in
                   jobs.incremental_telemetry_load(spark, root, area=area, extract_date=DAY)
                   .collect())
    second = sorted(tuple(r) for r in
                    jobs.incremental_telemetry_load(spark, root, area=area, extract_date=DAY)
                    .collect())
    assert first == second and first
