"""The command-line entry point."""

import pytest

from paddock.__main__ import job_names, main
from tests.helpers import data_root


def test_lists_jobs():
    names = job_names()
    assert {"race_telemetry", "season_calendar", "full_race_load"} <= set(names)
    assert not [n for n in names if n.startswith("_")]


def test_writes_to_a_new_folder_only(spark, tmp_path):
    out = str(tmp_path / "rounds")
    main(["rounds_per_season", data_root("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["rounds_per_season", data_root("sf0.001"), "--out", out])


def test_shows_rows(spark, capsys):
    main(["rounds_per_season", data_root("sf0.001"), "--show", "2"])
    assert "season_year" in capsys.readouterr().out
