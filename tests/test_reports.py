"""Reports and the warehouse on hand-made races; expected rows are worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from paddock.plans import lap_telemetry, warehouse
from paddock.sources import payloads as pl
from tests.payload_fixtures import body, landed, quali, race, result

KEY = "series string, season_year int, race_round int, session_type string, DriverNumber string"


def good(spark, *fetches):
    """Good payloads of made-up fetches: (season, round, date, entries[, fetched_at])."""
    rows = []
    for i, (season, rnd, day, entries, *at) in enumerate(fetches):
        kind = "qualifying" if "Q" in entries else "results"
        found = race(season, rnd, day, "QualifyingResults" if "Q" in entries else "Results",
                     [e for e in entries if e != "Q"], Circuit={
                         "circuitId": "ring", "circuitName": "Ring",
                         "Location": {"locality": "Town", "country": "Land"}})
        rows.append((i, season, rnd, kind, 200, at[0] if at else f"{day} 20:00:00", body(season, rnd, [found])))
    return pl.good_payloads(pl.classify_payloads(landed(spark, rows)))


def rows(df, drop=("series",)):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


def day(text):
    return dt.date.fromisoformat(text)


def test_warehouse_load(spark, tmp_path):
    area = str(tmp_path)
    current = pl.current_payloads(good(
        spark, (2021, 1, "2021-03-01", [result("AAA", "1", "t1", 1, "25", grid="2", fastest="1:30.000")]),
        (2021, 1, "2021-03-01", ["Q", quali("AAA", "1", "t0", 2, Q1="1:31.000", Q2="1:30.500"),
                                 quali("BBB", "2", "t2", 1)])))
    for _ in range(2):  # a rerun replaces
        warehouse.load_warehouse(spark, current, area)
        facts = warehouse.read_warehouse(spark, area, "race_weekends")
        assert rows(facts, ("series", "season_year", "race_round", "race_date")) == [
            ("drv_aaa", "t1", "ring", 2, 90500, 2, 1, 90000, Decimal(25), "Finished", Decimal(25), 1),
            ("drv_bbb", "t2", "ring", 1, None, None, None, None, None, None, None, None)]
    assert {r.team_ref for r in warehouse.read_warehouse(spark, area, "teams").collect()} == {"t0", "t1", "t2"}


def test_an_orphan_key_keeps_the_old_warehouse(spark, tmp_path, monkeypatch):
    area = str(tmp_path)
    current = pl.current_payloads(good(spark, (2021, 1, "2021-03-01", [result("AAA", "1", "t1", 1, "25")])))
    warehouse.load_warehouse(spark, current, area)
    monkeypatch.setattr(warehouse.model, "normalize_teams",
                        lambda current: spark.createDataFrame([("other",)], "team_ref string"))
    with pytest.raises(ValueError, match="team_ref 't1' is not in teams"):
        warehouse.load_warehouse(spark, current, area)
    assert [r.team_ref for r in warehouse.read_warehouse(spark, area, "teams").collect()] == ["t1"]


def test_telemetry_dashboard(spark):
    car = ("f9", 2021, 1, "R", "7")
    laps = spark.createDataFrame(
        [(*car, 1, 0, 90_000, 90_000, "SOFT"), (*car, 2, 90_000, 10**15, None, None),
         (*car, 3, None, None, 1, "HARD")],
        f"{KEY}, LapNumber int, LapStartTime long, Time long, LapTime long, Compound string")
    weather = spark.createDataFrame(
        [("f9", 2021, 1, "R", 10, 30.5, True)],
        "series string, season_year int, race_round int, session_type string, Time long,"
        " TrackTemp double, Rainfall boolean")
    # Lap 1 crosses a minute; its gears are 3, 3, none, 4 | 4, 5.
    readings = [(0, 100.0, 100.0, 3, True), (10, 200.0, 99.0, 3, False), (20, None, None, None, None),
                (30, 150.0, 104.0, 4, False), (60_000, 150.0, 0.0, 4, False), (89_999, 150.0, 0.0, 5, True),
                (90_000, None, None, None, None), (10**12, None, None, 2, None), (10**13, None, None, 1, None)]
    samples = spark.createDataFrame([(*car, *r) for r in [*readings, readings[0]]],
                                    f"{KEY}, SessionTime long, Speed double, Throttle double, nGear int, Brake boolean")
    got = lap_telemetry.telemetry_dashboard(laps, weather, samples)
    assert [r[6:] for r in sorted(map(tuple, got.collect()), key=lambda r: r[5])] == [
        (90_000, "SOFT", 30.5, True, 6, 200.0, 150.0, 0.4, 0.4, 2),
        (None, None, 30.5, True, 3, None, None, None, None, 1),
        (1, "HARD", None, None, 0, None, None, None, None, 0)]


def test_fastest_lap_trace(spark):
    laps = [("1", 1, 0, 10_000, 10_000), ("2", 4, 1_000, 11_000, 10_500), ("2", 5, 0, 1_000, 11_000),
            ("3", 1, 0, 10_000, 10_900)]
    laps = spark.createDataFrame([("f9", 2021, 1, "Q", *lap) for lap in laps],
                                 f"{KEY}, LapNumber int, LapStartTime long, Time long, LapTime long")
    # Car 1 is even. Car 2 covers 500,000 in five seconds, then 250,000 in five. Car 3 stands.
    readings = [("1", 500, 100.0), ("1", 5_000, 100.0), ("2", 2_000, 100.0), ("2", 6_000, 50.0),
                ("2", 6_000, 50.0), ("2", 7_000, None), ("3", 5, 0.0)]
    samples = spark.createDataFrame([("f9", 2021, 1, "Q", *r) for r in readings],
                                    f"{KEY}, SessionTime long, Speed double")
    got = {(r.car_no, r.lap_no, r.mark): (round(r.elapsed_ms, 6), round(r.gap_ms, 6))
           for r in lap_telemetry.fastest_lap_trace(laps, samples).collect()}
    second = {10: 750, 20: 1500, 30: 2250, 40: 3000, 50: 3750, 60: 4500, 70: 5500, 80: 7000, 90: 8500, 100: 10_000}
    assert got == {("1", 1, m): (100.0 * m, 0.0) for m in range(10, 101, 10)} | {
        ("2", 4, m): (float(t), float(t - 100 * m)) for m, t in second.items()}
    assert lap_telemetry.fastest_lap_trace(laps, samples.where("DriverNumber = '2'")).count() == 0
