"""An incremental load continues from what a full load staged."""

import datetime as dt
from decimal import Decimal

from paddock.plans import staged_races
from paddock.sources import payloads as pl
from tests.payload_fixtures import body, landed, quali, race, result


def test_newer_races_join_the_full_load(spark, tmp_path):
    rows = []
    for rnd, day in ((1, "2021-06-27"), (2, "2021-07-04")):
        grid = [race(2021, rnd, day, "QualifyingResults", [quali("AAA", "7", "t1", 1)])]
        finish = [race(2021, rnd, day, "Results", [result("AAA", "7", "t1", 2, "18", grid="1")])]
        rows += [(10 * rnd, 2021, rnd, "qualifying", 200, f"{day} 20:00:00", body(2021, rnd, grid)),
                 (10 * rnd + 1, 2021, rnd, "results", 200, f"{day} 21:00:00", body(2021, rnd, finish))]
    classified = pl.classify_payloads(landed(spark, rows))
    current = pl.current_payloads(pl.good_payloads(classified))
    results = spark.createDataFrame(
        [("f9", 2021, 1, "R", "7", "T1", "GivenAAA", "FamilyAAA", "2.0", 1, None, "Finished", Decimal(18))],
        "series string, season_year int, race_round int, session_type string, DriverNumber string,"
        " TeamName string, FirstName string, LastName string, Position string, GridPosition int,"
        " Time bigint, Status string, Points decimal(6,1)")
    schedule = spark.createDataFrame(
        [("f9", 2021, 1, "Race 1", dt.date(2021, 6, 27)), ("f9", 2021, 2, "Race 2", dt.date(2021, 7, 4))],
        "series string, season_year int, RoundNumber int, EventName string, EventDate date")
    area, today = str(tmp_path), dt.date(2021, 7, 5)

    def staged():
        return sorted((r["table_name"], r["race_round"], r["car_no"], r["position"], r["start_pos"],
                       r["points"]) for r in staged_races.staged_entries(spark, area).collect())

    staged_races.load_full(spark, classified, current, results, schedule, area, today,
                           dt.date(2021, 7, 1))
    first = [("qualifying", 1, "7", 1, None, None), ("results", 1, "7", 2, 1, Decimal(18))]
    assert staged() == first
    for _ in range(2):  # a repeated load changes nothing
        staged_races.load_newer(spark, current, area, today)
        assert staged() == sorted([*first, ("qualifying", 2, "7", 1, None, None),
                                   ("results", 2, "7", 2, 1, Decimal(18))])
