"""Race, entity and link tables on hand-made payloads and session results."""

import datetime as dt
from decimal import Decimal

import pytest

from paddock import jobs
from paddock.operators import filters, joins, sets
from paddock.plans import model, race_tables
from paddock.sources import payloads as pl
from tests.payload_fixtures import body, driver, landed, quali, race, result, team

SESSION = "series string, season_year int, race_round int, session_type string"


def day(text):
    return dt.date.fromisoformat(text)


def good(spark, *fetches):
    """fetches: (endpoint, fetched on, race)."""
    rows = [(i, r["season"], r["round"], endpoint, 200, f"{at} 20:00:00", body(r["season"], r["round"], [r]))
            for i, (endpoint, at, r) in enumerate(fetches, 1)]
    return pl.good_payloads(pl.classify_payloads(landed(spark, rows + rows[:1])))


@pytest.fixture(scope="module")
def current(spark):
    moved = quali("AAA", "1", "t2", 3)
    moved["Driver"] = driver("AAA", "1", familyName="Newname")
    moved["Constructor"] = team("t2", "Second ")
    return pl.current_payloads(good(
        spark,
        ("qualifying", "2021-03-06", race(2021, 1, "2021-03-07", "QualifyingResults", [
            quali("AAA", "1", "t1", 2), quali("BBB", "2", "t1", 1), quali("AAA", "1", "t2", 1)])),
        ("results", "2021-03-07", race(2021, 1, "2021-03-07", "Results", [
            result("BBB", "2", "t1", 1, "12.5"), result("AAA", "1", "t1", 2, "9"),
            result("CCC", "3", "t3", 3, "0")])),
        ("qualifying", "2021-04-03", race(2021, 2, "2021-04-04", "QualifyingResults", [moved])),
        # The same circuit under a new name.
        ("results", "2021-04-04", race(2021, 2, "2021-04-04", "Results", [], time="09:30:00Z", Circuit={
            "circuitId": "c1", "circuitName": "Renamed",
            "Location": {"locality": "Town", "country": "Land"}})))).cache()


def test_races_and_circuits(current):
    assert sorted(tuple(r)[2:] for r in model.normalize_races(current).collect()) == [
        (1, "Race 1", day("2021-03-07"), "15:00:00", "c1"), (2, "Race 2", day("2021-04-04"), "09:30:00", "c1")]
    circuits = {r.circuit_ref: r.circuit_name for r in model.normalize_circuits(current).collect()}
    assert circuits == {"c1": "Renamed", "c2": "Circuit 2"}  # c2 is named by qualifying alone


def test_drivers_and_teams_take_the_newest_names(current):
    drivers = {r.driver_ref: (r.surname, r.date_of_birth) for r in model.normalize_drivers(current).collect()}
    assert drivers == {"drv_aaa": ("Newname", day("1999-01-02")), "drv_bbb": ("FamilyBBB", day("1999-01-02")),
                       "drv_ccc": ("FamilyCCC", day("1999-01-02"))}
    teams = {r.team_ref: r.team_name for r in model.normalize_teams(current).collect()}
    assert teams == {"t1": "T1", "t2": "Second ", "t3": "T3"}


def test_links(current):
    listed = {(r.driver_ref, r.race_round): (r.team_ref, r.quali_pos)
              for r in model.link_driver_qualifying(current).collect()}
    assert listed == {("drv_aaa", 1): ("t2", 1), ("drv_bbb", 1): ("t1", 1), ("drv_aaa", 2): ("t2", 3)}
    cars = {r.team_ref: (r.cars, r.points) for r in model.link_race_team(current).collect()}
    assert cars == {"t1": (2, Decimal("21.5")), "t3": (1, Decimal("0.0"))}


def test_entries_of_both_endpoints(current):
    entries = pl.flatten_entries(current).selectExpr("endpoint", "race_round", "entry_index", "entry.Driver.code")
    assert sorted(map(tuple, entries.collect())) == [
        ("qualifying", 1, 1, "AAA"), ("qualifying", 1, 2, "BBB"), ("qualifying", 1, 3, "AAA"),
        ("qualifying", 2, 1, "AAA"), ("results", 1, 1, "BBB"), ("results", 1, 2, "AAA"), ("results", 1, 3, "CCC")]


def test_race_results_and_their_export(spark):
    rows = [("f9", 2021, 1, "R", "1", "Red", "Ann\t", "Ace", "1.0", 3, 5636736, "Finished", Decimal("25.0")),
            ("f9", 2021, 1, "R", "2", "Red", "Bob", "Bee", "R", 1, None, "Engine", None),
            ("f9", 2021, 1, "R", "3", "Blue", " ", "Cee", None, None, 90000, "", Decimal("0.0")),
            ("f9", 2021, 1, "Q", "1", "Red", "Ann", "Ace", "1", None, None, "", None),
            ("f9", 2021, 9, "R", "1", "Red", "Ann", "Ace", "1", 1, None, "", None)]  # not scheduled
    results = spark.createDataFrame(rows + rows[:1], f"{SESSION}, DriverNumber string, TeamName string,"
                                    " FirstName string, LastName string, Position string, GridPosition int,"
                                    " Time long, Status string, Points decimal(6,1)")
    schedule = spark.createDataFrame([("f9", 2021, 1, "Grand ", day("2021-03-07"))], "series string,"
                                     " season_year int, RoundNumber int, EventName string, EventDate date")
    table = race_tables.race_results(results, schedule)
    assert sorted((r.car_number, r.finish_pos, r.pos_change, r.race_name) for r in table.collect()) == [
        ("1", 1, 2, "Grand "), ("2", None, None, "Grand "), ("3", None, None, "Grand ")]
    text = race_tables.results_export(race_tables.race_result_rows(results, schedule))
    fields = ["car_number", "forename", "finish_pos", "race_time", "driver_status_update", "race_points", "pos_change"]
    assert sorted(map(tuple, text.select(fields).collect())) == [
        ("1", "Ann\t", "1", "1:33:56.736000", "Finished", "25.0", "2"),
        ("2", "Bob", "R", "0.0", "Engine", "0.0", "R"),
        ("3", "0.0", None, "01:30", "0.0", "0.0", None)]
    tagged = joins.attach_event(results, schedule)
    assert {(r.race_round, r.race_date) for r in tagged.collect()} == {(1, day("2021-03-07"))}


def test_columns_and_stacks_go_by_name(spark):
    one = spark.createDataFrame([(1, "x")], "a int, b string")
    two = spark.createDataFrame([("x", 1)], "b string, a int")
    assert [tuple(r) for r in sets.union_batches(one, two).collect()] == [(1, "x")] * 2  # repeats stay
    stacked = sets.stack_sources(lap=one, weather=two.drop("b")).select("record_type", "a", "b")
    assert sorted(map(tuple, stacked.collect())) == [("lap", 1, "x"), ("weather", 1, None)]
    named = filters.conform_columns(two, [("a", "number")], ["b"])
    assert named.columns == ["b", "number"]
    with pytest.raises(ValueError, match="missing"):
        filters.conform_columns(one, [("missing", "m")])


def test_inventory_counts_each_row_once(spark, tmp_path):
    def write(name, schema, rows):
        spark.createDataFrame(rows + rows[:1], schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    race_day, quali_day = ("f9", 2021, 1, "R"), ("f9", 2021, 7, "Q")
    write("session_results", f"{SESSION}, DriverNumber string", [(*race_day, "1"), (*race_day, "2")])
    write("laps", f"{SESSION}, DriverNumber string, LapNumber int", [(*race_day, "1", 1), (*race_day, "1", 2)])
    write("weather", f"{SESSION}, Time long", [(*quali_day, 5)])
    write("samples", f"{SESSION}, DriverNumber string, SessionTime long", [(*race_day, "SC", 5), (*race_day, "1", 5)])
    spark.createDataFrame([("f9", 2021, 1, "Grand", day("2021-03-07"))], "series string, season_year int,"
                          " RoundNumber int, EventName string, EventDate date").write.parquet(
        str(tmp_path / "event_schedule.parquet"))
    got = sorted(tuple(r)[2:] for r in jobs.session_inventory(spark, str(tmp_path)).collect())
    assert got == [(1, "R", "Grand", 2, 2, 0, 2), (7, "Q", None, 0, 0, 1, 0)]
