"""Change capture, upserts and standings on hand-built rows."""

from decimal import Decimal
from paddock.plans.model import standings

SCHEMA = "k string, a string, b int"


def test_standings_carry_reset_ties_and_team_points(spark):
    races = spark.createDataFrame(
        [("f9", 2021, 1, "2021-03-01"), ("f9", 2021, 2, "2021-03-15"),
         ("f9", 2021, 3, "2021-04-01"), ("f9", 2022, 1, "2022-03-01")],
        "series string, season_year int, race_round int, race_date string")
    e = [  # driver, team, points, win
        ("f9", 2021, 1, "ann", "red", "25", True), ("f9", 2021, 1, "bob", "blue", "12.5", False),
        ("f9", 2021, 2, "bob", "red", "25", True), ("f9", 2021, 2, "cat", "blue", "12.5", False),
        ("f9", 2021, 3, "ann", "red", "0", False), ("f9", 2021, 3, "cat", "blue", "25", True),
        ("f9", 2022, 1, "bob", "red", "1", False),
    ]
    entries = spark.createDataFrame(e, "series string, season_year int, race_round int, "
                                       "driver_ref string, team_ref string, p string, win boolean") \
                   .selectExpr("*", "cast(p as decimal(6,1)) as points")
    drv = {(r["season_year"], r["race_round"], r["driver_ref"]):
           (r["points"], r["wins"], r["position"])
           for r in standings(entries, races, "driver_ref").collect()}
    # ann misses race 2 and carries 25; cat appears from race 2 only.
    assert drv[(2021, 2, "ann")] == (Decimal("25.0"), 1, 2)
    assert drv[(2021, 2, "bob")] == (Decimal("37.5"), 1, 1)
    assert (2021, 1, "cat") not in drv
    assert drv[(2021, 3, "cat")] == (Decimal("37.5"), 1, 1)
    assert drv[(2021, 3, "bob")] == (Decimal("37.5"), 1, 1)  # tie shares the rank
    assert drv[(2021, 3, "ann")] == (Decimal("25.0"), 1, 3)  # next rank skips
    assert drv[(2022, 1, "bob")] == (Decimal("1.0"), 0, 1)    # new season restarts
    teams = {(r["season_year"], r["race_round"], r["team_ref"]): (r["points"], r["wins"])
             for r in standings(entries, races, "team_ref").collect()}
    # bob's race-1 points stay with blue after his move to red.
    assert teams[(2021, 2, "blue")] == (Decimal("25.0"), 0)
    assert teams[(2021, 2, "red")] == (Decimal("50.0"), 2)
