"""Session tables on hand-made rows: order changes, pit stops, telemetry, availability."""

import datetime as dt
import random
from itertools import combinations

import pytest

from paddock.operators import aggregates, filters, joins
from paddock.plans import race_analysis

SESSION = "series string, season_year int, race_round int, session_type string"
RACE = ("f9", 2021, 1, "R")
PITS = f"{SESSION}, DriverNumber string, LapNumber int, Time long, PitInTime long, PitOutTime long"


def pit_laps(spark, rows):
    """rows: (car, lap, end, pit in, pit out)."""
    return spark.createDataFrame([(*RACE, *r) for r in rows], PITS)


@pytest.fixture(scope="module")
def random_race():
    draw = random.Random(11)
    return [(str(car), lap, draw.choice([None, *range(lap * 100, lap * 100 + 9)]),
             draw.choice([None, None, None, 1]), draw.choice([None, None, None, 1]))
            for car in range(6) for lap in range(1, 25) if draw.random() > 0.1]


def test_overtakes_equal_brute_force(spark, random_race):
    at = {(car, lap): (end, bool(i or o)) for car, lap, end, i, o in random_race}
    expected = []
    for a, b in combinations(sorted({car for car, _ in at}), 2):
        last = None
        for lap in range(1, 25):
            x, y = at.get((a, lap), (None,))[0], at.get((b, lap), (None,))[0]
            if x is None or y is None or x == y:
                continue
            if last and (x < y) != last[1]:
                pit = any(at.get((c, n), (0, False))[1] for c in (a, b) for n in range(last[0] + 1, lap + 1))
                expected.append((lap, *((a, b) if x < y else (b, a)), "pit" if pit else "track", abs(x - y)))
            last = lap, x < y
    got = race_analysis.race_overtakes(pit_laps(spark, random_race)).collect()
    assert sorted(tuple(r)[3:] for r in got) == sorted(expected) and expected


def test_undercuts_equal_brute_force(spark, random_race):
    time = {(car, lap): end for car, lap, end, _, _ in random_race}
    stops = {(car, lap) for car, lap, _, into, _ in random_race if into}
    expected = []
    for car, lap in stops:
        own = time.get((car, lap - 1))
        ahead = [t for (c, n), t in time.items() if n == lap - 1 and None not in (t, own) and t < own]
        for rival in [c for (c, n), t in time.items() if ahead and n == lap - 1 and t == max(ahead)]:
            later = [n for c, n in stops if c == rival and n >= lap]
            end = min(later, default=0) + 1
            if end <= lap + 1 or None in (time.get((car, end)), time.get((rival, end))):
                continue
            if (rival, end) in stops or any((car, n) in stops for n in range(lap + 1, end + 1)):
                continue
            gap = time[car, end] - time[rival, end]
            expected.append((car, lap, rival, end - 1, own - max(ahead), gap, gap < 0))
    got = race_analysis.undercut_report(pit_laps(spark, random_race)).collect()
    assert sorted(tuple(r)[3:] for r in got) == sorted(expected) and expected


def lap_row(kind, car, lap, start, end, into=None, out=None):
    return ("f9", 2021, 1, kind, car, lap, start, end, end - start, 1, 2, 3, into, out, "SOFT", 4, 1, True, False,
            True, "Red", f"C{car}")


LAPS = (f"{SESSION}, DriverNumber string, LapNumber int, LapStartTime long, Time long, LapTime long,"
        " Sector1Time long, Sector2Time long, Sector3Time long, PitInTime long, PitOutTime long,"
        " Compound string, TyreLife int, Stint int, FreshTyre boolean, IsPersonalBest boolean,"
        " IsAccurate boolean, Team string, Driver string")


def test_available_laps_and_gaps(spark):
    def rows(extra, *found):
        return spark.createDataFrame([("f9", 2021, rnd, "R", *rest) for rnd, *rest in found], f"{SESSION}{extra}")

    laps = rows(", DriverNumber string, LapNumber int", (1, "1", 1), (1, "1", 2), (1, "2", 1), (2, "1", 1), (2, "3", 1))
    weather = rows("", (1,), (1,))
    samples = rows(", DriverNumber string", (1, "1"), (1, "SC"), (2, "1"))
    kept = joins.available_laps(laps, weather, samples)
    assert sorted((r.DriverNumber, r.LapNumber) for r in kept.collect()) == [("1", 1), ("1", 2)]
    gaps = joins.telemetry_gaps(laps, weather, samples).collect()
    assert {(r.race_round, r.DriverNumber, r.reason, r.laps) for r in gaps} == {
        (2, None, "no_weather", 2), (1, "2", "no_samples", 1), (1, "SC", "no_laps", 0)}


def test_schedule_and_watermark(spark):
    events = [("f9", 2021, 0, dt.date(2021, 2, 1)), ("f9", 2021, 1, dt.date(2021, 3, 1)),
              ("f9", 2021, 2, dt.date(2021, 4, 1)), ("f9", 2022, 1, dt.date(2022, 3, 1))]
    schedule = spark.createDataFrame(events, "series string, season_year int, RoundNumber int, EventDate date")
    assert sorted(r.RoundNumber for r in filters.championship_rounds(schedule, 2021, 2022).collect()) == [1, 2]
    assert filters.after_watermark(schedule, "EventDate", "2021-03-01").count() == 2
    assert filters.after_watermark(schedule, "EventDate", None).count() == 4
    rounds = aggregates.rounds_per_season(schedule).collect()
    assert sorted(tuple(r)[1:] for r in rounds) == [(2021, 2, 2), (2022, 1, 1)]
    assert tuple(aggregates.load_watermark(schedule, "EventDate").first()) == ("Incremental", dt.date(2022, 3, 1))
    assert tuple(aggregates.load_watermark(schedule.where("false"), "EventDate").first()) == ("Full", None)
