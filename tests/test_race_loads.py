"""Race loads that continue from run to run, and survive a stop at any write."""

import datetime as dt

import pytest

from paddock.plans import loads
from paddock.sources import payloads as pl
from tests.payload_fixtures import body, landed, quali, race, result

DAY = dt.date(2024, 1, 2)


def fetch(number, season, rnd, day, points, kind="results", at=None):
    """A made-up fetch of one race with one driver."""
    entry = result("AAA", "7", "t1", 1, points) if kind == "results" else quali("AAA", "7", "t1", 1)
    found = race(season, rnd, day, "Results" if kind == "results" else "QualifyingResults", [entry])
    return number, season, rnd, kind, 200, at or f"{day} 20:00:00", body(season, rnd, [found])


FETCHES = [fetch(1, 2021, 1, "2021-03-07", "25"), fetch(2, 2021, 1, "2021-03-07", "1", "qualifying"),
           fetch(3, 2022, 1, "2022-03-07", "18"), fetch(4, 2022, 1, "2022-03-07", "1", "qualifying")]


def contents(spark, area):
    tables = loads.race_load_tables(spark, area)
    entries = {name: sorted(map(tuple, tables.read(name, schema).collect()))
               for name, (_, schema) in loads.ENTRY_EXTRACTS.items()}
    standings = spark.createDataFrame([], "series string, season_year int, race_round int,"
                                      " driver_ref string, points decimal(8,1)").schema
    return entries, sorted(map(tuple, tables.read("driver_standings", standings).collect()))


def test_late_races_and_corrections_are_loaded(spark, tmp_path):
    def run(fetches, day=DAY):
        return loads.scheduled_race_load(spark, pl.classify_payloads(landed(spark, fetches)),
                                         str(tmp_path), day)

    assert run(FETCHES[2:]) == [("qualifying", "Full", 1, 0, 1), ("results", "Full", 1, 0, 1)]
    before = loads.race_load_tables(spark, str(tmp_path)).parts()
    # A race of an earlier season lands late.
    assert run(FETCHES) == [("qualifying", "Incremental", 1, 0, 2), ("results", "Incremental", 1, 0, 2)]
    after = loads.race_load_tables(spark, str(tmp_path)).parts()
    assert all(after[key] == path for key, path in before.items())  # other seasons' files stay
    fixed = [*FETCHES, fetch(5, 2021, 1, "2021-03-07", "12.5", at="2023-01-01 10:00:00")]
    assert run(fixed) == [("qualifying", "Incremental", 0, 0, 2), ("results", "Incremental", 0, 1, 2)]
    entries, standings = contents(spark, str(tmp_path))
    assert [str(r[-2]) for r in entries["results"]] == ["12.5", "18.0"]
    assert [str(r[-1]) for r in standings] == ["12.5", "18.0"]
    record = loads.race_load_tables(spark, str(tmp_path)).log.versions()
    assert run(fixed)[1] == ("results", "Incremental", 0, 0, 2)
    assert loads.race_load_tables(spark, str(tmp_path)).log.versions() == record


class Stopped(Exception):
    pass


@pytest.mark.parametrize("load", ["scheduled", "incremental"])
def test_a_load_stopped_at_any_write_is_made_good(spark, tmp_path, monkeypatch, load):
    classified = pl.classify_payloads(landed(spark, FETCHES))
    first = classified.where("season = '2021'")

    def run(area, rows):
        if load == "scheduled":
            loads.scheduled_race_load(spark, rows, area, DAY)
        else:
            loads.incremental_race_load(spark, pl.current_payloads(pl.good_payloads(rows)), area, DAY)

    clean, area = str(tmp_path / "clean"), str(tmp_path / "stopped")
    run(clean, first)
    run(clean, classified)
    run(area, first)
    old = contents(spark, area)
    writer = type(spark.range(1).write)
    original = writer.parquet
    stops = 0
    while True:  # stop before the first Parquet write, then before the second, and so on
        left = [stops]

        def parquet(self, path, *args, left=left, **kwargs):
            if not left[0]:
                raise Stopped(path)
            left[0] -= 1
            return original(self, path, *args, **kwargs)

        monkeypatch.setattr(writer, "parquet", parquet)
        try:
            run(area, classified)
            break
        except Stopped:
            stops += 1
        finally:
            monkeypatch.setattr(writer, "parquet", original)
        if stops in (1, 5):
            assert contents(spark, area) == old  # nothing halfway is seen
    assert stops >= 5  # four tables and the record
    assert contents(spark, area) == contents(spark, clean)


@pytest.mark.parametrize("before,after", [("\n", ""), ("\t", " \r\n"), ("\r\n  ", "\n")])
def test_white_space_around_a_body_changes_nothing(spark, before, after):
    plain = FETCHES[0]
    spaced = (*plain[:-1], before + plain[-1] + after)
    found = [pl.good_payloads(pl.classify_payloads(landed(spark, [row]))).collect() for row in (plain, spaced)]
    assert found[0] == found[1] and len(found[0]) == 1
