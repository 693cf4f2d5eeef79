"""Payload validation, versions and the tables built from them."""


from paddock.plans import race_tables
from paddock.sources import payloads as pl
from tests.payload_fixtures import body, landed, quali, race, result


def _classified(spark, rows):
    return pl.classify_payloads(landed(spark, rows))


def test_reject_reasons_in_order(spark):
    good_race = race(2021, 1, "2021-03-07", "Results", [result("AAA", "1", "t1", 1, "25")])
    no_time = race(2021, 1, "2021-03-07", "Results", [result("AAA", "1", "t1", 1, "25")])
    del no_time["time"]
    no_grid = result("BBB", "2", "t2", 2, "18")
    del no_grid["grid"]
    # Made-up landings, several deliberately broken (truncated JSON, an HTML
    # error page, missing keys), one per reject reason.
    rows = [
        (1, 2021, 1, "results", 503, "2021-03-07 20:00:00", body(2021, 1, [good_race])),
        (2, 2021, 1, "results", 200, "2021-03-07 20:00:00", '{"MRData":'),
        (3, 2021, 1, "results", 200, "2021-03-07 20:00:00", '{"MRData":{}}'),
        (4, 2021, 1, "results", 200, "2021-03-07 20:00:00", body(2021, 1, [])),
        (5, 2021, 1, "results", 200, "2021-03-07 20:00:00", body(2021, 1, [no_time])),
        (6, 2021, 1, "results", 200, "2021-03-07 20:00:00",
         body(2021, 1, [race(2021, 1, "2021-03-07", "Results", [no_grid])])),
        (7, 2021, 1, "results", 200, "2021-03-07 20:00:00", None),
        (8, 2021, 1, "results", 200, "2021-03-07 20:00:00", "<html>busy</html>"),
        (9, 2021, 1, "results", 200, "2021-03-07 20:00:00", body(2021, 1, [good_race])),
        (9, 2021, 1, "results", 200, "2021-03-07 20:00:00", body(2021, 1, [good_race])),
    ]
    bad = pl.quarantine_payloads(_classified(spark, rows))
    got = {r["fetch_id"]: r["reject_reason"] for r in bad.collect()}
    assert got == {1: "http_status", 2: "malformed_json", 3: "empty_mrdata", 4: "empty_races",
                   5: "missing_key", 6: "missing_key", 7: "malformed_json",
                   8: "malformed_json"}
    assert bad.count() == 8


def test_current_payload_is_latest_fetch_not_latest_landing(spark):
    r1 = race(2021, 1, "2021-03-07", "Results", [result("AAA", "1", "t1", 1, "25")])
    r2 = race(2021, 1, "2021-03-07", "Results", [result("AAA", "1", "t1", 1, "12.5")])
    rows = [  # the newer fetch (20) lands first, the older one (10) lands later
        (20, 2021, 1, "results", 200, "2021-03-08 10:00:00", body(2021, 1, [r2])),
        (10, 2021, 1, "results", 200, "2021-03-07 20:00:00", body(2021, 1, [r1])),
        (21, 2021, 1, "results", 200, "2021-03-08 10:00:00", body(2021, 1, [r2])),
    ]
    cur = pl.current_payloads(pl.good_payloads(_classified(spark, rows)))
    assert [r["fetch_id"] for r in cur.collect()] == [21]
    res = race_tables.incremental_results(cur, None).collect()
    assert [str(r["points"]) for r in res] == ["12.5"]


def test_qualifying_segments_default_on_their_own(spark):
    entries = [quali("AAA", "1", "t1", 1, Q1="1:31.000", Q2="1:30.500", Q3="1:30.000"),
               quali("BBB", "2", "t2", 2, Q1="1:32.000")]
    rows = [(1, 2021, 1, "qualifying", 200, "2021-03-06 20:00:00",
             body(2021, 1, [race(2021, 1, "2021-03-07", "QualifyingResults", entries)]))]
    cur = pl.current_payloads(pl.good_payloads(_classified(spark, rows)))
    got = {r["car_no"]: (r["best_q1_ms"], r["best_q2_ms"], r["best_q3_ms"])
           for r in race_tables.qualifying_results(cur).collect()}
    assert got == {"1": (91000, 90500, 90000), "2": (92000, None, None)}


def test_watermark_is_strict_and_crosses_seasons(spark):
    rows = []
    for fid, (season, rnd, date) in enumerate(
            [(2021, 1, "2021-06-30"), (2021, 2, "2021-07-01"), (2021, 3, "2021-07-02"),
             (2022, 1, "2022-03-01")], start=1):
        r = race(season, rnd, date, "Results", [result("AAA", "1", "t1", 1, "25")])
        rows.append((fid, season, rnd, "results", 200, "2022-04-01 00:00:00",
                     body(season, rnd, [r])))
    cur = pl.current_payloads(pl.good_payloads(_classified(spark, rows)))
    kept = race_tables.incremental_results(cur, "2021-07-01").select("quali_date").collect()
    assert sorted(str(r[0]) for r in kept) == ["2021-07-02", "2022-03-01"]


def test_fastest_lap_absent_gives_null(spark):
    entries = [result("AAA", "1", "t1", 1, "25", fastest="1:35.983"),
               result("BBB", "2", "t2", 2, "18")]
    rows = [(1, 2021, 1, "results", 200, "2021-03-07 20:00:00",
             body(2021, 1, [race(2021, 1, "2021-03-07", "Results", entries)]))]
    cur = pl.current_payloads(pl.good_payloads(_classified(spark, rows)))
    got = {r["driver_no"]: r["fastest_lap_ms"]
           for r in race_tables.incremental_results(cur, None).collect()}
    assert got == {"1": 95983, "2": None}


def test_payload_files_feed_the_same_tables(spark, tmp_path):
    r = race(2021, 3, "2021-04-18", "Results", [result("AAA", "1", "t1", 1, "25")])
    folder = tmp_path / "landing" / "f9" / "2021" / "3"
    folder.mkdir(parents=True)
    (folder / "results.json").write_text(body(2021, 3, [r]), encoding="utf-8")
    (folder / "notes.txt").write_text("not a payload", encoding="utf-8")
    landed_files = pl.scan_payload_files(spark, str(tmp_path / "landing"))
    assert landed_files.columns == [f.name for f in pl.schemas.RACE_PAYLOADS.fields]
    cur = pl.current_payloads(pl.good_payloads(pl.classify_payloads(landed_files)))
    rows = race_tables.season_calendar(cur).collect()
    assert [(x["series"], x["season_year"], x["race_round"], x["race_time"]) for x in rows] == \
        [("f9", 2021, 3, "15:00:00")]
