"""Second runs: nothing old stays when a rerun has fewer, moved or no rows."""

import datetime as dt
from paddock.plans import loads
from paddock.sources import payloads

DAY = dt.date(2024, 1, 2)
LANDED = ("fetch_id long, series string, season string, round string, endpoint string,"
          " url string, http_status int, fetched_at timestamp, body string")


def _classified(spark, *bodies):
    # Bodies made up for the test.
    rows = [(i, "f1", "2022", "1", "results", "u", 200, dt.datetime(2022, 1, 1), b)
            for i, b in enumerate(bodies)]
    return payloads.classify_payloads(spark.createDataFrame(rows, LANDED))


def test_clean_rerun_empties_quarantine(spark, tmp_path):
    bad = _classified(spark, '{"MRData":')
    folder = loads.quarantine(bad, str(tmp_path), DAY)
    assert spark.read.parquet(folder).count() == 1
    assert loads.quarantine(bad.where("false"), str(tmp_path), DAY) == folder
    assert spark.read.parquet(folder).count() == 0


def test_body_must_be_one_object(spark):
    found = _classified(spark, '{"MRData":{}}<p>stray</p>', '{"MRData":""}', "[]", None, ' {"a":1} ')
    got = {r.fetch_id: (r.parsed, r.reject_reason) for r in found.collect()}
    assert got == {0: (False, "malformed_json"), 1: (True, "empty_mrdata"),
                   2: (False, "malformed_json"), 3: (False, "malformed_json"),
                   4: (True, "empty_mrdata")}


def test_body_is_parsed_once(spark):
    good = payloads.good_payloads(_classified(spark, "{}"))
    plan = payloads.current_payloads(good)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("from_json") + plan.count("jsontostructs") == 1
