"""Streaming ingest: any batching, restarts and late older fetches."""

import pytest

from paddock.streaming.ingest import PayloadIngest
from tests.helpers import assert_same_bag, data_root
from tests.payload_fixtures import body, landed, race, result

from paddock import jobs


def test_stream_in_small_batches_equals_batch_extract(spark, tmp_path):
    root = data_root("sf0.01")
    raw = spark.read.parquet(f"{root}/race_payloads.parquet")
    source = tmp_path / "landing"
    # Land the rows in several files, newest fetches first.
    ordered = raw.orderBy(raw.fetched_at.desc()).coalesce(1).collect()
    chunks = [ordered[i:i + 5] for i in range(0, len(ordered), 5)]
    ingest = PayloadIngest(spark, str(source), str(tmp_path / "tables"),
                           str(tmp_path / "checkpoint"), max_files_per_trigger=1)
    for n, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, raw.schema).coalesce(1).write.parquet(
            str(source / f"part-{n:03d}"))
        if n == len(chunks) // 2:
            ingest.run_available()  # stop half way; the restart resumes
    resumed = PayloadIngest(spark, str(source), str(tmp_path / "tables"),
                            str(tmp_path / "checkpoint"), max_files_per_trigger=1)
    resumed.run_available()
    expected = jobs.incremental_results(spark, root, None)
    assert_same_bag(resumed.read_results().collect(), expected.collect())
    resumed.run_available()  # nothing new: the table stays the same
    assert_same_bag(resumed.read_results().collect(), expected.collect())


def test_late_older_fetch_never_wins(spark, tmp_path):
    source = tmp_path / "landing"
    new = race(2021, 1, "2021-03-07", "Results", [result("AAA", "1", "t1", 1, "12.5")])
    old = race(2021, 1, "2021-03-07", "Results", [result("AAA", "1", "t1", 1, "25")])
    landed(spark, [(2, 2021, 1, "results", 200, "2021-03-08 10:00:00", body(2021, 1, [new]))]) \
        .write.parquet(str(source / "a"))
    ingest = PayloadIngest(spark, str(source), str(tmp_path / "t"), str(tmp_path / "c"))
    ingest.run_available()
    landed(spark, [(1, 2021, 1, "results", 200, "2021-03-07 20:00:00", body(2021, 1, [old])),
                   (2, 2021, 1, "results", 200, "2021-03-08 10:00:00", body(2021, 1, [new]))]) \
        .write.parquet(str(source / "b"))
    ingest.run_available()
    assert [str(r["points"]) for r in ingest.read_results().collect()] == ["12.5"]


@pytest.mark.parametrize("order", [(1, 2, 3), (3, 2, 1), (2, 3, 1)])
def test_withdrawn_entries_go_in_any_order(spark, tmp_path, order):
    def fetch(number, rnd, codes):
        entries = [result(c, str(i), "t1", i, "1") for i, c in enumerate(codes, 1)]
        races = [race(2021, rnd, "2021-03-07", "Results", entries)]
        return number, 2021, rnd, "results", 200, f"2021-03-0{number} 20:00:00", body(2021, rnd, races)

    # Fetch 2 withdraws a driver of round 1; fetch 3 withdraws all of round 2.
    files = {1: [fetch(1, 1, ["AAA", "BBB"]), fetch(1, 2, ["AAA"])],
             2: [fetch(2, 1, ["AAA"])], 3: [fetch(3, 2, [])]}
    source = tmp_path / "landing"
    ingest = PayloadIngest(spark, str(source), str(tmp_path / "t"), str(tmp_path / "c"))
    for n in order:
        landed(spark, files[n]).write.parquet(str(source / str(n)))
        ingest.run_available()
    found = [(r["race_round"], r["driver_identifier"]) for r in ingest.read_results().collect()]
    assert found == [(1, "AAA")]


def test_continuous_query_picks_up_new_files(spark, tmp_path):
    source = tmp_path / "landing"
    first = race(2021, 1, "2021-03-07", "Results", [result("AAA", "1", "t1", 1, "25")])
    second = race(2021, 2, "2021-03-21", "Results", [result("AAA", "1", "t1", 2, "18")])
    landed(spark, [(1, 2021, 1, "results", 200, "2021-03-07 20:00:00", body(2021, 1, [first]))]) \
        .write.parquet(str(source / "a"))
    ingest = PayloadIngest(spark, str(source), str(tmp_path / "t"), str(tmp_path / "c"))
    query = ingest.start(every="1 second")
    try:
        query.processAllAvailable()
        landed(spark, [(2, 2021, 2, "results", 200, "2021-03-21 20:00:00",
                        body(2021, 2, [second]))]).write.parquet(str(source / "b"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r["race_round"] for r in ingest.read_results().collect()) == [1, 2]
