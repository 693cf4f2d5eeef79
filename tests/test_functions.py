"""Column functions on hand-built values, odd values included."""

from pyspark.sql import functions as F

from paddock.functions import (
    blank_to_zero,
    default_missing_time,
    format_duration,
    format_lap_time,
    lap_text_to_ms,
    position_change,
    season_of,
    strip_utc_suffix,
)


def _one(spark, schema, rows, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_format_duration(spark):
    got = _one(spark, "ms bigint", [(91447,), (90000,), (5636736,), (None,), (0,), (3600000,)],
               format_duration("ms"))
    assert got == ["01:31.447000", "01:30", "1:33:56.736000", "", "00:00", "1:00:00"]


def test_format_duration_null_text(spark):
    assert _one(spark, "ms bigint", [(None,)], format_duration("ms", "0.0")) == ["0.0"]


def test_format_lap_time(spark):
    got = _one(spark, "ms bigint", [(91447,), (60000,), (None,)], format_lap_time("ms"))
    assert got == ["1:31.447", "1:00.000", "0:00.000"]


def test_lap_text_to_ms(spark):
    got = _one(spark, "t string",
               [("1:31.447",), ("0:36:51.383",), ("1:05.4",), ("bad",), (None,), ("",)],
               lap_text_to_ms("t"))
    assert got == [91447, 2211383, 65400, None, None, None]


def test_blank_to_zero_keeps_nulls_and_inner_spaces(spark):
    rows = [("",), ("\t",), (None,), ("a b",), (" ",), ("  \n",), ("x ",)]
    got = _one(spark, "s string", rows, blank_to_zero("s", "0.0"))
    assert got == ["0.0", "0.0", None, "a b", "0.0", "0.0", "x "]


def test_position_change(spark):
    rows = [(5, "2"), (5, "3.0"), (5, "R"), (5, None), (None, "3"), (None, "R")]
    got = _one(spark, "g int, p string", rows, position_change("g", "p"))
    assert got == ["3", "2", "R", None, None, "R"]


def test_strip_utc_suffix(spark):
    got = _one(spark, "t string", [("15:00:00Z",), ("15:00:00",), ("Z1Z",)], strip_utc_suffix("t"))
    assert got == ["15:00:00", "15:00:00", "1"]


def test_default_missing_time_is_per_field(spark):
    df = spark.createDataFrame([("1:30.000", None)], "q1 string, q2 string")
    row = df.select(default_missing_time("q1"), default_missing_time("q2")).first()
    assert tuple(row) == ("1:30.000", "0:00.000")


def test_season_of(spark):
    got = _one(spark, "d string", [("2021-03-07",), ("2021-02-30",), ("nope",), (None,)],
               season_of("d"))
    assert got == [2021, None, None, None]


def test_no_python_udfs_in_plans(spark):
    df = spark.createDataFrame([(91447, "x")], "ms bigint, s string").select(
        format_duration("ms"), blank_to_zero("s"), lap_text_to_ms(F.lit("1:00.000")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
