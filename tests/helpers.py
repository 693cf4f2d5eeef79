"""Shared test helpers: data folders, DuckDB views, result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

PROJECT_TABLES = ("race_payloads", "event_schedule", "session_results", "laps", "weather",
                  "samples")


def data_root(name: str) -> str:
    """A data folder (sf0.001, sf0.01, sf0.1 or odd) below TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def duckdb_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_bag(actual_rows, expected_rows, limit: int = 10) -> None:
    a, e = bag(actual_rows), bag(expected_rows)
    if a == e:
        return
    extra = list((a - e).elements())[:limit]
    missing = list((e - a).elements())[:limit]
    raise AssertionError(
        f"rows differ: {sum(a.values())} actual vs {sum(e.values())} expected\n"
        f"unexpected: {extra}\nmissing: {missing}")
