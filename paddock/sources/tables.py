"""Scans of the landed session tables.

Each table lives at ``{root}/{name}.parquet``. Scans select columns by name so
that only those columns are read, and keep filters declarative so Catalyst
pushes them into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SESSION_TABLES = ("session_results", "laps", "weather", "samples")
ALL_TABLES = ("race_payloads", "event_schedule", *SESSION_TABLES)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one landed table, optionally projected to ``columns``."""
    if name not in ALL_TABLES:
        raise ValueError(f"unknown table {name!r}")
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def scan_session_tables(spark: SparkSession, root: str, table: str,
                        session_type: str | None = None,
                        columns: Sequence[str] | None = None) -> DataFrame:
    """Read one session table, limited to one session type when given.

    The session-type filter is pushed into the Parquet scan.
    """
    if table not in SESSION_TABLES:
        raise ValueError(f"unknown session table {table!r}")
    df = read_table(spark, root, table)
    if session_type is not None:
        df = df.filter(F.col("session_type") == session_type)
    return df.select(*columns) if columns else df

