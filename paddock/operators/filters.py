"""Row filters and by-name projections."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def championship_rounds(schedule: DataFrame, start: int, end: int) -> DataFrame:
    """Events of seasons in ``[start, end)`` with ``RoundNumber > 0``.

    Round 0 (pre-season testing) is dropped; the last round of each season is
    kept. Both predicates are pushed into the scan.
    """
    return schedule.filter((F.col("season_year") >= start) & (F.col("season_year") < end)
                           & (F.col("RoundNumber") > 0))


def _as_date(watermark) -> _dt.date | None:
    if watermark is None or isinstance(watermark, _dt.date):
        return watermark
    return _dt.date.fromisoformat(str(watermark))


def after_watermark(df: DataFrame, date_col: str, watermark) -> DataFrame:
    """Rows dated strictly after ``watermark``; a null watermark keeps all.

    The watermark is a literal, so the comparison reaches the scan when
    ``date_col`` is a stored column.
    """
    wm = _as_date(watermark)
    if wm is None:
        return df
    return df.filter(F.col(date_col) > F.lit(wm))


# Laps source columns and their telemetry names.
LAP_LAYOUT = [
    ("DriverNumber", "car_no"), ("LapTime", "lap_time"), ("LapNumber", "lap_no"),
    ("PitOutTime", "time_out"), ("PitInTime", "time_in"), ("Sector1Time", "s1_time"),
    ("Sector2Time", "s2_time"), ("Sector3Time", "s3_time"),
    ("IsPersonalBest", "is_personal_best"), ("Compound", "compound"),
    ("TyreLife", "tyre_life"), ("Stint", "race_stint"), ("Team", "team_name"),
    ("Driver", "driver_identifier"), ("IsAccurate", "is_accurate"),
]


def conform_columns(df: DataFrame, layout: list[tuple[str, str]],
                    keep: list[str] | None = None) -> DataFrame:
    """Keep ``keep`` columns, then rename ``layout`` pairs by name; drop the rest."""
    missing = [src for src, _ in layout if src not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*(keep or []), *[F.col(src).alias(dst) for src, dst in layout])


def conform_lap_columns(laps: DataFrame) -> DataFrame:
    """Laps in the telemetry layout, keyed by session."""
    return conform_columns(laps, LAP_LAYOUT,
                           ["series", "season_year", "race_round", "session_type"])
