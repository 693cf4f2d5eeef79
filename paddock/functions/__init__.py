"""Column expressions: text rendering, duration parsing and sentinels."""

from paddock.functions.text import (
    blank_to_zero,
    default_missing_time,
    format_duration,
    format_lap_time,
    is_blank,
    lap_text_to_ms,
    number_to_int,
    plain_text,
    position_change,
    season_of,
    strip_utc_suffix,
    to_date,
    to_int,
)

__all__ = [
    "blank_to_zero", "default_missing_time", "format_duration", "format_lap_time",
    "is_blank", "lap_text_to_ms", "number_to_int", "plain_text", "position_change",
    "season_of", "strip_utc_suffix", "to_date", "to_int",
]
