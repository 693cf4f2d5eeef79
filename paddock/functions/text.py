"""Scalar column functions. All are built-in Spark expressions (no UDFs),
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank means empty or only white space, Unicode spaces (tab, no-break space)
# included; (?U) makes Java's \s follow the Unicode White_Space property.
BLANK_PATTERN = r"(?U)^\s*$"

# Sentinels of the exported text layouts.
QUALI_TIME_SENTINEL = "0:00.000"
RESULT_ZERO = "0.0"
TELEMETRY_ZERO = "0"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: Column | str) -> Column:
    """Integer text to int; anything else is null (no ANSI error)."""
    return _c(c).try_cast("int")


def number_to_int(c: Column | str) -> Column:
    """A number given as text ('3' or '3.0') made int; null when not numeric."""
    c = _c(c).cast("string")
    return F.when(c.rlike(r"^\s*[+-]?\d+(\.\d*)?\s*$"), c.try_cast("double").try_cast("int"))


def to_date(c: Column | str) -> Column:
    """'yyyy-MM-dd' text to a date; null when it does not parse."""
    return F.try_to_date(_c(c), "yyyy-MM-dd")


def season_of(date_text: Column | str) -> Column:
    """Season year of a 'yyyy-MM-dd' race date; null when it does not parse."""
    return F.year(to_date(date_text))


def strip_utc_suffix(c: Column | str) -> Column:
    """Remove every 'Z': '15:00:00Z' becomes '15:00:00'."""
    return F.replace(_c(c), F.lit("Z"), F.lit(""))


def default_missing_time(c: Column | str, default: str = QUALI_TIME_SENTINEL) -> Column:
    """Fill an absent time text with the export sentinel, field by field."""
    return F.coalesce(_c(c), F.lit(default))


def lap_text_to_ms(c: Column | str) -> Column:
    """'m:ss.SSS' (or 'h:mm:ss.SSS') duration text to milliseconds.

    Text that is not a duration gives null.
    """
    c = _c(c)
    pattern = r"^(?:(\d+):)?(\d+):(\d{1,2}(?:\.\d{1,3})?)$"
    ok = c.rlike(pattern)
    hours = F.regexp_extract(c, pattern, 1)
    minutes = F.regexp_extract(c, pattern, 2).try_cast("bigint")
    seconds = F.regexp_extract(c, pattern, 3).try_cast("decimal(6,3)")
    hours_ms = F.when(hours == "", F.lit(0)).otherwise(hours.try_cast("bigint")) * 3600000
    ms = hours_ms + minutes * 60000 + (seconds * 1000).cast("bigint")
    return F.when(ok, ms)


def format_duration(ms: Column | str, null_text: str = "") -> Column:
    """Milliseconds to the exported duration text.

    Under an hour 'MM:SS', from one hour up 'H:MM:SS'; then '.ffffff'
    (microseconds) unless the millisecond part is 0. 91447 gives
    '01:31.447000', 90000 gives '01:30', 5636736 gives '1:33:56.736000'.
    A null gives ``null_text``.
    """
    ms = _c(ms).cast("bigint")
    hours = F.floor(ms / 3600000)
    minutes = F.pmod(F.floor(ms / 60000), F.lit(60))
    seconds = F.pmod(F.floor(ms / 1000), F.lit(60))
    frac = F.pmod(ms, F.lit(1000))
    head = F.when(hours > 0, F.format_string("%d:", hours)).otherwise(F.lit(""))
    body = F.format_string("%02d:%02d", minutes, seconds)
    tail = F.when(frac != 0, F.format_string(".%06d", frac * 1000)).otherwise(F.lit(""))
    return F.when(ms.isNull(), F.lit(null_text)).otherwise(F.concat(head, body, tail))


def format_lap_time(ms: Column | str, null_text: str = QUALI_TIME_SENTINEL) -> Column:
    """Milliseconds to 'm:ss.SSS' (91447 gives '1:31.447'); null gives the sentinel."""
    ms = _c(ms).cast("bigint")
    text = F.format_string("%d:%02d.%03d", F.floor(ms / 60000),
                           F.pmod(F.floor(ms / 1000), F.lit(60)), F.pmod(ms, F.lit(1000)))
    return F.when(ms.isNull(), F.lit(null_text)).otherwise(text)


def is_blank(c: Column | str) -> Column:
    """True for empty or white-space-only text; null for null."""
    return _c(c).rlike(BLANK_PATTERN)


def blank_to_zero(c: Column | str, zero: str = RESULT_ZERO) -> Column:
    """Replace blank text with ``zero``; nulls stay null, other text is kept."""
    c = _c(c)
    return F.when(is_blank(c), F.lit(zero)).otherwise(c)


def plain_text(c: Column | str) -> Column:
    """A value as plain text: integers without a fraction, decimals as given."""
    return _c(c).cast("string")


def position_change(start: Column | str, finish_text: Column | str) -> Column:
    """Places gained, as text: start minus finish, a gain is positive.

    A non-numeric finish (such as 'R') gives 'R'; a null finish or start
    gives null. '3.0' counts as 3.
    """
    start, finish_text = _c(start), _c(finish_text)
    finish = number_to_int(finish_text)
    return (F.when(finish_text.isNull(), F.lit(None).cast("string"))
            .when(finish.isNull(), F.lit("R"))
            .when(start.isNull(), F.lit(None).cast("string"))
            .otherwise((start - finish).cast("string")))
