"""Column expressions that turn received text into typed values.

Every function takes and returns a ``Column`` and is a native Spark
expression, so cleaning stays inside whole-stage code generation. ANSI mode
makes a plain ``cast`` raise on bad text, so lenient conversions go through a
shape check (``rlike``) followed by ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as text: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Words such as NaN or Infinity, and
# suffixes such as 1d, are not numbers here even though try_cast accepts them.
NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# A plain decimal: optional sign, digits, optional dot and digits.
PLAIN_DECIMAL = r"^[+-]?\d+(\.\d+)?$"

# ISO date-time text: date, T or space, time with optional seconds and
# fraction, optional zone (Z or an offset).
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$"
ISO_OFFSET = r"(Z|[+-]\d{2}:?\d{2})$"

# Dotted day.month.year, day and month with one or two digits.
DOTTED_DATE = r"^\d{1,2}\.\d{1,2}\.\d{4}$"
DOTTED_MINUTE = r"^(\d{1,2}\.\d{1,2}\.\d{4}) (\d{1,2}):(\d{2})$"

# Leading or trailing Unicode white space (spaces, tabs, newlines, no-break
# spaces and the other White_Space characters).
EDGE_SPACE = r"(?U)^\s+|\s+$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """NULL or the empty string."""
    c = _c(c)
    return c.isNull() | (c == "")


def is_number_text(c) -> Column:
    """True for text shaped like a number (see NUMBER_TEXT)."""
    return _c(c).rlike(NUMBER_TEXT)


def number(c, dtype: str = "double") -> Column:
    """Missing or malformed number -> NULL."""
    c = _c(c)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast(dtype))


def number_or_zero(c, dtype: str = "double") -> Column:
    """Missing or malformed number -> 0."""
    return F.coalesce(number(c, dtype), F.lit(0).cast(dtype))


def blank_as_zero(c, dtype: str = "double") -> Column:
    """Missing or empty -> 0; malformed text -> NULL, to be rejected with
    :func:`bad_number`."""
    c = _c(c)
    return F.when(is_blank(c), F.lit(0).cast(dtype)).otherwise(number(c, dtype))


def bad_number(c) -> Column:
    """True for text that is neither missing, empty, nor a number."""
    c = _c(c)
    return ~is_blank(c) & ~c.rlike(NUMBER_TEXT)


def plain_decimal(c, dtype: str = "double") -> Column:
    """NULL or empty -> 0; a plain decimal -> its value; anything else NULL."""
    c = _c(c)
    return F.when(is_blank(c), F.lit(0).cast(dtype)).when(c.rlike(PLAIN_DECIMAL), c.try_cast(dtype))


def bad_plain_decimal(c) -> Column:
    """True for text that is neither missing, empty, nor a plain decimal."""
    c = _c(c)
    return ~is_blank(c) & ~c.rlike(PLAIN_DECIMAL)


def nullable_int(c) -> Column:
    """Whole part of a number, NULL kept. Text such as '480.0' gives 480 and
    '3.9' gives 3; a double 17.9 gives 17."""
    c = _c(c)
    as_decimal = F.when(c.cast("string").rlike(NUMBER_TEXT), c.cast("string").try_cast("decimal(38,9)"))
    return as_decimal.try_cast("int")


def decimal_half_up(c, precision: int, scale: int) -> Column:
    """Number text to ``decimal(precision, scale)`` rounded half up; bad -> NULL."""
    return number(_c(c).cast("string"), f"decimal({precision},{scale})")


def flag(c) -> Column:
    """True only for the exact text 'true'; anything else, NULL included, false."""
    return F.coalesce(_c(c) == "true", F.lit(False))


def default_text(c, value: str, blank: bool = False) -> Column:
    """Replace NULL (and, with ``blank``, the empty string) by ``value``."""
    c = _c(c)
    if blank:
        c = F.nullif(c, F.lit(""))
    return F.coalesce(c, F.lit(value))


def strip(c, missing=None) -> Column:
    """Remove surrounding white space; NULL or empty becomes ``missing``.
    White space only becomes ''."""
    c = _c(c)
    stripped = F.regexp_replace(c, EDGE_SPACE, "")
    missing_col = F.lit(missing).cast("string")
    return F.when(is_blank(c), missing_col).otherwise(stripped)


def dotted_date(c) -> Column:
    """'d.M.yyyy' text (one or two digit day and month) to a date; bad -> NULL."""
    c = _c(c)
    return F.when(c.rlike(DOTTED_DATE), F.try_to_date(c, "d.M.yyyy"))


def dotted_minute(c) -> Column:
    """'d.M.yyyy H:mm' text to a wall-clock timestamp; bad -> NULL."""
    c = _c(c)
    day = F.try_to_date(F.regexp_extract(c, DOTTED_MINUTE, 1), "d.M.yyyy")
    hour = F.regexp_extract(c, DOTTED_MINUTE, 2).try_cast("int")
    minute = F.regexp_extract(c, DOTTED_MINUTE, 3).try_cast("int")
    valid = c.rlike(DOTTED_MINUTE) & day.isNotNull() & (hour < 24) & (minute < 60)
    return F.when(valid, day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour, minute, F.lit(0)))


def iso_local(c) -> Column:
    """ISO text to the wall-clock time written in it (an offset is dropped);
    bad -> NULL."""
    c = _c(c)
    return F.when(c.rlike(ISO_DATETIME), c.try_cast("timestamp_ntz"))


def iso_instant(c) -> Column:
    """ISO text with an offset to an instant; bad -> NULL."""
    c = _c(c)
    return F.when(c.rlike(ISO_DATETIME), c.try_cast("timestamp"))


def iso_offset_minutes(c) -> Column:
    """Offset written in ISO text, in minutes (+05:00 gives 300, Z gives 0);
    NULL when the text does not parse."""
    c = _c(c)
    zone = F.regexp_extract(c, ISO_OFFSET, 1)
    digits = F.regexp_replace(zone, ":", "")
    sign = F.when(digits.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    minutes = sign * (F.substring(digits, 2, 2).try_cast("int") * 60 + F.substring(digits, 4, 2).try_cast("int"))
    value = F.when(zone == "Z", F.lit(0)).when(zone != "", minutes)
    return F.when(iso_instant(c).isNotNull(), value)


def truncate_ms(t) -> Column:
    """A wall-clock timestamp truncated to milliseconds, independent of the
    session time zone."""
    t = _c(t)
    extra_us = F.date_format(t, "SSSSSS").cast("int") % 1000
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), extra_us.cast("decimal(18,6)") / 1_000_000)


def bounded_time(c) -> Column:
    """ISO local text to a wall-clock time truncated to milliseconds. Empty,
    unparseable, the year-1 sentinel or a year outside 1753-9999 -> NULL."""
    t = iso_local(c)
    return F.when(F.year(t).between(1753, 9999), truncate_ms(t))


def utc_hour(instant) -> Column:
    """Start of the UTC hour holding an instant, whatever the session time
    zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_c(instant)) / 3600) * 3600)


def utc_day(instant) -> Column:
    """The UTC day holding an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(instant)) / 86400).cast("int"))


def date_prefix(c) -> Column:
    """The first ten characters read as a date, with no zone shift."""
    head = F.substring(_c(c), 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def iso_date(c) -> Column:
    """ISO date text (optionally followed by a time) to a date; bad -> NULL."""
    return date_prefix(c)


def uuid_key(c) -> Column:
    """Ids compare regardless of case: store them lower-cased."""
    return F.lower(_c(c))


def join_list(c, sep: str = ", ") -> Column:
    """Join the non-empty items of a list; no items -> ''."""
    return F.coalesce(F.array_join(F.array_remove(_c(c), ""), sep), F.lit(""))


def end_of_day(day) -> Column:
    """23:59:59 on the given date, as a wall-clock timestamp."""
    return _c(day).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(23), F.lit(59), F.lit(59))


def window_bounds(day, kind: str) -> tuple[Column, Column]:
    """Request windows relative to a run day: ``day`` (day, day + 1),
    ``trailing`` (1,461 days back to one day ahead), ``since_2022`` and
    ``end_of_day`` (the instant 23:59:59)."""
    d = _c(day)
    if kind == "day":
        return d, F.date_add(d, 1)
    if kind == "trailing":
        return F.date_sub(d, 1461), F.date_add(d, 1)
    if kind == "since_2022":
        return F.lit("2022-01-01").cast("date"), F.date_add(d, 1)
    if kind == "end_of_day":
        return end_of_day(d), end_of_day(d)
    raise ValueError(kind)


def dotted(day) -> Column:
    """Format a date as dd.MM.yyyy, the form report requests use."""
    return F.date_format(_c(day), "dd.MM.yyyy")
