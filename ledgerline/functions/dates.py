"""Date and time parsing as column expressions.

Patterns use Spark's datetime syntax with single-letter fields, which accept
one or two digits. Each pattern is paired with the text shape it may match so
that only one- or two-digit fields and four-digit years are accepted and the
whole text must match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wallet statement date patterns, in the order they are tried, each with the
# text shape it accepts.
WALLET_DATE_PATTERNS: list[tuple[str, str]] = [
    ("yyyy-M-d H:m:s", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"),
    ("d/M/yyyy H:m:s", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"),
    ("M/d/yyyy H:m", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}$"),
    ("d/M/yyyy H:m", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}$"),
]

# Agent statement times, e.g. 2024/12/31 8:4:44.
AGENT_DATE_PATTERN = ("yyyy/M/d H:m:s", r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$")

# Wallet workbook times, e.g. 2023-01-02 12:18.
WORKBOOK_DATE_PATTERN = ("yyyy-M-d H:m", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}$")

# Day-only patterns used for scanned statements (first 10 characters).
SCAN_DATE_PATTERNS: list[tuple[str, str]] = [
    ("d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    ("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
]

KIGALI = "Africa/Kigali"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column, pattern: tuple[str, str]) -> Column:
    """Wall-clock timestamp of text in one pattern, null when it does not fit."""
    fmt, shape = pattern
    text = _c(c)
    parsed = F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")
    return F.when(text.rlike(shape), parsed)


def parse_date(c: str | Column, pattern: tuple[str, str]) -> Column:
    fmt, shape = pattern
    text = _c(c)
    return F.when(text.rlike(shape), F.try_to_date(text, fmt))


def first_date(c: str | Column, patterns: list[tuple[str, str]]) -> Column:
    """Date of the first pattern that fits the text (per value)."""
    return F.coalesce(*[parse_date(c, p) for p in patterns])


def is_blank(c: str | Column) -> Column:
    text = _c(c)
    return text.isNull() | (F.trim(text) == "")


_OFFSET = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"


def offset_to_wall_time(c: str | Column, zone: str = KIGALI) -> Column:
    """Wall-clock time in ``zone`` of an ISO time carrying an offset ('Z' is UTC),
    fraction of a second dropped. Independent of the session time zone."""
    text = _c(c)
    offset = F.regexp_extract(text, _OFFSET, 1)
    local = F.regexp_replace(text, _OFFSET, "").try_cast("timestamp_ntz")
    source = F.when(offset == "Z", F.lit("UTC")).otherwise(offset)
    converted = F.convert_timezone(source, F.lit(zone), local)
    return F.when(offset != "", F.date_trunc("second", converted).cast("timestamp_ntz"))


def epoch_to_wall_time(c: str | Column, zone: str = KIGALI) -> Column:
    """Wall-clock time in ``zone`` of epoch seconds, whole seconds."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = F.timestamp_add("SECOND", _c(c).try_cast("bigint"), epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
