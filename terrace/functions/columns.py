"""Reusable column expressions.

Everything here compiles to JVM expressions, so it stays inside whole-stage code generation
and is pushed down or pruned by Catalyst like any built-in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Text accepted as a 64-bit integer: an optional sign and digits, nothing else (no spaces).
INT64_PATTERN = r"^[+-]?[0-9]+\z"
# Accepted date spellings: ISO year-month-day and US month/day/year, both zero-padded.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def batch_date(batch_id: Column | str) -> Column:
    """Date encoded as the trailing YYYYMMDD of a batch id such as ``daily_20240131``."""
    digits = F.regexp_extract(_col(batch_id), r"([0-9]{8})$", 1)
    return F.to_date(F.try_to_timestamp(F.when(digits != "", digits), F.lit("yyyyMMdd")))


def parse_int64(text: Column | str) -> Column:
    """Text as a 64-bit integer: sign and digits only, in range; anything else is NULL."""
    t = _col(text)
    return F.when(t.rlike(INT64_PATTERN), t.try_cast("bigint"))


def parse_date_iso(text: Column | str) -> Column:
    """A valid calendar date written yyyy-MM-dd, else NULL."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd"))))


def parse_date_flexible(text: Column | str) -> Column:
    """A valid date written yyyy-MM-dd or MM/dd/yyyy, else NULL."""
    t = _col(text)
    us = F.when(t.rlike(US_DATE_PATTERN), F.to_date(F.try_to_timestamp(t, F.lit("MM/dd/yyyy"))))
    return F.coalesce(parse_date_iso(t), us)


def null_safe_differs(left: list[Column], right: list[Column]) -> Column:
    """True when two tuples differ, comparing exactly with NULL equal to NULL.

    A NULL right-hand tuple (no predecessor) counts as different.
    """
    return ~F.struct(*left).eqNullSafe(F.struct(*right))


def normalized(text: Column | str) -> Column:
    """Lower-cased text without leading or trailing spaces, for coded values like statuses."""
    return F.lower(F.trim(_col(text)))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name trimmed and joined by one space; one alone if the other is NULL."""
    f, la = _col(first), _col(last)
    return F.when(f.isNull() & la.isNull(), F.lit(None).cast("string")).otherwise(F.concat_ws(" ", F.trim(f), F.trim(la)))
