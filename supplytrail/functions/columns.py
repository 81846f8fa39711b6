"""Column expressions shared by the jobs.

All of them are Spark built-ins, so they stay inside whole-stage code generation. Time arithmetic
goes through ``unix_micros`` so that results do not depend on the session time zone.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Quantities are summed as decimals so that credits and corrections cancel to an exact zero;
# ten fractional digits hold any double that came from a two-decimal source value.
EXACT = T.DecimalType(30, 10)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_key(prefix: str, key: str | Column) -> Column:
    """Event id such as ``compra-17``: a stage prefix followed by the id in decimal."""
    return F.concat(F.lit(prefix), col_of(key).cast("string"))


def month_start(date: str | Column) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(col_of(date), "month")


def month_bucket(date: str | Column) -> Column:
    """Month of a date as the integer yyyymm, for partition folders."""
    d = col_of(date)
    return F.year(d) * 100 + F.month(d)


def trace_key(item: str | Column, date: str | Column) -> Column:
    """Trace id such as ``GUA-M-2026-08``: item code, a dash, and the month as yyyy-MM."""
    return F.concat(col_of(item), F.lit("-"), F.date_format(col_of(date), "yyyy-MM"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Signed hours from ``earlier`` to ``later`` as a double."""
    diff = F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))
    return diff.cast("double") / F.lit(float(MICROS_PER_HOUR))


def exact(c: str | Column) -> Column:
    """A quantity as an exact decimal for summing."""
    return col_of(c).cast(EXACT)


def exact_sum(c: str | Column) -> Column:
    """Exact sum of a quantity column, returned as a double; 0 when there is no row."""
    return F.coalesce(F.sum(exact(c)), F.lit(0).cast(EXACT)).cast("double")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, and 0 when the denominator is 0."""
    n, d = col_of(num).cast("double"), col_of(den).cast("double")
    return F.when(d == 0, F.lit(0.0)).otherwise(n / d)


def peppered_hash(value: str | Column, pepper: str | Column) -> Column:
    """Lower-case hex SHA-256 of the value's UTF-8 bytes followed directly by the pepper."""
    return F.sha2(F.concat(col_of(value), col_of(pepper)), 256)


def is_blank(c: str | Column) -> Column:
    """True for null, empty or space-only text."""
    return col_of(c).isNull() | (F.trim(col_of(c)) == F.lit(""))


def text_or_null(c: str | Column) -> Column:
    """A value rendered as text for change reports; null stays null."""
    return col_of(c).cast("string")


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each value; Spark has no built-in for it."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def code_key(code: str | Column) -> Column:
    """Comparable form of an item code: trimmed, upper-cased and in Unicode NFC."""
    return nfc(F.upper(F.trim(col_of(code))))
