"""Tolerant parsing of text columns.

Exports often carry text where numbers, flags and times belong, with empty
fields and the odd invalid value. These expressions turn such text into typed
values and give NULL for anything that does not parse, so a load never fails
on one bad row even with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'MM/dd/yyyy hh:mm:ss AM': month first, four-digit year, 12-hour clock.
US_TIMESTAMP = "MM/dd/yyyy hh:mm:ss a"
# '5-Jan-01': day, English three-letter month, two-digit year.
DAY_MONTH_YY = "d-MMM-yy"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_number(col: Column | str, type_name: str) -> Column:
    """Text to a number of ``type_name``; NULL for empty text, words or a fraction for an integer.

    Casts to floating point also take words such as 'NaN' and Java's type suffixes as in '12d'; those give NULL too.
    """
    plain = _c(col).rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    return F.when(plain, _c(col).try_cast(type_name))


def to_flag(col: Column | str, true_text: str = "true") -> Column:
    """True exactly when the text equals ``true_text``; false otherwise, NULL and empty included."""
    return F.coalesce(_c(col) == F.lit(true_text), F.lit(False))


def to_timestamp_or_null(col: Column | str, pattern: str = US_TIMESTAMP) -> Column:
    """Text in ``pattern`` to a timestamp in the session zone; NULL if it does not match."""
    return F.try_to_timestamp(_c(col), F.lit(pattern))


def two_digit_year(col: Column | str, pivot: int = 2049, pattern: str = DAY_MONTH_YY) -> Column:
    """The year of a date written with a two-digit year, as an int.

    Spark reads 'yy' as 2000-2099; years above ``pivot`` move back a century,
    so with the default '99' is 1999 and '00' is 2000. Surrounding spaces are
    ignored; empty text or an impossible date gives NULL.
    """
    parsed = F.try_to_timestamp(F.trim(_c(col)), F.lit(pattern))
    year = F.year(parsed)
    return F.when(year > pivot, year - 100).otherwise(year).cast("int")


def epoch_seconds(col: Column | str, pattern: str = US_TIMESTAMP) -> Column:
    """Text to whole seconds since the epoch (NULL when invalid)."""
    return F.unix_seconds(to_timestamp_or_null(col, pattern))


def format_epoch_seconds(col: Column | str, pattern: str = US_TIMESTAMP) -> Column:
    """Whole seconds since the epoch back to text in ``pattern``."""
    return F.from_unixtime(_c(col), pattern)


def epoch_millis_to_timestamp(col: Column | str) -> Column:
    """Milliseconds since 1970-01-01 UTC to a timestamp, keeping the fraction of a second."""
    return F.timestamp_millis(_c(col))
