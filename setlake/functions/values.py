"""Numeric, monetary and datetime expressions that are independent of ANSI mode and session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

PRICE_TYPE = "decimal(10,2)"
MONEY_TOTAL_TYPE = "decimal(20,2)"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def positive_or_null(col_name: str) -> Column:
    """Return the value if positive, else null. Zeros are placeholders and negatives are data entry errors."""
    return when(F.col(col_name) > 0, F.col(col_name))


def total(col: Column | str) -> Column:
    """Sum a column, returning zero instead of null when there are no non-null values."""
    return coalesce(F.sum(col), lit(0))


def sum_money(col: Column | str) -> Column:
    return total(col).cast(MONEY_TOTAL_TYPE)


def all_not_null(*col_names: str) -> Column:
    """Check whether all the given columns are non-null."""
    condition = lit(True)
    for col_name in col_names:
        condition &= F.col(col_name).isNotNull()
    return condition


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ASCII digits with an optional minus sign as ``data_type``; null if malformed or out of range."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(data_type))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-mm-dd`` string; null if malformed or not a valid calendar date."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def utc_date(timestamp_col: str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp_col) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
