"""Source timestamp parsing and date dimension keys.

Source timestamps use the format ``M/d/yyyy H:mm`` in UTC, with optional leading zeros. Matching
strings are rearranged into ISO order and cast, so the result is independent of the session time
zone and parser policy. Malformed strings and invalid dates return null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    make_date,
    month,
    replace,
    substring,
    substring_index,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

SOURCE_TIMESTAMP_PATTERN = r"^\d\d?/\d\d?/(?!0000)\d{4} (?:[01]?\d|2[0-3]):[0-5]\d\z"
SECONDS_PER_DAY = 86_400
# Partition column for order line and fact tables: yyyyMM, or 0 if the order date is missing.
MONTH_KEY = "order_month_key"


def parse_source_date(timestamp_str: Column) -> Column:
    """Parse the UTC date from a source timestamp string."""
    year = substring(substring_index(timestamp_str, "/", -1), 1, 4)
    month_and_day = replace(substring_index(timestamp_str, "/", 2), lit("/"), lit("-"))
    iso_date = concat(year, lit("-"), month_and_day)
    return when(
        timestamp_str.rlike(SOURCE_TIMESTAMP_PATTERN), iso_date.try_cast("date")
    )


def parse_source_timestamp(timestamp_str: Column, date: Column) -> Column:
    """Parse a source timestamp, relying on :func:`parse_source_date` for the date and validation."""
    hour, minute = (
        substring(timestamp_str, start, 2).try_cast("int") for start in (-5, -2)
    )
    midnight_seconds = unix_date(date).cast("bigint") * SECONDS_PER_DAY
    return timestamp_seconds(midnight_seconds + hour * 3600 + minute * 60)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def date_key(date: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return (month_key(date) * 100 + dayofmonth(date)).cast("bigint")


def date_of_key(key: Column) -> Column:
    """Convert a yyyyMMdd integer key to a date."""
    return make_date(floor(key / 10_000), floor(key / 100) % 100, key % 100)


def month_key(date: Column | str) -> Column:
    """Convert a date to a yyyyMM integer key."""
    return F.year(date) * 100 + month(date)


def year_month(date: Column | str) -> Column:
    """Format a date as a yyyy-MM string."""
    return date_format(date, "yyyy-MM")


def month_index(date: Column | str) -> Column:
    """Return a sequential month index, where consecutive months differ by one."""
    return F.year(date) * 12 + month(date) - 1
