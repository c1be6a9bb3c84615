"""Calendar arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    date_format,
    date_from_unix_date,
    floor,
    last_day,
    lit,
    timestamp_seconds,
    to_date,
    unix_date,
    unix_seconds,
)

HOUR = 3600
DAY = 24 * HOUR


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month as YYYYMM, the format used to label archives and caches."""
    return date_format(utc_date(timestamp), "yyyyMM")


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / HOUR) * HOUR)


def is_month_end(timestamp: Column | str) -> Column:
    """Check whether a timestamp falls on the last day of its month, when crawls are scheduled."""
    day = utc_date(timestamp)
    return day == last_day(day)


def _midnight(day: Column) -> Column:
    return timestamp_seconds(unix_date(day).cast("bigint") * DAY)


def scheduled_time(month: Column) -> Column:
    """Return the scheduled run time for a YYYYMM month: 00:00 UTC on its last day."""
    return _midnight(last_day(to_date(month, "yyyyMM")))


def month_start(month: str, later: int = 0) -> Column:
    """Return the start timestamp of a YYYYMM month, offset by `later` months."""
    return _midnight(add_months(to_date(lit(month), "yyyyMM"), later))


def in_month(time_col: str, month: str) -> Column:
    """Check whether a timestamp is in a YYYYMM month. The range predicate allows file skipping."""
    return (col(time_col) >= month_start(month)) & (
        col(time_col) < month_start(month, later=1)
    )


def collect_distinct_months(df: DataFrame, time_col: str) -> list[str]:
    """Collect the distinct YYYYMM months of a timestamp column, in ascending order."""
    return sorted(
        month for (month,) in df.select(utc_month(time_col)).distinct().collect()
    )
