"""Calendar arithmetic on date and `timestamp_ntz` columns.

`date_trunc`, `date_format` and `timestampdiff` first convert these timestamps to the session time
zone, which shifts them around DST transitions. The functions here avoid time zone conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    hour,
    lit,
    make_dt_interval,
    sequence,
    to_date,
    trunc,
)

from martkit.functions import ColumnOrName, as_column

# Length of each period as (months, days).
PERIODS = {
    "day": (0, 1),
    "week": (0, 7),
    "month": (1, 0),
    "quarter": (3, 0),
    "year": (12, 0),
}


def start_of(day: date) -> Column:
    """Return midnight at the start of `day`. Comparisons support Parquet predicate pushdown."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def period_start(timestamp: ColumnOrName, period: str) -> Column:
    """Truncate `timestamp` to the start date of its day, week (Monday), month, quarter or year."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {list(PERIODS)}, not {period!r}")
    day = to_date(timestamp)
    return day if period == "day" else trunc(day, period)


def period_dates(start: ColumnOrName, period: str) -> Column:
    """Return an array of all dates in the period that begins on `start`."""
    months, days = PERIODS[period]
    return sequence(start, date_add(add_months(start, months), days - 1))


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate `timestamp` to the hour."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def full_hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole hours from `start` to `end`, negative if `end` is earlier."""
    return (as_column(end) - as_column(start)).cast("interval hour").cast("bigint")


def dates_after(day: ColumnOrName, start_offset: int, end_offset: int) -> Column:
    """Return an array of dates from `start_offset` to `end_offset` days after `day`, inclusive."""
    return sequence(date_add(day, start_offset), date_add(day, end_offset))
