"""Calendar expressions over the ``date`` column, which may be a date or a timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    to_date,
    trunc,
    unix_date,
    unix_micros,
)

WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

_SECONDS_PER_DAY = 24 * 3600


def epoch_day(col_name: str = "date") -> Column:
    """Return the number of whole days since 1970-01-01."""
    return unix_date(to_date(col_name))


def exact_epoch_day(col_name: str, dtype: str) -> Column:
    """Return fractional days since 1970-01-01 for a column of type ``dtype``."""
    if dtype == "date":
        return epoch_day(col_name)
    if dtype == "timestamp":
        return unix_micros(col_name) / (_SECONDS_PER_DAY * 1e6)
    seconds = (col(col_name) - expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
        "decimal(24, 6)"
    )
    return seconds.cast("double") / _SECONDS_PER_DAY


def month_start() -> Column:
    """Return the first day of the month."""
    return trunc("date", "month")


def weekday_name(weekday: Column) -> Column:
    """Return the full English name for a weekday index (Monday is 0)."""
    return get(lit(WEEKDAYS), weekday)
