"""Date ranges and local calendar fields, independent of the session time zone."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
)

from martloom.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


@dataclass(frozen=True)
class DateRange:
    """Inclusive date range from ``first`` to ``last``. An omitted bound leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def through_today(cls, today: date, lookback_days: int) -> Self:
        """Return a range covering today, which may be incomplete, and the preceding ``lookback_days`` days."""
        return cls(today - timedelta(lookback_days), today)

    @classmethod
    def through_yesterday(cls, today: date, days: int) -> Self:
        """Return a range of ``days`` complete days ending yesterday."""
        return cls(today - timedelta(days), today - timedelta(1))

    @classmethod
    def since(cls, today: date, lookback_days: int) -> Self:
        return cls(today - timedelta(lookback_days))

    def holds(self, date_col: ColumnOrName = "event_date") -> Column:
        """Build a range predicate, comparing against literals to enable partition and row group pruning."""
        date_col = as_column(date_col)
        start_condition = date_col >= self.first if self.first else lit(True)
        return (
            start_condition & (date_col <= self.last) if self.last else start_condition
        )


def _wall_clock_seconds(timestamp: ColumnOrName, time_zone: str) -> Column:
    return unix_seconds(from_utc_timestamp(timestamp, time_zone))


def local_date(timestamp: ColumnOrName, time_zone: str) -> Column:
    return date_from_unix_date(
        floor(_wall_clock_seconds(timestamp, time_zone) / SECONDS_PER_DAY).cast("int")
    )


def local_hour(timestamp: ColumnOrName, time_zone: str) -> Column:
    return (
        pmod(_wall_clock_seconds(timestamp, time_zone), SECONDS_PER_DAY)
        / SECONDS_PER_HOUR
    ).cast("int")


def week_start_date(date_col: ColumnOrName) -> Column:
    return trunc(date_col, "week")


def utc_midnight(date_col: ColumnOrName) -> Column:
    return timestamp_seconds(unix_date(date_col).cast("long") * SECONDS_PER_DAY)
