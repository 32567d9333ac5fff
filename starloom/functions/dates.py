"""Date keys and timestamp arithmetic.

Timestamps are ``timestamp_ntz`` values interpreted as UTC. Nothing here depends on the session
time zone, so results are consistent across clusters and daylight saving time transitions.
"""

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_END_DATE = date(2099, 12, 31)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range."""

    first: date
    last: date

    def holds(self, date_col: str) -> Column:
        """Check whether the date column falls within the range."""
        return F.expr(f"{date_col} BETWEEN DATE'{self.first}' AND DATE'{self.last}'")

    def holds_key(self, key_col: str) -> Column:
        """Check whether the yyyymmdd date key column falls within the range."""
        return F.expr(f"{key_col} BETWEEN {self.first:%Y%m%d} AND {self.last:%Y%m%d}")

    def month_number(self, date_col: str) -> Column:
        """Return the date column's 1-based month index relative to the start of the range."""
        return (
            (F.year(date_col) - self.first.year) * 12
            + F.month(date_col)
            - self.first.month
            + 1
        )

    @property
    def months(self) -> int:
        """The number of calendar months that overlap the range."""
        return (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )


CALENDAR_RANGE = DateRange(date(1990, 1, 1), date(2030, 12, 31))


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def date_key(date_col: str) -> Column:
    """Convert a date to an integer yyyymmdd date key, preserving nulls."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def from_date_key(key_col: str) -> Column:
    """Convert an integer yyyymmdd date key to a date."""
    return F.expr(
        f"make_date({key_col} DIV 10000, {key_col} DIV 100 % 100, {key_col} % 100)"
    )


def floor_time(ts_col: str, minutes: int = 1) -> Column:
    """Round a timestamp down to a multiple of ``minutes``, which must divide an hour evenly."""
    if minutes < 1 or 60 % minutes:
        raise ValueError(f"{minutes} minutes do not divide an hour")
    remainder = f"make_dt_interval(0, 0, minute({ts_col}) % {minutes}, extract(SECOND FROM {ts_col}))"
    return F.expr(f"{ts_col} - {remainder}")


def elapsed_ms(start_col: str, end_col: str) -> Column:
    """Return the milliseconds from ``start_col`` to ``end_col`` as an exact decimal."""
    return F.expr(f"CAST({end_col} - {start_col} AS DECIMAL(20, 6)) * 1000")


def explode_minutes(start: datetime | None, count: int) -> Column:
    """Generate one row for each of ``count`` minutes, from ``start`` truncated to the minute.

    Produces no rows if ``start`` is None.
    """
    first_minute = timestamp_literal(start and start.replace(second=0, microsecond=0))
    step = F.expr("INTERVAL 1 MINUTE")
    return F.explode(F.sequence(first_minute, first_minute + step * (count - 1), step))
