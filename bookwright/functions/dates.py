"""Date and time expressions that are independent of the session and system time zones."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(timezone.utc).date()


def month_end_before(base_date: date, months: int = 1) -> date:
    """Return the last day of the month that is ``months`` months before ``base_date``."""
    return shift_months(base_date, 1 - months) - timedelta(days=1)


def month_start_datetime(base_date: date) -> datetime:
    """Return midnight on the first day of the month containing ``base_date``."""
    return datetime(base_date.year, base_date.month, 1)


def moment(timestamp: datetime) -> Column:
    """Convert a datetime to a ``TIMESTAMP_NTZ`` literal in UTC. Naive datetimes are assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def truncate_to_month(date_column: str) -> Column:
    """Truncate a date column to the first day of the month."""
    return F.trunc(date_column, "month")


def shift_months(base_date: date, months: int) -> date:
    """Return the first day of the month that is ``months`` months after ``base_date``, or before it if negative."""
    year, month_index = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(year, month_index + 1, 1)
