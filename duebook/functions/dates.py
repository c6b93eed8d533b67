"""Calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def calendar_parts(date: Column) -> dict[str, Column]:
    """Return the ``year``, ``month`` and ``quarter`` of a date as a ``withColumns`` mapping."""
    return {
        "year": F.year(date).cast("long"),
        "month": F.month(date).cast("long"),
        "quarter": F.quarter(date).cast("long"),
    }


def month_number(date: Column) -> Column:
    """Return an absolute month index, for month differences that ignore the day of the month."""
    return (F.year(date) * 12 + F.month(date) - 1).cast("long")


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
