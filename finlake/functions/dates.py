"""Calendar helpers shared by the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = str | dt.date


def as_date(value: DateLike) -> dt.date:
    """Accept a date or ISO text and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def day_of(c: Column | str) -> Column:
    """Calendar date of a timestamp (wall-clock for TIMESTAMP_NTZ)."""
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def month_of(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(day_of(c), "month")


def date_spine(spark, start: DateLike, end: DateLike, name: str = "day"):
    """One row per calendar day from ``start`` through ``end`` inclusive; empty when start > end.

    The row count is bounded by the range, never by the data, so it is safe to broadcast.
    """
    s, e = as_date(start), as_date(end)
    return spark.range(1).select(
        F.explode(
            F.when(
                F.lit(s) <= F.lit(e),
                F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY")),
            )
        ).alias(name)
    )
