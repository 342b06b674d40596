"""Date and period expressions.  All keys are DATE columns; the session runs in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_date(col: Column | str) -> Column:
    """Parse text that is exactly a valid yyyy-MM-dd date; anything else gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c.cast("string"), "yyyy-MM-dd")


def week_start_sunday(col: Column | str) -> Column:
    """The Sunday on or before the date (dayofweek: 1 = Sunday)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_sub(c, F.dayofweek(c) - 1)


def month_start(col: Column | str) -> Column:
    """First day of the month as a DATE."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def quarter_start(year: Column, quarter: Column) -> Column:
    """First day of quarter ``quarter`` (1..4) of ``year``."""
    return F.make_date(year, (quarter - 1) * 3 + 1, F.lit(1))


def epoch_to_date(col: Column | str) -> Column:
    """UTC calendar date of epoch seconds, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(c / 86400).cast("int"))
