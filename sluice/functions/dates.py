"""Dates held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first dates with two-digit day and month and a four-digit year.
DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
DAY_FIRST_FORMAT = "dd/MM/yyyy"

ISO = {"fmt": "yyyy-MM-dd", "shape": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"}
DAY_FIRST_DASHED = {"fmt": "dd-MM-yyyy", "shape": r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"}


def strict_date(col: Column | str, fmt: str = DAY_FIRST_FORMAT,
                shape: str = DAY_FIRST_PATTERN) -> Column:
    """The text as a date when it has exactly the expected shape and is a real
    calendar date ('31/02/2019' and '1/2/2020' give NULL); never raises."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(shape), F.try_to_date(c, fmt))


def iso_date_text(date: Column) -> Column:
    """A date rendered as yyyy-MM-dd text."""
    return F.date_format(date, "yyyy-MM-dd")


def days_between(end: Column, start: Column) -> Column:
    """Signed whole days from ``start`` to ``end``; NULL when either is NULL."""
    return F.datediff(end, start).cast("int")
