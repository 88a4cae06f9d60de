"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_part(col: Column | str, pos: int, length: int) -> Column:
    """Characters ``pos`` .. ``pos + length - 1`` (1-based) of the text.

    Short text gives a short or empty part and NULL stays NULL; nothing is
    parsed, so '1-2-2017' cut at 7..10 gives '17'.
    """
    return F.substring(F.col(col) if isinstance(col, str) else col, pos, length)


def before_first(col: Column | str, sep: str) -> Column:
    """Text before the first ``sep``; the whole text when there is none.

    A leading ``sep`` gives '' and NULL stays NULL.
    """
    return F.substring_index(F.col(col) if isinstance(col, str) else col, sep, 1)


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing space characters only (tabs stay)."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def strip_spaces_tabs(col: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(" \t"))


def is_blank(col: Column | str) -> Column:
    """True for text that is empty or white space only."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"^\s*$")


def flag(predicate: Column) -> Column:
    """1 when the predicate holds, else 0 (NULL counts as not holding)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0)).cast("int")
