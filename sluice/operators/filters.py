"""Row selection and routing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_field_equals(df: DataFrame, value: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows where at least one of ``cols`` (default: all) equals ``value`` exactly.

    Case and spaces count; NULL never matches. The test is an OR of plain
    equalities, which Parquet scans can use to skip row groups.
    """
    cols = list(cols) if cols is not None else df.columns
    pred = reduce(lambda a, b: a | b, [F.col(c) == F.lit(value) for c in cols])
    return df.filter(F.coalesce(pred, F.lit(False)))


def route(df: DataFrame, routes: Mapping[str, Column]) -> dict[str, DataFrame]:
    """One filtered DataFrame per named predicate; unmatched rows go nowhere.

    Callers that write several routes of one input should persist it first so
    the source is read once.
    """
    return {name: df.filter(F.coalesce(pred, F.lit(False))) for name, pred in routes.items()}


def route_column(routes: Mapping[str, Column]) -> Column:
    """Name of the first route whose predicate holds, else NULL."""
    expr = None
    for name, pred in routes.items():
        expr = F.when(pred, F.lit(name)) if expr is None else expr.when(pred, F.lit(name))
    return expr


def tag_routes(df: DataFrame, routes: Mapping[str, Column], name: str = "route") -> DataFrame:
    """Add the route name as a column and keep routed rows only (one pass)."""
    return df.withColumn(name, route_column(routes)).filter(F.col(name).isNotNull())
