"""Set operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(*dfs: DataFrame, by_name: bool = True) -> DataFrame:
    """Concatenate tables keeping duplicates; columns are matched by name.

    Matching by name protects against readers that order columns differently
    (JSON inference sorts them). ``by_name=False`` matches by position.
    """
    if not dfs:
        raise ValueError("union_all needs at least one DataFrame")
    if by_name:
        return reduce(lambda a, b: a.unionByName(b), dfs)
    return reduce(lambda a, b: a.union(b), dfs)
