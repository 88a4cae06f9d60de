"""Nested data: lifting struct paths, exploding arrays and packed fields,
splitting items into columns, flattening structs and unpivoting them.

Everything here is a generator or projection over built-in expressions, so
Spark fuses it with the scan that feeds it and no row leaves the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.functions.text import strip_spaces_tabs


def expand_once(df: DataFrame, struct: Column, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` plus the fields of ``struct`` as columns, computed once per row.

    The struct passes through a one-element generator. Filters on its fields
    then stay above the generator; without it the optimizer pushes them below
    the projection and evaluates a parsing expression (``from_csv``,
    ``from_json``, ``from_xml``) again for every field a filter mentions. A
    NULL struct gives a row of NULLs, so no row is lost.
    """
    return df.select(*keep, F.inline(F.array(struct)))


def computed_once(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The columns ``cols`` of ``df``, worked out once per row however many conditions read them."""
    return expand_once(df, F.struct(*cols))


def lift_paths(df: DataFrame, paths: Mapping[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Select dotted struct paths as top-level columns named by the mapping keys."""
    return df.select(*keep, *[F.col(path).alias(alias) for alias, path in paths.items()])


def explode_array(df: DataFrame, col: str, alias: str | None = None, *,
                  outer: bool = False, keep_source: bool = False) -> DataFrame:
    """One row per element of array ``col``.

    With ``outer`` a NULL or empty array keeps its row with a NULL element;
    otherwise such rows are dropped.
    """
    gen = F.explode_outer(col) if outer else F.explode(col)
    alias = alias or col
    rest = [c for c in df.columns if keep_source or c != col]
    if alias in rest:
        rest = [c for c in rest if c != alias]
    return df.select(*rest, gen.alias(alias))


def explode_cross(df: DataFrame, cols: Mapping[str, str], *, outer: bool = False) -> DataFrame:
    """Per-row product of independent arrays: one row per combination of one
    element from each array in ``cols`` (array column -> element alias).

    The product is bounded by the sizes of one row's arrays. Without ``outer``
    a row with any NULL or empty array gives no rows.
    """
    out = df
    for col, alias in cols.items():
        out = out.select("*", (F.explode_outer(col) if outer else F.explode(col)).alias(alias))
    return out


def packed_items(col: Column, sep: str) -> Column:
    """Array of the items packed in ``col``, cut at every ``sep``.

    Trailing empty items are kept ('a$' gives 'a' and ''); NULL gives NULL.
    """
    return F.split(col, re.escape(sep), -1)


def explode_packed(df: DataFrame, col: str, sep: str, *, strip: bool = True) -> DataFrame:
    """Replace ``col`` by one row per packed item, in place.

    A NULL field keeps its row with a NULL item. With ``strip`` each item loses
    leading and trailing spaces and tabs.
    """
    item = F.explode_outer(packed_items(F.col(col), sep))
    exploded = df.select(*[c for c in df.columns if c != col], item.alias(col))
    if strip:
        exploded = exploded.withColumn(col, strip_spaces_tabs(F.col(col)))
    return exploded.select(*df.columns)


def split_to_columns(df: DataFrame, col: str, sep: str, n: int, prefix: str | None = None) -> DataFrame:
    """Replace ``col`` by ``n`` columns ``prefix1`` .. ``prefixn`` holding its parts.

    Missing parts are NULL, parts past ``n`` are ignored, a NULL item gives all
    NULL and '' gives part 1 ''. Parts are not trimmed.
    """
    prefix = prefix if prefix is not None else col
    parts = packed_items(F.col(col), sep)
    return df.select(*[c for c in df.columns if c != col],
                     *[F.get(parts, i).alias(f"{prefix}{i + 1}") for i in range(n)])


def flatten_struct(df: DataFrame, sep: str = "_", attribute_prefix: str = "_") -> DataFrame:
    """Lift every struct leaf to a column named by its path, joined by ``sep``.

    Arrays are left as they are (explode them first). XML attribute fields
    lose their prefix in the name. Raises when two paths give the same name.
    """
    cols: list[Column] = []
    names: dict[str, str] = {}

    def walk(path: list[str], dtype, ref: str) -> None:
        if isinstance(dtype, StructType):
            for field in dtype.fields:
                part = field.name
                if part.startswith(attribute_prefix) and len(part) > len(attribute_prefix):
                    part = part[len(attribute_prefix):]
                walk(path + [part], field.dataType, f"{ref}.`{field.name}`")
            return
        name = sep.join(path)
        if name in names:
            raise ValueError(f"flattened name {name!r} comes from both {names[name]} and {ref}")
        names[name] = ref
        cols.append(F.col(ref).alias(name))

    for field in df.schema.fields:
        walk([field.name], field.dataType, f"`{field.name}`")
    return df.select(*cols)


def unpivot_struct(df: DataFrame, col: str, keep: Sequence[str] = (), name_col: str = "field",
                   value_col: str = "value", drop_nulls: bool = False) -> DataFrame:
    """One row per field of struct ``col``: field name and value as text.

    NULL values give rows too unless ``drop_nulls``.
    """
    dtype = df.schema[col].dataType
    if not isinstance(dtype, StructType):
        raise TypeError(f"{col} is not a struct")
    fields = [f.name for f in dtype.fields]
    wide = df.select(*keep, *[F.col(f"{col}.`{f}`").cast("string").alias(f) for f in fields])
    long = wide.unpivot(list(keep), fields, name_col, value_col)
    return long.filter(F.col(value_col).isNotNull()) if drop_nulls else long
