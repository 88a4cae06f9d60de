"""Parsing delimited lines into named string columns.

Two parsers, both pure column expressions that stay inside generated code:

* ``parse_quoted`` follows CSV quoting: commas inside double quotes do not
  split, the quotes are removed and doubled quotes become one.
* ``parse_split`` cuts at every separator, quotes included, as quote-blind
  feeds expect.

Both bind fields by position, pad missing fields with NULL and ignore extra
fields.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.nested import expand_once


def split_fields(line: Column, names: Sequence[str], sep: str, empty_as_null: bool) -> list[Column]:
    """Columns for ``names`` cut from ``line`` at every ``sep`` (quotes ignored).

    Fields past the end of the line are NULL; empty fields are '' unless
    ``empty_as_null``.
    """
    parts = F.split(line, re.escape(sep), -1)
    cols = []
    for i, n in enumerate(names):
        part = F.get(parts, i)
        if empty_as_null:
            part = F.nullif(part, F.lit(""))
        cols.append(part.alias(n))
    return cols


def quoted_fields(line: Column, sep: str = ",") -> Column:
    """Array of the fields of a CSV line, cut at every ``sep`` outside double quotes, quotes kept.

    Quotes protect separators anywhere in a field; an unclosed one protects the
    rest of the line. The array may end with one empty field too many.
    """
    cut = re.escape(sep)
    field = rf'((?:[^"{cut}]++|"[^"]*+(?:"|\z))*+)(?:{cut}|\z)'
    return (F.when(F.contains(line, F.lit('"')), F.regexp_extract_all(line, F.lit(field), F.lit(1)))
            .otherwise(F.split(line, cut, -1)))


def unquoted(field: Column) -> Column:
    """A field in quotes without them, its doubled quotes made one; any other field as it is."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"') & field.endswith('"') & (F.length(field) >= 2),
                  F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_quoted(lines: DataFrame, names: Sequence[str], text_col: str = "line",
                 keep: Sequence[str] = ("line_id",), sep: str = ",") -> DataFrame:
    """Parse CSV-quoted lines into ``keep`` columns plus one string column per name.

    Each line is cut once, however many fields later filters look at.
    """
    cut = expand_once(lines, F.struct(quoted_fields(F.col(text_col), sep).alias("_fields")), keep)
    return cut.select(*keep, *[F.nullif(unquoted(F.get("_fields", F.lit(i))), F.lit("")).alias(n) for i, n in enumerate(names)])


def parse_split(lines: DataFrame, names: Sequence[str], sep: str, text_col: str = "line",
                keep: Sequence[str] = ("line_id",), empty_as_null: bool = False) -> DataFrame:
    """Parse lines by cutting at every ``sep`` into ``keep`` plus the named columns."""
    return expand_once(lines, F.struct(*split_fields(F.col(text_col), names, sep, empty_as_null)), keep)
