"""Line-oriented text feeds: a table of (line id, line text) per landed file.

A feed starts with a header line that may repeat inside the feed. The header is
the text of the lowest line id; it is fetched once (two small jobs: the minimum
id reads one numeric column, then a pushed-down equality reads one row group)
instead of once per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``value``); only a line feed ends a line."""
    return spark.read.option("lineSep", "\n").text(path)


def feed_header(lines: DataFrame, id_col: str = "line_id", text_col: str = "line") -> str | None:
    """Text of the line with the lowest id, or None for an empty feed."""
    low = lines.agg(F.min(id_col)).first()[0]
    if low is None:
        return None
    row = lines.filter(F.col(id_col) == F.lit(low)).select(text_col).first()
    return None if row is None else row[0]


def drop_header_lines(lines: DataFrame, header: str | None, text_col: str = "line") -> DataFrame:
    """Remove every line exactly equal to ``header``, wherever it occurs."""
    if header is None:
        return lines
    return lines.filter(~F.col(text_col).eqNullSafe(F.lit(header)))


def drop_blank_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Remove lines that are empty or hold only white space."""
    return lines.filter(F.col(text_col).isNotNull() & ~F.col(text_col).rlike(r"^\s*$"))


def head_lines(lines: DataFrame, n: int = 5, id_col: str = "line_id") -> DataFrame:
    """The ``n`` lines with the lowest ids (a bounded top-n, no full sort)."""
    return lines.orderBy(F.col(id_col).asc()).limit(n)


def names_from_side_file(side: DataFrame, order_col: str = "line_no",
                         text_col: str = "line", sep: str = ",") -> list[str]:
    """Column names listed in a small side file, line by line, in order.

    The side file is a schema description of a handful of lines, so it is
    brought to the driver; the names then shape the plan.
    """
    rows = side.orderBy(order_col).select(text_col).collect()
    names: list[str] = []
    for row in rows:
        if row[0] is None:
            continue
        names.extend(part for part in row[0].split(sep) if part != "")
    return names


def read_side_file_names(spark: SparkSession, path: str) -> list[str]:
    """Column names from a text file on storage: comma-separated names per line."""
    side = spark.read.text(path).withColumn("line_no", F.monotonically_increasing_id())
    return names_from_side_file(side, text_col="value")
