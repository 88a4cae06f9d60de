"""The two sales extracts: transactions with their details, and the products sold in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import work_dir
from sluice.sources.files import read_files, write_files
from sluice.sources.tables import read_table


def extracts_reconcile(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Per transaction number in either extract: whether it has details, and its product lines.

    Both extracts pass through CSV files whose header names the columns, in any
    order. Each folds to one row per number and task before they meet.
    """
    root = root or work_dir(spark, "sales_extracts")
    sides = []
    for name, detail in (("txn_details", 1), ("product_details", 0)):
        write_files(read_table(spark, tables, name), f"{root}/{name}", "csv", header=True)
        extract = read_files(spark, f"{root}/{name}", "csv", None, header=True)
        sides.append(extract.select("txnno", F.lit(detail).alias("details"), F.lit(1 - detail).alias("products")))
    return (sides[0].union(sides[1]).groupBy("txnno")
            .agg((F.max("details") == 1).alias("has_details"), F.sum("products").alias("product_lines")))


# Expected rows as SQL (DuckDB dialect); the tests compare the job with them.
EXTRACTS_RECONCILE_SQL = """
SELECT txnno, bool_or(detail) AS has_details, COUNT(*) FILTER (WHERE NOT detail) AS product_lines
FROM (SELECT txnno, true AS detail FROM txn_details UNION ALL SELECT txnno, false FROM product_details)
GROUP BY txnno
"""
