"""Sports-shop transaction jobs.

``txns`` holds nine string columns as read from a headerless CSV: txnno,
txndate (dd-MM-yyyy), value (customer), amount (decimal text), category,
product, city, state, spendby (credit or cash). Comparisons are exact: case,
spaces and tabs count and NULL never matches. Repeated rows stay repeated.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sluice.functions.dates import DAY_FIRST_DASHED, strict_date
from sluice.functions.numbers import sum_plain_decimal
from sluice.functions.text import before_first, flag, strip_spaces, strip_spaces_tabs, text_part
from sluice.operators.ordering import with_row_index
from sluice.operators.sql import sql_over_views
from sluice.session import work_dir
from sluice.sources import catalog
from sluice.sources.files import read_files, write_files
from sluice.sources.tables import read_table

TXN_COLUMNS = ("txnno", "txndate", "value", "amount", "category", "product", "city",
               "state", "spendby")
TXN_SCHEMA = StructType([StructField(c, StringType()) for c in TXN_COLUMNS])

# Categories the shop reports on.
GYMNASTICS = "Gymnastics"
TEAM_SPORTS = "Team Sports"
COMBAT_SPORTS = "Combat Sports"
FITNESS = "Exercise & Fitness"


def txns(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "txns").select(*TXN_COLUMNS)


def _sql_over_view(df: DataFrame, sql: str) -> DataFrame:
    """Run ``sql`` with ``{view}`` bound to ``df``."""
    return sql_over_views(df.sparkSession, sql, view=df)


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when two results have equally many rows and equal sums of row hashes.

    Different bags of rows agree in both by chance only (64-bit hashes).
    """
    digest = (F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)")))
    return a.agg(*digest).first() == b.agg(*digest).first()


# ---------------------------------------------------------------------------
# Scans and projections


def scan_declared(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Transactions written as headerless CSV and read back with the declared
    nine-string schema; nothing is inferred and nothing is lost."""
    path = path or work_dir(spark, "txns_scan_declared")
    write_files(txns(spark, tables), path, "csv", "overwrite", header=False)
    return read_files(spark, path, "csv", TXN_SCHEMA, header=False)


def project_two(spark: SparkSession, tables: str) -> DataFrame:
    """Transaction number and date of every row."""
    return txns(spark, tables).select("txnno", "txndate")


def not_null_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Number and date of rows that have both a category and a payment type."""
    t = txns(spark, tables)
    return t.filter(F.col("category").isNotNull() & F.col("spendby").isNotNull()).select("txnno", "txndate")


# ---------------------------------------------------------------------------
# Filters


def gymnastics(spark: SparkSession, tables: str) -> DataFrame:
    return txns(spark, tables).filter(F.col("category") == GYMNASTICS)


def cash(spark: SparkSession, tables: str) -> DataFrame:
    return txns(spark, tables).filter(F.col("spendby") == "cash")


GYMNASTICS_OR_CREDIT_SQL = """
SELECT * FROM {view} WHERE category = 'Gymnastics' OR spendby = 'credit'
"""


def gymnastics_or_credit(spark: SparkSession, tables: str) -> DataFrame:
    """Gymnastics or credit rows, in SQL over a view and as column expressions;
    raises unless both forms give the same rows."""
    t = txns(spark, tables)
    by_sql = _sql_over_view(t, GYMNASTICS_OR_CREDIT_SQL)
    by_dsl = t.filter((F.col("category") == GYMNASTICS) | (F.col("spendby") == "credit"))
    if not _same_rows(by_sql, by_dsl):
        raise AssertionError("SQL and column-expression filters differ")
    return by_dsl


SPORTS_CREDIT_SQL = """
SELECT * FROM {view} WHERE category LIKE '%Sports' AND spendby = 'credit'
"""


def sports_credit(spark: SparkSession, tables: str) -> DataFrame:
    """Credit rows whose category ends with 'Sports', in SQL over a view."""
    return _sql_over_view(txns(spark, tables), SPORTS_CREDIT_SQL)


def sports_like(spark: SparkSession, tables: str) -> DataFrame:
    return txns(spark, tables).filter(F.col("category").like("%Sports"))


def category_in(spark: SparkSession, tables: str) -> DataFrame:
    return txns(spark, tables).filter(F.col("category").isin(TEAM_SPORTS, COMBAT_SPORTS))


def category_null(spark: SparkSession, tables: str) -> DataFrame:
    return txns(spark, tables).filter(F.col("category").isNull())


# ---------------------------------------------------------------------------
# Derived columns


def _date_parts(col: str = "txndate"):
    return [text_part(col, 7, 4).alias("year"), text_part(col, 4, 2).alias("month"),
            text_part(col, 1, 2).alias("day")]


def date_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Year, month and day text cut from txndate for rows with category and spendby."""
    t = txns(spark, tables).filter(F.col("category").isNotNull() & F.col("spendby").isNotNull())
    return t.select("txnno", F.col("txndate").alias("txn_date"), *_date_parts())


def trimmed_date_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Date parts plus the category without outer spaces (tabs stay)."""
    t = txns(spark, tables).filter(F.col("category").isNotNull() & F.col("spendby").isNotNull())
    return t.select("txnno", F.col("txndate").alias("txn_date"),
                    strip_spaces("category").alias("category"), *_date_parts())


def fitness_flag(spark: SparkSession, tables: str) -> DataFrame:
    """1 when the category is exactly Exercise & Fitness, else 0."""
    t = txns(spark, tables)
    return t.select("txnno", "txndate", flag(F.col("category") == FITNESS).alias("code"))


def first_word(spark: SparkSession, tables: str) -> DataFrame:
    """All columns plus the first space-separated word of category and product."""
    t = txns(spark, tables)
    return t.select(*TXN_COLUMNS, before_first("category", " ").alias("category1"),
                    before_first("product", " ").alias("product1"))


def amount_integer_part(spark: SparkSession, tables: str) -> DataFrame:
    """All columns plus the amount text before its first '.'."""
    t = txns(spark, tables)
    return t.select(*TXN_COLUMNS, before_first("amount", ".").alias("amt"))


def sum_by_first_word(spark: SparkSession, tables: str) -> DataFrame:
    """Amount total by the first word of category (NULL category is a group)."""
    t = txns(spark, tables)
    return (t.groupBy(before_first("category", " ").alias("category"))
             .agg(sum_plain_decimal("amount").alias("sum")))


def row_index(spark: SparkSession, tables: str) -> DataFrame:
    """Every row numbered 0, 1, 2, ... in ascending txnno text order."""
    return with_row_index(txns(spark, tables), ["txnno"], "ID")


# ---------------------------------------------------------------------------
# Join to product lines


DETAIL_SCHEMA = StructType([StructField(c, StringType()) for c in (
    "txnno", "txndate", "amount", "category", "product", "city", "state", "spendby")])


def credit_sales(txn_details: DataFrame, product_details: DataFrame) -> DataFrame:
    """Gymnastics and Team Sports transactions joined to their credit product lines.

    Both filters run before the join, so only matching rows are shuffled; the
    join key appears once.
    """
    left = txn_details.filter(F.col("category").isin(GYMNASTICS, TEAM_SPORTS)).select(
        "txnno", "txndate", "amount", "category")
    right = product_details.filter(F.col("spendby") == "credit").select(
        "txnno", "product", "city", "state", "spendby")
    return left.join(right, "txnno", "inner")


def credit_sales_to_xml(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Credit sales written as XML (root txns, rows records) and read back."""
    path = path or work_dir(spark, "credit_sales_to_xml")
    joined = credit_sales(read_table(spark, tables, "txn_details"),
                          read_table(spark, tables, "product_details"))
    write_files(joined, path, "xml", "overwrite", root_tag="txns", row_tag="records")
    return read_files(spark, path, "xml", DETAIL_SCHEMA, row_tag="records").select(
        *DETAIL_SCHEMA.fieldNames())


def spend_by_city_category(spark: SparkSession, tables: str) -> DataFrame:
    """Transactions and their total amount per city and cleaned category."""
    once = txns(spark, tables).select("txnno", "city", "category", "amount").dropDuplicates(["txnno"])
    category = F.lower(strip_spaces_tabs("category")).alias("category")
    return once.groupBy("city", category).agg(F.count(F.lit(1)).alias("transactions"),
                                              sum_plain_decimal("amount", signed=True).alias("amount_total"))


def retention_cohorts(spark: SparkSession, tables: str) -> DataFrame:
    """How many customers of each first-purchase month buy in each later month.

    A customer comes down to the set of months with a purchase before anything
    is shuffled, so regular customers cost no more than others.
    """
    day = strict_date("txndate", **DAY_FIRST_DASHED)
    month = F.year(day) * 12 + F.month(day) - 1
    customers = (txns(spark, tables).filter(F.col("value").isNotNull() & day.isNotNull())
                 .groupBy("value").agg(F.collect_set(month).alias("months")))
    first = F.array_min("months")
    cohort = F.format_string("%04d-%02d", F.floor(first / 12), first % 12 + 1).alias("cohort")
    return (customers.select(cohort, F.explode(F.transform("months", lambda m: m - first)).alias("months_after"))
            .groupBy("cohort", "months_after").agg(F.count(F.lit(1)).alias("customers")))


def load_year(rows: DataFrame, year: str | None, table: str) -> None:
    """Put the rows of ``year`` into ``table`` in place of those it has of that year."""
    own = rows.filter(F.col("year").eqNullSafe(F.lit(year)))
    catalog.replace_partitions(own, table)


def year_reload(spark: SparkSession, tables: str, again: str = "2019", table: str | None = None) -> DataFrame:
    """Transactions loaded year by year into a catalog table, one year twice; the table's content."""
    table = table or f"txns_by_year_{uuid.uuid4().hex[:12]}"
    date = F.col("txndate")
    rows = txns(spark, tables).withColumn("year", F.when(F.length(date) >= 7, text_part(date, 7, 4)))
    catalog.create_partitioned(spark, table, rows.schema, "year", f"{work_dir(spark, 'txns_year_reload')}/{table}")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)  # each load reads one year of them
    try:
        years = [r["year"] for r in rows.select("year").distinct().collect()]  # four characters each, a few values
        for year in [*years, again]:
            load_year(rows, year, table)
    finally:
        rows.unpersist()
    return spark.table(table)


# ---------------------------------------------------------------------------
# Expected rows of each job as SQL (DuckDB dialect); the tests compare the jobs with them.

ALL_TXNS_SQL = "SELECT txnno, txndate, value, amount, category, product, city, state, spendby FROM txns"
TXN_FIELDS_SQL = "txnno, txndate, value, amount, category, product, city, state, spendby"
PROJECT_TWO_SQL = "SELECT txnno, txndate FROM txns"
NOT_NULL_PROJECTION_SQL = "SELECT txnno, txndate FROM txns WHERE category IS NOT NULL AND spendby IS NOT NULL"
GYMNASTICS_SQL = ALL_TXNS_SQL + " WHERE category = 'Gymnastics'"
CASH_SQL = ALL_TXNS_SQL + " WHERE spendby = 'cash'"
GYMNASTICS_OR_CREDIT_REF_SQL = ALL_TXNS_SQL + " WHERE category = 'Gymnastics' OR spendby = 'credit'"
SPORTS_CREDIT_REF_SQL = ALL_TXNS_SQL + " WHERE category LIKE '%Sports' AND spendby = 'credit'"
SPORTS_LIKE_SQL = ALL_TXNS_SQL + " WHERE category LIKE '%Sports'"
CATEGORY_IN_SQL = ALL_TXNS_SQL + " WHERE category IN ('Team Sports', 'Combat Sports')"
CATEGORY_NULL_SQL = ALL_TXNS_SQL + " WHERE category IS NULL"
DATE_PARTS_SQL = """
SELECT txnno, txndate AS txn_date, substring(txndate, 7, 4) AS year, substring(txndate, 4, 2) AS month,
       substring(txndate, 1, 2) AS day
FROM txns WHERE category IS NOT NULL AND spendby IS NOT NULL
"""
TRIMMED_DATE_PARTS_SQL = """
SELECT txnno, txndate AS txn_date, trim(category, ' ') AS category, substring(txndate, 7, 4) AS year,
       substring(txndate, 4, 2) AS month, substring(txndate, 1, 2) AS day
FROM txns WHERE category IS NOT NULL AND spendby IS NOT NULL
"""
FITNESS_FLAG_SQL = """
SELECT txnno, txndate, CAST(CASE WHEN category = 'Exercise & Fitness' THEN 1 ELSE 0 END AS INTEGER) AS code
FROM txns
"""
FIRST_WORD_SQL = f"""
SELECT {TXN_FIELDS_SQL}, split_part(category, ' ', 1) AS category1, split_part(product, ' ', 1) AS product1
FROM txns
"""
AMOUNT_INTEGER_PART_SQL = f"SELECT {TXN_FIELDS_SQL}, split_part(amount, '.', 1) AS amt FROM txns"
SUM_BY_FIRST_WORD_SQL = r"""
SELECT split_part(category, ' ', 1) AS category,
       CAST(CAST(SUM(CASE WHEN regexp_full_match(amount, '[0-9]+(\.[0-9]*)?')
                          THEN CAST(amount AS DECIMAL(38,6)) END) AS VARCHAR) AS DOUBLE) AS sum
FROM txns GROUP BY 1
"""
ROW_INDEX_SQL = f"SELECT {TXN_FIELDS_SQL}, row_number() OVER (ORDER BY txnno) - 1 AS ID FROM txns"
CREDIT_SALES_SQL = """
SELECT d.txnno, d.txndate, d.amount, d.category, p.product, p.city, p.state, p.spendby
FROM txn_details d JOIN product_details p ON d.txnno = p.txnno
WHERE d.category IN ('Gymnastics', 'Team Sports') AND p.spendby = 'credit'
"""
SPEND_BY_CITY_CATEGORY_SQL = r"""
SELECT city, lower(regexp_replace(category, '^[ \t]+|[ \t]+$', '', 'g')) AS category, COUNT(*) AS transactions,
       CAST(CAST(SUM(CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]*)?')
                          THEN CAST(amount AS DECIMAL(38,6)) END) AS VARCHAR) AS DOUBLE) AS amount_total
FROM (SELECT txnno, any_value(city) AS city, any_value(category) AS category, any_value(amount) AS amount
      FROM (SELECT DISTINCT * FROM txns) GROUP BY txnno)
GROUP BY 1, 2
"""
RETENTION_COHORTS_SQL = """
WITH bought AS (
  SELECT DISTINCT value, date_trunc('month', try_strptime(txndate, '%d-%m-%Y')) AS month FROM txns
  WHERE value IS NOT NULL AND regexp_full_match(txndate, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
    AND try_strptime(txndate, '%d-%m-%Y') IS NOT NULL),
firsts AS (SELECT value, min(month) AS cohort FROM bought GROUP BY value)
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after,
       COUNT(*) AS customers
FROM bought JOIN firsts USING (value) GROUP BY 1, 2
"""
YEAR_RELOAD_SQL = f"""
SELECT {TXN_FIELDS_SQL}, CASE WHEN length(txndate) >= 7 THEN substring(txndate, 7, 4) END AS year FROM txns
"""
