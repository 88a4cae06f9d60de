"""Contact-list jobs: reading the list with the caller's names, pairing contacts
with transactions by position, and finding the lines of one person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sluice.functions.text import strip_spaces_tabs
from sluice.operators.components import connected_components
from sluice.operators.ordering import first_rows_indexed, join_by_position
from sluice.plans.txns import TXN_COLUMNS, txns
from sluice.session import work_dir
from sluice.sources.files import read_files, write_files
from sluice.sources.tables import read_table

CONTACT_COLUMNS = ("first_name", "last_name", "company_name", "address", "city", "state",
                   "zip", "age", "phone1", "phone2", "email", "web")
CONTACT_SCHEMA = StructType([StructField(c, StringType()) for c in CONTACT_COLUMNS])

# Transaction columns as they appear beside a contact: city and state renamed.
PAIRED_TXN_COLUMNS = tuple({"city": "txn_city", "state": "txn_state"}.get(c, c) for c in TXN_COLUMNS)
PAIRED_SCHEMA = StructType([StructField("ID", LongType())]
                           + [StructField(c, StringType()) for c in CONTACT_COLUMNS + PAIRED_TXN_COLUMNS])


def contacts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "contacts")


def scan_named(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """The contact list as a CSV file with its own header, read back under the
    caller's twelve names with the header line skipped."""
    path = path or work_dir(spark, "contacts_scan_named")
    # The file's own header names differ from the caller's schema.
    as_filed = contacts(spark, tables).orderBy("line_no").select(
        *[F.col(c).alias(c.upper().replace("_", " ")) for c in CONTACT_COLUMNS])
    write_files(as_filed, path, "csv", "overwrite", header=True)
    return read_files(spark, path, "csv", CONTACT_SCHEMA, header=True)


def _paired(contacts_df: DataFrame, txns_df: DataFrame, pair) -> DataFrame:
    left = contacts_df.select("line_no", *CONTACT_COLUMNS)
    right = txns_df.select(*[F.col(c).alias(n) for c, n in zip(TXN_COLUMNS, PAIRED_TXN_COLUMNS)])
    return pair(left, right).select("ID", *CONTACT_COLUMNS, *PAIRED_TXN_COLUMNS)


def positional_join(spark: SparkSession, tables: str) -> DataFrame:
    """Every contact (line_no order) paired with the transaction at the same
    position (txnno order), over both whole tables."""
    return _paired(contacts(spark, tables), txns(spark, tables),
                   lambda l, r: join_by_position(l, r, ["line_no"], ["txnno"]))


def paired_export(spark: SparkSession, tables: str, n: int = 500, path: str | None = None) -> DataFrame:
    """The first ``n`` contacts paired with the first ``n`` transactions by
    position, written as JSON lines and read back."""
    path = path or work_dir(spark, "contacts_paired_export")

    def pair(left: DataFrame, right: DataFrame) -> DataFrame:
        return first_rows_indexed(left, ["line_no"], n).join(
            first_rows_indexed(right, ["txnno"], n), "ID", "inner")

    pairs = _paired(contacts(spark, tables), txns(spark, tables), pair)
    write_files(pairs, path, "json", "overwrite")
    return read_files(spark, path, "json", PAIRED_SCHEMA)


# Two lines are the same person when all columns of one of these agree.
SAME_PERSON = (("email",), ("first_name", "last_name", "phone1"))


def link_persons(spark: SparkSession, tables: str) -> DataFrame:
    """Every contact line with ``person_id``, the lowest line of the same person.

    Outer spaces and letter case don't count, and a missing value matches
    nothing. Lines that agree are linked to the lowest of them, not to each other,
    so that a value shared by many lines gives one link a line; links then carry
    over from line to line.
    """
    lines = contacts(spark, tables)

    def key(columns: tuple[str, ...]) -> Column:
        values = [F.nullif(F.lower(strip_spaces_tabs(c)), F.lit("")) for c in columns]
        complete = reduce(Column.__and__, [v.isNotNull() for v in values])
        return F.when(complete, F.array(F.lit(columns[0]), *values))

    keys = (lines.select("line_no", F.explode(F.array(*map(key, SAME_PERSON))).alias("key"))
            .filter(F.col("key").isNotNull()))
    lowest = keys.groupBy("key").agg(F.min("line_no").alias("lowest"))
    persons = connected_components(keys.join(lowest, "key").select("line_no", "lowest"))
    return (lines.select("line_no").join(persons.withColumnRenamed("node", "line_no"), "line_no", "left")
            .select("line_no", F.coalesce("component", "line_no").alias("person_id")))


# ---------------------------------------------------------------------------
# Expected rows of each job as SQL (DuckDB dialect); the tests compare the jobs with them.

CONTACT_FIELDS_SQL = ("first_name, last_name, company_name, address, city, state, zip, age, phone1, "
                      "phone2, email, web")
SCAN_NAMED_SQL = f"SELECT {CONTACT_FIELDS_SQL} FROM contacts"
PAIRS_SQL = f"""
WITH c AS (SELECT row_number() OVER (ORDER BY line_no) - 1 AS ID, * FROM contacts),
     t AS (SELECT row_number() OVER (ORDER BY txnno) - 1 AS ID, * FROM txns)
SELECT c.ID, c.first_name, c.last_name, c.company_name, c.address, c.city, c.state, c.zip, c.age,
       c.phone1, c.phone2, c.email, c.web, t.txnno, t.txndate, t.value, t.amount, t.category,
       t.product, t.city AS txn_city, t.state AS txn_state, t.spendby
FROM c JOIN t ON c.ID = t.ID
"""
FIRST_PAIRS_SQL = "SELECT * FROM (" + PAIRS_SQL + ") WHERE ID < 500"
PERSONS_SQL = """
WITH RECURSIVE tidy AS (
  SELECT line_no, nullif(lower(trim(email, chr(9) || ' ')), '') AS email, nullif(lower(trim(phone1, chr(9) || ' ')), '') AS phone,
         nullif(lower(trim(first_name, chr(9) || ' ')), '') AS first, nullif(lower(trim(last_name, chr(9) || ' ')), '') AS last
  FROM contacts),
links AS (
  SELECT a.line_no AS a, b.line_no AS b FROM tidy a JOIN tidy b ON a.email = b.email
  UNION SELECT a.line_no, b.line_no FROM tidy a JOIN tidy b ON a.first = b.first AND a.last = b.last AND a.phone = b.phone),
reached AS (
  SELECT line_no, line_no AS other FROM contacts
  UNION SELECT r.line_no, l.b FROM reached r JOIN links l ON r.other = l.a)
SELECT line_no, MIN(other) AS person_id FROM reached GROUP BY line_no
"""
