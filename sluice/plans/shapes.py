"""Reports on the shape of landed data, for writing the schemas that jobs declare."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans.payloads import once_each
from sluice.session import work_dir
from sluice.sources.files import read_files, write_files
from sluice.sources.shape import column_shape, json_shape
from sluice.sources.tables import read_table

CSV_TABLES = ("txns", "txn_details", "product_details", "contacts")


def documents_shape(spark: SparkSession, tables: str) -> DataFrame:
    """Every path in the payload bodies, product documents and staff documents, with its types and count."""
    texts = {"user_payloads": once_each(read_table(spark, tables, "user_payloads")).select("payload"),
             "product_docs": read_table(spark, tables, "product_docs").select("doc"),
             "staff_docs": read_table(spark, tables, "staff_docs").select("doc")}
    docs = reduce(DataFrame.union, (df.select(F.lit(name).alias("source"), *df.columns) for name, df in texts.items()))
    return json_shape(docs.toDF("source", "text"), "text", "source")


def extracts_shape(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """The columns of the CSV extracts, read by their headers: filled values, guessed type, and whether it keeps the text."""
    root = root or work_dir(spark, "extracts_shape")
    reports = []
    for name in CSV_TABLES:
        write_files(read_table(spark, tables, name), f"{root}/{name}", "csv", header=True)
        report = column_shape(read_files(spark, f"{root}/{name}", "csv", None, header=True))
        changes = (F.col("guessed_type") != F.col("kept_type")).alias("guess_changes_text")
        reports.append(report.select(F.lit(name).alias("source"), "column_name", "filled", "guessed_type", changes))
    return reduce(DataFrame.union, reports)


# ---------------------------------------------------------------------------
# Expected rows of each job as SQL (DuckDB dialect); the tests compare the jobs with them.

DOCUMENTS_SHAPE_SQL = r"""
WITH RECURSIVE docs AS (
  SELECT 'user_payloads' AS source, payload AS text FROM (SELECT DISTINCT payload_id, payload FROM user_payloads)
  UNION ALL SELECT 'product_docs', doc FROM product_docs UNION ALL SELECT 'staff_docs', doc FROM staff_docs),
nodes AS (
  SELECT source, '' AS path, CASE WHEN json_valid(text) THEN text::JSON END AS node FROM docs
  WHERE json_valid(text) AND json_type(CASE WHEN json_valid(text) THEN text::JSON END) = 'OBJECT'
  UNION ALL
  SELECT source, child.path, child.node FROM (
    SELECT source, unnest(CASE json_type(node)
      WHEN 'OBJECT' THEN list_transform(json_keys(node), lambda k: {
        'path': CASE WHEN path = '' THEN k ELSE path || '.' || k END, 'node': json_extract(node, '$."' || k || '"')})
      WHEN 'ARRAY' THEN list_transform(json_extract(node, '$[*]'), lambda e: {'path': path || '[]', 'node': e})
      ELSE [] END) AS child
    FROM nodes)),
typed AS (
  SELECT source, path, CASE json_type(node) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS type,
         CASE WHEN json_type(node) = 'VARCHAR' THEN node->>'$' END AS text
  FROM nodes WHERE path <> '')
SELECT source, path, COUNT(*) AS occurrences, string_agg(DISTINCT type, ',' ORDER BY type) AS types,
       bool_and(type IN ('number', 'null') OR coalesce(regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?'), false))
       AND coalesce(bool_or(regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?') AND (text = '-0' OR NOT
         regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]*[1-9])?'))), false) AS guess_changes_text
FROM typed GROUP BY source, path
"""
EXTRACTS_SHAPE_SQL = r"""
WITH cells AS (
  SELECT 'txns' AS source, column_name, text
  FROM txns UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*))) UNION ALL
  SELECT 'txn_details' AS source, column_name, text
  FROM txn_details UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*))) UNION ALL
  SELECT 'product_details' AS source, column_name, text
  FROM product_details UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*))) UNION ALL
  SELECT 'contacts' AS source, column_name, text
  FROM (SELECT COLUMNS(*)::VARCHAR FROM contacts) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))),
judged AS (
  SELECT source, column_name, text, regexp_full_match(text, '[+-]?[0-9]+') AS whole,
         regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?') AS number,
         text <> '-0' AND regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]*[1-9])?') AS shortest,
         regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(text AS DATE) IS NOT NULL AS day
  FROM cells)
SELECT source, column_name, COUNT(text) AS filled,
       CASE WHEN COUNT(text) = 0 THEN NULL WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(whole) THEN 'integer' WHEN bool_and(number) THEN 'decimal' WHEN bool_and(day) THEN 'date'
            ELSE 'text' END AS guessed_type,
       CASE WHEN COUNT(text) = 0 THEN NULL WHEN bool_and(lower(text) IN ('true', 'false')) THEN NOT bool_and(text IN ('true', 'false'))
            WHEN bool_and(whole) THEN NOT bool_and(shortest AND length(text) < 19)
            WHEN bool_and(number) THEN NOT bool_and(shortest AND length(text) < 17) ELSE false END AS guess_changes_text
FROM judged GROUP BY source, column_name
"""
