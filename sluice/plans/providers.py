"""Health-care provider extract: a '~'-separated file with a 43-name header.

Two fields pack repeating groups: PROV_PH_DTL holds phone items and
PROV_ADDR_DTL address items, separated by '$'; each item packs its parts with
'|' (4 phone parts, 13 address parts). The jobs parse the lines, explode the
items into rows (one per phone and address pair of a line) and split items
into numbered columns, all as column expressions fused into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.dates import ISO, strict_date
from sluice.functions.text import strip_spaces_tabs
from sluice.operators.nested import explode_packed, split_to_columns
from sluice.operators.ordering import with_row_index
from sluice.sources.delimited import parse_split
from sluice.sources.tables import read_table
from sluice.sources.text import drop_header_lines, feed_header

PHONES = "PROV_PH_DTL"
ADDRESSES = "PROV_ADDR_DTL"
TAXONOMIES = "PROV_TAXNMY_DTL"
PHONE_PARTS = 4
ADDRESS_PARTS = 13


def provider_rows(spark: SparkSession, tables: str, table: str = "provider_lines") -> DataFrame:
    """line_id plus the 43 fields, named by the header line; empty or missing
    fields NULL, extra fields ignored, no trimming."""
    lines = read_table(spark, tables, table).select("line_id", "line")
    header = feed_header(lines)
    if header is None:
        raise ValueError("provider extract is empty")
    names = header.split("~")
    return parse_split(drop_header_lines(lines, header), names, "~", empty_as_null=True)


def exploded(rows: DataFrame) -> DataFrame:
    """One row per phone item and address item of a line, items stripped of
    outer spaces and tabs; a NULL field counts as one NULL item."""
    return explode_packed(explode_packed(rows, PHONES, "$"), ADDRESSES, "$")


def provider_lines_parse(spark: SparkSession, tables: str) -> DataFrame:
    return provider_rows(spark, tables)


def provider_lines_explode(spark: SparkSession, tables: str) -> DataFrame:
    return exploded(provider_rows(spark, tables))


def provider_contacts_normalize(spark: SparkSession, tables: str) -> DataFrame:
    """Exploded phone and address items split into PROV_PH_DTL1-4 and
    PROV_ADDR_DTL1-13 (parts unstripped, missing parts NULL)."""
    return normalized(provider_rows(spark, tables))


def normalized(rows: DataFrame) -> DataFrame:
    """``rows`` with one row per phone and address item, their parts in numbered columns."""
    e = exploded(rows)
    return split_to_columns(split_to_columns(e, PHONES, "|", PHONE_PARTS), ADDRESSES, "|", ADDRESS_PARTS)


def provider_current_versions(spark: SparkSession, tables: str) -> DataFrame:
    """The normalised extract with one version of each provider: a current one if
    there is any, then the newest start date, then the highest line."""
    return normalized(current_versions(provider_rows(spark, tables)))


def current_versions(rows: DataFrame) -> DataFrame:
    """One row of each provider, as ``provider_current_versions`` picks it."""
    rows = rows.filter(F.col("PROV_ID").isNotNull())
    rank = F.struct(F.coalesce(F.col("ETL_IS_CURR_IND") == "Y", F.lit(False)),
                    strict_date("ETL_RCD_START_DT", **ISO), "line_id")
    latest = rows.groupBy("PROV_ID").agg(F.max_by(F.struct(*rows.columns), rank).alias("row"))
    return latest.select("row.*")


def provider_taxonomy_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Providers per taxonomy code and status, from their current versions."""
    rows = provider_rows(spark, tables, "provider_taxonomy_lines")
    current = current_versions(rows.select("line_id", "PROV_ID", "ETL_IS_CURR_IND", "ETL_RCD_START_DT", TAXONOMIES))
    parts = split_to_columns(explode_packed(current, TAXONOMIES, "$"), TAXONOMIES, "|", 2)
    code, status = (F.nullif(strip_spaces_tabs(f"{TAXONOMIES}{i}"), F.lit("")) for i in (1, 2))
    once = parts.select(code.alias("taxonomy_code"), status.alias("status"), "PROV_ID").filter("taxonomy_code IS NOT NULL")
    return once.distinct().groupBy("taxonomy_code", "status").agg(F.count(F.lit(1)).alias("providers"))


def provider_change_log(spark: SparkSession, tables: str) -> DataFrame:
    """Each field that differs between a version of a provider and the one before it.

    Versions follow each other by start date (those without a real one first),
    then by line. Bookkeeping fields (``ETL_``) are not compared. All rows are
    numbered in that order and each meets its predecessor by number, so a
    provider with very many versions is spread over tasks like any other rows.
    """
    rows = provider_rows(spark, tables).filter(F.col("PROV_ID").isNotNull())
    fields = [c for c in rows.columns if c not in ("PROV_ID", "line_id") and not c.startswith("ETL_")]
    versions = with_row_index(
        rows.select("PROV_ID", strict_date("ETL_RCD_START_DT", **ISO).alias("started"), "line_id",
                    F.array(*fields).alias("new_value")), ["PROV_ID", "started", "line_id"], "version")
    before = versions.select("PROV_ID", (F.col("version") + 1).alias("version"), F.col("new_value").alias("old_value"))
    pairs = (versions.join(before, ["PROV_ID", "version"])
             .withColumn("field", F.array(*map(F.lit, fields))))
    changed = F.filter(F.arrays_zip("field", "old_value", "new_value"), lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return pairs.select("PROV_ID", "line_id", F.inline(changed))


# ---------------------------------------------------------------------------
# Expected rows of each job as SQL (DuckDB dialect); the tests compare the jobs with them.

# The extract's 43 columns, in file order (the header line carries the same names).
PROVIDER_FIELDS = (
    "PROV_ID", "ETL_HASH_VAL", "ETL_LOAD_DT_TM", "ETL_LAST_UPDT_DT_TM", "ETL_IS_CURR_IND",
    "ETL_IS_DEL_IND", "ETL_RCD_END_DT", "ETL_RCD_START_DT", "PROV_NPI", "SHARE_NPI", "PROV_NM",
    "FRST_NM", "MID_NM", "LAST_NM", "GENDR_CD", "PROV_TY", "PROV_STAT", "PROV_TIN", "PROV_WATCH",
    "MEDCR_PARTCPT", "MEDCD_PARTCPT", "DEA_CERTF", "NT_CD", "BILL_ENTTY_IND", "UPIN_ID",
    "PHRM_CHAIN_ID", "ACCPT_NEW_PATNT_IND", "PROV_CLSFTN_CD", "DEA_NUM", "DT_OF_BRTH", "EMAIL_ADDR",
    "PROV_SPECLTY_DTL", "PROV_PH_DTL", "PROV_ADDR_DTL", "PROV_INCEN_DTL", "PROV_TAXNMY_DTL",
    "PROV_LANG_DTL", "PROV_QUALN_DTL", "SRC_DATA_KEY", "SRC_DATA_DESC", "TENANT_CD", "PFX", "OPRN_CD",
)

PROVIDER_ROWS_CTE = """
WITH rows AS (
  SELECT line_id, string_split(line, '~') AS f FROM provider_lines
  WHERE line IS DISTINCT FROM (SELECT line FROM provider_lines ORDER BY line_id LIMIT 1)),
parsed AS (SELECT line_id, """ + ", ".join(
    f"nullif(f[{i + 1}], '') AS {n}" for i, n in enumerate(PROVIDER_FIELDS)) + """ FROM rows),
exploded AS (
  SELECT * REPLACE (regexp_replace(ph, '^[ \\t]+|[ \\t]+$', '', 'g') AS PROV_PH_DTL,
                    regexp_replace(ad, '^[ \\t]+|[ \\t]+$', '', 'g') AS PROV_ADDR_DTL)
  FROM (SELECT *, unnest(coalesce(string_split(PROV_PH_DTL, '$'), [NULL])) AS ph FROM parsed),
       LATERAL (SELECT unnest(coalesce(string_split(PROV_ADDR_DTL, '$'), [NULL])) AS ad))
"""

PARSED_PROVIDERS_SQL = PROVIDER_ROWS_CTE + "SELECT line_id, " + ", ".join(PROVIDER_FIELDS) + " FROM parsed"

EXPLODED_PROVIDERS_SQL = (PROVIDER_ROWS_CTE + "SELECT line_id, " + ", ".join(PROVIDER_FIELDS)
                          + " FROM exploded")

NORMALIZED_PROVIDERS_SQL = (
    PROVIDER_ROWS_CTE + "SELECT line_id, "
    + ", ".join(n for n in PROVIDER_FIELDS if n not in (PHONES, ADDRESSES)) + ", "
    + ", ".join(f"string_split(PROV_PH_DTL, '|')[{i}] AS PROV_PH_DTL{i}" for i in range(1, PHONE_PARTS + 1))
    + ", "
    + ", ".join(f"string_split(PROV_ADDR_DTL, '|')[{i}] AS PROV_ADDR_DTL{i}"
                for i in range(1, ADDRESS_PARTS + 1))
    + " FROM exploded")

CURRENT_PROVIDERS_SQL = (
    NORMALIZED_PROVIDERS_SQL + " WHERE line_id IN (SELECT arg_max(line_id, "
    "{'current': coalesce(ETL_IS_CURR_IND = 'Y', false), "
    "'started': coalesce(CAST(try_strptime(ETL_RCD_START_DT, '%Y-%m-%d') AS DATE), DATE '0001-01-01'), 'line': line_id}) "
    "FROM parsed WHERE PROV_ID IS NOT NULL GROUP BY PROV_ID)")

TAXONOMY_COUNTS_SQL = """
WITH rows AS (
  SELECT line_id, string_split(line, '~') AS f FROM provider_taxonomy_lines
  WHERE line <> (SELECT line FROM provider_taxonomy_lines ORDER BY line_id LIMIT 1)),
parsed AS (SELECT line_id, """ + ", ".join(
    f"nullif(f[{PROVIDER_FIELDS.index(n) + 1}], '') AS {n}" for n in
    ("PROV_ID", "ETL_IS_CURR_IND", "ETL_RCD_START_DT", TAXONOMIES)) + """ FROM rows),
current AS (
  SELECT * FROM parsed WHERE PROV_ID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY PROV_ID ORDER BY coalesce(ETL_IS_CURR_IND = 'Y', false) DESC,
    CASE WHEN regexp_full_match(ETL_RCD_START_DT, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(ETL_RCD_START_DT AS DATE) END
    DESC NULLS LAST, line_id DESC) = 1),
items AS (
  SELECT PROV_ID, list_transform(string_split(item, '|'), lambda p: nullif(trim(p, chr(9) || ' '), '')) AS parts
  FROM (SELECT PROV_ID, unnest(string_split(PROV_TAXNMY_DTL, '$')) AS item FROM current))
SELECT parts[1] AS taxonomy_code, parts[2] AS status, COUNT(DISTINCT PROV_ID) AS providers
FROM items WHERE parts[1] IS NOT NULL GROUP BY 1, 2
"""

COMPARED_FIELDS = [n for n in PROVIDER_FIELDS if n != "PROV_ID" and not n.startswith("ETL_")]
CHANGE_LOG_SQL = PROVIDER_ROWS_CTE + """
, fields AS (
  SELECT PROV_ID, line_id, unnest([""" + ", ".join(f"'{n}'" for n in COMPARED_FIELDS) + """]) AS field,
         unnest([""" + ", ".join(COMPARED_FIELDS) + """]) AS new_value,
         CASE WHEN regexp_full_match(ETL_RCD_START_DT, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(ETL_RCD_START_DT AS DATE) END AS started
  FROM parsed WHERE PROV_ID IS NOT NULL),
versions AS (
  SELECT *, lag(new_value) OVER w AS old_value, row_number() OVER w AS version FROM fields
  WINDOW w AS (PARTITION BY PROV_ID, field ORDER BY started NULLS FIRST, line_id))
SELECT PROV_ID, line_id, field, old_value, new_value FROM versions
WHERE version > 1 AND old_value IS DISTINCT FROM new_value
"""
