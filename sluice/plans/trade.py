"""Foreign-trade feed jobs.

The feed lands as a table of raw comma-separated lines (``trade_lines``: line
id, line text) plus a side file that names the columns (``trade_columns``).
A *trade row* is a line that is neither blank nor a copy of the header (the
text of the lowest line id), cut with CSV quoting into the eleven named string
fields: empty or missing fields are NULL, extra fields are ignored, nothing is
trimmed.

The jobs route trade rows four ways (Tonnes exports; dollar exports, imports
and reimports), move them through file formats, and total Value. Value is text;
totals count only plain decimal numbers and are summed exactly before turning
into double.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sluice.functions.dates import days_between, iso_date_text, strict_date
from sluice.functions.numbers import exact_and_rest, sum_plain_decimal, sum_plain_decimal_sql, total
from sluice.functions.text import text_part
from sluice.operators.sql import sql_over_views
from sluice.operators.filters import any_field_equals, tag_routes
from sluice.operators.nested import computed_once
from sluice.sources.delimited import parse_quoted, parse_split
from sluice.sources.tables import read_table
from sluice.sources.text import (drop_blank_lines, drop_header_lines, feed_header,
                                 head_lines, names_from_side_file)

FEED_TABLE = "trade_lines"
COLUMNS_TABLE = "trade_columns"

# The eleven trade fields, in feed order, as the side file names them.
TRADE_FIELDS = ("Direction", "Year", "Date", "Weekday", "Current_Match", "Country",
                "Commodity", "Transport_Mode", "Measure", "Value", "Cumulative")

# The four routes: name -> (Direction, Measure), matched exactly.
ROUTES = {
    "tonnes_exports": ("Exports", "Tonnes"),
    "dollar_exports": ("Exports", "$"),
    "dollar_imports": ("Imports", "$"),
    "dollar_reimports": ("Reimports", "$"),
}

DATE_PARTS = ("year1", "month1", "day1")


def string_schema(names, with_line_id: bool = False) -> StructType:
    fields = [StructField("line_id", LongType())] if with_line_id else []
    return StructType(fields + [StructField(n, StringType()) for n in names])


TRADE_SCHEMA = string_schema(TRADE_FIELDS)
UNION_SCHEMA = string_schema(TRADE_FIELDS + DATE_PARTS)


# ---------------------------------------------------------------------------
# Parsing


def trade_feed(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, FEED_TABLE).select("line_id", "line")


def trade_names(spark: SparkSession, tables: str) -> list[str]:
    """Column names from the side file, in line order."""
    names = names_from_side_file(read_table(spark, tables, COLUMNS_TABLE))
    if len(names) != len(TRADE_FIELDS):
        raise ValueError(f"side file names {len(names)} columns, expected {len(TRADE_FIELDS)}")
    return names


def data_lines(lines: DataFrame, header: str | None) -> DataFrame:
    """Feed lines minus blank lines and copies of the header."""
    return drop_blank_lines(drop_header_lines(lines, header))


def parse_trade_lines(lines: DataFrame, header: str | None, names) -> DataFrame:
    """Trade rows (line_id + named fields) from raw feed lines."""
    return parse_quoted(data_lines(lines, header), names)


def trade_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Trade rows of the landed feed: line_id and the eleven string fields."""
    lines = trade_feed(spark, tables)
    return parse_trade_lines(lines, feed_header(lines), trade_names(spark, tables))


def route_predicates(routes=None) -> dict[str, Column]:
    routes = routes or ROUTES
    return {name: (F.col("Direction") == F.lit(d)) & (F.col("Measure") == F.lit(m))
            for name, (d, m) in routes.items()}


def with_date_parts(df: DataFrame, source: str = "Date") -> DataFrame:
    """Add year1, month1, day1: characters 7-10, 4-5 and 1-2 of ``source``."""
    return df.select(*df.columns,
                     text_part(source, 7, 4).alias("year1"),
                     text_part(source, 4, 2).alias("month1"),
                     text_part(source, 1, 2).alias("day1"))


def dollar_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("Measure") == F.lit("$"))


# ---------------------------------------------------------------------------
# Line-level queries


def head(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw lines of the feed, header and blank lines included."""
    return head_lines(trade_feed(spark, tables), n)


def header_drop(spark: SparkSession, tables: str) -> DataFrame:
    """The feed without any copy of its header line; everything else untouched."""
    lines = trade_feed(spark, tables)
    return drop_header_lines(lines, feed_header(lines))


def parse_quoted_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Trade rows with CSV quoting honoured and names from the side file."""
    return trade_rows(spark, tables)


def parse_raw_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Trade lines cut at every comma, quotes ignored; empty fields stay ''."""
    lines = trade_feed(spark, tables)
    kept = data_lines(lines, feed_header(lines))
    return parse_split(kept, trade_names(spark, tables), ",", empty_as_null=False)


def any_field_filter(spark: SparkSession, tables: str, token: str = "$") -> DataFrame:
    """Trade rows in which at least one of the eleven fields equals ``token``."""
    rows = trade_rows(spark, tables)
    return any_field_equals(rows, token, [c for c in rows.columns if c != "line_id"])


# ---------------------------------------------------------------------------
# Totals


def consolidated_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and Value total per Direction and Measure over the four routes."""
    rows = computed_once(trade_rows(spark, tables), ["Direction", "Measure", "Value"])
    return (tag_routes(rows, route_predicates()).groupBy("Direction", "Measure")
                  .agg(F.count(F.lit(1)).alias("row_count"),
                       sum_plain_decimal("Value").alias("value_sum")))


DOLLAR_SUM_SQL = """
SELECT Direction, Weekday, Year,
       {total} AS Total_Sum
FROM {view}
WHERE Measure = '$'
GROUP BY Direction, Weekday, Year, Value
"""


def _sql_over_view(df: DataFrame, sql: str) -> DataFrame:
    """Run ``sql`` with ``{view}`` bound to ``df`` and ``{total}`` to the sum of Value."""
    return sql_over_views(df.sparkSession, sql.replace("{total}", sum_plain_decimal_sql("Value")), view=df)


def dollar_sum_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Dollar Value totals by Direction, Weekday, Year and Value text, in SQL.

    Value is a grouping key but is not shown, so one Direction/Weekday/Year may
    appear several times, each total being the value times its repeats.
    """
    return _sql_over_view(trade_rows(spark, tables), DOLLAR_SUM_SQL)


def exports_saturday_sum(spark: SparkSession, tables: str, year: str = "2015") -> DataFrame:
    """Dollar export Value on Saturdays of ``year`` by Direction, Weekday, Value, Year."""
    rows = trade_rows(spark, tables)
    picked = rows.filter((F.col("Measure") == "$") & (F.col("Direction") == "Exports")
                         & (F.col("Weekday") == "Saturday") & (F.col("Year") == year))
    return (picked.groupBy("Direction", "Weekday", "Value", "Year")
                  .agg(sum_plain_decimal("Value").alias("Total_Sum")))


DIRECTION_YEAR_SUM_SQL = """
SELECT Direction, Year,
       {total} AS Total_Sum
FROM {view}
WHERE Measure = '$'
GROUP BY Direction, Year
"""


DIRECTION_YEAR_SCHEMA = "Direction string, Year string, Total_Sum double"


def direction_year_sum_dsl(rows: DataFrame) -> DataFrame:
    return (dollar_rows(rows).groupBy("Direction", "Year")
                             .agg(sum_plain_decimal("Value").alias("Total_Sum")))


def sum_sql_dsl_agree(spark: SparkSession, tables: str) -> DataFrame:
    """Dollar totals by Direction and Year, computed in SQL and with column
    expressions; raises unless both give the same rows, then returns them."""
    rows = trade_rows(spark, tables)
    by_sql = _sql_over_view(rows, DIRECTION_YEAR_SUM_SQL).collect()  # one row per Direction and Year
    by_dsl = direction_year_sum_dsl(rows).collect()
    if Counter(by_sql) != Counter(by_dsl):
        raise AssertionError("SQL and column-expression totals differ")
    return spark.createDataFrame(by_dsl, DIRECTION_YEAR_SCHEMA)


def dollar_value_by_country_year(spark: SparkSession, tables: str) -> DataFrame:
    """Dollar rows and Value total by Country, Direction and Year.

    Map-side partial aggregation folds each task's rows per group before the
    shuffle, so a Country that holds a large share of the feed sends one
    partial row per task, not its raw rows.
    """
    return (dollar_rows(trade_rows(spark, tables))
            .groupBy("Country", "Direction", "Year")
            .agg(F.count(F.lit(1)).alias("rows"), sum_plain_decimal("Value").alias("value_sum")))


def commodity_month_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, dollars and tonnes by Commodity, Direction and month of Date; rows
    without a real date are counted apart, under a NULL month."""
    rows = trade_rows(spark, tables).filter(F.col("Measure").isin("$", "Tonnes"))
    month = F.date_format(strict_date("Date"), "yyyy-MM").alias("month")

    def value_of(measure: str) -> Column:
        return sum_plain_decimal(F.when(F.col("Measure") == measure, F.col("Value")), signed=True)

    return (rows.groupBy("Commodity", "Direction", month)
            .agg(F.count(F.lit(1)).alias("row_count"), value_of("$").alias("dollar_total"),
                 value_of("Tonnes").alias("tonnes_total")))


SERIES = ("Direction", "Country", "Commodity", "Transport_Mode", "Measure")


def year_to_date_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Each series' total per day and from 1 January through that day.

    Rows are summed per day first, so the running sum orders at most 366 rows
    per series and year.
    """
    exact, rest = exact_and_rest("Value", signed=True)
    days = (trade_rows(spark, tables).withColumn("day", strict_date("Date")).filter(F.col("day").isNotNull())
            .groupBy(*SERIES, "day").agg(F.sum(exact).alias("exact"), F.sum(rest).alias("rest")))
    so_far = (Window.partitionBy(*SERIES, F.year("day")).orderBy("day")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.select(*SERIES, "day", total(F.col("exact"), F.col("rest")).alias("day_total"),
                       total(F.sum("exact").over(so_far), F.sum("rest").over(so_far)).alias("year_to_date"))


def match_day_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Each day's dollar total beside that of the day the feed matches it to, per Direction.

    Rows fold to one for each Direction, day and matched day first; all later
    steps work on these.
    """
    exact, rest = exact_and_rest("Value", signed=True)
    rows = computed_once(trade_rows(spark, tables), ["Direction", "Date", "Current_Match", "Measure", "Value"])
    matched = (dollar_rows(rows)
               .groupBy("Direction", strict_date("Date").alias("day"), strict_date("Current_Match").alias("match_day"))
               .agg(F.sum(exact).alias("exact"), F.sum(rest).alias("rest")).filter(F.col("day").isNotNull()))
    days = matched.groupBy("Direction", "day").agg(F.sum("exact").alias("exact"), F.sum("rest").alias("rest"))
    pairs = matched.filter(F.col("match_day").isNotNull()).select("Direction", "day", "match_day").alias("p")

    def same_day(side: str, day: str) -> Column:
        return F.col("p.Direction").eqNullSafe(F.col(f"{side}.Direction")) & (F.col(f"p.{day}") == F.col(f"{side}.day"))

    def whole(side: str) -> Column:
        return F.coalesce(F.col(f"{side}.exact"), F.lit(0))

    return (pairs.join(days.alias("d"), same_day("d", "day")).join(days.alias("m"), same_day("m", "match_day"), "left")
            .select("p.Direction", "p.day", "p.match_day", total(F.col("d.exact"), F.col("d.rest")).alias("day_total"),
                    total(F.col("m.exact"), F.col("m.rest")).alias("match_total"),
                    total(whole("d") - whole("m"), F.col("d.rest") - F.col("m.rest")).alias("change")))


# ---------------------------------------------------------------------------
# Dates


def date_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Dollar rows with Date and Current_Match as ISO dates and the days between.

    Dates are read strictly as dd/MM/yyyy; anything else gives NULL.
    """
    rows = dollar_rows(trade_rows(spark, tables)).drop("line_id")
    today = strict_date("Date")
    match = strict_date("Current_Match")
    return rows.select(*rows.columns,
                       iso_date_text(today).alias("Today_Date"),
                       iso_date_text(match).alias("Match_Date"),
                       days_between(match, today).alias("Number_Of_Days"))


# ---------------------------------------------------------------------------
# Expected rows of each job as SQL (DuckDB dialect, tables registered as views under their names).
# Each statement states the rows a job must return; the tests compare them.

# Trade rows: drop blank lines and header copies, mask commas inside quotes,
# cut at the remaining commas, then unquote each field.
TRADE_ROWS_CTE = r"""
WITH feed_header AS (SELECT line FROM trade_lines ORDER BY line_id LIMIT 1),
kept AS (
  SELECT line_id, line FROM trade_lines
  WHERE line IS NOT NULL AND NOT regexp_full_match(line, '\s*')
    AND line IS DISTINCT FROM (SELECT line FROM feed_header)),
cut AS (
  SELECT line_id, list_transform(
      string_split(array_to_string(list_transform(string_split(line, '"'),
          lambda x, i: CASE WHEN i % 2 = 0 THEN replace(x, ',', chr(1)) ELSE x END), '"'), ','),
      lambda f: nullif(replace(CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                    THEN replace(f[2:-2], '""', '"') ELSE f END, chr(1), ','), '')) AS f
  FROM kept),
trade_rows AS (
  SELECT line_id, f[1] AS Direction, f[2] AS Year, f[3] AS Date, f[4] AS Weekday,
         f[5] AS Current_Match, f[6] AS Country, f[7] AS Commodity, f[8] AS Transport_Mode,
         f[9] AS Measure, f[10] AS Value, f[11] AS Cumulative
  FROM cut),
routed AS (
  SELECT CASE WHEN Direction = 'Exports' AND Measure = 'Tonnes' THEN 'tonnes_exports'
              WHEN Direction = 'Exports' AND Measure = '$' THEN 'dollar_exports'
              WHEN Direction = 'Imports' AND Measure = '$' THEN 'dollar_imports'
              WHEN Direction = 'Reimports' AND Measure = '$' THEN 'dollar_reimports' END AS route,
         *
  FROM trade_rows
  WHERE (Direction = 'Exports' AND Measure IN ('Tonnes', '$'))
     OR (Direction IN ('Imports', 'Reimports') AND Measure = '$'))
"""

FIELDS_SQL = ("Direction, Year, Date, Weekday, Current_Match, Country, Commodity, Transport_Mode, "
              "Measure, Value, Cumulative")

# Exact sum of plain decimal Value text, as double.
VALUE_SUM_SQL = (r"CAST(CAST(SUM(CASE WHEN regexp_full_match(Value, '[0-9]+(\.[0-9]*)?') "
                 r"THEN CAST(Value AS DECIMAL(38,6)) END) AS VARCHAR) AS DOUBLE)")

HEAD_LINES_SQL = "SELECT line_id, line FROM trade_lines ORDER BY line_id LIMIT 5"

HEADER_DROP_SQL = """
SELECT line_id, line FROM trade_lines
WHERE line IS DISTINCT FROM (SELECT line FROM trade_lines ORDER BY line_id LIMIT 1)
"""

PARSED_ROWS_SQL = TRADE_ROWS_CTE + f"SELECT line_id, {FIELDS_SQL} FROM trade_rows"

RAW_SPLIT_SQL = TRADE_ROWS_CTE + """
SELECT line_id, f[1] AS Direction, f[2] AS Year, f[3] AS Date, f[4] AS Weekday,
       f[5] AS Current_Match, f[6] AS Country, f[7] AS Commodity, f[8] AS Transport_Mode,
       f[9] AS Measure, f[10] AS Value, f[11] AS Cumulative
FROM (SELECT line_id, string_split(line, ',') AS f FROM kept)
"""

ANY_FIELD_DOLLAR_SQL = TRADE_ROWS_CTE + f"""
SELECT line_id, {FIELDS_SQL} FROM trade_rows
WHERE '$' IN (Direction, Year, Date, Weekday, Current_Match, Country, Commodity, Transport_Mode,
              Measure, Value, Cumulative)
"""

CONSOLIDATED_TOTALS_SQL = TRADE_ROWS_CTE + f"""
SELECT Direction, Measure, COUNT(*) AS row_count, {VALUE_SUM_SQL} AS value_sum
FROM routed GROUP BY Direction, Measure
"""

CONSOLIDATED_UNION_SQL = TRADE_ROWS_CTE + f"""
SELECT {FIELDS_SQL}, substring(Date, 7, 4) AS year1, substring(Date, 4, 2) AS month1,
       substring(Date, 1, 2) AS day1
FROM routed
"""

DAY_SLICE_SQL = ("SELECT * FROM (" + CONSOLIDATED_UNION_SQL + ") "
                 "WHERE year1 = '2019' AND month1 = '03' AND day1 = '15'")

DOLLAR_SUM_BY_VALUE_SQL = TRADE_ROWS_CTE + f"""
SELECT Direction, Weekday, Year, {VALUE_SUM_SQL} AS Total_Sum
FROM trade_rows WHERE Measure = '$'
GROUP BY Direction, Weekday, Year, Value
"""

EXPORTS_SATURDAY_SUM_SQL = TRADE_ROWS_CTE + f"""
SELECT Direction, Weekday, Value, Year, {VALUE_SUM_SQL} AS Total_Sum
FROM trade_rows
WHERE Measure = '$' AND Direction = 'Exports' AND Weekday = 'Saturday' AND Year = '2015'
GROUP BY Direction, Weekday, Value, Year
"""

DIRECTION_YEAR_TOTALS_SQL = TRADE_ROWS_CTE + f"""
SELECT Direction, Year, {VALUE_SUM_SQL} AS Total_Sum
FROM trade_rows WHERE Measure = '$' GROUP BY Direction, Year
"""

COUNTRY_YEAR_TOTALS_SQL = TRADE_ROWS_CTE + f"""
SELECT Country, Direction, Year, COUNT(*) AS rows, {VALUE_SUM_SQL} AS value_sum
FROM trade_rows WHERE Measure = '$' GROUP BY Country, Direction, Year
"""

DATE_GAP_SQL = TRADE_ROWS_CTE + rf"""
, dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(Date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
         THEN CAST(try_strptime(Date, '%d/%m/%Y') AS DATE) END AS d1,
    CASE WHEN regexp_full_match(Current_Match, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
         THEN CAST(try_strptime(Current_Match, '%d/%m/%Y') AS DATE) END AS d2
  FROM trade_rows WHERE Measure = '$')
SELECT {FIELDS_SQL}, strftime(d1, '%Y-%m-%d') AS Today_Date, strftime(d2, '%Y-%m-%d') AS Match_Date,
       CAST(date_diff('day', d1, d2) AS INTEGER) AS Number_Of_Days
FROM dated
"""

DOLLAR_YEAR_PARTS_SQL = TRADE_ROWS_CTE + f"""
SELECT {FIELDS_SQL}, substring(Date, 7, 4) AS Year_Of_Date,
       substring(Current_Match, 7, 4) AS Year_Of_Current_Match
FROM trade_rows WHERE Measure = '$'
"""

ROUTED_LEGS_SQL = TRADE_ROWS_CTE + f"SELECT route, {FIELDS_SQL} FROM routed"

ROUTED_LINES_SQL = TRADE_ROWS_CTE + f"SELECT route, line_id, {FIELDS_SQL} FROM routed"

# Value with an optional sign, over the rows that a condition picks.
SIGNED_SUM_SQL = (r"CAST(CAST(SUM(CASE WHEN {when} AND regexp_full_match(Value, '[+-]?[0-9]+(\.[0-9]*)?') "
                  r"THEN CAST(Value AS DECIMAL(38,6)) END) AS VARCHAR) AS DOUBLE)")

REAL_DATE_SQL = ("CASE WHEN regexp_full_match(Date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
                 "THEN CAST(try_strptime(Date, '%d/%m/%Y') AS DATE) END")

COMMODITY_MONTH_TOTALS_SQL = TRADE_ROWS_CTE + f"""
SELECT Commodity, Direction, strftime({REAL_DATE_SQL}, '%Y-%m') AS month, COUNT(*) AS row_count,
       {SIGNED_SUM_SQL.format(when="Measure = '$'")} AS dollar_total,
       {SIGNED_SUM_SQL.format(when="Measure = 'Tonnes'")} AS tonnes_total
FROM trade_rows WHERE Measure IN ('$', 'Tonnes') GROUP BY 1, 2, 3
"""

YEAR_TO_DATE_TOTALS_SQL = TRADE_ROWS_CTE + f"""
, days AS (
  SELECT Direction, Country, Commodity, Transport_Mode, Measure, {REAL_DATE_SQL} AS day,
         SUM(CASE WHEN regexp_full_match(Value, '[+-]?[0-9]+(\\.[0-9]*)?') THEN CAST(Value AS DECIMAL(38,6)) END) AS total
  FROM trade_rows GROUP BY ALL)
SELECT Direction, Country, Commodity, Transport_Mode, Measure, day, CAST(CAST(total AS VARCHAR) AS DOUBLE) AS day_total,
       CAST(CAST(SUM(total) OVER (PARTITION BY Direction, Country, Commodity, Transport_Mode, Measure, year(day)
                                  ORDER BY day) AS VARCHAR) AS DOUBLE) AS year_to_date
FROM days WHERE day IS NOT NULL
"""

MATCH_DAY_COMPARISON_SQL = TRADE_ROWS_CTE + f"""
, dollars AS (
  SELECT Direction, {REAL_DATE_SQL} AS day, {REAL_DATE_SQL.replace("Date,", "Current_Match,")} AS match_day,
         CASE WHEN regexp_full_match(Value, '[+-]?[0-9]+(\\.[0-9]*)?') THEN CAST(Value AS DECIMAL(38,6)) END AS amount
  FROM trade_rows WHERE Measure = '$'),
days AS (SELECT Direction, day, SUM(amount) AS total FROM dollars WHERE day IS NOT NULL GROUP BY 1, 2),
pairs AS (SELECT DISTINCT Direction, day, match_day FROM dollars WHERE day IS NOT NULL AND match_day IS NOT NULL)
SELECT p.Direction, p.day, p.match_day, CAST(CAST(d.total AS VARCHAR) AS DOUBLE) AS day_total,
       CAST(CAST(m.total AS VARCHAR) AS DOUBLE) AS match_total, CAST(CAST(d.total - m.total AS VARCHAR) AS DOUBLE) AS change
FROM pairs p JOIN days d ON p.Direction IS NOT DISTINCT FROM d.Direction AND p.day = d.day
LEFT JOIN days m ON p.Direction IS NOT DISTINCT FROM m.Direction AND p.match_day = m.day
"""

UNROUTED_LINES_SQL = TRADE_ROWS_CTE + r"""
, fields AS (
  SELECT t.line, t.line_id IN (SELECT line_id FROM routed) AS taken,
         lower(regexp_replace(Direction, '^[ \t]+|[ \t]+$', '', 'g')) AS d,
         lower(regexp_replace(Measure, '^[ \t]+|[ \t]+$', '', 'g')) AS m
  FROM trade_lines t LEFT JOIN trade_rows r ON t.line_id = r.line_id)
SELECT line, CASE WHEN line = (SELECT line FROM feed_header) THEN 'header'
                  WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
                  WHEN d = 'exports' AND m = 'tonnes' OR d IN ('exports', 'imports', 'reimports') AND m = '$' THEN 'near_miss'
                  ELSE 'no_route' END AS reason
FROM fields WHERE NOT taken
"""
