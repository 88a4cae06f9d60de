"""Trade jobs that move rows through files: routed legs in four formats, the
consolidated union published as partitioned JSON and as XML, Avro partitioned
by year, single-file deliveries and format round trips.

Every write is followed by a read with a declared schema, so a leg returns
exactly the strings written to it whatever the format. Outputs overwrite by
default and carry no ``_SUCCESS`` or ``.crc`` files.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import strip_spaces_tabs, text_part
from sluice.operators.filters import tag_routes
from sluice.operators.nested import computed_once
from sluice.operators.sets import union_all
from sluice.plans.trade import (COLUMNS_TABLE, DATE_PARTS, ROUTES, TRADE_FIELDS, TRADE_SCHEMA, UNION_SCHEMA,
                                dollar_rows, route_predicates, string_schema, trade_feed, trade_rows,
                                with_date_parts)
from sluice.session import work_dir
from sluice.sources.delimited import parse_quoted
from sluice.sources.files import has_line_breaks, read_files, write_files
from sluice.sources.tables import read_table
from sluice.sources.text import feed_header, read_side_file_names, scan_text_lines

log = logging.getLogger(__name__)

PUBLISH_PARTITIONS = ("year1", "month1", "day1", "Direction")
XML_ROOT_TAG = "report"
XML_ROW_TAG = "covid_data"


@dataclass(frozen=True)
class Leg:
    """One route: which rows, and where and how they are written."""

    name: str
    direction: str
    measure: str
    fmt: str
    mode: str = "overwrite"
    path: str | None = None


@dataclass(frozen=True)
class ConsolidationConfig:
    """Run-time parameters of the consolidation job.

    Paths left as None are placed in a fresh folder under the shared work
    folder. ``publish_fmt``/``publish_path`` describe the partitioned union;
    ``xml_path`` is used only when ``publish_xml`` is set.
    """

    legs: tuple[Leg, ...] = (
        Leg("tonnes_exports", "Exports", "Tonnes", "csv"),
        Leg("dollar_exports", "Exports", "$", "parquet"),
        Leg("dollar_imports", "Imports", "$", "json"),
        Leg("dollar_reimports", "Reimports", "$", "avro"),
    )
    publish_fmt: str = "json"
    publish_path: str | None = None
    publish_partitions: tuple[str, ...] = PUBLISH_PARTITIONS
    publish_xml: bool = False
    xml_path: str | None = None


@dataclass
class ConsolidationResult:
    union: DataFrame
    leg_paths: dict[str, str]
    publish_path: str
    xml_path: str | None
    counts: dict[str, int] = field(default_factory=dict)


def _leg_filter(leg: Leg):
    return (F.col("Direction") == F.lit(leg.direction)) & (F.col("Measure") == F.lit(leg.measure))


def write_legs(rows: DataFrame, legs, root: str, *, num_files: int | None = None) -> dict[str, str]:
    """Write each leg's rows (the eleven fields) in its format; return the paths.

    The rows that some leg takes are persisted around the fan-out, so the feed
    is parsed once for all legs.
    """
    taken = reduce(or_, map(_leg_filter, legs))
    cached = computed_once(rows, TRADE_FIELDS).filter(taken).persist(StorageLevel.MEMORY_AND_DISK)
    paths: dict[str, str] = {}
    try:
        for leg in legs:
            path = leg.path or f"{root}/{leg.name}"
            write_files(cached.filter(_leg_filter(leg)), path, leg.fmt, leg.mode,
                        header=leg.fmt == "csv", num_files=num_files)
            paths[leg.name] = path
    finally:
        cached.unpersist()
    return paths


def read_legs(spark: SparkSession, legs, paths: dict[str, str], *, large_files: bool = False) -> dict[str, DataFrame]:
    """Each leg read back with the declared eleven-string schema.

    With ``large_files`` a CSV file is read by several tasks, unless a value in it
    holds a line break.
    """
    def options(leg: Leg) -> dict[str, str] | None:
        split = large_files and leg.fmt == "csv" and not has_line_breaks(spark, paths[leg.name])
        return {"multiLine": "false"} if split else None

    return {leg.name: read_files(spark, paths[leg.name], leg.fmt, TRADE_SCHEMA,
                                 header=leg.fmt == "csv", options=options(leg))
            for leg in legs}


def publish_partitioned(union: DataFrame, path: str, fmt: str = "json",
                        partitions=PUBLISH_PARTITIONS, mode: str = "overwrite", totals=None) -> None:
    """Write the union into ``partitions`` folders, one file per folder."""
    write_files(union, path, fmt, mode, partition_by=list(partitions), totals=totals)


def publish_xml(union: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the union as gzipped XML: most of its text is tags, repeated in every row."""
    write_files(union, path, "xml", mode, root_tag=XML_ROOT_TAG, row_tag=XML_ROW_TAG, options={"compression": "gzip"})


def read_xml_union(spark: SparkSession, path: str) -> DataFrame:
    return read_files(spark, path, "xml", UNION_SCHEMA, row_tag=XML_ROW_TAG)


def _leg_counts(legs) -> dict[str, Column]:
    """Row counts of a union of ``legs``: for each Direction and Measure that a leg takes, and of all rows.

    ``count_if`` would do the same, but costs as much as reading the legs again when it is observed.
    """
    counts = {f"{leg.direction}|{leg.measure}": F.count(F.when(_leg_filter(leg), 1)) for leg in legs}
    return counts | {"rows": F.count(F.lit(1))}


def consolidate(spark: SparkSession, rows: DataFrame, config: ConsolidationConfig | None = None,
                root: str | None = None, *, report_counts: bool = False) -> ConsolidationResult:
    """Route, write, re-read, union and publish trade rows.

    Returns the union (eleven fields plus year1, month1, day1) as read back
    from the legs, so it reflects what the legs hold, appended rows included.
    """
    config = config or ConsolidationConfig()
    root = root or work_dir(spark, "trade_consolidation")
    paths = write_legs(rows, config.legs, f"{root}/legs")
    legs = read_legs(spark, config.legs, paths)
    union = with_date_parts(union_all(*legs.values()))
    publish_path = config.publish_path or f"{root}/published"
    xml_path = (config.xml_path or f"{root}/published_xml") if config.publish_xml else None
    counted = Observation()
    totals = (counted, [n.alias(name) for name, n in _leg_counts(config.legs).items()]) if report_counts else None
    # Both publications read the legs once; the returned union stays lazy.
    cached = union.persist(StorageLevel.MEMORY_AND_DISK) if xml_path else union
    try:
        publish_partitioned(cached, publish_path, config.publish_fmt, config.publish_partitions, totals=totals)
        if xml_path:
            publish_xml(cached, xml_path)
    finally:
        if xml_path:
            cached.unpersist()
    result = ConsolidationResult(union, paths, publish_path, xml_path)
    if report_counts:
        counts = dict(counted.get)
        if counts.pop("rows") > sum(counts.values()):  # a leg appended to older data may hold rows of other kinds
            grouped = union.groupBy("Direction", "Measure").count().collect()
            counts = {f"{r['Direction']}|{r['Measure']}": r["count"] for r in grouped}
        result.counts = {pair: n for pair, n in counts.items() if n}
        log.info("consolidated union rows by Direction|Measure: %s", result.counts)
    return result


def consolidation(spark: SparkSession, tables: str) -> DataFrame:
    """The four-way routing with fixed formats, published as partitioned JSON and XML."""
    config = ConsolidationConfig(publish_xml=True)
    return consolidate(spark, trade_rows(spark, tables), config).union


def consolidation_configured(spark: SparkSession, tables: str,
                             config: ConsolidationConfig | None = None) -> DataFrame:
    """Consolidation with legs, formats, modes and paths given at run time.

    Defaults equal the fixed job's, without the XML publication; the union's
    row counts per Direction and Measure are logged.
    """
    return consolidate(spark, trade_rows(spark, tables), config or ConsolidationConfig(),
                       report_counts=True).union


def read_published_day(spark: SparkSession, path: str, year: str, month: str, day: str,
                       fmt: str = "json") -> DataFrame:
    """Rows of one day from the partitioned publication.

    The declared schema types the partition columns as text, so '03' stays
    '03', and the filter on them prunes the scan to the matching folders. Folder
    names can't tell an empty part from a missing one, so the parts are cut from
    Date again.
    """
    wanted = dict(zip(DATE_PARTS, (year, month, day)))
    published = read_files(spark, path, fmt, UNION_SCHEMA)
    for part, text in wanted.items():
        published = published.filter(F.col(part) == text if text else F.col(part).isNull())
    day_rows = with_date_parts(published.select(*TRADE_FIELDS))
    for part, text in wanted.items():
        day_rows = day_rows.filter(F.col(part) == text)
    return day_rows


def day_slice_from_partitions(spark: SparkSession, tables: str, year: str = "2019",
                              month: str = "03", day: str = "15") -> DataFrame:
    """Publish the consolidated union, then read one day back from its folders."""
    result = consolidate(spark, trade_rows(spark, tables))
    return read_published_day(spark, result.publish_path, year, month, day)


# ---------------------------------------------------------------------------


YEAR_PARTS = ("Year_Of_Date", "Year_Of_Current_Match")
AVRO_BY_YEAR_SCHEMA = string_schema(TRADE_FIELDS + YEAR_PARTS)


def dollar_avro_by_year(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Dollar rows as Avro in Year_Of_Date / Year_Of_Current_Match folders, read back."""
    path = path or work_dir(spark, "trade_dollar_avro_by_year")
    years = (text_part("Date", 7, 4).alias(YEAR_PARTS[0]), text_part("Current_Match", 7, 4).alias(YEAR_PARTS[1]))
    rows = dollar_rows(trade_rows(spark, tables)).select(*TRADE_FIELDS, *years)
    write_files(rows, path, "avro", "overwrite", partition_by=list(YEAR_PARTS))
    # A folder name can't hold an empty year, so the years are cut from the dates again.
    return read_files(spark, path, "avro", AVRO_BY_YEAR_SCHEMA).select(*TRADE_FIELDS, *years)


ROW_SCHEMA = string_schema(TRADE_FIELDS, with_line_id=True)


def format_roundtrip(spark: SparkSession, tables: str, fmt: str = "csv",
                     path: str | None = None) -> DataFrame:
    """Trade rows written in ``fmt`` and read back with the declared schema."""
    path = path or work_dir(spark, f"trade_format_roundtrip_{fmt}")
    rows = trade_rows(spark, tables)
    write_files(rows, path, fmt, "overwrite", header=fmt == "csv")
    return read_files(spark, path, fmt, ROW_SCHEMA, header=fmt == "csv")


def legs_single_file(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Each routed leg delivered as one data file per folder, read back with its route.

    Only the final write of each leg runs as one task; parsing, routing and
    reading back stay parallel.
    """
    config = ConsolidationConfig()
    root = root or work_dir(spark, "trade_legs_single_file")
    paths = write_legs(trade_rows(spark, tables), config.legs, root, num_files=1)
    legs = read_legs(spark, config.legs, paths, large_files=True)
    return union_all(*[df.select(F.lit(name).alias("route"), *TRADE_FIELDS)
                       for name, df in legs.items()])


def unrouted_lines(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Every feed line that no route takes, with the first reason that applies.

    The feed and its side file of names are read as text files. Lines that only
    case or outer spaces and tabs keep from a route are also written as text, to
    be mended and fed again.
    """
    root = root or work_dir(spark, "trade_unrouted_lines")
    feed = trade_feed(spark, tables)
    header = feed_header(feed)
    feed.select("line").write.option("lineSep", "\n").text(f"{root}/feed")
    (read_table(spark, tables, COLUMNS_TABLE).orderBy("line_no").coalesce(1).select("line")
     .write.text(f"{root}/names"))  # a handful of lines, in order
    lines = scan_text_lines(spark, f"{root}/feed").withColumnRenamed("value", "line")
    rows = parse_quoted(lines, read_side_file_names(spark, f"{root}/names"), keep=("line",))

    def routed(direction: Column, measure: Column, names=str) -> Column:
        pairs = ((direction == names(d)) & (measure == names(m)) for d, m in ROUTES.values())
        return F.coalesce(reduce(or_, pairs), F.lit(False))

    cleaned = (F.lower(strip_spaces_tabs(c)) for c in ("Direction", "Measure"))
    reason = (F.when(F.col("line").eqNullSafe(F.lit(header)), "header").when(F.col("line").rlike(r"^[ \t]*\z"), "blank")
              .when(routed(*cleaned, names=str.lower), "near_miss").otherwise("no_route"))
    is_data = reason.isin("near_miss", "no_route")
    left = rows.filter(~(is_data & routed(F.col("Direction"), F.col("Measure")))).select("line", reason.alias("reason"))
    left.filter(F.col("reason") == "near_miss").select("line").write.option("lineSep", "\n").text(f"{root}/near_misses")
    return left


def xml_publish_read(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """The routed union published as XML (root report, rows covid_data), read back."""
    path = path or work_dir(spark, "trade_xml_publish_read")
    routed = tag_routes(computed_once(trade_rows(spark, tables), TRADE_FIELDS), route_predicates(ROUTES))
    union = with_date_parts(routed.select(*TRADE_FIELDS))
    publish_xml(union, path)
    return read_xml_union(spark, path).select(*UNION_SCHEMA.fieldNames())


__all__ = ["ConsolidationConfig", "ConsolidationResult", "Leg", "DATE_PARTS", "consolidate",
           "consolidation", "consolidation_configured", "day_slice_from_partitions",
           "dollar_avro_by_year", "format_roundtrip", "legs_single_file", "read_published_day",
           "xml_publish_read"]
