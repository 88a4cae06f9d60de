"""The trade feed routed as a stream of lines into one folder per route.

The sink is Spark's file sink, partitioned by route: each micro-batch's files
are committed in the sink's log together with the source offsets, so a restart
resumes after the last committed batch and readers never see a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sluice.operators.filters import tag_routes
from sluice.plans.trade import (FEED_TABLE, TRADE_FIELDS, parse_trade_lines, route_predicates,
                                trade_feed, trade_names)
from sluice.session import work_dir
from sluice.sources.tables import table_path
from sluice.sources.text import feed_header
from sluice.streaming.sources import read_parquet_stream

LINE_SCHEMA = StructType([StructField("line_id", LongType()), StructField("line", StringType())])
ROUTED_SCHEMA = StructType([StructField("line_id", LongType())]
                           + [StructField(n, StringType()) for n in TRADE_FIELDS]
                           + [StructField("route", StringType())])


def start_route_stream(spark: SparkSession, source: str, header: str | None, names, out: str,
                       checkpoint: str, max_files_per_trigger: int | None = None):
    """Start the routing stream; returns the running query (available-now trigger)."""
    lines = read_parquet_stream(spark, source, LINE_SCHEMA, max_files_per_trigger)
    routed = tag_routes(parse_trade_lines(lines, header, names), route_predicates())
    return (routed.writeStream.format("parquet").partitionBy("route")
                  .option("checkpointLocation", checkpoint).outputMode("append")
                  .trigger(availableNow=True).start(out))


def read_routed(spark: SparkSession, out: str) -> DataFrame:
    """Committed routed rows: route, line_id and the eleven fields."""
    return spark.read.schema(ROUTED_SCHEMA).parquet(out).select("route", "line_id", *TRADE_FIELDS)


def route_stream(spark: SparkSession, source: str, header: str | None, names, out: str,
                 checkpoint: str) -> DataFrame:
    """Process everything available now, then return the routed rows."""
    start_route_stream(spark, source, header, names, out, checkpoint).awaitTermination()
    return read_routed(spark, out)


def trade_lines_stream_route(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Stream the landed feed into the four route folders, restart once, and
    return the final routed rows (a restart adds nothing)."""
    root = root or work_dir(spark, "trade_lines_stream_route")
    header = feed_header(trade_feed(spark, tables))
    names = trade_names(spark, tables)
    source = table_path(tables, FEED_TABLE)
    route_stream(spark, source, header, names, f"{root}/routes", f"{root}/checkpoint")
    return route_stream(spark, source, header, names, f"{root}/routes", f"{root}/checkpoint")
