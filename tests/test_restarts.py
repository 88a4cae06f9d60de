"""Streams and batch loads that stop and start again neither lose nor repeat rows."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.plans import trade
from sluice.streaming import trade_route


def test_trade_stream_resumes_with_new_files(spark, small_tables, scratch):
    lines = trade.trade_feed(spark, small_tables)
    header = trade.feed_header(lines)
    names = trade.trade_names(spark, small_tables)
    landing = f"{scratch}/landing"
    lines.filter(F.col("line_id") < 1000).write.parquet(f"{landing}/part1")
    q_out, cp = f"{scratch}/routes", f"{scratch}/cp"
    first = trade_route.route_stream(spark, f"{landing}/*", header, names, q_out, cp).count()
    lines.filter(F.col("line_id") >= 1000).write.parquet(f"{landing}/part2")
    trade_route.route_stream(spark, f"{landing}/*", header, names, q_out, cp)
    final = trade_route.route_stream(spark, f"{landing}/*", header, names, q_out, cp)
    batch = trade.tag_routes(trade.trade_rows(spark, small_tables), trade.route_predicates())
    want = Counter(tuple(r) for r in batch.select("route", "line_id", *trade.TRADE_FIELDS).collect())
    got = Counter(tuple(r) for r in final.collect())
    assert 0 < first < sum(want.values())
    assert got == want
