"""Routing, row numbering, positional joins and nested-data operators."""

import pytest
from pyspark.sql import functions as F

from sluice.operators.components import connected_components
from sluice.operators.filters import any_field_equals, route, tag_routes
from sluice.operators.nested import (explode_cross, explode_packed, flatten_struct,
                                     split_to_columns, unpivot_struct)
from sluice.operators.ordering import first_rows_indexed, join_by_position, with_row_index
from sluice.operators.sets import union_all


def test_any_field_equals_is_exact(spark):
    df = spark.createDataFrame([("$", "a"), ("US$", "b"), (None, "$"), (" $", None), (None, None)],
                               "m string, x string")
    assert sorted(r.x or "" for r in any_field_equals(df, "$").collect()) == ["$", "a"]


def test_routes_drop_unmatched_rows(spark):
    df = spark.createDataFrame([("Exports", "$"), ("Imports", "Tonnes"), (None, "$")], "d string, m string")
    preds = {"dx": (F.col("d") == "Exports") & (F.col("m") == "$"), "it": F.col("m") == "Tonnes"}
    legs = route(df, preds)
    assert legs["dx"].count() == 1 and legs["it"].count() == 1
    assert sorted(r.route for r in tag_routes(df, preds).collect()) == ["dx", "it"]


def test_union_by_name_keeps_duplicates(spark):
    a = spark.createDataFrame([("1", "x"), ("1", "x")], "a string, b string")
    b = spark.createDataFrame([("y", "2")], "b string, a string")
    assert sorted(tuple(r) for r in union_all(a, b).collect()) == [("1", "x"), ("1", "x"), ("2", "y")]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_row_index_ignores_partitioning(spark, parts):
    rows = [(f"{k:03d}", v) for k, v in [(5, "e"), (1, "a"), (3, "c"), (2, "b"), (4, "d"), (3, "c")]]
    df = spark.createDataFrame(rows, "k string, v string").repartition(parts)
    out = sorted((r.ID, r.k) for r in with_row_index(df, ["k"], num_partitions=parts).collect())
    assert out == [(0, "001"), (1, "002"), (2, "003"), (3, "003"), (4, "004"), (5, "005")]


@pytest.mark.parametrize("parts", [1, 7])
def test_join_by_position_shorter_side_wins(spark, parts):
    left = spark.createDataFrame([(i, f"l{i}") for i in (30, 10, 20)], "o int, l string").repartition(parts)
    right = spark.createDataFrame([(i, f"r{i}") for i in (5, 1, 4, 2, 3)], "p int, r string").repartition(parts)
    out = sorted((r.ID, r.l, r.r) for r in join_by_position(left, right, ["o"], ["p"]).collect())
    assert out == [(0, "l10", "r1"), (1, "l20", "r2"), (2, "l30", "r3")]


def test_first_rows_indexed(spark):
    df = spark.createDataFrame([(i,) for i in range(20, 0, -1)], "k int")
    out = sorted((r.ID, r.k) for r in first_rows_indexed(df, ["k"], 3).collect())
    assert out == [(0, 1), (1, 2), (2, 3)]


def test_explode_packed_rules(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "a$"), (4, " a \t$\tb | c $ ")], "id int, p string")
    out = sorted((r.id, r.p) for r in explode_packed(df, "p", "$").collect())
    assert out == [(1, None), (2, ""), (3, ""), (3, "a"), (4, ""), (4, "a"), (4, "b | c")]


def test_split_to_columns_pads_and_ignores_extras(spark):
    df = spark.createDataFrame([(1, "a|b"), (2, "a|b|c|d|e"), (3, None), (4, "")], "id int, s string")
    out = {r.id: (r.s1, r.s2, r.s3) for r in split_to_columns(df, "s", "|", 3).collect()}
    assert out == {1: ("a", "b", None), 2: ("a", "b", "c"), 3: (None, None, None), 4: ("", None, None)}


def test_flatten_struct_names_and_collisions(spark):
    df = spark.createDataFrame([((1, ("x", "y")),)], "a struct<b:int, c:struct<_attr:string, d:string>>")
    assert flatten_struct(df).columns == ["a_b", "a_c_attr", "a_c_d"]
    clash = spark.createDataFrame([((1,), 2)], "a struct<b:int>, a_b int")
    with pytest.raises(ValueError, match="a_b"):
        flatten_struct(clash)


def test_unpivot_struct_keeps_nulls(spark):
    df = spark.createDataFrame([(1, ("s", None))], "id int, so struct<Start:string, End:string>")
    out = sorted((r.field, r.value) for r in unpivot_struct(df, "so", ["id"]).collect())
    assert out == [("End", None), ("Start", "s")]


def test_explode_cross_is_per_row_product(spark):
    df = spark.createDataFrame([(1, ["a", "b"], [1, 2, 3]), (2, ["c"], []), (3, None, [1])],
                               "id int, x array<string>, y array<int>")
    out = sorted((r.id, r.xe, r.ye) for r in explode_cross(df, {"x": "xe", "y": "ye"}).collect())
    assert out == [(1, "a", 1), (1, "a", 2), (1, "a", 3), (1, "b", 1), (1, "b", 2), (1, "b", 3)]
    outer = explode_cross(df, {"x": "xe", "y": "ye"}, outer=True)
    assert sorted((r.id, r.xe, r.ye) for r in outer.filter("id > 1").collect()) == [(2, "c", None), (3, None, 1)]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (5, None), (3, 2), (2, 3)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {k: 10 for k in range(10, 41)} | {k: 100 for k in range(100, 160)} | {2: 2, 3: 2}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
