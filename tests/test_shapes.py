"""Reports on the shape of documents and text columns."""

from pyspark.sql import functions as F

from sluice.sources.shape import column_shape, json_shape, typed_columns


def test_paths_of_odd_documents(spark):
    docs = ['{"a": {"b": [[1], [], null]}, "": "x"}', '{"a": true}', '{"z": "07304"}', '{"z": 5}', '{"z": null}', '{"w": "7304"}',
            "[1]", "null", "{}", '{"a": 1', '{"a": 1} 2', None, "", '{"d": "1.50"}', '{"d": "x"}']
    df = spark.createDataFrame([("s", d) for d in docs], "source string, doc string")
    got = {r.path: (r.occurrences, r.types, r.guess_changes_text) for r in json_shape(df, "doc", "source").collect()}
    assert got == {"a": (2, "boolean,object", False), "a.b": (1, "array", False), "a.b[]": (3, "array,null", False),
                   "a.b[][]": (1, "number", False), "": (1, "string", False), "z": (3, "null,number,string", True),
                   "w": (1, "string", False), "d": (2, "string", False)}
    assert json_shape(df.limit(0), "doc", "source").count() == 0


def test_deep_document(spark):
    df = spark.range(1).select(F.lit("s").alias("source"), F.lit('{"a":' + "[" * 60 + "]" * 60 + "}").alias("doc"))
    assert json_shape(df, "doc", "source").count() == 60


def test_columns_keep_their_text(spark):
    rows = [("007", "1.5", "2020-02-29", "true", "12", None, "9" * 19), ("010", "2", None, "false", "-3", None, "1"),
            ("1", "0.25", "2021-01-01", "true", "0", None, "2")]
    df = spark.createDataFrame(rows, "zip string, amount string, day string, flag string, n string, none string, big string")
    typed = typed_columns(df)
    assert dict(typed.dtypes) == {"zip": "string", "amount": "double", "day": "date", "flag": "boolean", "n": "bigint",
                                  "none": "string", "big": "string"}
    assert {r.column_name: r.guessed_type for r in column_shape(df).collect()}["zip"] == "integer"
    assert typed.filter("n = -3 AND amount = 2").count() == 1
