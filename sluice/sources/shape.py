"""What unknown data looks like, before a schema is declared for it.

Types guessed from a sample lose text: a postcode '07304' becomes 7304. Here
every value counts, each task folds what it saw, and a column only gets a type
that gives its texts back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType, StringType, StructField, StructType

from sluice.functions.dates import ISO, strict_date
from sluice.operators.nested import expand_once
from sluice.sources.payloads import is_json_object

NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
SHORTEST_NUMBER = r"^(?!-0\z)-?(0|[1-9][0-9]*)(\.[0-9]*[1-9])?\z"

# Types of a text column, narrowest first.
COLUMN_TYPES = {"boolean": BooleanType(), "integer": LongType(), "decimal": DoubleType(), "date": DateType(),
                "text": StringType()}
LONG_TEXT = r"^.{19}"  # a number this long may not fit a bigint
DOUBLE_TEXT = r"^.{17}"  # or has more digits than a double keeps

NODES = "array<struct<path:string,type:string,value:variant>>"
FOUND = "array<struct<path:string,type:string,number:boolean,shortest:boolean>>"


def _nothing(kind: str) -> Column:
    return F.array().cast(kind)


def _node(path: Column, value: Column) -> Column:
    def named(kind: Column) -> Column:
        name = (F.when(kind.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"), F.lower(kind)).when(kind == "VOID", "null")
                .otherwise("number"))
        return F.struct(path.alias("path"), name.alias("type"), value.alias("value"))

    # Finding the type reads all that the value holds, so it is done once.
    return F.transform(F.array(F.substring_index(F.schema_of_variant(value), "<", 1)), named)[0]


def _children(node: Column) -> Column:
    """Members of an object or elements of an array; none for other values."""
    path = node["path"]
    prefix = F.when(path == "", "").otherwise(F.concat(path, F.lit(".")))
    members = F.map_entries(node["value"].cast("map<string,variant>"))
    elements = node["value"].cast("array<variant>")
    return (F.when(node["type"] == "object", F.transform(members, lambda m: _node(F.concat(prefix, m["key"]), m["value"])))
            .when(node["type"] == "array", F.transform(elements, lambda e: _node(F.concat(path, F.lit("[]")), e)))
            .otherwise(_nothing(NODES)))


def _found(node: Column) -> Column:
    text = F.when(node["type"] == "string", node["value"].cast("string"))
    return F.struct(node["path"].alias("path"), node["type"].alias("type"), text.rlike(NUMBER).alias("number"),
                    text.rlike(SHORTEST_NUMBER).alias("shortest"))


def values_by_path(document: Column, text: Column) -> Column:
    """Every value below the root of ``document``, a variant parsed from ``text``, as an array.

    Goes down one level at a time. No document has more levels of objects and
    arrays than opening brackets, and the steps after its last level have nothing
    to do.
    """
    steps = F.sequence(F.lit(0), F.regexp_count(text, F.lit(r"[\[{]")))
    start = F.struct(_nothing(FOUND).alias("found"), F.array(_node(F.lit(""), document)).alias("level"))

    def down(state: Column, _: Column) -> Column:
        level = state["level"]
        deeper = F.struct(F.concat(state["found"], F.transform(level, _found)).alias("found"),
                          F.flatten(F.transform(level, _children)).alias("level"))
        return F.when(F.size(level) == 0, state).otherwise(deeper)

    return F.aggregate(steps, start, down, lambda state: F.slice(state["found"], 2, F.size(state["found"])))


def json_shape(docs: DataFrame, text: str, by: str) -> DataFrame:
    """One row per path in the JSON objects of column ``text``, for each value of column ``by``.

    Member names are joined by '.', and each array element adds '[]'. Texts that
    are not one valid JSON object are left out, as are those in which an object
    has two members of one name. ``guess_changes_text`` tells that reading all
    values at a path as numbers, which is what a type guesser would do, changes
    how some of them are written.
    """
    document = F.when(is_json_object(text), F.try_parse_json(F.col(text))).alias("document")
    parsed = expand_once(docs, F.struct(document, F.col(text).alias("json")), [by]).where("document IS NOT NULL")
    values = parsed.select(by, F.inline(values_by_path(F.col("document"), F.col("json"))))
    numeric = F.bool_and(F.col("type").isin("number", "null") | F.coalesce("number", F.lit(False)))
    return values.groupBy(by, "path").agg(
        F.count(F.lit(1)).alias("occurrences"), F.array_join(F.array_sort(F.collect_set("type")), ",").alias("types"),
        (numeric & F.coalesce(F.bool_or(F.col("number") & ~F.col("shortest")), F.lit(False))).alias("guess_changes_text"))


# ---------------------------------------------------------------------------
# Columns of text


def column_shape(df: DataFrame) -> DataFrame:
    """One row per string column of ``df``: how many values it has, and of which type they are.

    ``guessed_type`` is the narrowest type that can read every value (NULL without
    values), ``kept_type`` the narrowest that also gives each text back.
    """
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    cells = df.select(F.inline(F.array(*(F.struct(F.lit(i).alias("position"), F.lit(n).alias("column_name"),
                                                  F.col(f"`{n}`").alias("text")) for i, n in enumerate(names)))))
    text = F.col("text")
    integer, number = text.rlike(r"^[+-]?[0-9]+\z"), text.rlike(NUMBER)
    reads = {"boolean": F.lower(text).isin("true", "false"), "integer": integer, "decimal": number,
             "date": strict_date(text, **ISO).isNotNull(), "text": F.lit(True)}
    shortest = text.rlike(SHORTEST_NUMBER)
    keeps = {"boolean": text.isin("true", "false"), "integer": integer & shortest & ~text.rlike(LONG_TEXT),
             "decimal": number & shortest & ~text.rlike(DOUBLE_TEXT), "date": reads["date"], "text": F.lit(True)}
    first = {kind: F.coalesce(*(F.when(F.bool_and(F.when(text.isNotNull(), ok)), name) for name, ok in kinds.items()))
             for kind, kinds in (("guessed_type", reads), ("kept_type", keeps))}
    return cells.groupBy("position", "column_name").agg(
        F.count("text").alias("filled"), *(F.when(F.count("text") > 0, c).alias(name) for name, c in first.items()))


def typed_columns(df: DataFrame) -> DataFrame:
    """``df`` with every string column cast to its kept type; one pass over all rows finds them."""
    kinds = {r["column_name"]: r["kept_type"] for r in column_shape(df).collect()}  # one row per column
    schema = StructType([StructField(f.name, COLUMN_TYPES[kinds.get(f.name) or "text"]) if f.name in kinds else f
                         for f in df.schema.fields])
    return df.select(*(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields))
