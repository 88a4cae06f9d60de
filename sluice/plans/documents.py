"""Multi-line JSON documents: staff records in four shapes and bakery products
with their options.

Each document is one row's text, parsed in place with ``from_json`` and a
declared shape, so a folder of documents splits across the cluster by row
rather than by whole file. JSON null or a missing field gives NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from sluice.operators.nested import expand_once, explode_array, explode_cross, lift_paths
from sluice.session import work_dir
from sluice.sources.files import read_files, write_files
from sluice.sources.tables import read_table

PARENT_FIELDS = ("Place", "Native", "Nationality")

EMPLOYEE = StructType([StructField("id", LongType()), StructField("name", StringType()),
                       StructField("client", StringType())])


def _parents() -> list[StructField]:
    return [StructField(n, StringType()) for n in PARENT_FIELDS]


# The four staff shapes.
FLAT_SCHEMA = StructType(_parents() + [StructField("Employee_id", LongType()),
                                       StructField("Employee_name", StringType()),
                                       StructField("Employee_client", StringType())])
STRUCT_SCHEMA = StructType(_parents() + [StructField("Employee", EMPLOYEE)])
SIBLINGS_SCHEMA = StructType(_parents() + [StructField("Employee1", EMPLOYEE),
                                           StructField("Employee2", StructType([StructField("id", LongType())]))])
ARRAY_SCHEMA = StructType(_parents() + [StructField("Employees", ArrayType(EMPLOYEE))])


def staff_docs(spark: SparkSession, tables: str, shape: str, schema: StructType) -> DataFrame:
    """Staff documents of one shape, parsed: doc_id plus the document's fields."""
    docs = read_table(spark, tables, "staff_docs").filter(F.col("shape") == shape)
    return expand_once(docs, F.from_json("doc", schema, {"mode": "PERMISSIVE"}), ["doc_id"])


def staff_flat_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Flat staff documents projected to their fields."""
    return staff_docs(spark, tables, "flat", FLAT_SCHEMA)


def staff_struct_paths(spark: SparkSession, tables: str) -> DataFrame:
    """The nested Employee object's fields lifted to id, name, client."""
    d = staff_docs(spark, tables, "struct", STRUCT_SCHEMA)
    return lift_paths(d, {"id": "Employee.id", "name": "Employee.name", "client": "Employee.client"},
                      keep=["doc_id", *PARENT_FIELDS])


def staff_sibling_structs(spark: SparkSession, tables: str) -> DataFrame:
    """Both sibling employee objects lifted, same-named leaves prefixed by their parent."""
    d = staff_docs(spark, tables, "siblings", SIBLINGS_SCHEMA)
    return lift_paths(d, {"Employee1_id": "Employee1.id", "Employee1_name": "Employee1.name",
                          "Employee1_client": "Employee1.client", "Employee2_id": "Employee2.id"},
                      keep=["doc_id", *PARENT_FIELDS])


def staff_array_expand(spark: SparkSession, tables: str) -> DataFrame:
    """One row per element of Employees with its fields as columns."""
    d = staff_docs(spark, tables, "array", ARRAY_SCHEMA)
    e = explode_array(d, "Employees", "e")
    return e.select("doc_id", *PARENT_FIELDS, "e.id", "e.name", "e.client")


# ---------------------------------------------------------------------------

OPTION = StructType([StructField("id", StringType()), StructField("type", StringType())])
PRODUCT_SCHEMA = StructType([
    StructField("id", StringType()), StructField("type", StringType()),
    StructField("name", StringType()), StructField("ppu", DoubleType()),
    StructField("batters", StructType([StructField("batter", ArrayType(OPTION))])),
    StructField("topping", ArrayType(OPTION)),
])
OPTIONS_SCHEMA = StructType([StructField(n, StringType()) for n in (
    "batters_id", "batters_type", "topping_id", "topping_type", "id", "name")]
    + [StructField("ppu", DoubleType())])


def product_options(docs: DataFrame) -> DataFrame:
    """One row per batter and topping pair of each product document.

    The pairs are the product of two small per-document arrays; a document
    with either list empty or missing gives no rows.
    """
    p = expand_once(docs, F.from_json("doc", PRODUCT_SCHEMA, {"mode": "PERMISSIVE"}))
    bt = explode_cross(p, {"batters.batter": "b", "topping": "t"})
    return bt.select(F.col("b.id").alias("batters_id"), F.col("b.type").alias("batters_type"),
                     F.col("t.id").alias("topping_id"), F.col("t.type").alias("topping_type"),
                     "id", "name", "ppu")


def product_options_flatten(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Product options written as headerless CSV and read back."""
    path = path or work_dir(spark, "product_options_flatten")
    write_files(product_options(read_table(spark, tables, "product_docs")), path, "csv", "overwrite",
                header=False)
    return read_files(spark, path, "csv", OPTIONS_SCHEMA, header=False)


# ---------------------------------------------------------------------------
# Expected rows of each job as SQL (DuckDB dialect); the tests compare the jobs with them.

_PARENTS_SQL = ("json_extract_string(doc, '$.Place') AS Place, json_extract_string(doc, '$.Native') AS Native, "
                "json_extract_string(doc, '$.Nationality') AS Nationality")

STAFF_FLAT_SQL = f"""
SELECT doc_id, {_PARENTS_SQL},
       TRY_CAST(json_extract_string(doc, '$.Employee_id') AS BIGINT) AS Employee_id,
       json_extract_string(doc, '$.Employee_name') AS Employee_name,
       json_extract_string(doc, '$.Employee_client') AS Employee_client
FROM staff_docs WHERE shape = 'flat'
"""
STAFF_STRUCT_SQL = f"""
SELECT doc_id, {_PARENTS_SQL},
       TRY_CAST(json_extract_string(doc, '$.Employee.id') AS BIGINT) AS id,
       json_extract_string(doc, '$.Employee.name') AS name,
       json_extract_string(doc, '$.Employee.client') AS client
FROM staff_docs WHERE shape = 'struct'
"""
STAFF_SIBLINGS_SQL = f"""
SELECT doc_id, {_PARENTS_SQL},
       TRY_CAST(json_extract_string(doc, '$.Employee1.id') AS BIGINT) AS Employee1_id,
       json_extract_string(doc, '$.Employee1.name') AS Employee1_name,
       json_extract_string(doc, '$.Employee1.client') AS Employee1_client,
       TRY_CAST(json_extract_string(doc, '$.Employee2.id') AS BIGINT) AS Employee2_id
FROM staff_docs WHERE shape = 'siblings'
"""
STAFF_ARRAY_SQL = f"""
SELECT doc_id, {_PARENTS_SQL},
       TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS id,
       json_extract_string(e, '$.name') AS name,
       json_extract_string(e, '$.client') AS client
FROM staff_docs, unnest(json_extract(doc, '$.Employees[*]')) AS t(e)
WHERE shape = 'array'
"""
PRODUCT_OPTIONS_SQL = """
SELECT json_extract_string(b, '$.id') AS batters_id, json_extract_string(b, '$.type') AS batters_type,
       json_extract_string(t, '$.id') AS topping_id, json_extract_string(t, '$.type') AS topping_type,
       json_extract_string(doc, '$.id') AS id, json_extract_string(doc, '$.name') AS name,
       TRY_CAST(json_extract(doc, '$.ppu') AS DOUBLE) AS ppu
FROM product_docs, unnest(json_extract(doc, '$.batters.batter[*]')) AS bt(b),
     unnest(json_extract(doc, '$.topping[*]')) AS tt(t)
"""
