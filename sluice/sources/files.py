"""File formats: one generic writer and reader behind every file sink and scan.

Formats are addressed by short name (csv, parquet, json, avro, xml). Avro is
reached through its file-format class, which ships with Spark SQL but is not
always registered under the short name. A write followed by a read returns the
same strings in every format: NULL stays NULL, '' stays '', and outer spaces,
leading zeros, line breaks and control characters survive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from sluice.functions.xml_text import decode_xml_text, encode_xml_text
from sluice.session import work_dir
from sluice.sources.shape import typed_columns

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

FORMATS = ("csv", "parquet", "json", "avro", "xml")

# Marker for NULL in CSV text, so that NULL and '' stay apart. A value that looks
# like the marker, with any number of backslashes, is written with one more.
CSV_NULL = "\\N"
LIKE_NULL = r"^\\+N\z"
# Values may hold line breaks, so a CSV or XML file is read by one task; this bounds its size.
FILE_ROWS = {"csv": 1_000_000, "xml": 200_000}

# Without a fixed line separator, the first line break inside a value is taken for it.
CSV_WRITE_OPTIONS = {
    "lineSep": "\n",
    "nullValue": CSV_NULL,
    "emptyValue": '""',
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_READ_OPTIONS = {
    "lineSep": "\n",
    "nullValue": CSV_NULL,
    "emptyValue": "",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "multiLine": "true",
}

XML_READ_OPTIONS = {"ignoreSurroundingSpaces": "false"}


def spark_format(fmt: str) -> str:
    """Spark data source name for a short format name."""
    fmt = fmt.lower()
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    return AVRO_FORMAT if fmt == "avro" else fmt


def _mark(text: Column) -> Column:
    return F.when(text.rlike(LIKE_NULL), F.concat(F.lit("\\"), text)).otherwise(text)


def _unmark(text: Column) -> Column:
    return F.when(text.rlike(LIKE_NULL), F.substr(text, F.lit(2))).otherwise(text)


def _texts_changed(value: Column, kind: DataType, change: Callable[[Column], Column]) -> Column:
    """``value`` with ``change`` applied to every string in it, nested ones included."""
    if isinstance(kind, StringType):
        return change(value)
    if isinstance(kind, ArrayType) and _has_text(kind):
        return F.transform(value, lambda v: _texts_changed(v, kind.elementType, change))
    if isinstance(kind, MapType) and _has_text(kind.valueType):
        return F.transform_values(value, lambda _, v: _texts_changed(v, kind.valueType, change))
    if isinstance(kind, StructType) and _has_text(kind):
        fields = [_texts_changed(value.getField(f.name), f.dataType, change).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def _has_text(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return any(_has_text(f.dataType) for f in kind.fields)
    return isinstance(kind, StringType) or isinstance(kind, ArrayType) and _has_text(kind.elementType) or (
        isinstance(kind, MapType) and _has_text(kind.valueType))


def _each_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` applied to every string in it."""
    return df.select(*(_texts_changed(F.col(f"`{f.name}`"), f.dataType, change).alias(f.name) for f in df.schema.fields))


def no_marker_options(path: str) -> dict[str, str]:
    """Writer options that leave only data files in the output folder.

    The committer skips its ``_SUCCESS`` marker. On the local file system the
    checksummed wrapper writes a ``.crc`` beside every file; writing through the
    raw local file system avoids it. Distributed stores keep checksums out of
    the folder anyway.
    """
    opts = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    if path.startswith("file:") or "://" not in path:
        opts["fs.file.impl"] = "org.apache.hadoop.fs.RawLocalFileSystem"
        opts["fs.file.impl.disable.cache"] = "true"
    return opts


def _in_one_task(df: DataFrame) -> DataFrame:
    """``df`` in one partition, read from a Parquet copy that many tasks have written."""
    packed = work_dir(df.sparkSession, "one_file")
    df.write.option("compression", "zstd").parquet(packed)
    return df.sparkSession.read.schema(df.schema).parquet(packed).coalesce(1)


def write_files(df: DataFrame, path: str, fmt: str, mode: str = "overwrite", *,
                header: bool = False, partition_by: Sequence[str] = (),
                num_files: int | None = None, markers: bool = False,
                root_tag: str = "rows", row_tag: str = "row",
                options: dict[str, str] | None = None,
                totals: tuple[Observation, Sequence[Column]] | None = None) -> None:
    """Write ``df`` to ``path`` in ``fmt``.

    ``num_files`` compacts the output to that many files per folder; the upstream
    work stays parallel. Rows for a single file are first kept as Parquet, so that
    the one task that writes it reads packed columns and not shuffled rows. With ``partition_by`` rows are rebalanced on the partition
    columns: a folder's rows normally meet in one task (one file per folder),
    while adaptive execution splits a folder that outgrows the advisory
    partition size over several tasks, so one hot folder cannot stall the
    write.

    ``totals`` names aggregates of ``df`` to take while it is written, and the
    observation that receives them. They are taken behind the rebalancing, in the
    tasks that write: Spark counts each of these once, even if it had to run again.
    """
    fmt = fmt.lower()
    opts: dict[str, str] = {}
    if partition_by and num_files is None:
        df = df.hint("rebalance", *partition_by)
    if totals:
        df = df.observe(totals[0], *totals[1])
    if fmt == "csv":
        df = _each_text(df, _mark)
        opts.update(CSV_WRITE_OPTIONS)
        opts["header"] = "true" if header else "false"
    elif fmt == "xml":
        df = _each_text(df, encode_xml_text)
        opts.update({"rootTag": root_tag, "rowTag": row_tag})
    if fmt in FILE_ROWS and num_files is None:
        opts["maxRecordsPerFile"] = str(FILE_ROWS[fmt])
    if not markers:
        opts.update(no_marker_options(path))
    opts.update(options or {})
    if num_files == 1:
        df = _in_one_task(df)
    elif num_files is not None:
        df = df.repartition(num_files)
    writer = df.write.format(spark_format(fmt)).mode(mode).options(**opts)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_files(spark: SparkSession, path: str, fmt: str, schema: StructType | str | None, *,
               header: bool = False, row_tag: str = "row", infer: bool = False, coded: bool = True,
               options: dict[str, str] | None = None) -> DataFrame:
    """Read ``path`` in ``fmt``.

    With a declared ``schema`` there is no inference pass and values keep
    their text (leading zeros, partition values such as '03'). Without one,
    CSV columns take their names from the header and stay strings unless
    ``infer`` asks for a pass over all rows that finds types which keep each text. ``coded`` is for XML:
    whether ``write_files`` wrote it, and text like ``_x0001_`` stands for a
    character that XML can't hold.
    """
    fmt = fmt.lower()
    opts: dict[str, str] = {}
    if fmt == "csv":
        opts.update(CSV_READ_OPTIONS)
        opts["header"] = "true" if header else "false"
    elif fmt == "xml":
        opts.update(XML_READ_OPTIONS)
        opts["rowTag"] = row_tag
    opts.update(options or {})
    reader = spark.read.format(spark_format(fmt)).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if fmt == "csv":
        df = _each_text(df, _unmark)
        return typed_columns(df) if infer and schema is None else df
    return _each_text(df, decode_xml_text) if fmt == "xml" and coded else df


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a value in the CSV files that ``write_files`` put below ``path`` holds a line break.

    A quote is then still open where a line ends. Files without such values can
    be read with ``multiLine`` off, by several tasks each.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    quotes = F.length(F.regexp_replace("value", '[^"]+', ""))
    return not lines.filter(quotes % 2 == 1).isEmpty()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of all files below ``path`` (relative), through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out: list[str] = []
    it = fs.listFiles(hpath, True)
    root = fs.makeQualified(hpath).toString().rstrip("/") + "/"
    while it.hasNext():
        out.append(it.next().getPath().toString().replace(root, ""))
    return sorted(out)
