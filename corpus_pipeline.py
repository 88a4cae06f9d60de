"""Prepare a table of documents for language-model training, stage by stage.

Each stage takes the documents that the one before has kept, and its result is
written as Parquet before the next one reads it, so a lost executor costs at
most one stage's work. The last stage adds the piece ids to train on.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import decontaminate, language_id, secret_scan, sentencepiece_codec, simhash
from sluice.llm.pieces import Vocabulary, default_model
from sluice.session import work_dir
from sluice.sources.tables import read_table


def unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that their labels teach; letter noise and texts without letters go."""
    found, score, fits = (unused(docs, c) for c in ("found", "score", "fits"))
    known = language_id.identify(docs, language_id.language_model(docs), lang_pred=found, score=score, fits=fits)
    return known.where(F.col(fits)).select(*(f"`{c}`" for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Ids may repeat or be null, so rows are told apart by a number, which is
    written down for it to stay the same. Null ids come last.
    """
    folder, row = work_dir(spark, "numbered"), unused(docs, "row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    rank = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.col(row).alias("row"))
    copies = (simhash.near_duplicates(numbered.select(rank.alias("rank"), "text"), doc_id="rank")
              .where("doc_id.row <> component_id.row").select(F.col("doc_id.row").alias(row)))
    return numbered.join(copies, row, "left_anti").select(*(f"`{c}`" for c in docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, a mark in place of each secret in their texts."""
    secrets = unused(docs, "secrets")
    found = secret_scan.find_secrets(docs, work_dir(spark, "secret_ledger"), secrets=secrets)
    clean = found.withColumn("text", secret_scan.redacted(F.col("text"), F.col(secrets)))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(*(f"`{c}`" for c in docs.columns))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the SentencePiece ids of their texts."""
    return sentencepiece_codec.encode(docs, Vocabulary.load(default_model()))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
