"""Landed payload bodies ingested as a stream into a postcode table.

Bodies may arrive in any order and late; a payload id that lands twice counts
once. Deduplication is streaming state keyed by payload id without a
watermark, so no late body is ever dropped (the state holds one key per
distinct body, in a RocksDB store on disk). Each
micro-batch writes its postcodes and its unparseable bodies into folders named
by the batch id, replacing them if the batch is replayed after a failure, so
the tables gain every batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from sluice.plans.payloads import ZIP_SCHEMA, parse_bodies, users
from sluice.session import settings, work_dir
from sluice.sources.files import write_files
from sluice.sources.tables import table_path
from sluice.streaming.sources import read_parquet_stream

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LANDED_SCHEMA = StructType([StructField("payload_id", LongType()), StructField("batch_id", LongType()),
                            StructField("fetched_at", TimestampType()), StructField("payload", StringType())])


def _write_batch(zips_out: str, quarantine: str):
    def sink(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            zips = users(batch).select("payload_id", "batch_id", F.col("position").cast("int").alias("position"),
                                       F.col("result.user.location.zip").alias("zip"))
            write_files(zips, f"{zips_out}/epoch={epoch_id}", "parquet", "overwrite")
            rejected = batch.filter(~F.col("parsed")).select("payload_id", "batch_id", "fetched_at", "payload")
            write_files(rejected, f"{quarantine}/epoch={epoch_id}", "parquet", "overwrite")
        finally:
            batch.unpersist()
    return sink


def start_zip_stream(spark: SparkSession, source: str, zips_out: str, quarantine: str, checkpoint: str,
                     max_files_per_trigger: int | None = None):
    landed = read_parquet_stream(spark, source, LANDED_SCHEMA, max_files_per_trigger)
    parsed = parse_bodies(landed.dropDuplicates(["payload_id"]))
    with settings(spark, {"spark.sql.streaming.stateStore.providerClass": ROCKSDB}):  # a stream keeps what it starts with
        return (parsed.writeStream.foreachBatch(_write_batch(zips_out, quarantine))
                      .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_zips(spark: SparkSession, zips_out: str) -> DataFrame:
    return spark.read.schema(ZIP_SCHEMA).parquet(zips_out).select("payload_id", "batch_id", "position", "zip")


def zip_stream(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Process everything available now; return the postcode table."""
    start_zip_stream(spark, source, f"{root}/zips", f"{root}/quarantine", f"{root}/checkpoint").awaitTermination()
    return read_zips(spark, f"{root}/zips")


def payload_zip_stream(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Stream the landed bodies into the postcode table, restart once, and
    return the final table (a restart adds nothing)."""
    root = root or work_dir(spark, "payload_zip_stream")
    source = table_path(tables, "user_payloads")
    zip_stream(spark, source, root)
    return zip_stream(spark, source, root)
