"""Tables that one job writes for itself and drops when it has read them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from sluice.session import work_dir


@contextmanager
def stored(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """``df`` as a table in a fresh folder that the cluster shares; the folder goes when the block ends.

    What the block returns must not read the table any more.
    """
    spark = df.sparkSession
    path = work_dir(spark, job)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
