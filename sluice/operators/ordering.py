"""Row numbering in a total order, and joining tables by position.

``with_row_index`` gives every row its 0-based position in a sort order without
funnelling the table through one task:

1. range-partition on the order columns and sort inside each partition;
2. tag rows with their partition and a per-partition counter;
3. cut the lineage with a reliable checkpoint, so the tags never change when a
   lost executor's work is redone;
4. count rows per partition (one row per partition, a table whose size is
   bounded by the partition count) and turn the counts into running offsets;
5. broadcast the offsets and add them to the counters.

Rows that tie on the order columns take consecutive positions; which of them
gets which is arbitrary, so callers order by a key that makes ties identical
rows (or unique). Rows of a heavy key are spread over range partitions by a
hash of the whole row, and exact copies by their place in the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import ensure_checkpoint_dir


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_row_index(df: DataFrame, order_by: Sequence[str], name: str = "ID",
                   num_partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name``: the row's 0-based position when sorted by ``order_by``.

    Positions run 0 .. count-1 with no gaps and do not depend on how the input
    is split.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = list(df.columns)
    # A hash of the whole row breaks ties, so a heavy key whose rows differ
    # spreads over several range partitions; positions still follow order_by.
    tie = F.xxhash64(*[F.col(f"`{c}`") for c in cols]).alias("_tie")
    # Exact copies spread by where they stand in the input; which is which makes no difference.
    tagged = (df.select("*", tie, F.monotonically_increasing_id().alias("_copy"))
                .repartitionByRange(_partitions(df, num_partitions), *order_by, "_tie", "_copy")
                .sortWithinPartitions(*order_by, "_tie")
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id()))
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
                  .select(*cols, (F.col("_offset") + F.col("_pos") - F.col("_first"))
                          .cast("bigint").alias(name)))


def first_rows_indexed(df: DataFrame, order_by: Sequence[str], n: int, name: str = "ID") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered 0 .. n-1.

    A bounded top-n: each task keeps at most ``n`` rows, so only ``n`` rows per
    task reach the final single-partition step.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn(name, (F.row_number().over(Window.orderBy(*order_by)) - 1).cast("bigint"))


def join_by_position(left: DataFrame, right: DataFrame, left_order: Sequence[str],
                     right_order: Sequence[str], name: str = "ID") -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right``.

    The shorter side sets the length. Both sides get positions from
    ``with_row_index`` and are joined on them, so any partitioning gives the
    same pairs.
    """
    return with_row_index(left, left_order, name).join(
        with_row_index(right, right_order, name), name, "inner")
