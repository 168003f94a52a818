"""Exact positions in a global order, computed without a single-task sort.

A stream's micro-batch of N consecutive messages is "position in offset
order divided by N"; a lower median is the value whose running count first
reaches half the values.  A global ``row_number()`` window would pull every row
into one task, so positions are built the distributed way:

1. range-partition the (unique) keys and sort inside each partition;
2. freeze that layout with a reliable checkpoint, so the partition a key
   lands in is fixed even if a task is retried on another executor;
3. count rows per partition (one small row per partition) and turn the
   counts into starting offsets with a window over those few rows;
4. position = partition offset + rank inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import checkpoint_root

#: So many counts are added up in a single task; more are spread over the cluster.
ONE_TASK = 1_000_000


def with_running_total(df: DataFrame, key: str, value: str | None = None, out: str = "_before",
                       partitions: int | None = None) -> DataFrame:
    """Add the sum of ``value`` (or the count) over rows with a smaller ``key``.

    Keys must be unique.  The keys and values are range-partitioned, frozen
    with a reliable checkpoint, summed per partition, and the few partition
    totals turned into starting offsets.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = F.lit(1).cast("bigint") if value is None else F.col(value)
    keys = (
        df.select(key, v.alias("_v"))
        .repartitionByRange(n, key)
        .sortWithinPartitions(key)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = keys.groupBy("_part").agg(F.sum("_v").alias("_t"))
    starts = totals.select(
        "_part",
        F.coalesce(F.sum("_t").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"))
    local = F.coalesce(F.sum("_v").over(Window.partitionBy("_part").orderBy(key).rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    placed = keys.withColumn("_local", local).join(F.broadcast(starts), "_part").select(
        key, (F.col("_start") + F.col("_local")).alias(out))
    return df.join(placed, key)


def with_running_count(counts: DataFrame, key: str, value: str, out: str = "_before") -> DataFrame:
    """``with_running_total`` for an aggregate, which is worked out only once.  Keys must be unique."""
    spark = counts.sparkSession
    checkpoint_root(spark)
    counts = counts.checkpoint()
    if counts.count() > ONE_TASK:
        return with_running_total(counts, key, value, out, spark.sparkContext.defaultParallelism)
    before = F.sum(value).over(Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1))
    return counts.withColumn(out, F.coalesce(before, F.lit(0)))


def with_group_position(df: DataFrame, group: list[str], order: list[Column], out: str = "pos") -> DataFrame:
    """Add each row's 1-based position within its group, however large the group is.

    ``order`` must leave no ties within a group.  A large group spreads over many
    ranges, and a row's position is its place in its range after the ranges before.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = df.repartitionByRange(ranges, *group, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = laid.groupBy(*group, "_part").agg(F.count("*").alias("_n")).select(
        *group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    local = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(*order))
    return laid.withColumn("_local", local).join(starts, [*group, "_part"]).withColumn(
        out, F.col("_start") + F.col("_local")).drop("_part", "_start", "_local")


def with_position(df: DataFrame, key: str, pos_col: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in ascending ``key`` order (keys unique)."""
    return with_running_total(df, key, None, pos_col, partitions).withColumn(pos_col, F.col(pos_col).cast("bigint"))


def with_batch_id(df: DataFrame, key: str = "msg_offset", batch_size: int = 5000,
                  batch_col: str = "batch_id") -> DataFrame:
    """Batch number of consecutive ``batch_size`` rows in ``key`` order."""
    return with_position(df, key, "_pos").withColumn(
        batch_col, F.floor(F.col("_pos") / F.lit(batch_size)).cast("bigint")).drop("_pos")
