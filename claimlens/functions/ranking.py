"""Consecutive positions in a global order without gathering the rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                     start: int = 1, partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based position in ``order`` (which must be a total order).

    The rows are range-partitioned on the order and sorted inside each partition, so the sort
    is spread over all tasks. One small aggregate counts the rows of each partition; the
    running sum of those counts (one number per partition) is the offset added to each row's
    index within its partition. A window without a partition key would instead pull every row
    into a single task.
    """
    spark = df.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism, 1)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id())
                .persist(StorageLevel.MEMORY_AND_DISK))
    counts = sorted((r["_pid"], r["count"]) for r in ranged.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid, count in counts:
        offsets.append((pid, running))
        running += count
    offset_table = spark.createDataFrame(offsets, T.StructType([T.StructField("_pid", T.IntegerType()),
                                                                T.StructField("_offset", T.LongType())]))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast(T.LongType()), 33)
    out = ranged.join(F.broadcast(offset_table), "_pid", "inner")
    return out.withColumn(name, (F.col("_offset") + local + F.lit(start)).cast(T.LongType())) \
              .drop("_pid", "_mid", "_offset")


def positions_within(df: DataFrame, group: str, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based position of each row inside its ``group`` in ``order`` (a total order per group).

    One global sort on (group, order) gives every row a global position; subtracting the
    first position of its group (a table with one row per group) gives the rank inside the
    group. No task holds a whole group, however many rows it has.
    """
    ranked = global_positions(df, [F.col(group).asc_nulls_first(), *order], "_gpos")
    firsts = ranked.groupBy(group).agg(F.min("_gpos").alias("_first"))
    out = ranked.join(firsts, group, "inner")
    return out.withColumn(name, (F.col("_gpos") - F.col("_first") + 1).cast(T.IntegerType())).drop("_gpos", "_first")
