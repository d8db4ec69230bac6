"""Global positions and join keys that keep rows spread over all tasks.

Stable global ordering gives 1-based positions without a single-partition window.

`row_number()` over an unpartitioned window pulls every row into one task.
Instead the rows are range-partitioned and sorted by Spark, each row gets its
partition id and its index inside the partition, and a table with one row per
partition (a size bounded by the partition count, not by the data) supplies
the offset of each partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtables.session import checkpoint_dir


def with_positions(df: DataFrame, order: list[Column], pos_col: str = "pos") -> DataFrame:
    """`df` plus a 1-based `pos_col` following `order`, which must be a total order.

    The sorted rows are checkpointed to the shared checkpoint folder so that the
    positions computed from partition ids stay fixed for every later action.
    """
    checkpoint_dir(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = sorted_rows.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row_id").alias("_first_id")
    )
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = per_part.select(
        "_part", "_first_id", (F.sum("_n").over(w) - F.col("_n")).alias("_offset")
    )
    return (
        sorted_rows.join(F.broadcast(offsets), "_part")
        .withColumn(pos_col, (F.col("_offset") + F.col("_row_id") - F.col("_first_id") + 1).cast("bigint"))
        .drop("_part", "_row_id", "_first_id", "_offset")
    )


def top_k(df: DataFrame, order: list[Column], k: int, pos_col: str = "pos") -> DataFrame:
    """The first `k` rows in `order`, numbered from 1. The limit is the feature."""
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(pos_col, F.row_number().over(w).cast("bigint"))


def split_key(key: Column) -> Column:
    """A key for joining rows to an aggregate of that same text key, on both sides of the join.

    Spark would reuse the partitions of the aggregation and could then not split a
    key that holds many of the rows. A key that is new to both sides is shuffled
    for the join alone, so AQE splits it. The aggregate has one row per key, so
    its extra shuffle is small.
    """
    return F.concat(key, F.lit("|"))
