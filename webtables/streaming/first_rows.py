"""The first row of every key of a stream, kept in a log that is only appended to.

A micro-batch is reduced to its own first row per key, and these rows are
appended; nothing stored is read or rewritten, so a batch costs what it brings.
Readers reduce the log once more. A row written twice after a failure, or
overtaken by an earlier one that arrived later, falls out there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def first_rows(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The earliest row per key by `order`, all columns kept."""
    others = [c for c in rows.columns if c not in keys]
    first = rows.groupBy(*keys).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_r"))
    return first.select(*keys, "_r.*")


def log_first_rows(
    rows: DataFrame, log: str, checkpoint: str, keys: list[str], order: list[str], trigger: dict
) -> StreamingQuery:
    """Start a query that appends the first rows of each micro-batch of `rows` to the folder `log`."""
    # Readers find a table even before the first row has arrived.
    rows.sparkSession.createDataFrame([], rows.schema).write.mode("append").parquet(log)

    def append(batch: DataFrame, _batch_id: int) -> None:
        first_rows(batch, keys, order).write.mode("append").parquet(log)

    return rows.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_first_rows(spark: SparkSession, log: str, keys: list[str], order: list[str]) -> DataFrame:
    """The first row of every key that has arrived so far."""
    return first_rows(spark.read.parquet(log), keys, order)
