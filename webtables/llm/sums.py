"""Sums over a whole table of arrays that numpy measures batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_sums(df: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], exact: bool = False) -> np.ndarray:
    """The sum over all batches of `df` of the arrays that `measure` gives, all of one length.

    Every task adds up its batches and Spark adds up the tasks, so the driver receives one
    array. With `exact` the numbers are integers of any size (`object` arrays of int), up to 38
    digits in the end. A table without rows gives an empty array.
    """
    kind = "decimal(38,0)" if exact else "double"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = measure(batch) if total is None else total + measure(batch)
        if total is not None:
            amounts = pa.array(map(Decimal, total.tolist()), pa.decimal128(38, 0)) if exact else pa.array(total)
            yield pa.record_batch({"place": pa.array(np.arange(len(total), dtype=np.int32)), "amount": amounts})

    sums = df.mapInArrow(count, f"place int, amount {kind}").groupBy("place").agg(F.sum("amount").alias("amount"))
    rows = sorted((r.place, r.amount) for r in sums.collect())
    return np.array([int(x) if exact else x for _, x in rows], dtype=object if exact else float)
