"""Fixed-size arrays filled by every task and added up across the table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BLOCKS = 64


def fold(
    df: DataFrame, size: int, add: Callable[[np.ndarray, pa.RecordBatch], None], kind: type = np.uint32, sent: type | None = None
) -> np.ndarray:
    """The sum over all tasks of an array of `size` counters that `add` fills from batches.

    `size` is a multiple of 64 and does not depend on the data. Tasks cut their
    array into blocks, blocks are added up batch by batch on the executors, and
    the driver receives one finished array. Sums stop at the largest value of `kind`. With
    `sent`, tasks send their counters as this smaller type, where they stop at its largest value.
    """
    sent = sent or kind
    width = size // _BLOCKS
    schema = "block int, counts binary"
    most = np.iinfo(kind).max

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for batch in batches:
            add(total, batch)
        parts = total.clip(max=np.iinfo(sent).max).astype(sent).reshape(_BLOCKS, width)
        used = [i for i in range(_BLOCKS) if parts[i].any()]
        yield _blocks(used, parts[used])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"], strict=True):
                sums.setdefault(block, np.zeros(width, np.int64))
                sums[block] += np.frombuffer(counts.as_buffer(), sent)
        yield _blocks(list(sums), [s.clip(max=most).astype(kind) for s in sums.values()])

    merged = df.mapInArrow(count, schema).repartition(_BLOCKS // 4, "block").mapInArrow(merge, schema)
    total = np.zeros((_BLOCKS, width), kind)
    for row in merged.collect():
        total[row.block] = np.frombuffer(row.counts, kind)
    return total.reshape(size)


def _blocks(ids: list[int], parts) -> pa.RecordBatch:
    return pa.record_batch(
        {"block": pa.array(ids, pa.int32()), "counts": pa.array([p.tobytes() for p in parts], pa.binary())}
    )
