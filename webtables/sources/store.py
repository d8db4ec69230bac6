"""List an object store folder as a table: (path, n_bytes, modified_at).

The listing is the `stored` input of resume planning and the input of the
empty-object audit. The driver lists only the first two levels of the folder
(the asset layout is `assets/<2 hex digits>/...`, so at most a few hundred
folders); each of those folders is then listed recursively by an executor
task, so a store of millions of objects is never listed by one process.
Zero-byte objects are listed too. Paths are relative to the root.
"""

from __future__ import annotations

import datetime as dt
import sys

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = "path string, n_bytes bigint, modified_at timestamp"
_ARROW_LISTING = pa.schema(
    [("path", pa.string()), ("n_bytes", pa.int64()), ("modified_at", pa.timestamp("us", tz="UTC"))]
)
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _record(info: pafs.FileInfo, base: str) -> dict:
    mtime = info.mtime if info.mtime is not None else _EPOCH
    if mtime.tzinfo is None:
        mtime = mtime.replace(tzinfo=dt.timezone.utc)
    return {"path": info.path[len(base) + 1:], "n_bytes": info.size, "modified_at": mtime}


def list_objects(spark: SparkSession, root: str, levels: int = 2) -> DataFrame:
    """Every object under `root` (a path or URI Arrow can open), with its size and time."""
    fs, base = pafs.FileSystem.from_uri(root)
    base = base.rstrip("/")
    if fs.get_file_info(base).type == pafs.FileType.NotFound:
        return spark.createDataFrame([], LISTING_SCHEMA)
    files, folders = [], [base]
    for _ in range(levels):
        deeper = []
        for folder in folders:
            for info in fs.get_file_info(pafs.FileSelector(folder)):
                if info.type == pafs.FileType.Directory:
                    deeper.append(info.path)
                elif info.type == pafs.FileType.File:
                    files.append(_record(info, base))
        folders = deeper

    def list_folders(batches):
        task_fs, _ = pafs.FileSystem.from_uri(root)
        for batch in batches:
            out = []
            for folder in batch.column("folder").to_pylist():
                for info in task_fs.get_file_info(pafs.FileSelector(folder, recursive=True)):
                    if info.type == pafs.FileType.File:
                        out.append(_record(info, base))
                        if len(out) >= 4096:
                            yield pa.RecordBatch.from_pylist(out, schema=_ARROW_LISTING)
                            out = []
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=_ARROW_LISTING)

    shallow = spark.createDataFrame(files, LISTING_SCHEMA)
    if not folders:
        return shallow
    n = max(1, min(len(folders), spark.sparkContext.defaultParallelism * 4))
    deep = spark.createDataFrame([(f,) for f in folders], "folder string").repartition(n, "folder")
    return shallow.unionByName(deep.mapInArrow(list_folders, LISTING_SCHEMA))
