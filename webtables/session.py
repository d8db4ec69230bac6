"""Spark session settings and the shared storage folder of a run."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.webtables.output.dir"


def build_session(master: str | None = None, app_name: str = "webtables", **conf) -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE re-plans joins at run time: a side that turns out small is broadcast,
    skewed partitions (one entity can hold a third of the pairs) are split,
    and small shuffle partitions are coalesced.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.speculation": "false",
        # Checkpoint files of collected RDDs are removed, so repeated
        # micro-batches and reports do not fill the shared folder.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Stream state (seen response ids) lives on local disk, not on the heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    settings.update(conf)
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from `spark.checkpoint.dir` or the context. Only a local session with
    neither set gets a folder of its own; a cluster must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="webtables-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """A stable checkpoint folder for the stream `name`, under the shared checkpoint folder.

    The same name always maps to the same folder, so a restarted stream
    resumes from its last committed micro-batch.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = checkpoint_dir(spark).rstrip("/")
        base = current.rsplit("/", 1)[0] if "/" in current else current
    return f"{base.rstrip('/')}/streams/{name}"


def output_dir(spark: SparkSession) -> str:
    """Where jobs write their tables: `spark.webtables.output.dir`, else beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    parent = base.rsplit("/", 1)[0] if "/" in base else base
    return f"{parent}/webtables-tables"


def run_stamp() -> str:
    """A folder name unique to one run that sorts by time: `run-<ns>-<random>`."""
    return f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def table_path(spark: SparkSession, name: str) -> str:
    """A new folder for one run of the table `name`: `<output>/<name>/<run stamp>`.

    Every run writes its own folder, so no earlier output is replaced or removed.
    """
    return f"{output_dir(spark)}/{name}/{run_stamp()}"


def owned_path(spark: SparkSession, name: str) -> str:
    """The stable folder of a table that one job keeps up to date across runs (streams)."""
    return f"{output_dir(spark)}/{name}"


def latest_run(path: str) -> str | None:
    """The newest run folder under `path` whose write finished, or None when there is none."""
    fs, base = pafs.FileSystem.from_uri(path)
    if fs.get_file_info(base).type != pafs.FileType.Directory:
        return None
    runs = sorted(
        info.base_name
        for info in fs.get_file_info(pafs.FileSelector(base))
        if info.type == pafs.FileType.Directory and info.base_name.startswith("run-")
    )
    for run in reversed(runs):
        if fs.get_file_info(f"{base.rstrip('/')}/{run}/_SUCCESS").type == pafs.FileType.File:
            return f"{path.rstrip('/')}/{run}"
    return None


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as Parquet at the new folder `path` and read it back.

    An existing folder is an error, never replaced. Reading back cuts the
    lineage, so later actions do not recompute the job.
    """
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def unfinished(path: str) -> bool:
    """Whether no write to the folder `path` has finished. Half-committed files are an error."""
    fs, base = pafs.FileSystem.from_uri(path)
    if fs.get_file_info(f"{base.rstrip('/')}/_SUCCESS").type == pafs.FileType.File:
        return False
    left = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    if any(info.base_name.startswith("part-") for info in left):
        raise RuntimeError(f"{path} was left half written; start a new run")
    return True


def stage_table(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table at `path` if an earlier attempt of this run finished it, else `make()` written there.

    A run that is started again so goes on from its last finished stage.
    """
    if unfinished(path):
        make().write.mode("append").parquet(path)
    return spark.read.parquet(path)
