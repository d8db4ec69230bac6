"""Fetch pages, lookup replies and image assets from executors.

Requests run inside `mapInArrow` tasks, one HTTP client per task. The work is
hash-partitioned by (host, slot): a host gets at most `per_host_slots`
partitions, so it sees at most that many concurrent clients, each waiting
`request_delay` seconds between its requests; a host holding a third of all
URLs still spreads over its slots. Every outcome, failures included, becomes a
row.

Long fetches run in a bounded number of rounds (`in_rounds`).
Each round adds its answers to a table before the next begins. A task that is
repeated asks again only for its share of the current round, and a run that is
started again asks only for URLs without a stored answer. Speculation must be off
for these jobs.

A transport is any callable `transport(url, max_bytes) -> Reply`; the default
uses the standard library with TLS verification. Tests pass their own.
"""

from __future__ import annotations

import datetime as dt
import socket
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass, field
from email.message import Message

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtables.config import DEFAULT, Params
from webtables.operators.crawl import url_host
from webtables.operators.ordering import split_key
from webtables.session import table_path, write_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_SCHEMA = (
    "url string, status int, content_type string, content_length string, n_bytes bigint, body string, "
    "truncated boolean, error_kind string, error string, attempts int, fetched_at timestamp"
)
_ARROW_RESPONSE = pa.schema(
    [
        ("url", pa.string()),
        ("status", pa.int32()),
        ("content_type", pa.string()),
        ("content_length", pa.string()),
        ("n_bytes", pa.int64()),
        ("body", pa.string()),
        ("truncated", pa.bool_()),
        ("error_kind", pa.string()),
        ("error", pa.string()),
        ("attempts", pa.int32()),
        ("fetched_at", pa.timestamp("us", tz="UTC")),
    ]
)


@dataclass
class Reply:
    """What one request gave. `body` is None when nothing was read, and cut short when `truncated`."""

    status: int | None = None
    headers: dict = field(default_factory=dict)
    body: bytes | None = None
    n_bytes: int | None = None
    error_kind: str | None = None
    error: str | None = None
    truncated: bool = False


class TransportError(Exception):
    """A failed request: `kind` is timeout or connection."""

    def __init__(self, kind: str, message: str):
        super().__init__(kind, message)
        self.kind = kind
        self.message = message

    def __str__(self) -> str:
        return self.message


#: Bytes kept of the body of an error reply.
ERROR_BYTES = 64 * 1024


def _wanted_image(headers: dict, max_bytes: int) -> bool:
    """Whether the headers announce an image of at most `max_bytes`."""
    is_image = (headers.get("content-type") or "").lower().startswith("image/")
    return is_image and not _declared_too_large(headers.get("content-length"), max_bytes)


def decode_page(body: bytes, content_type: str | None) -> str:
    """The text of a page in the charset its `Content-Type` declares, else in UTF-8."""
    header = Message()
    header["Content-Type"] = content_type or ""
    try:
        return body.decode(header.get_content_charset() or "utf-8", errors="replace")
    except LookupError:
        return body.decode("utf-8", errors="replace")


def http_transport(timeout: float = 15.0, chunk_size: int = 8192):
    """A transport over `urllib` that verifies TLS.

    With `max_bytes`, the request is for an image: the body is read only if the headers
    announce an image of that size at most, and no further than that. Of an error
    reply no more than ERROR_BYTES are read.
    """

    def get(url: str, max_bytes: int | None) -> Reply:
        req = urllib.request.Request(url, headers={"User-Agent": "webtables/1"})
        try:
            resp = urllib.request.urlopen(req, timeout=timeout)
        except urllib.error.HTTPError as e:
            headers, body = {k.lower(): v for k, v in e.headers.items()}, e.read(ERROR_BYTES + 1)
            return Reply(status=e.code, headers=headers, body=body[:ERROR_BYTES], truncated=len(body) > ERROR_BYTES)
        except (socket.timeout, TimeoutError) as e:
            raise TransportError("timeout", str(e))
        except (urllib.error.URLError, OSError) as e:
            raise TransportError("connection", str(e))
        with resp:
            headers = {k.lower(): v for k, v in resp.headers.items()}
            if max_bytes is not None and not _wanted_image(headers, max_bytes):
                return Reply(status=resp.status, headers=headers, n_bytes=0)
            chunks, total = [], 0
            try:
                while True:
                    chunk = resp.read(chunk_size)
                    if not chunk:
                        break
                    chunks.append(chunk)
                    total += len(chunk)
                    if max_bytes is not None and total > max_bytes:
                        return Reply(status=resp.status, headers=headers, body=None, n_bytes=total, truncated=True)
            except (socket.timeout, TimeoutError) as e:
                raise TransportError("timeout", str(e))
            return Reply(status=resp.status, headers=headers, body=b"".join(chunks), n_bytes=total)

    return get


def _retrying(transport, url, max_bytes, retries, initial_delay, retry_statuses):
    delay = initial_delay
    attempt = 0
    while True:
        attempt += 1
        try:
            reply = transport(url, max_bytes)
            if reply.status in retry_statuses and attempt <= retries:
                time.sleep(delay)
                delay *= 2
                continue
            return reply, attempt
        except TransportError as e:
            if attempt > retries:
                return Reply(error_kind=e.kind, error=str(e)), attempt
        except Exception as e:
            if attempt > retries:
                return Reply(error_kind="connection", error=f"{type(e).__name__}: {e}"), attempt
        time.sleep(delay)
        delay *= 2


def _spread_by_host(df: DataFrame, slots: int) -> DataFrame:
    host = url_host(F.col("url"))
    slot = F.pmod(F.xxhash64("url"), F.lit(slots))
    n = max(df.sparkSession.sparkContext.defaultParallelism, 1)
    return df.repartition(n, host, slot).sortWithinPartitions(host, "url")


def fetch_urls(
    urls: DataFrame,
    transport=None,
    retries: int = 3,
    initial_delay: float = 1.0,
    request_delay: float = 0.1,
    per_host_slots: int = 4,
    retry_statuses: tuple[int, ...] = (429, 500, 502, 503, 504),
    rows_per_batch: int = 64,
) -> DataFrame:
    """One response row per distinct URL of `urls`; failures become rows.

    The result is lazy and asks again each time it is read; `fetch_pages` stores it.
    """
    get = transport or http_transport()

    def run(batches):
        last_host = None
        out = []
        for batch in batches:
            for url in batch.column("url").to_pylist():
                host = url.split("://", 1)[-1].split("/", 1)[0].lower()
                if last_host == host and request_delay:
                    time.sleep(request_delay)
                last_host = host
                reply, attempts = _retrying(get, url.strip(), None, retries, initial_delay, retry_statuses)
                body = None if reply.body is None else decode_page(reply.body, reply.headers.get("content-type"))
                out.append(
                    {
                        "url": url,
                        "status": reply.status,
                        "content_type": reply.headers.get("content-type"),
                        "content_length": reply.headers.get("content-length"),
                        "n_bytes": len(reply.body) if reply.body is not None else reply.n_bytes,
                        "body": body,
                        "truncated": reply.truncated,
                        "error_kind": reply.error_kind,
                        "error": reply.error,
                        "attempts": attempts,
                        "fetched_at": dt.datetime.now(dt.timezone.utc),
                    }
                )
                # Bodies can be large: hand them to Spark a few at a time.
                if len(out) >= rows_per_batch:
                    yield pa.RecordBatch.from_pylist(out, schema=_ARROW_RESPONSE)
                    out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=_ARROW_RESPONSE)

    distinct = urls.select("url").filter(F.col("url").isNotNull()).distinct()
    return _spread_by_host(distinct, per_host_slots).mapInArrow(run, RESPONSE_SCHEMA)


#: A fetch has no more rounds than this: they run one after another, each as a job of its own.
MOST_ROUNDS = 32


def _stored_answers(spark: SparkSession, path: str) -> DataFrame | None:
    """The table of answers at `path`, or None before the first round has ended."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def in_rounds(
    wanted: DataFrame,
    key: str,
    out_path: str,
    fetch: Callable[[DataFrame], DataFrame],
    per_host_round: int = 2000,
) -> DataFrame:
    """Add `fetch(rows)` to the table at `out_path` for all rows of `wanted` that have no answer there yet.

    `wanted` has a `url` and is unique on `key`, which the answers carry too. A hash
    deals the URLs of each host over rounds of about `per_host_round`, or more where a host
    would need over MOST_ROUNDS of them. Failures are answers: to try them again, fetch to
    another path. Returns the whole table.
    """
    spark = wanted.sparkSession
    stored = _stored_answers(spark, out_path)
    if stored is not None:
        wanted = wanted.join(stored.select(key), key, "left_anti")
    hosts = wanted.groupBy(url_host(F.col("url")).alias("host")).agg(F.count(F.lit(1)).alias("n"))
    rounds = F.least(F.ceil(F.col("n") / per_host_round), F.lit(MOST_ROUNDS))
    dealt = wanted.withColumn("_key", split_key(url_host(F.col("url")))).join(
        hosts.select(split_key(F.col("host")).alias("_key"), rounds.alias("_rounds")), "_key"
    )
    dealt = dealt.select(*wanted.columns, F.pmod(F.xxhash64(F.lit("round"), "url"), "_rounds").alias("_round"))
    # Stored once and sorted, so that each round reads its own rows only.
    plan = write_table(dealt.sort("_round"), table_path(spark, "fetch_rounds"))
    last = plan.agg(F.max("_round")).first()[0]
    for number in range(0 if last is None else last + 1):
        fetch(plan.where(F.col("_round") == number).drop("_round")).write.mode("append").parquet(out_path)
    if last is None and stored is None:
        fetch(plan.drop("_round")).write.mode("append").parquet(out_path)
    return spark.read.parquet(out_path)


def fetch_pages(plan: DataFrame, out_path: str, transport=None, per_host_round: int = 2000, **options) -> DataFrame:
    """Fetch every URL of a fetch plan that has no answer at `out_path` yet, and add the answers there.

    Returns `pages`: one row per planned page id with the stored response,
    `html` being the body; failures keep their status and error.
    """
    urls = plan.select("url").where("url IS NOT NULL").distinct()
    stored = in_rounds(urls, "url", out_path, lambda rows: fetch_urls(rows, transport, **options), per_host_round)
    targets = plan.select("url", F.explode("page_ids").alias("page_id"))
    return targets.join(stored, "url", "left").select(
        "page_id", "url", "fetched_at", "status", F.col("body").alias("html"), "error_kind", "error"
    )


ASSET_SCHEMA = (
    "path string, asset_url string, status int, content_type string, content_length string, n_bytes bigint, "
    "error_kind string, error string"
)
_ARROW_ASSET = pa.schema(
    [
        ("path", pa.string()),
        ("asset_url", pa.string()),
        ("status", pa.int32()),
        ("content_type", pa.string()),
        ("content_length", pa.string()),
        ("n_bytes", pa.int64()),
        ("error_kind", pa.string()),
        ("error", pa.string()),
    ]
)


def _declared_too_large(length: str | None, max_bytes: int) -> bool:
    try:
        return bool(length) and int(length) > max_bytes
    except ValueError:
        return False


def _publish(fs, target: str, body: bytes) -> None:
    """Write `body` to `target` through a partial object, so readers never see it half written."""
    parent = target.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    partial = target + ".incomplete"
    with fs.open_output_stream(partial) as f:
        f.write(body)
    fs.move(partial, target)


def fetch_assets(
    pending: DataFrame,
    store_root: str,
    transport=None,
    params: Params = DEFAULT,
    retries: int = 3,
    initial_delay: float = 1.0,
    request_delay: float = 0.0,
    per_host_slots: int = 4,
) -> DataFrame:
    """Download pending assets (`path`, `asset_url`) into `store_root`, one log row per path.

    Headers are checked before the body is read, and reading stops past
    `max_bytes`. Bytes go to `<path>.incomplete` and are moved into place
    only when complete, so a stored object is never partial. `store_root` is
    a folder or URI every executor reaches (a shared mount, `hdfs://`, `s3://`,
    ...), opened through Arrow's file systems. Label the rows with
    `webtables.operators.assets.download_reason`.
    """
    get = transport or http_transport(timeout=30.0)
    max_bytes = params.max_bytes

    def run(batches):
        fs, root = pafs.FileSystem.from_uri(store_root)
        root = root.rstrip("/")
        for batch in batches:
            out = []
            for path, url in zip(batch.column("path").to_pylist(), batch.column("asset_url").to_pylist()):
                if request_delay:
                    time.sleep(request_delay)
                reply, _ = _retrying(get, url, max_bytes, retries, initial_delay, (429, 500, 502, 503, 504))
                row = {
                    "path": path,
                    "asset_url": url,
                    "status": reply.status,
                    "content_type": reply.headers.get("content-type"),
                    "content_length": reply.headers.get("content-length"),
                    "n_bytes": reply.n_bytes if reply.body is None else len(reply.body),
                    "error_kind": reply.error_kind,
                    "error": reply.error,
                }
                ctype = (row["content_type"] or "").lower()
                publish = (
                    reply.error_kind is None
                    and reply.status is not None
                    and reply.status < 400
                    and ctype.startswith("image/")
                    and not _declared_too_large(row["content_length"], max_bytes)
                    and not reply.truncated
                    and reply.body
                )
                if publish:
                    try:
                        _publish(fs, f"{root}/{path}", reply.body)
                    except OSError as e:
                        row["error_kind"], row["error"] = "storage", str(e)
                out.append(row)
            yield pa.RecordBatch.from_pylist(out, schema=_ARROW_ASSET)

    rows = pending.select("path", F.col("asset_url").alias("url")).dropDuplicates(["path"])
    spread = _spread_by_host(rows, per_host_slots).withColumnRenamed("url", "asset_url")
    return spread.mapInArrow(run, ASSET_SCHEMA)


def fetch_and_label_assets(
    plan: DataFrame,
    store_root: str,
    log_path: str,
    transport=None,
    params: Params = DEFAULT,
    per_host_round: int = 2000,
    **options,
) -> DataFrame:
    """Download the pending paths of an asset plan and return the run's manifest.

    `plan` is `plan_asset_downloads` output. Pending paths are fetched in rounds and
    their answers added to the log at `log_path`; a path answered there is not asked for
    again. The log is labelled by the download rules. Paths already stored
    become `skipped` rows. One manifest row per path.
    """
    from webtables.operators import assets

    pending = plan.filter(F.col("status") == "pending").select("path", F.col("asset_url").alias("url"))

    def download(rows: DataFrame) -> DataFrame:
        return fetch_assets(rows.withColumnRenamed("url", "asset_url"), store_root, transport, params, **options)

    log = in_rounds(pending.dropDuplicates(["path"]), "path", log_path, download, per_host_round)
    # A run that was stopped has already stored paths that its plan, made anew, calls skipped.
    log = log.join(plan.filter(F.col("status") == "pending").select("path"), "path", "left_semi")
    reason = assets.download_reason(
        F.col("status"), F.col("content_type"), F.col("content_length"), F.col("n_bytes"), F.col("error_kind"), params
    )
    fetched = log.select(
        "path",
        "asset_url",
        assets.outcome_of(reason).alias("outcome"),
        reason.alias("reason"),
        F.when(reason == "ok", F.col("n_bytes")).alias("n_bytes"),
    )
    skipped = plan.filter(F.col("status") == "skipped").select(
        "path",
        "asset_url",
        F.lit("skipped").alias("outcome"),
        F.lit("exists").alias("reason"),
        F.col("stored_bytes").alias("n_bytes"),
    )
    return skipped.unionByName(fetched)
