"""Web archives: write pages as WARC records, and read archives in parallel byte ranges.

Every record is a gzip member of its own. A reader task gets a byte range of a file. It
looks for the magic number of gzip, and takes a place for a record only if what is
decompressed there begins with a WARC header; the same bytes also occur inside
compressed data. A task reads all records that start in its range, also those that
end beyond it, so every record is read once and no file has to be read by one task.

A page whose payload equals that of another page is written as a `revisit`, which has
the headers and names the page that keeps the payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtables.llm.inputs import read, stored
from webtables.session import table_path

#: Payloads of fewer bytes are always stored in full.
REVISIT_BYTES = 1000
#: Bytes of an archive that a task looks through at once, and bytes read at a time.
RANGE_BYTES = 16 << 20
#: With more ranges than this, each task looks through several.
MOST_TASKS = 50_000
_CHUNK = 1 << 18

_MAGIC = b"\x1f\x8b\x08"
_PAGE = "<urn:page:{}>"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "path string, bytes long"
_RECORDS = "page_id string, url string, record_type string, refers_to string, payload binary, payload_bytes long, digest string"


def plan_revisits(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """`pages` (page_id, url, html) with payload, digest and refers_to.

    Of pages with equal payloads of at least `least` bytes, the one with the largest page_id
    keeps the payload and the others refer to it. Rows repeated under that id all keep it.
    A null html is an empty payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    pages = pages.select("page_id", "url", payload).withColumn("digest", F.unhex(F.sha1("payload")))
    large = pages.where(F.octet_length("payload") >= least)
    kept = large.groupBy("digest").agg(F.max("page_id").alias("keep"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
    # Once stored, the digests are broadcast if they are few; else Spark can split a payload that very many pages have.
    kept = stored(kept.select("digest", "keep"), "warc_copies")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("keep")), F.col("keep"))
    return pages.join(kept, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))


def warc_record(page: dict, date: str) -> bytes:
    """One record, uncompressed: its headers, the HTTP headers and, unless it is a revisit, the payload."""
    payload, refers = page["payload"], page["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers is not None else http + payload
    url = " ".join((page["url"] or "").split())
    headers = {
        "WARC-Type": "response" if refers is None else "revisit",
        "WARC-Record-ID": _PAGE.format("" if page["page_id"] is None else page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers is not None:
        headers |= {"WARC-Refers-To": _PAGE.format(refers), "WARC-Profile": _REVISIT}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(planned: DataFrame, folder: str, date: str) -> DataFrame:
    """Write the pages of `plan_revisits` to new files in `folder`: the list of files (path, bytes).

    Each task writes a file of its own. A task that is repeated writes another file, and
    only the file of the attempt that succeeded is in the list.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        path, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        files.create_dir(root, recursive=True)
        with files.open_output_stream(f"{root}/{path.rsplit('/', 1)[1]}", compression=None) as out:
            for batch in batches:
                for i in range(len(batch)):
                    page = {name: batch[name][i].as_py() for name in batch.schema.names}
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    size += out.write(packer.compress(warc_record(page, date)) + packer.flush())
        yield pa.record_batch({"path": pa.array([path]), "bytes": pa.array([size], pa.int64())})

    return stored(planned.mapInArrow(write, _MANIFEST), "warc_files")


def parse_record(data: bytes) -> dict:
    """The parts of one uncompressed record."""
    head, _, block = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    block = block[: int(headers.get("content-length") or 0)]
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in headers.get("content-type", "") else (b"", b"", block)
    lengths = [int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    revisit = headers.get("warc-type") == "revisit"
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    prefix, suffix = _PAGE.split("{}")

    def page(name: str) -> str | None:
        return headers.get(name, "").removeprefix(prefix).removesuffix(suffix) or None

    return {
        "page_id": page("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "record_type": headers.get("warc-type"),
        "refers_to": page("warc-refers-to"),
        "payload": None if revisit else payload,
        "payload_bytes": lengths[0] if revisit and lengths else len(payload),
        "digest": base64.b32decode(digest).hex() if revisit and algorithm == "sha1" else hashlib.sha1(payload).hexdigest(),
    }


def _member(file: pa.NativeFile, at: int) -> tuple[bytes, int] | None:
    """The record whose gzip member starts at this place and where it ends; None if none does."""
    file.seek(at)
    unpacker, parts = zlib.decompressobj(31), []
    while not unpacker.eof:
        chunk = file.read(_CHUNK)
        try:
            parts.append(unpacker.decompress(chunk))
        except zlib.error:
            return None
        if not chunk or (parts[0] and not parts[0].startswith(b"WARC/"[: len(parts[0])])):
            return None
        at += len(chunk)
    data = b"".join(parts)
    return (data, at - len(unpacker.unused_data)) if data.startswith(b"WARC/") else None


def records_in_range(file: pa.NativeFile, start: int, end: int) -> Iterator[dict]:
    """All records whose first byte lies in [start, end)."""
    at, end = start, min(end, file.size())
    while at < end:
        found = _member(file, at)
        if found:
            yield parse_record(found[0])
            at = found[1]
            continue
        file.seek(at + 1)
        window = file.read(min(_CHUNK, end - at - 1) + len(_MAGIC) - 1)
        next_magic = window.find(_MAGIC)
        at += 1 + (next_magic if next_magic >= 0 else max(len(window) - len(_MAGIC) + 1, 1))


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of all archives in `files` (path, bytes), each read once.

    payload is null for revisits; payload_bytes and digest (SHA-1, hex) are those of the
    full payload. Archives may hold records of other types.
    """
    ranges = files.where("bytes > 0").select("path", F.explode(F.expr(f"sequence(0L, bytes - 1, {range_bytes}L)")).alias("start"))
    kind = ranges.sparkSession.createDataFrame([], _RECORDS).schema

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = kind.fieldNames()
        types = [{"payload": pa.binary(), "payload_bytes": pa.int64()}.get(name, pa.string()) for name in names]

        def pack(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types, strict=True)], names=names)

        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                files, inner = pafs.FileSystem.from_uri(path)
                rows, held = [], 0
                with files.open_input_file(inner) as file:
                    for record in records_in_range(file, start, start + range_bytes):
                        rows.append(record)
                        held += len(record["payload"] or b"")
                        if held > 4 * _CHUNK or len(rows) >= 1000:
                            yield pack(rows)
                            rows, held = [], 0
                if rows:
                    yield pack(rows)

    tasks = min(max(1, ranges.count()), MOST_TASKS)
    return ranges.repartitionByRange(tasks, "path", "start").mapInArrow(load, kind)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every stored page, then read the archives back: one row per page."""
    planned = plan_revisits(read(spark, base_dir, "pages"))
    files = write_archives(planned, table_path(spark, "warc"), "2026-01-01T00:00:00Z")
    return read_archives(files).select(
        F.col("page_id").cast("long").alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
