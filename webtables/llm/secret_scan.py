"""Secrets in every version of every file, each content scanned once.

A ledger keeps what was scanned: the SHA-256 of a content, the version of the rules
and the spans found. A scan reads only contents that the ledger doesn't have for
the current rules, however many paths, versions or copies hold them, and appends
them. The findings are then joined back to all places where the content occurs. A
scan that breaks off appends nothing, so the next one repeats it.

A null text is an empty content. Offsets count characters, the end is exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webtables.llm.inputs import read, stored
from webtables.session import table_path

#: Kinds of secrets in the order in which they are listed: name, pattern, the group that
#: must have a length, that length, and lower-case strings of which a text must have one.
RULES = [
    (
        "assign",
        r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
        ("passw", "secret", "token", "api"),
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20, ("akia",)),
    ("hex", r"[0-9a-f]{24,}", 0, 24, ()),
    ("github", r"gh[opsur]_[A-Za-z0-9]+", 0, 40, ("gho_", "ghp_", "ghs_", "ghu_", "ghr_")),
    ("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20, ("xox",)),
    ("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40, ("eyj",)),
    ("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0, ("private key",)),
]
BASE_KINDS = ["assign", "access", "hex"]
RULES_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]

_COMPILED = [(kind, re.compile(pattern), *rest) for kind, pattern, *rest in RULES]
_SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"
LEDGER = f"blob binary, rules string, spans {_SPANS}"


def find_secrets(text: str) -> list[dict]:
    """All spans, by start and then in the order of the rules."""
    lowered = text.lower()
    spans = [
        (match.start(), order, match.end(), kind)
        for order, (kind, pattern, group, least, hints) in enumerate(_COMPILED)
        if not hints or any(hint in lowered for hint in hints)
        for match in pattern.finditer(text)
        if len(match[group]) >= least
    ]
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(spans)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))
    for batch in batches:
        spans = pa.array([find_secrets(text.as_py()) for text in batch["text"]], kind)
        rules = pa.array([RULES_VERSION] * len(batch), pa.string())
        yield pa.RecordBatch.from_arrays([batch["blob"], rules, spans], names=["blob", "rules", "spans"])


def scan_versions(versions: DataFrame, ledger: str) -> DataFrame:
    """Each row of `versions` without its `text` as the struct `row`, with the `spans` found in that text.

    `ledger` is the folder of the ledger, made on first use and only ever appended to.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)

    def known() -> DataFrame:
        return spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == RULES_VERSION)

    text = F.coalesce("text", F.lit(""))
    blob = F.unhex(F.sha2(text, 256)).alias("blob")
    contents = versions.select(blob, text.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    unseen = contents.join(known().select("blob"), "blob", "left_anti")
    unseen.mapInArrow(_scan, LEDGER).write.mode("append").parquet(ledger)

    paths = versions.select(F.struct(*[F.col(f"`{c}`") for c in versions.columns if c != "text"]).alias("row"), blob)
    # Two scans at the same time may both have entered a content. Most contents have no secret and need no row here;
    # once stored, the others are broadcast if they are few, and else Spark can split a content that very many paths hold.
    found = known().where(F.size("spans") > 0).groupBy("blob").agg(F.first("spans").alias("spans"))
    found = stored(found, "secret_findings")
    return paths.join(found, "blob", "left").select("row", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"))


def _listed(spans: Column | str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every stored document.

    With the folder of a lasting `ledger`, only contents that no earlier run has scanned
    are read for secrets. Without one, the run starts a ledger of its own.
    """
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    found = scan_versions(docs, ledger or table_path(spark, "secret_ledger"))

    def of(*kinds: str):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "row.doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        _listed("spans").alias("spans"),
    )
