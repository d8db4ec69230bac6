"""Exact duplicates: rows whose whole texts are byte for byte the same.

Texts are grouped by their 128-bit digest together with the text itself, so the
grouping compares bytes and two texts that share a digest stay apart. Spark
combines copies before the shuffle: a text that fills a third of the table
reaches its group as one row per task.

A null text counts as empty. Rows repeated under one id with one text are the
same document. Everything here is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtables.llm.inputs import read


def copy_report(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: which row of its text stays, and how many there are.

    The row with the largest `doc_id` stays (null only if all ids are null).
    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        "text",
        F.unhex(F.md5("text")).alias("digest"),
        F.unhex(F.sha2("text", 256)).alias("check"),
    )
    groups = (
        texts.groupBy("digest", "check", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .drop("text")
    )
    return texts.drop("text").join(groups, ["digest", "check"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("check")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """`docs` with one row per distinct text: the one with the largest `doc_id`.

    All columns are kept as they are. Rows that tie on the id are ordered by a
    hash of their other columns, so a repeated run keeps the same row.
    """
    others = [c for c in docs.columns if c != "text"]
    row = F.struct(F.isnull("text").alias("no_text"), F.struct(*[F.col(f"`{c}`") for c in others]).alias("rest"))
    kept = (
        docs.select(F.coalesce("text", F.lit("")).alias("text"), row.alias("row"))
        .groupBy(F.md5("text").alias("digest"), "text")
        .agg(F.max_by("row", F.struct("row.rest.doc_id", F.xxhash64(F.to_json("row")))).alias("row"))
    )
    text = F.when(~F.col("row.no_text"), F.col("text")).alias("text")
    return kept.select(*[text if c == "text" else F.col(f"row.rest.`{c}`") for c in docs.columns])


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report for every stored document whether an identical text replaces it."""
    return copy_report(read(spark, base_dir, "documents"))
