"""Continuous versions of the extraction, profile, lookup and download-count jobs.

Each builder takes a streaming DataFrame (see `webtables.sources.tables.read_stream`),
an output location and a checkpoint location, and starts a query. The default
trigger processes what has arrived and stops (`availableNow`); pass
`{"processingTime": "1 minute"}` to keep running. Restarting from the same
checkpoint resumes where the last committed micro-batch ended.

- extraction appends pairs through the file sink, whose commit log gives each
  pair exactly once across restarts;
- profiles and lookups append the first rows of each micro-batch to a log
  (`first_rows`), from which `current_profiles` and `current_lookups` read the
  state, with order decided by `ord` or `requested_at`, never by arrival;
- download counts keep the seen response ids in the state store, so a
  redelivered response is counted once however late it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from webtables.config import DEFAULT, Params
from webtables.operators import assets, clean, lookup, profiles
from webtables.plans import pipelines
from webtables.streaming.first_rows import log_first_rows, read_first_rows

AVAILABLE_NOW = {"availableNow": True}

PAIR_COLUMNS = ["page_id", "table_idx", "row_idx", "value_idx", "entity", "value", "link"]

PAIR_KEY, PAIR_ORDER = ["_key_entity", "_key_value"], ["ord"]
REPLY_KEY, REPLY_ORDER = ["url"], ["requested_at", "first_request_id"]
STATS_SCHEMA = "outcome string, reason string, n bigint"


def extract_pairs_stream(
    pages: DataFrame,
    sink: str,
    checkpoint: str,
    params: Params = DEFAULT,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the raw pairs of arriving pages to the Parquet table at `sink`.

    Every page is parsed on its own, so the pairs do not depend on how pages
    are split into micro-batches; the sink's commit log keeps each pair once.
    Pages are parsed by the task that reads them and never shuffled. A micro-batch
    has as many tasks as its files have splits, so a crawl is best stored in
    many files or row groups.
    """
    pairs = pipelines.extract_pairs(pages, params).select(*PAIR_COLUMNS)
    return (
        pairs.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def entity_profiles_stream(
    pairs: DataFrame, log: str, checkpoint: str, params: Params = DEFAULT, trigger: dict | None = None
) -> StreamingQuery:
    """Log the first valid pair per duplicate key of arriving pairs; `current_profiles` reads the profiles."""
    fields = ["ord", "entity", "value", "link", "image_url"]
    valid = clean.validate_pairs(pairs.select(*fields), params).select(*clean.dedup_key_columns(), *fields)
    return log_first_rows(valid, log, checkpoint, PAIR_KEY, PAIR_ORDER, trigger or AVAILABLE_NOW)


def current_profiles(spark: SparkSession, log: str) -> DataFrame:
    """The profiles of all pairs that `entity_profiles_stream` has seen."""
    return profiles.entity_profiles(read_first_rows(spark, log, PAIR_KEY, PAIR_ORDER)).select(
        "entity", "value_list", "value_count", "link", "image_url", "first_ord"
    )


def thumbnail_lookup_stream(
    replies: DataFrame, log: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Log the first reply per URL of arriving replies; `current_lookups` reads the lookup table.

    Bodies are parsed before the shuffle, so only URLs, ids and image URLs move.
    """
    parsed = replies.select(
        "url",
        F.col("request_id").alias("first_request_id"),
        "requested_at",
        lookup.thumbnail_source(F.col("status"), F.col("body")).alias("image_url"),
    )
    return log_first_rows(parsed, log, checkpoint, REPLY_KEY, REPLY_ORDER, trigger or AVAILABLE_NOW)


def current_lookups(spark: SparkSession, log: str) -> DataFrame:
    """Per URL the reply that came first (earliest `requested_at`, then smaller id) and its thumbnail."""
    return read_first_rows(spark, log, REPLY_KEY, REPLY_ORDER).select("url", "first_request_id", "image_url")


def download_stats_stream(
    responses: DataFrame, table_path: str, checkpoint: str, params: Params = DEFAULT, trigger: dict | None = None
) -> StreamingQuery:
    """Running counts per download outcome and reason, written to `table_path`.

    Redelivered responses are dropped by `response_id` in the state store, with
    no watermark, so a copy arriving any time later is still recognised and a
    late first delivery still counts. The count table holds one row per
    outcome and reason and is rewritten whole after each micro-batch.
    """
    classified = assets.classify_downloads(responses, params)
    counts = classified.groupBy("outcome", "reason").agg(F.count(F.lit(1)).alias("n"))

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(table_path)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
