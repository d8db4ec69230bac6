"""Thumbnail lookups: request URLs, replies, the lookup table and the join back to pairs.

Spark's JSON parser stops reading after the first value. To reject trailing text,
the body is parsed inside an array followed by a sentinel element: anything after
the object either breaks the array or displaces the sentinel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtables.config import DEFAULT, Params
from webtables.functions import text as tx
from webtables.operators.ordering import split_key

#: Strict quotes and numbers, and texts of any length.
_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "mode": "PERMISSIVE",
}
_SENTINEL = "end-of-reply-5f0c9a2e71d4"


def lookup_url(link: Column, params: Params = DEFAULT) -> Column:
    """The summary lookup URL of a link, or null when the link is null or empty.

    With `decode_links_first`, percent escapes in the link are decoded before
    it is encoded ('+' stays a plus sign); a link with a broken escape is
    encoded as it is.
    """
    text = link
    if params.decode_links_first:
        text = F.coalesce(F.try_url_decode(F.replace(link, F.lit("+"), F.lit("%2B"))), link)
    return F.when(tx.non_empty(link), F.concat(F.lit(params.lookup_base), tx.url_quote(text)))


def thumbnail_source(status: Column, body: Column) -> Column:
    """`thumbnail.source` of a reply, or null.

    Null unless the status is 200-399 and the body is exactly one strict JSON
    object whose `thumbnail` is an object with a non-empty string `source`. Of a
    repeated key the last one counts.
    """
    wrapped = F.concat(F.lit("["), body, F.lit(',"' + _SENTINEL + '"]'))
    parts = F.from_json(wrapped, "array<string>", _JSON)
    reply = F.get(parts, F.lit(0))
    # A variant keeps the type, which tells the text "12" from the number 12.
    source = F.from_json(reply, "thumbnail struct<source: variant>", _JSON)["thumbnail"]["source"]
    well_formed = (
        (F.size(parts) == 2)
        & (F.get(parts, F.lit(1)) == F.lit(_SENTINEL))
        & reply.startswith("{")
        & (F.schema_of_variant(source) == F.lit("STRING"))
    )
    text = F.try_variant_get(source, "$", "string")
    ok_status = status.between(200, 399)
    return F.when(ok_status & body.isNotNull() & well_formed & (text != ""), text)


def extract_thumbnails(replies: DataFrame) -> DataFrame:
    """One row per stored reply with the image URL it gives, or null."""
    return replies.select(
        "request_id", "url", thumbnail_source(F.col("status"), F.col("body")).alias("image_url")
    )


def lookup_table(replies: DataFrame) -> DataFrame:
    """One row per lookup URL with the thumbnail of its first reply.

    The first reply is the earliest `requested_at`, ties by smaller
    `request_id`; a failed first reply gives null even when a retry succeeded.
    Bodies are parsed before the shuffle, so only URLs travel, never bodies.
    """
    parsed = replies.select(
        "url",
        F.struct("requested_at", "request_id").alias("_k"),
        "request_id",
        thumbnail_source(F.col("status"), F.col("body")).alias("image_url"),
    )
    return parsed.groupBy("url").agg(
        F.min_by("request_id", "_k").alias("first_request_id"),
        F.min_by("image_url", "_k").alias("image_url"),
        F.count(F.lit(1)).alias("n_requests"),
    )


RETRYABLE_STATUSES = (429, 500, 502, 503, 504)


def lookup_retry_list(replies: DataFrame, statuses: tuple[int, ...] = RETRYABLE_STATUSES) -> DataFrame:
    """Lookup URLs whose latest reply is a failure worth asking again.

    A reply is retryable when the service was busy or broken (`statuses`) or
    the request never got an answer (no status). The latest reply is the last
    `requested_at`, ties by the larger `request_id`. Carries the number of
    replies so far and the time of the latest.
    """
    order = F.struct("requested_at", "request_id")
    latest = replies.groupBy("url").agg(
        F.max_by(F.struct("request_id", "requested_at", "status", "error"), order).alias("r"),
        F.count(F.lit(1)).cast("bigint").alias("n_requests"),
    )
    retryable = F.col("r.status").isNull() | F.col("r.status").isin(list(statuses))
    return latest.filter(retryable).select(
        "url",
        F.col("r.request_id").alias("latest_request_id"),
        F.col("r.requested_at").alias("latest_requested_at"),
        F.col("r.status").alias("latest_status"),
        "n_requests",
    )


def build_lookup_requests(pairs: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One lookup URL per distinct non-empty link, with the number of pairs using it."""
    linked = pairs.filter(tx.non_empty("link"))
    counted = linked.groupBy("link").agg(F.count(F.lit(1)).alias("n_pairs"))
    return counted.select("link", lookup_url(F.col("link"), params).alias("lookup_url"), "n_pairs")


def _join_key(url: Column, order_col: str) -> Column:
    """The URL to join on. Rows without one get a key each that no URL equals, so they spread."""
    return split_key(F.coalesce(url, F.concat(F.lit("no link "), F.xxhash64(order_col).cast("string"))))


def lookup_image_urls(pairs: DataFrame, replies: DataFrame, params: Params = DEFAULT, order_col: str = "ord") -> DataFrame:
    """Every pair with its lookup URL and the thumbnail its first reply gave.

    A left join on the lookup URL keeps pairs without a link or a reply. The
    lookup side has one row per URL; AQE broadcasts it when it is small at run
    time and splits the partition of a hot link when it is not.
    """
    table = lookup_table(replies).select(split_key(F.col("url")).alias("_key"), "image_url")
    keyed = pairs.select(order_col, "link", lookup_url(F.col("link"), params).alias("lookup_url"))
    keyed = keyed.withColumn("_key", _join_key(F.col("lookup_url"), order_col))
    return keyed.join(table, "_key", "left").select(order_col, "link", "lookup_url", "image_url")


def attach_thumbnails(
    pairs: DataFrame, replies: DataFrame, params: Params = DEFAULT, order_col: str = "ord", keep_own: bool = False
) -> DataFrame:
    """Pairs with `image_url` replaced by the looked-up thumbnail (null when none).

    With `keep_own`, only pairs without an image URL are looked up.
    """
    table = lookup_table(replies).select(
        split_key(F.col("url")).alias("_lookup_url"), F.col("image_url").alias("_found")
    )
    url, image = lookup_url(F.col("link"), params), F.col("_found")
    if keep_own:
        own = tx.non_empty("image_url")
        url, image = F.when(~own, url), F.when(own, F.col("image_url")).otherwise(image)
    joined = pairs.withColumn("_lookup_url", _join_key(url, order_col)).join(table, "_lookup_url", "left")
    return joined.withColumn("image_url", image).drop("_lookup_url", "_found")
