"""Image assets: URLs, storage paths, resume plans, download outcomes and the manifest.

A pair's asset is stored at `assets/<h[:2]>/<h>_<slug>_image<ext>`, where `h`
is the start of the SHA-256 of the asset URL. The hash keeps two assets with
the same file name apart, and the two-character folder spreads objects over
prefixes of the store. Everything here is a native expression or a join; the
bytes themselves are moved by `webtables.sources.fetch`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtables.config import DEFAULT, Params
from webtables.functions import text as tx


# -- URLs and paths ---------------------------------------------------------

def fallback_url(entity: Column, params: Params = DEFAULT) -> Column:
    """The fallback image URL of an entity: the template with spaces as '_'."""
    if params.fallback_template is None:
        return F.lit(None).cast("string")
    head, _, tail = params.fallback_template.partition("%s")
    return F.concat(F.lit(head), F.replace(entity, F.lit(" "), F.lit("_")), F.lit(tail))


def asset_url(image_url: Column, entity: Column, params: Params = DEFAULT) -> Column:
    return F.when(tx.non_empty(image_url), image_url).otherwise(fallback_url(entity, params))


def slug(name: Column, params: Params = DEFAULT) -> Column:
    """File-name slug of a name.

    Replace each of < > : " / \\ | ? * with '_', strip white space, lower-case,
    turn white-space runs into '_', strip '_' at both ends, then cut to
    `slug_length` code points; an empty result becomes `empty_slug`.
    """
    s = F.regexp_replace(name, r'[<>:"/\\|?*]', "_")
    s = F.lower(tx.strip_ws(s))
    s = F.regexp_replace(s, tx.WS + "+", "_")
    s = F.regexp_replace(s, r"\A_+|_+\z", "")
    s = F.substring(s, 1, params.slug_length)
    return F.when(F.coalesce(s, F.lit("")) == "", F.lit(params.empty_slug)).otherwise(s)


def url_path(url: Column) -> Column:
    """The path part of a URL: no scheme, host, query, fragment, `;params` or trailing '/'."""
    p = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)", 1)
    p = F.regexp_replace(p, r";[^/]*\z", "")
    return F.regexp_replace(p, r"/+\z", "")


def extension(url: Column, params: Params = DEFAULT) -> Column:
    """The lower-cased last suffix of the URL path when allowed, else the default."""
    suffix = F.lower(F.regexp_extract(url_path(url), r"[^/](\.[^./]+)\z", 1))
    return F.when(suffix.isin(list(params.extensions)), suffix).otherwise(F.lit(params.default_extension))


def file_name(entity: Column, url: Column, params: Params = DEFAULT) -> Column:
    return F.concat(slug(entity, params), F.lit("_image"), extension(url, params))


def storage_path(url: Column, name: Column, params: Params = DEFAULT) -> Column:
    h = F.substring(F.sha2(url, 256), 1, params.hash_digits)
    return F.concat(
        F.lit(params.asset_prefix + "/"), F.substring(h, 1, 2), F.lit("/"), h, F.lit("_"), name
    )


def resolve_asset_urls(processed: DataFrame, params: Params = DEFAULT, order_col: str = "ord") -> DataFrame:
    """The URL to download for each pair: its own image URL, else the entity fallback."""
    own = tx.non_empty("image_url")
    return processed.select(
        order_col,
        asset_url(F.col("image_url"), F.col("entity"), params).alias("asset_url"),
        (~own).alias("used_fallback"),
    )


def plan_asset_paths(processed: DataFrame, params: Params = DEFAULT, order_col: str = "ord") -> DataFrame:
    """Each pair's asset URL, file name and storage path."""
    urls = processed.select(
        order_col, "entity", asset_url(F.col("image_url"), F.col("entity"), params).alias("asset_url")
    )
    named = urls.withColumn("file_name", file_name(F.col("entity"), F.col("asset_url"), params))
    return named.select(
        order_col,
        "asset_url",
        "file_name",
        storage_path(F.col("asset_url"), F.col("file_name"), params).alias("path"),
    )


def stored_paths(stored: DataFrame) -> DataFrame:
    """Non-empty stored objects; an empty object counts as missing."""
    return stored.filter(F.col("n_bytes") > 0).select("path", F.col("n_bytes").alias("stored_bytes"))


def skip_existing_assets(asset_paths: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct planned paths, each flagged `stored` when a non-empty object exists."""
    paths = asset_paths.select("path").distinct()
    return paths.join(stored_paths(stored), "path", "left").select(
        "path", F.col("stored_bytes").isNotNull().alias("stored")
    )


def plan_asset_downloads(processed: DataFrame, stored: DataFrame, params: Params = DEFAULT, order_col: str = "ord") -> DataFrame:
    """One row per distinct storage path: `skipped` when stored, else `pending`.

    Pairs are reduced to paths map-side before the shuffle, so an entity that
    holds a third of all pairs costs one row per task.
    """
    # With the fallback turned off, a pair without an image URL has nothing to fetch.
    paths = plan_asset_paths(processed, params, order_col).filter(F.col("path").isNotNull())
    per_path = paths.groupBy("path").agg(
        F.min("asset_url").alias("asset_url"),
        F.min("file_name").alias("file_name"),
        F.count(F.lit(1)).alias("n_pairs"),
    )
    joined = per_path.join(stored_paths(stored), "path", "left")
    return joined.select(
        "path",
        "asset_url",
        "file_name",
        F.when(F.col("stored_bytes").isNotNull(), F.lit("skipped")).otherwise(F.lit("pending")).alias("status"),
        "n_pairs",
        "stored_bytes",
    )


# -- outcomes ---------------------------------------------------------------

def download_reason(
    status: Column,
    content_type: Column,
    content_length: Column,
    n_bytes: Column,
    error_kind: Column,
    params: Params = DEFAULT,
) -> Column:
    """The reason a recorded response gets; the first matching rule wins.

    timeout; request_error (another transport error, no status, or 4xx/5xx);
    not_image (content type missing or not image/*); unexpected (a length
    header that is not an integer); declared_too_large; storage_error;
    body_too_large; empty; ok. Exactly `max_bytes` is accepted.
    """
    declared_present = content_length.isNotNull() & (content_length != "")
    declared_integer = content_length.rlike(r"^[+-]?[0-9]+$")
    declared = content_length.cast("double")
    kind = F.coalesce(error_kind, F.lit(""))
    not_image = content_type.isNull() | ~F.lower(content_type).startswith("image/")
    return (
        F.when(kind == "timeout", F.lit("timeout"))
        .when(((kind != "") & (kind != "storage")) | status.isNull() | (status >= 400), F.lit("request_error"))
        .when(not_image, F.lit("not_image"))
        .when(declared_present & ~declared_integer, F.lit("unexpected"))
        .when(declared_present & (declared > params.max_bytes), F.lit("declared_too_large"))
        .when(kind == "storage", F.lit("storage_error"))
        .when(F.coalesce(n_bytes, F.lit(0)) > params.max_bytes, F.lit("body_too_large"))
        .when(F.coalesce(n_bytes, F.lit(0)) == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


def outcome_of(reason: Column) -> Column:
    return (
        F.when(reason == "ok", F.lit("successful"))
        .when(reason == "exists", F.lit("skipped"))
        .otherwise(F.lit("failed"))
    )


def _reason_from(df_cols, params: Params) -> Column:
    return download_reason(
        F.col("status"), F.col("content_type"), F.col("content_length"), F.col("n_bytes"), F.col("error_kind"), params
    )


def classify_downloads(responses: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One row per distinct response with its outcome and reason.

    Redelivered responses are identical copies, so any one of them stands for all.
    """
    unique = responses.dropDuplicates(["response_id"])
    reason = _reason_from(unique.columns, params)
    return unique.select("response_id", "asset_url", outcome_of(reason).alias("outcome"), reason.alias("reason"))


def host_download_health(responses: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per lower-cased host, its distinct responses and how they ended.

    Tells which hosts to throttle (timeouts), skip (not images) or cap (too
    large). Counts are over distinct `response_id`, so redelivered copies count
    once; `failure_rate` is failed over all, as a decimal of four places.
    """
    classified = responses.dropDuplicates(["response_id"]).select(
        F.lower(tx.strip_ws("host")).alias("host"), _reason_from(responses.columns, params).alias("reason")
    )
    too_large = F.col("reason").isin("declared_too_large", "body_too_large")
    out = classified.groupBy("host").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_responses"),
        F.count_if(F.col("reason") == "ok").cast("bigint").alias("n_successful"),
        F.count_if(F.col("reason") == "timeout").cast("bigint").alias("n_timeouts"),
        F.count_if(F.col("reason") == "request_error").cast("bigint").alias("n_request_errors"),
        F.count_if(F.col("reason") == "not_image").cast("bigint").alias("n_not_image"),
        F.count_if(too_large).cast("bigint").alias("n_too_large"),
    )
    failed = F.col("n_responses") - F.col("n_successful")
    return out.withColumn("failure_rate", F.round(failed / F.col("n_responses"), 4).cast("decimal(6,4)"))


def latest_responses(responses: DataFrame) -> DataFrame:
    """The latest response per asset URL (latest `received_at`, then largest id)."""
    fields = ["response_id", "status", "content_type", "content_length", "n_bytes", "error_kind"]
    latest = responses.groupBy("asset_url").agg(
        F.max_by(F.struct(*fields), F.struct("received_at", "response_id")).alias("r")
    )
    return latest.select("asset_url", "r.*")


def download_manifest(plan: DataFrame, responses: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One row per planned path with its outcome, reason and size.

    Skipped paths come from the plan. A pending path takes the latest response
    for its URL; a pending path with no response has no row. `n_bytes` is kept
    only for successful and skipped paths.
    """
    latest = latest_responses(responses)
    answer = F.when(F.col("response_id").isNotNull(), _reason_from(latest.columns, params))
    reason = F.when(F.col("plan_status") == "skipped", F.lit("exists")).otherwise(answer)
    size = F.when(F.col("reason") == "exists", F.col("stored_bytes")).when(F.col("reason") == "ok", F.col("n_bytes"))
    return (
        plan.select("path", "asset_url", F.col("status").alias("plan_status"), "stored_bytes")
        .join(latest, "asset_url", "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("path", "asset_url", outcome_of(F.col("reason")).alias("outcome"), "reason", size.cast("bigint").alias("n_bytes"))
    )


def attach_download_results(asset_paths: DataFrame, manifest: DataFrame, order_col: str = "ord") -> DataFrame:
    """Each pair's path, local image path, download status and success flag.

    Every pair of a path gets the same result. The manifest side is unique on
    path; a path holding a large share of the pairs is split by AQE's skew join.
    """
    m = manifest.select("path", "outcome", "reason")
    joined = asset_paths.select(order_col, "path").join(m, "path", "left")
    ok = F.col("outcome").isin("successful", "skipped")
    local = F.when(ok, F.col("path"))
    return joined.select(
        order_col,
        "path",
        local.alias("local_image_path"),
        F.col("reason").alias("download_status"),
        F.when(F.col("outcome").isNotNull(), ok).alias("download_success"),
        tx.non_empty(local).alias("has_image"),
    )


def enrich_with_downloads(processed: DataFrame, manifest: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Processed pairs with `local_image_path` and `download_success` of the image they ask for.

    The path is worked out on the pair itself, so pairs are joined to the manifest only.
    """
    ok = F.col("outcome").isin("successful", "skipped")
    results = manifest.select(
        F.col("path").alias("_path"), F.when(ok, F.col("path")).alias("local_image_path"), ok.alias("download_success")
    )
    return (
        processed.drop("local_image_path", "download_success")
        .withColumn("_url", asset_url(F.col("image_url"), F.col("entity"), params))
        .withColumn("_path", storage_path(F.col("_url"), file_name(F.col("entity"), F.col("_url"), params), params))
        .join(results, "_path", "left")
        .drop("_url", "_path")
    )


def download_stats(manifest: DataFrame) -> DataFrame:
    """attempted, successful, failed and skipped paths, in one row; zeros on empty input."""
    return manifest.agg(
        F.count(F.lit(1)).cast("bigint").alias("attempted"),
        F.count_if(F.col("outcome") == "successful").cast("bigint").alias("successful"),
        F.count_if(F.col("outcome") == "failed").cast("bigint").alias("failed"),
        F.count_if(F.col("outcome") == "skipped").cast("bigint").alias("skipped"),
    )


def merge_asset_manifest(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert by path: the new row when present, else the prior row."""
    cols = ["path", "asset_url", "outcome", "reason", "n_bytes"]
    kept = prior.select(*cols).join(new.select("path"), "path", "left_anti")
    return kept.unionByName(new.select(*cols))


def find_empty_assets(stored: DataFrame) -> DataFrame:
    """Stored image objects of zero bytes. Reports only; nothing is deleted.

    An image object has '_image.' in its last path segment, so unfinished
    uploads such as `x_image.jpg.incomplete` are included.
    """
    name = F.regexp_extract(F.col("path"), r"[^/]*\z", 0)
    return stored.filter((F.col("n_bytes") == 0) & name.contains("_image.")).select("path", "n_bytes")


def orphaned_assets(stored: DataFrame, asset_paths: DataFrame) -> DataFrame:
    """Stored objects at paths that no pair needs any more. Reports only; nothing is deleted.

    A needed path is never listed, even with an empty object.
    """
    needed = asset_paths.select("path").where("path IS NOT NULL").distinct()
    return stored.select("path", "n_bytes", "modified_at").join(needed, "path", "left_anti")


def image_gaps(processed: DataFrame, manifest: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Entities none of whose pairs has a stored picture, and why.

    `n_untried` counts paths without any response; `reasons` are the outcomes of the others.
    Pairs are reduced to one row per entity and path before anything is joined.
    """
    url = asset_url(F.col("image_url"), F.col("entity"), params)
    path = storage_path(F.col("_url"), file_name(F.col("entity"), F.col("_url"), params), params)
    paths = processed.withColumn("_url", url).select(tx.strip_ws("entity").alias("entity"), path.alias("path")).distinct()
    grouped = attach_download_results(paths, manifest, "entity").groupBy("entity").agg(
        F.max("has_image").alias("_has_image"),
        F.count("path").alias("n_paths"),
        F.count_if(F.col("path").isNotNull() & F.col("download_status").isNull()).alias("n_untried"),
        F.sort_array(F.collect_set("download_status")).alias("reasons"),
    )
    return grouped.where("NOT _has_image").drop("_has_image")
