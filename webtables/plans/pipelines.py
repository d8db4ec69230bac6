"""Composed jobs over DataFrames: pages to pairs, pairs to profiles, and the full catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtables.config import DEFAULT, Params
from webtables.operators import assets, clean, crawl, extract, lookup, profiles
from webtables.sources.html_tables import scan_html_tables

PAIR_KEYS = ["page_id", "table_idx", "row_idx", "value_idx"]


def scan_pages(pages: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Table rows of the pages fit for parsing (status 200-399 with HTML)."""
    return scan_html_tables(crawl.parseable_pages(pages), params.node_separator)


def extract_pairs(pages: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Raw pairs of stored pages, one row per emitted value, with source positions."""
    return extract.extract_pairs_from_rows(scan_pages(pages, params), params)


def with_source_order(pairs: DataFrame) -> DataFrame:
    """Extracted pairs plus `ord`, their position in the source, for order-based rules."""
    return pairs.withColumn("ord", F.struct(*PAIR_KEYS))


def catalog_from_pages(pages: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Entity profiles straight from stored pages, without images.

    Parse, select and split (no shuffle), then validate, deduplicate by source
    order and group by entity (one shuffle each).
    """
    pairs = with_source_order(extract_pairs(pages, params))
    processed = clean.process_pairs(pairs, params)
    prof = profiles.entity_profiles(processed)
    return prof.select("entity", "value_list", "value_count", "link")


def profiles_from_pairs(pairs: DataFrame, params: Params = DEFAULT, order_col: str = "ord") -> DataFrame:
    """Caller pairs to profiles: validate, dedupe and profile."""
    prof = profiles.entity_profiles(clean.process_pairs(pairs, params, order_col), order_col)
    return prof.select("entity", "value_list", "value_count", "link", "image_url", "first_ord")


def catalog_with_images(
    pairs: DataFrame,
    replies: DataFrame,
    stored: DataFrame,
    responses: DataFrame,
    params: Params = DEFAULT,
    order_col: str = "ord",
) -> DataFrame:
    """Profiles after thumbnail lookups and downloads.

    Pairs keep their own image URL or take the looked-up one; each processed
    pair then gets its asset path and download result, and the profiles carry
    the first local image path, the first remote URL and `has_image`.
    """
    from webtables.session import checkpoint_dir

    checkpoint_dir(pairs.sparkSession)
    # The download plan and the profiles read the processed pairs; checkpointing computes them once.
    processed = clean.process_pairs(
        lookup.attach_thumbnails(pairs, replies, params, order_col, keep_own=True), params, order_col
    ).checkpoint(eager=True)
    plan = assets.plan_asset_downloads(processed, stored, params, order_col)
    manifest = assets.download_manifest(plan, responses, params)
    with_results = assets.enrich_with_downloads(processed, manifest, params)
    return profiles.entity_profiles(clean.enrich_pairs(with_results), order_col)


def build_catalog(
    targets: DataFrame,
    out_dir: str,
    transport=None,
    stored: DataFrame | None = None,
    params: Params = DEFAULT,
    fetch_options: dict | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """The full run: fetch pages, extract and process pairs, look up thumbnails,
    download images, and write profiles and the HTML report.

    Images go to the store `<out_dir>/asset_store`, which runs only add to;
    everything else goes to the folder `<out_dir>/runs/<run_id>` (a fresh
    stamp by default). Every stage is stored before the next one reads it. A run
    that was stopped and is started again with its `run_id` goes on from
    its last finished stage, and asks only for URLs that have no stored answer.
    `stored` is the listing of the asset store (path, n_bytes); by default the
    store is listed, so a second run skips every non-empty object the first
    one stored. Returns the written profiles.
    """
    from webtables.plans import reports
    from webtables.session import run_stamp, stage_table, unfinished
    from webtables.sources import fetch, store

    spark = targets.sparkSession
    opts = dict(fetch_options or {})
    store_root = f"{out_dir}/asset_store"
    out_dir = f"{out_dir}/runs/{run_id or run_stamp()}"

    def stage(name: str, make) -> DataFrame:
        return stage_table(spark, f"{out_dir}/{name}", make)

    plan = crawl.plan_page_fetches(targets)
    fetch.fetch_pages(plan, f"{out_dir}/page_responses", transport, **opts)
    # Every response is parsed once; its pairs then go to all pages that ask for its URL.
    answers = spark.read.parquet(f"{out_dir}/page_responses").select(
        F.xxhash64("url").alias("page_id"), "url", "status", F.col("body").alias("html")
    )
    found = stage("raw_pairs", lambda: extract_pairs(answers, params)).withColumnRenamed("page_id", "_url")
    asking = plan.select(F.xxhash64("url").alias("_url"), F.explode("page_ids").alias("page_id"))
    raw = with_source_order(found.join(asking, "_url").drop("_url"))

    requests = lookup.build_lookup_requests(raw, params).select(F.col("lookup_url").alias("url")).distinct()
    lookups = fetch.in_rounds(
        requests, "url", f"{out_dir}/lookup_responses", lambda urls: fetch.fetch_urls(urls, transport, **opts)
    )
    replies = lookups.select(
        F.lit(0).cast("bigint").alias("request_id"), "url", F.col("fetched_at").alias("requested_at"), "status", "body"
    )
    processed = stage("processed_pairs", lambda: clean.process_pairs(lookup.attach_thumbnails(raw, replies, params), params))

    if stored is None:
        stored = store.list_objects(spark, store_root)
    asset_plan = assets.plan_asset_downloads(processed, stored, params)
    asset_opts = {k: v for k, v in opts.items() if k in ("retries", "initial_delay", "per_host_slots")}
    manifest = stage(
        "asset_manifest",
        lambda: fetch.fetch_and_label_assets(asset_plan, store_root, f"{out_dir}/asset_log", transport, params, **asset_opts),
    )

    def profile() -> DataFrame:
        with_results = assets.enrich_with_downloads(processed, manifest, params)
        return profiles.entity_profiles(clean.enrich_pairs(with_results))

    prof = stage("profiles", profile)
    cards = profiles.profile_cards(prof)
    parts = reports.html_report_parts(
        cards, profiles.report_stats(prof), params.report_title, image_base="../../../asset_store/"
    )
    if unfinished(f"{out_dir}/report_html"):
        reports.write_ordered_text(parts, f"{out_dir}/report_html", ["section", "pos"], "html", mode="append")
    return prof
