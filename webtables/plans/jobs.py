"""Jobs over a folder of stored tables: each takes (spark, base_dir) and returns a DataFrame.

`base_dir` holds `crawl_targets.parquet`, `crawl_pages.parquet`,
`term_pairs.parquet`, `summary_responses.parquet`, `asset_responses.parquet`
and `stored_objects.parquet`. Jobs that publish a table write it under the
session's output folder (`spark.webtables.output.dir`, else beside the shared
checkpoint folder) and return what they wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtables.config import DEFAULT
from webtables.operators import analyze, assets, catalog, clean, crawl, extract, lookup, profiles, search, spelling
from webtables.plans import pipelines, reports
from webtables.session import checkpoint_dir, latest_run, owned_path, stream_checkpoint, table_path, write_table
from webtables.sources import html_tables, page_links, table_grids, tables
from webtables.streaming import current_catalog as catalog_stream
from webtables.streaming import streams

def _source_name(name: str, base_dir: str) -> str:
    """A table name that is the same for every run over `base_dir` and differs between folders."""
    return f"{name}-{hashlib.sha256(base_dir.rstrip('/').encode()).hexdigest()[:12]}"


# -- pairs brought by a caller ------------------------------------------------


def _processed(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.process_pairs(tables.term_pairs(spark, base_dir))


def _profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.entity_profiles(_processed(spark, base_dir))


def entity_value_graph_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Degrees of entities and values in the graph of their links, which is stored as a table."""
    links = write_table(analyze.entity_value_links(_processed(spark, base_dir)), table_path(spark, "entity_value_links"))
    return analyze.graph_degrees(links)


def unparsed_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored pages whose tables cannot be read, with the reason, written to a quarantine table."""
    found = html_tables.unparsed_pages(tables.crawl_pages(spark, base_dir))
    return write_table(found, table_path(spark, "unparsed_pages"))


def normalize_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entity and value after one normalization pass."""
    return clean.normalize_columns(tables.term_pairs(spark, base_dir))


def filter_entity_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs whose entity is a plausible name."""
    return clean.filter_entity_names(tables.term_pairs(spark, base_dir))


def validate_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs passing validation, unchanged."""
    return clean.validate_pairs(tables.term_pairs(spark, base_dir))


def rejected_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs failing validation with their reason, written to a quarantine table."""
    rejects = clean.rejected_pairs(tables.term_pairs(spark, base_dir))
    return write_table(rejects, table_path(spark, "rejected_pairs"))


def rejection_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected pairs and entities per validation check."""
    return clean.rejection_summary(tables.term_pairs(spark, base_dir))


def dedupe_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid pairs without later duplicates."""
    return clean.dedupe_pairs(clean.validate_pairs(tables.term_pairs(spark, base_dir)))


def enrich_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature columns of every pair."""
    enriched = clean.enrich_pairs(tables.term_pairs(spark, base_dir))
    return enriched.drop("entity", "value", "link", "image_url")


def process_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated, deduplicated and enriched pairs, written as the processed-pairs table."""
    return write_table(_processed(spark, base_dir), table_path(spark, "processed_pairs"))


def processing_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven processing counters of the caller pairs.

    Input, valid and duplicate rows, distinct entities and values, rows with
    images, and multi-valued entities.
    """
    return analyze.processing_stats(tables.term_pairs(spark, base_dir))


def values_per_entity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each n, how many normalized entities have exactly n distinct normalized values."""
    return analyze.values_per_entity_histogram(_processed(spark, base_dir))


def entities_per_value_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each n, how many normalized values are shared by exactly n distinct normalized entities."""
    return analyze.entities_per_value_histogram(_processed(spark, base_dir))


def multi_valued_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized entities with two or more distinct normalized values, values sorted."""
    return analyze.multi_valued_entities(_processed(spark, base_dir))


def suffix_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the 2-, 3- and 4-character endings of lower-cased normalized values, all of them."""
    return analyze.suffix_frequencies(_processed(spark, base_dir))


def longest_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten processed pairs with the longest raw entity and the ten with the longest raw value."""
    return analyze.longest_terms(_processed(spark, base_dir))


def compound_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compound entities and values (holding a space or hyphen) of the processed pairs, repeats kept."""
    return analyze.compound_terms(_processed(spark, base_dir))


def sort_pairs_by_entity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Processed pairs in stable order by lower-cased normalized entity, with positions."""
    return analyze.sort_pairs(_processed(spark, base_dir), "entity").select("pos", "ord", "entity", "value")


def sort_pairs_by_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Processed pairs in stable order by lower-cased normalized value, with positions."""
    return analyze.sort_pairs(_processed(spark, base_dir), "value").select("pos", "ord", "entity", "value")


def sort_pairs_images_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Processed pairs with images first, then by lower-cased normalized entity, with positions."""
    return analyze.sort_pairs(_processed(spark, base_dir), "image").select("pos", "ord", "entity", "has_image")


def preview_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five processed pairs in entity order, as a quick look at a result."""
    return analyze.preview_pairs(_processed(spark, base_dir), 5).select("pos", "ord", "entity", "value")


def approx_distinct_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct normalized entities and values of a large pair table, from mergeable sketches."""
    return analyze.approx_distinct_terms(_processed(spark, base_dir))


def similar_entity_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entity names one or two edits apart, which are likely misspellings of each other."""
    return spelling.similar_entity_names(tables.term_pairs(spark, base_dir))


def entity_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile per entity: sorted distinct values, their count, first link and image."""
    return _profiles(spark, base_dir)


def profiles_from_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Caller pairs to profiles in one job, written as the profiles table."""
    prof = pipelines.profiles_from_pairs(tables.term_pairs(spark, base_dir))
    return write_table(prof, table_path(spark, "profiles_from_pairs"))


def report_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five figures of the report panel, over the entity profiles."""
    return profiles.report_stats(_profiles(spark, base_dir))


def choose_display_image(spark: SparkSession, base_dir: str) -> DataFrame:
    """The image each profile shows: local path, else remote URL, else a placeholder, with a label."""
    return profiles.choose_display_image(_profiles(spark, base_dir))


def search_profiles(spark: SparkSession, base_dir: str, term: str = "kel") -> DataFrame:
    """Profiles whose name or one of whose values contains `term`, ignoring case, with the match count."""
    return profiles.search_profiles(_profiles(spark, base_dir), term)


def search_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words to suggest in the search box with the number of profiles each finds; the search index is stored."""
    found = write_table(_profiles(spark, base_dir).select("entity", "value_list"), table_path(spark, "searched_profiles"))
    return search.search_suggestions(found, search.build_index(found, table_path(spark, "search_index")))


def _cards_and_stats(spark: SparkSession, base_dir: str):
    checkpoint_dir(spark)
    prof = _profiles(spark, base_dir).checkpoint(eager=True)
    return profiles.profile_cards(prof), profiles.report_stats(prof)


def profile_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card rows of the HTML report; the report shards are written alongside."""
    cards, stats = _cards_and_stats(spark, base_dir)
    parts = reports.html_report_parts(cards, stats, DEFAULT.report_title)
    reports.write_ordered_text(parts, table_path(spark, "html_report"), ["section", "pos"], "html")
    return cards


def html_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the HTML report as ordered shards and return its fragments."""
    cards, stats = _cards_and_stats(spark, base_dir)
    parts = reports.html_report_parts(cards, stats, DEFAULT.report_title).checkpoint(eager=True)
    reports.write_ordered_text(parts, table_path(spark, "html_report"), ["section", "pos"], "html")
    return parts


def _text_report(spark: SparkSession, pairs: DataFrame, name: str) -> DataFrame:
    checkpoint_dir(spark)
    lines = reports.text_report_lines(pairs).checkpoint(eager=True)
    reports.write_ordered_text(lines, table_path(spark, name), ["line_no"], "line")
    return lines


def text_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the plain-text report of the caller pairs and return its numbered lines."""
    return _text_report(spark, tables.term_pairs(spark, base_dir), "text_report")


# -- thumbnail lookups ----------------------------------------------------------


def build_lookup_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """One percent-encoded summary lookup URL per distinct non-empty link of the pairs."""
    return lookup.build_lookup_requests(tables.term_pairs(spark, base_dir))


def extract_thumbnails(spark: SparkSession, base_dir: str) -> DataFrame:
    """The thumbnail URL each stored summary reply gives, or null on any error."""
    return lookup.extract_thumbnails(tables.summary_responses(spark, base_dir))


def lookup_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per lookup URL with the thumbnail of its first reply."""
    return lookup.lookup_table(tables.summary_responses(spark, base_dir))


def lookup_retry_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup URLs to ask again: their latest stored reply was busy, broken or missing."""
    return lookup.lookup_retry_list(tables.summary_responses(spark, base_dir))


def attach_thumbnails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair with the thumbnail looked up for its link, null without a link or a reply."""
    return lookup.attach_thumbnails(tables.term_pairs(spark, base_dir), tables.summary_responses(spark, base_dir))


def lookup_image_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair with its lookup URL and the thumbnail the stored replies give for it."""
    return lookup.lookup_image_urls(tables.term_pairs(spark, base_dir), tables.summary_responses(spark, base_dir))


# -- image assets -----------------------------------------------------------------


def resolve_asset_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The image URL to download for each processed pair: its own, else one built from the entity."""
    return assets.resolve_asset_urls(_processed(spark, base_dir))


def plan_asset_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """File name and collision-free storage path of each processed pair's image."""
    return assets.plan_asset_paths(_processed(spark, base_dir))


def skip_existing_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned storage paths, each flagged when a non-empty object is already stored."""
    paths = assets.plan_asset_paths(_processed(spark, base_dir))
    return assets.skip_existing_assets(paths, tables.stored_objects(spark, base_dir))


def _plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return assets.plan_asset_downloads(_processed(spark, base_dir), tables.stored_objects(spark, base_dir))


def plan_asset_downloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per storage path to download, marked skipped when already stored, else pending."""
    return _plan(spark, base_dir).select("path", "asset_url", "file_name", "status", "n_pairs")


def classify_downloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome and reason of every distinct image response in the download log."""
    return assets.classify_downloads(tables.asset_responses(spark, base_dir))


def host_download_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the downloads of each image host ended, from the response log."""
    return assets.host_download_health(tables.asset_responses(spark, base_dir))


def _manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return assets.download_manifest(_plan(spark, base_dir), tables.asset_responses(spark, base_dir))


def download_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest of planned paths, written as a table unique on path."""
    return write_table(_manifest(spark, base_dir), table_path(spark, "asset_manifest"))


def download_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Download totals per path: attempted, successful, failed and skipped."""
    return assets.download_stats(_manifest(spark, base_dir))


def attach_download_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each processed pair's local image path, download status and success flag."""
    paths = assets.plan_asset_paths(_processed(spark, base_dir))
    return assets.attach_download_results(paths, _manifest(spark, base_dir))


def merge_asset_manifest(spark: SparkSession, base_dir: str, prior_path: str | None = None) -> DataFrame:
    """Upsert this run's manifest into the stored one, by path.

    The stored manifest is `prior_path`, by default the newest earlier run of
    the merged manifest of the same source folder. The merge is written to a
    new run folder, so nothing stored is replaced; merging the same run again
    gives the same table.
    """
    name = _source_name("merged_asset_manifest", base_dir)
    source = prior_path or latest_run(owned_path(spark, name))
    new = _manifest(spark, base_dir)
    prior = spark.read.parquet(source) if source else spark.createDataFrame([], new.schema)
    return write_table(assets.merge_asset_manifest(prior, new), table_path(spark, name))


def find_empty_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored image objects of zero bytes, which later runs treat as missing; nothing is deleted."""
    return assets.find_empty_assets(tables.stored_objects(spark, base_dir))


def orphaned_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored objects that no processed pair needs any more, to see what storage can be reclaimed."""
    paths = assets.plan_asset_paths(_processed(spark, base_dir))
    return assets.orphaned_assets(tables.stored_objects(spark, base_dir), paths)


def image_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entities that still have no stored picture and why, to decide what to download again."""
    return assets.image_gaps(_processed(spark, base_dir), _manifest(spark, base_dir))


def catalog_with_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles after thumbnail lookups and downloads, with the first local image and remote URL."""
    return pipelines.catalog_with_images(
        tables.term_pairs(spark, base_dir),
        tables.summary_responses(spark, base_dir),
        tables.stored_objects(spark, base_dir),
        tables.asset_responses(spark, base_dir),
    )


# -- stored crawls ------------------------------------------------------------------


def usable_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored fetch with its usability; unusable ones go to a quarantine table."""
    flagged = crawl.usable_pages(tables.crawl_pages(spark, base_dir))
    write_table(flagged.filter(~F.col("usable")), table_path(spark, "quarantined_pages"))
    return flagged


def plan_page_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    """One fetch per distinct target URL, with the page ids it serves."""
    return crawl.plan_page_fetches(tables.crawl_targets(spark, base_dir))


def pending_page_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target URLs without a usable stored page yet: what a crawl has left to fetch."""
    return crawl.pending_page_fetches(tables.crawl_targets(spark, base_dir), tables.crawl_pages(spark, base_dir))


def new_crawl_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages that stored pages link to and that are not on the target list yet, to grow the crawl."""
    pages = crawl.parseable_pages(tables.crawl_pages(spark, base_dir))
    return page_links.new_crawl_targets(pages, tables.crawl_targets(spark, base_dir))


def host_fetch_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct target URLs per host, so each host can be throttled on its own."""
    return crawl.host_fetch_plan(crawl.plan_page_fetches(tables.crawl_targets(spark, base_dir)))


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return pipelines.scan_pages(tables.crawl_pages(spark, base_dir))


def scan_html_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every table row of every usable stored page, with classes, headers and cells."""
    return _rows(spark, base_dir)


def select_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tables that hold entity/value data, with their row counts."""
    return extract.select_tables(_rows(spark, base_dir))


def locate_value_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each table, the position of the value column, or -1."""
    return extract.locate_value_column(_rows(spark, base_dir))


def extract_entity_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entity text and wiki link of the first cell of every data row of a kept table."""
    return extract.extract_entity_links(_rows(spark, base_dir))


def filter_table_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data rows of kept tables that can give pairs, with entity, link and value text."""
    kept = extract.filter_table_rows(_rows(spark, base_dir))
    return kept.select("page_id", "table_idx", "row_idx", "entity", "value_text")


def split_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per value of each usable row's cell text."""
    kept = extract.filter_table_rows(_rows(spark, base_dir)).select(
        "page_id", "table_idx", "row_idx", "value_text"
    )
    return extract.split_values(kept)


def extract_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw entity/value pairs of the stored pages, one row per value, with source positions."""
    return pipelines.extract_pairs(tables.crawl_pages(spark, base_dir))


def extract_pairs_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header-free pairs: each row's first cell with the first usable cell among the next three."""
    return extract.extract_pairs_by_position(_rows(spark, base_dir))


def extraction_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of an extraction with no lookup given, so no pair has an image URL."""
    pairs = pipelines.extract_pairs(tables.crawl_pages(spark, base_dir)).withColumn(
        "image_url", F.lit(None).cast("string")
    )
    return analyze.extraction_stats(pairs)


def catalog_from_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles from stored pages, written as the catalog table."""
    prof = pipelines.catalog_from_pages(tables.crawl_pages(spark, base_dir))
    return write_table(prof, table_path(spark, "catalog_from_pages"))


def entity_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everything the kept tables say about each entity, from all their columns, written as a table."""
    pages = crawl.parseable_pages(tables.crawl_pages(spark, base_dir))
    return write_table(table_grids.entity_facts(pages), table_path(spark, "entity_facts"))


def merged_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog of the stored pages in which names that carry the same wiki link are one entity."""
    merged = catalog.merged_catalog(extract_pairs(spark, base_dir))
    return write_table(merged, table_path(spark, "merged_catalog"))


def pair_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many pages and sites state each catalog pair, and when it was first and last seen."""
    return catalog.pair_evidence(extract_pairs(spark, base_dir), tables.crawl_pages(spark, base_dir))


def recrawl_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pairs that each new fetch of a page added or removed. Only pages fetched more than once are parsed."""
    pages = crawl.parseable_pages(tables.crawl_pages(spark, base_dir))
    steps = write_table(catalog.following_fetches(pages), table_path(spark, "following_fetches"))
    again = steps.select("page_id").union(steps.select("previous_page_id")).distinct()
    return catalog.recrawl_changes(pipelines.extract_pairs(pages.join(again, "page_id", "left_semi")), steps)


def compare_pairs_with_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pairs the caller and the crawled pages both have, and which only one of them has."""
    return catalog.compare_pairs(tables.term_pairs(spark, base_dir), extract_pairs(spark, base_dir))


def value_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entities that crawled tables list without a usable value, with the values the caller's pairs know."""
    return catalog.value_gaps(_rows(spark, base_dir), tables.crawl_pages(spark, base_dir), _processed(spark, base_dir))


def text_report_from_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the plain-text report of the pairs extracted from stored pages."""
    pairs = pipelines.extract_pairs(tables.crawl_pages(spark, base_dir))
    return _text_report(spark, pairs, "text_report_from_pages")


def pages_funnel_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The counters of a page run in one row.

    Pages are parsed once and the rows checkpointed. Three aggregations give
    the counters: one over the stored pages, one over the kept tables and one
    over the raw pairs reduced per duplicate key. Each returns one row and is
    read as a scalar subquery, so no join is needed.
    """
    checkpoint_dir(spark)
    pages = tables.crawl_pages(spark, base_dir)
    rows = pipelines.scan_pages(pages).checkpoint(eager=True)
    raw = pipelines.with_source_order(extract.extract_pairs_from_rows(rows))
    page_counts = crawl.usable_pages(pages).select(
        F.struct(
            F.count(F.lit(1)).cast("bigint").alias("n_pages"),
            F.count_if(F.col("usable")).cast("bigint").alias("n_usable"),
        )
    ).scalar()
    n_tables = extract.select_tables(rows).select(F.count(F.lit(1)).cast("bigint")).scalar()
    pair_counts = analyze.pair_funnel_counts(raw).select(F.struct("*")).scalar()
    return spark.range(1).select(
        page_counts["n_pages"].alias("n_pages"),
        page_counts["n_usable"].alias("n_usable"),
        n_tables.alias("n_tables"),
        pair_counts["n_raw_pairs"].alias("n_raw_pairs"),
        pair_counts["n_valid"].alias("n_valid"),
        pair_counts["n_duplicates"].alias("n_duplicates"),
        pair_counts["n_profiles"].alias("n_profiles"),
    )


# -- continuous runs ----------------------------------------------------------------
#
# Each stream reads one stored table as files arriving in its folder. Its
# checkpoint and output are named after the stream and the source folder, so
# running a job again resumes the same stream: already committed input is not
# processed twice, and new files are picked up.


def _stream_name(name: str, base_dir: str) -> str:
    return _source_name(name, base_dir)


def extract_pairs_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw pairs of the stored crawl, extracted as a stream into an append-only table."""
    name = _stream_name("extract_pairs_stream", base_dir)
    sink = owned_path(spark, name)
    pages = tables.read_stream(spark, base_dir, "crawl_pages")
    query = streams.extract_pairs_stream(pages, sink, stream_checkpoint(spark, name))
    query.awaitTermination()
    return spark.read.parquet(sink)


def entity_profiles_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entity profiles kept up to date from the caller pairs as they arrive."""
    name = _stream_name("first_pairs", base_dir)
    log = owned_path(spark, name)
    pairs = tables.read_stream(spark, base_dir, "term_pairs")
    streams.entity_profiles_stream(pairs, log, stream_checkpoint(spark, name)).awaitTermination()
    return streams.current_profiles(spark, log)


def thumbnail_lookup_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The link-to-thumbnail table built from summary replies as they arrive."""
    name = _stream_name("first_replies", base_dir)
    log = owned_path(spark, name)
    replies = tables.read_stream(spark, base_dir, "summary_responses")
    streams.thumbnail_lookup_stream(replies, log, stream_checkpoint(spark, name)).awaitTermination()
    return streams.current_lookups(spark, log)


def download_stats_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running download outcome counts over the response log as it arrives."""
    name = _stream_name("download_stats_stream", base_dir)
    path = owned_path(spark, name)
    query = streams.download_stats_stream(
        tables.read_stream(spark, base_dir, "asset_responses"), path, stream_checkpoint(spark, name)
    )
    query.awaitTermination()
    return spark.read.schema(streams.STATS_SCHEMA).parquet(path)


def current_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog of what the latest fetch of each page says, kept up to date as pages arrive."""
    name = _stream_name("current_catalog", base_dir)
    path = owned_path(spark, name)
    pages = tables.read_stream(spark, base_dir, "crawl_pages")
    catalog_stream.current_catalog_stream(pages, path, stream_checkpoint(spark, name)).awaitTermination()
    return catalog_stream.read_catalog(spark, path)
