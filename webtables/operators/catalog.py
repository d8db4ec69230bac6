"""What the crawled pages say together: merged names, support, changes between fetches, and gaps.

A pair's names are its lower-cased normalized entity and value. All functions
take raw pairs (`extract_pairs`) and count only those that pass validation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtables.config import DEFAULT, Params
from webtables.functions import text as tx
from webtables.operators import clean, extract
from webtables.operators.components import components
from webtables.operators.crawl import url_host
from webtables.operators.ordering import split_key, with_positions
from webtables.session import table_path, write_table


def name_of(text: str | Column) -> Column:
    """The lower-cased normalized text, by which pairs are compared."""
    return F.lower(tx.normalize(text))


def named_pairs(pairs: DataFrame, *others: str, params: Params = DEFAULT) -> DataFrame:
    """The distinct valid pairs as names, with the columns `others` of their rows."""
    names = [name_of("entity").alias("entity"), name_of("value").alias("value")]
    return clean.validate_pairs(pairs, params).select(*others, *names).distinct()


def merged_catalog(pairs: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One row per real entity: names that share a link, directly or through other names, are one.

    Each link ties its names to the first of them, so a link with many names adds
    one edge a name. `entity` is the first name of the group in code-point order;
    names, links and values are sorted. Pairs without a link merge nothing.
    """
    link = F.when(tx.non_empty("link"), F.col("link")).alias("link")
    facts = named_pairs(pairs.withColumn("link", link), "link", params=params).where("entity <> ''")
    facts = write_table(facts, table_path(pairs.sparkSession, "catalog_facts"))
    linked = facts.where("link IS NOT NULL").select("link", "entity").distinct()
    first = linked.groupBy("link").agg(F.min("entity").alias("dst")).select(split_key(F.col("link")).alias("key"), "dst")
    edges = linked.select(split_key(F.col("link")).alias("key"), F.col("entity").alias("src")).join(first, "key")
    roots = components(edges.select("src", "dst")).withColumnRenamed("node", "entity")
    grouped = facts.join(roots, "entity", "left").groupBy(F.coalesce("root", "entity").alias("group"))
    return grouped.agg(
        F.sort_array(F.collect_set("entity")).alias("names"),
        F.sort_array(F.collect_set("link")).alias("links"),
        F.sort_array(F.collect_set(F.nullif("value", F.lit("")))).alias("value_list"),
    ).withColumnRenamed("group", "entity")


def pair_evidence(pairs: DataFrame, pages: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """How many pages and sites state each pair, and when it was first and last seen.

    Fetches of one URL count once. Pages are counted per URL before URLs are
    counted per pair, so a pair that most pages state reaches its group as
    partial counts.
    """
    stated = named_pairs(pairs, "page_id", params=params).join(pages.select("page_id", "url", "fetched_at"), "page_id")
    per_url = stated.groupBy("entity", "value", "url").agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    return per_url.groupBy("entity", "value").agg(
        F.count(F.lit(1)).alias("n_urls"),
        F.countDistinct(F.when(F.col("url").contains("://"), url_host(F.col("url")))).alias("n_hosts"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def following_fetches(fetches: DataFrame) -> DataFrame:
    """Each fetch of a URL but the first, with the one before: url, previous_page_id, page_id.

    Fetches are numbered in global order and joined to their neighbour, so a URL
    that is fetched all the time is spread like any other.
    """
    placed = with_positions(fetches.select("url", "fetched_at", "page_id"), [F.col("url"), F.col("fetched_at"), F.col("page_id")])
    before = placed.select((F.col("pos") + 1).alias("pos"), F.col("url").alias("_url"), F.col("page_id").alias("previous_page_id"))
    return placed.join(before, "pos").where("url = _url").select("url", "previous_page_id", "page_id")


def recrawl_changes(pairs: DataFrame, steps: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The pairs that a fetch added or removed against the fetch before it.

    `steps` is `following_fetches`. The pairs of a page count for its own step
    and for the next one; a pair counted on one side only has changed.
    """
    uses = steps.select("*", F.col("page_id").alias("_page"), F.lit("added").alias("change")).unionByName(
        steps.select("*", F.col("previous_page_id").alias("_page"), F.lit("removed").alias("change"))
    )
    stated = named_pairs(pairs.withColumnRenamed("page_id", "_page"), "_page", params=params).join(uses, "_page")
    sides = stated.groupBy("url", "previous_page_id", "page_id", "entity", "value").agg(
        F.min("change").alias("change"), F.count(F.lit(1)).alias("_n")
    )
    return sides.where("_n = 1").drop("_n")


def compare_pairs(pairs: DataFrame, page_pairs: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Every pair that a caller or the pages state, and which of them does.

    `entity_in_both` tells whether both know the entity, if not with this value.
    """
    sides = named_pairs(pairs, params=params).select("*", F.lit(True).alias("a"), F.lit(False).alias("b"))
    sides = sides.unionByName(named_pairs(page_pairs, params=params).select("*", F.lit(False).alias("a"), F.lit(True).alias("b")))
    both = sides.groupBy("entity", "value").agg(F.max("a").alias("in_pairs"), F.max("b").alias("in_pages"))
    both = write_table(both, table_path(pairs.sparkSession, "compared_pairs"))
    known = both.groupBy("entity").agg((F.max("in_pairs") & F.max("in_pages")).alias("entity_in_both"))
    known = known.select(split_key(F.col("entity")).alias("_key"), "entity_in_both")
    return both.withColumn("_key", split_key(F.col("entity"))).join(known, "_key").drop("_key")


def value_gaps(rows: DataFrame, pages: DataFrame, processed: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Names that kept tables list without a usable value on any page, with the values `processed` pairs know.

    `rows` is `scan_html_tables`. Whether a row gives a valid pair is decided on
    the row, so pages are parsed once. `n_urls` counts the URLs listing the name.
    """
    plain, split = extract.row_texts(rows, params), F.array().cast("array<string>")
    values = F.when(extract.has_value(params), extract.split_value_text(F.col("value_text"), params)).otherwise(split)
    gives = F.exists(values, lambda v: clean.reject_reason(F.col("entity"), v, params).isNull())
    listed = plain.where((F.size("cells") > F.col("v")) & clean.plausible_name(tx.strip_ws("entity"), params))
    per_page = listed.select("page_id", name_of("entity").alias("entity"), gives.alias("gives"))
    per_page = per_page.groupBy("page_id", "entity").agg(F.max("gives").alias("gives"))
    per_url = per_page.join(pages.select("page_id", "url"), "page_id").groupBy("entity", "url").agg(F.max("gives").alias("gives"))
    gaps = per_url.groupBy("entity").agg(F.count(F.lit(1)).alias("n_urls"), F.max("gives").alias("gives")).where("NOT gives")
    known = processed.groupBy(name_of("entity").alias("entity")).agg(F.sort_array(F.collect_set(name_of("value"))).alias("known_values"))
    none = F.array().cast("array<string>")
    return gaps.join(known, "entity", "left").select("entity", "n_urls", F.coalesce("known_values", none).alias("known_values"))
