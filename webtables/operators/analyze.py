"""Analyses over processed pairs: counters, histograms, suffixes, top-k and sorts.

Grouping keys differ on purpose: dedup counters use lower-cased normalized
text, histograms use normalized text with case kept, and reports use raw text.
Every aggregation here is partial (map-side) before its shuffle, so a hot
entity costs one row per map task per group, not one row per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtables.config import DEFAULT, Params
from webtables.functions import text as tx
from webtables.operators import clean
from webtables.operators.ordering import split_key, top_k, with_positions


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("bigint")


def processing_stats(pairs: DataFrame, params: Params = DEFAULT, order_col: str = "ord") -> DataFrame:
    """The seven funnel counters of `process_pairs`, in one row; zeros on empty input.

    One scan is reduced to one row per dedup key (size and whether the surviving
    first row has an image). Each of these rows counts for its entity and for its
    value, so one more aggregation gives the distinct terms of both sides.
    """
    reason = clean.reject_reason(F.col("entity"), F.col("value"), params)
    has_path = "local_image_path" in pairs.columns
    has_image = tx.non_empty("local_image_path") if has_path else F.lit(False)
    valid = reason.isNull()
    rows = pairs.select(
        valid.alias("valid"),
        F.when(valid, F.lower(tx.normalize("entity"))).alias("ke"),
        F.when(valid, F.lower(tx.normalize("value"))).alias("kv"),
        F.col(order_col).alias("o"),
        has_image.alias("img"),
    )
    per_key = rows.groupBy("valid", "ke", "kv").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("img", "o").alias("img")
    )
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    terms = F.array(
        F.struct(F.lit("entity").alias("side"), F.col("ke").alias("term"), "n", one.alias("keys"), F.col("img").cast("bigint").alias("img")),
        F.struct(F.lit("value").alias("side"), F.col("kv").alias("term"), none.alias("n"), none.alias("keys"), none.alias("img")),
    )
    per_term = per_key.select("valid", F.inline(terms)).groupBy("valid", "side", "term").agg(
        F.sum("n").alias("n"), F.sum("keys").alias("keys"), F.sum("img").alias("img")
    )
    entity = F.col("valid") & (F.col("side") == "entity")
    return per_term.agg(
        _zero(F.sum("n")).alias("original_entries"),
        _zero(F.sum(F.when(entity, F.col("n")))).alias("valid_entries"),
        _zero(F.sum(F.when(entity, F.col("n") - F.col("keys")))).alias("duplicate_entries"),
        _zero(F.count_if(entity)).alias("unique_entities"),
        _zero(F.count_if(F.col("valid") & (F.col("side") == "value"))).alias("unique_values"),
        _zero(F.sum(F.when(entity, F.col("img")))).alias("entities_with_images"),
        _zero(F.count_if(entity & (F.col("keys") > 1))).alias("multi_valued_entities"),
    )


def pair_funnel_counts(pairs: DataFrame, params: Params = DEFAULT, order_col: str = "ord") -> DataFrame:
    """Raw, valid and duplicate pairs and the number of profiles they give, in one row.

    One pass: pairs are reduced per duplicate key (size, and the stripped
    entity and value of the first row by order), then summed. A profile is a
    distinct stripped entity among first rows whose stripped entity and value
    are both non-empty. Zeros on empty input.
    """
    valid = clean.reject_reason(F.col("entity"), F.col("value"), params).isNull()
    keyed = pairs.select(
        valid.alias("valid"),
        F.when(valid, F.lower(tx.normalize("entity"))).alias("ke"),
        F.when(valid, F.lower(tx.normalize("value"))).alias("kv"),
        F.col(order_col).alias("o"),
        tx.strip_ws("entity").alias("se"),
        tx.strip_ws("value").alias("sv"),
    )
    per_key = keyed.groupBy("valid", "ke", "kv").agg(
        F.count(F.lit(1)).alias("n"), F.min_by(F.struct("se", "sv"), "o").alias("first")
    )
    profile = F.when(
        F.col("valid") & (F.col("first.se") != "") & (F.col("first.sv") != ""), F.col("first.se")
    )
    return per_key.agg(
        _zero(F.sum("n")).alias("n_raw_pairs"),
        _zero(F.sum(F.when(F.col("valid"), F.col("n")))).alias("n_valid"),
        _zero(F.sum(F.when(F.col("valid"), F.col("n") - 1))).alias("n_duplicates"),
        _zero(F.countDistinct(profile)).alias("n_profiles"),
    )


def values_per_entity_histogram(processed: DataFrame) -> DataFrame:
    """For each n, the number of normalized entities with n distinct normalized values."""
    per = processed.groupBy("entity_normalized").agg(
        F.countDistinct("value_normalized").alias("n_values")
    )
    return per.groupBy(F.col("n_values").cast("bigint").alias("n_values")).agg(
        F.count(F.lit(1)).alias("n_entities")
    )


def entities_per_value_histogram(processed: DataFrame) -> DataFrame:
    """For each n, the number of normalized values shared by n distinct normalized entities."""
    per = processed.groupBy("value_normalized").agg(
        F.countDistinct("entity_normalized").alias("n_entities")
    )
    return per.groupBy(F.col("n_entities").cast("bigint").alias("n_entities")).agg(
        F.count(F.lit(1)).alias("n_values")
    )


def entity_value_links(processed: DataFrame) -> DataFrame:
    """The distinct links between normalized entities and values."""
    return processed.select("entity_normalized", "value_normalized").distinct()


def graph_degrees(links: DataFrame) -> DataFrame:
    """Degree of every entity and value of `entity_value_links`, to find values that act as hubs.

    One row per (side, term): `degree` counts its links, `n_shared` those that lead to a
    term with two links or more. Only counts are joined, never pairs of entities.
    """
    ends = {"entity": "entity_normalized", "value": "value_normalized"}

    def side(name: str, other: str) -> DataFrame:
        own, far = ends[name], ends[other]
        counted = links.groupBy(far).agg((F.count(F.lit(1)) >= 2).cast("bigint").alias("shared"))
        shared = counted.select(split_key(F.col(far)).alias("far"), "shared")
        ending = links.select(F.col(own).alias("term"), split_key(F.col(far)).alias("far"))
        return ending.join(shared, "far").groupBy("term").agg(
            F.count(F.lit(1)).alias("degree"), F.sum("shared").alias("n_shared")
        ).select(F.lit(name).alias("side"), "term", "degree", "n_shared")

    return side("entity", "value").unionByName(side("value", "entity"))


def multi_valued_entities(processed: DataFrame) -> DataFrame:
    """Normalized entities with two or more distinct normalized values, values sorted.

    Pairs are made distinct first (a partial aggregation), so the per-entity
    list is built from distinct values only.
    """
    distinct_pairs = processed.select("entity_normalized", "value_normalized").distinct()
    grouped = distinct_pairs.groupBy("entity_normalized").agg(
        F.sort_array(F.collect_list("value_normalized")).alias("values")
    )
    return grouped.withColumn("n_values", F.size("values").cast("bigint")).filter(
        F.col("n_values") >= 2
    )


def suffix_frequencies(processed: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Counts of the 2-, 3- and 4-character endings of lower-cased normalized values.

    A value shorter than 3 code points contributes nothing; each pair counts once.
    """
    s = F.lower(F.col("value_normalized"))
    lengths = F.array(*[F.lit(n) for n in params.suffix_lengths])
    exploded = processed.select(s.alias("s"), F.explode(lengths).alias("suffix_length"))
    kept = exploded.filter(
        (F.length("s") >= 3) & (F.length("s") >= F.col("suffix_length"))
    )
    return kept.groupBy(
        F.col("suffix_length").cast("int").alias("suffix_length"),
        F.expr("right(s, suffix_length)").alias("suffix"),
    ).agg(F.count(F.lit(1)).alias("n"))


def longest_terms(processed: DataFrame, params: Params = DEFAULT, order_col: str = "ord") -> DataFrame:
    """The `top_k` pairs with the longest raw entity, and those with the longest raw value.

    One pass ranks both sides. Every task keeps its own `top_k` rows of each side before the shuffle.
    """
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("term")) for side in ("entity", "value")])
    terms = processed.select(F.col(order_col).alias("ord"), F.inline(sides)).withColumn("length", F.length("term").cast("bigint"))
    longest = Window.partitionBy("side").orderBy(F.col("length").desc(), F.col("ord"))
    ranked = terms.withColumn("rank", F.row_number().over(longest)).where(F.col("rank") <= params.top_k)
    return ranked.select("side", "rank", "ord", "term", "length")


def compound_terms(processed: DataFrame, order_col: str = "ord") -> DataFrame:
    """One row per compound entity and per compound value of each pair, repeats kept."""
    items = F.array(
        F.struct(
            F.lit("entity").alias("side"),
            F.col("entity").alias("term"),
            tx.is_compound("entity").alias("flag"),
        ),
        F.struct(
            F.lit("value").alias("side"),
            F.col("value").alias("term"),
            tx.is_compound("value").alias("flag"),
        ),
    )
    return (
        processed.select(F.col(order_col).alias("ord"), F.inline(items))
        .filter("flag")
        .select("ord", "side", "term")
    )


def sort_order(sort_by: str, order_col: str = "ord") -> list[Column]:
    """Stable sort keys: by entity, by value, or images first then entity.

    An unknown key falls back to the entity order.
    """
    by_entity = [F.lower(F.col("entity_normalized")), F.col(order_col)]
    if sort_by == "value":
        return [F.lower(F.col("value_normalized")), F.col(order_col)]
    if sort_by == "image":
        return [F.col("has_image").desc(), *by_entity]
    return by_entity


def sort_pairs(processed: DataFrame, sort_by: str = "entity", order_col: str = "ord") -> DataFrame:
    """All processed pairs in a stable order, with 1-based positions in `pos`."""
    return with_positions(processed, sort_order(sort_by, order_col))


def preview_pairs(processed: DataFrame, n: int = 5, sort_by: str = "entity", order_col: str = "ord") -> DataFrame:
    """The first `n` pairs of `sort_pairs`, as a quick look at a result."""
    return top_k(processed, sort_order(sort_by, order_col), n)


def approx_distinct_terms(processed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct lower-cased normalized entities and values, exact row count.

    HyperLogLog++ sketches merge map-side, so the cost is one small sketch per task.
    """
    return processed.agg(
        F.approx_count_distinct(F.lower("entity_normalized"), rsd).cast("double").alias("n_entities"),
        F.approx_count_distinct(F.lower("value_normalized"), rsd).cast("double").alias("n_values"),
        F.count(F.lit(1)).cast("bigint").alias("n_pairs"),
    )


def extraction_stats(pairs: DataFrame) -> DataFrame:
    """Pair count, distinct raw entities and values, and pairs with a non-empty image URL."""
    has_url = "image_url" in pairs.columns
    with_image = tx.non_empty("image_url") if has_url else F.lit(False)
    return pairs.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_pairs"),
        F.countDistinct("entity").cast("bigint").alias("n_entities"),
        F.countDistinct("value").cast("bigint").alias("n_values"),
        F.count_if(with_image).cast("bigint").alias("n_with_image"),
    )
