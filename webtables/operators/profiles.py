"""Entity profiles and the figures, cards and searches built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtables.functions import text as tx
from webtables.operators.ordering import with_positions


def _first_non_empty(c: str, order_col: str) -> Column:
    """The first non-empty value of `c` in `order_col` order, else null."""
    return F.min_by(F.col(c), F.when(tx.non_empty(c), F.col(order_col)))


def entity_profiles(processed: DataFrame, order_col: str = "ord") -> DataFrame:
    """One profile per entity stripped of white space at both ends, case kept.

    Rows whose stripped entity or value is empty are skipped. The values are
    the distinct stripped values in code-point order. Link, image URL and local
    image path are each the first non-empty one in pair order, independently.
    `has_image` needs a local path; a remote URL alone does not set it.
    """
    image_path = (
        F.col("local_image_path") if "local_image_path" in processed.columns else F.lit(None).cast("string")
    )
    image_url = F.col("image_url") if "image_url" in processed.columns else F.lit(None).cast("string")
    link = F.col("link") if "link" in processed.columns else F.lit(None).cast("string")
    rows = processed.select(
        tx.strip_ws("entity").alias("entity"),
        tx.strip_ws("value").alias("value"),
        link.alias("link"),
        image_url.alias("image_url"),
        image_path.alias("image_path"),
        F.col(order_col).alias("_o"),
    ).filter((F.col("entity") != "") & (F.col("value") != ""))
    grouped = rows.groupBy("entity").agg(
        F.sort_array(F.collect_set("value")).alias("value_list"),
        _first_non_empty("link", "_o").alias("link"),
        _first_non_empty("image_url", "_o").alias("image_url"),
        _first_non_empty("image_path", "_o").alias("image_path"),
        F.min("_o").alias("first_ord"),
    )
    return grouped.select(
        "entity",
        "value_list",
        F.size("value_list").cast("bigint").alias("value_count"),
        "link",
        "image_url",
        "image_path",
        tx.non_empty("image_path").alias("has_image"),
        "first_ord",
    )


def report_stats(profiles: DataFrame) -> DataFrame:
    """The five report figures in one row; zeros on empty input.

    One aggregation over the exploded value lists: position 0 marks a profile,
    position 1 a multi-valued one, and each element adds to the value total.
    """
    exploded = profiles.select("has_image", F.posexplode("value_list").alias("pos", "v"))
    return exploded.agg(
        F.count_if(F.col("pos") == 0).cast("bigint").alias("n_entities"),
        F.count_if((F.col("pos") == 0) & F.col("has_image")).cast("bigint").alias("n_with_image"),
        F.count(F.lit(1)).cast("bigint").alias("n_values"),
        F.count_if(F.col("pos") == 1).cast("bigint").alias("n_multi_valued"),
        F.countDistinct("v").cast("bigint").alias("n_distinct_values"),
    )


def display_image(profiles: DataFrame) -> DataFrame:
    """`profiles` plus the image to show and a label: local, remote or placeholder."""
    local = tx.non_empty("image_path")
    remote = tx.non_empty("image_url")
    return profiles.withColumns(
        {
            "display": F.when(local, F.col("image_path")).when(remote, F.col("image_url")),
            "label": F.when(local, F.lit("local")).when(remote, F.lit("remote")).otherwise(F.lit("placeholder")),
        }
    )


def choose_display_image(profiles: DataFrame) -> DataFrame:
    return display_image(profiles).select("entity", "display", "label")


def search_profiles(profiles: DataFrame, term: str) -> DataFrame:
    """Profiles whose name or one single value contains `term`, ignoring case.

    The term is literal and not trimmed; an empty term keeps every profile.
    `n_matches` is the number of kept profiles, repeated on each row.
    """
    q = F.lit(term.lower())
    hit = F.lower("entity").contains(q) | F.exists("value_list", lambda x: F.lower(x).contains(q))
    kept = profiles.filter(hit).select("entity", "value_count")
    n = kept.select(F.count(F.lit(1))).scalar()
    return kept.withColumn("n_matches", n.cast("bigint"))


def profile_cards(profiles: DataFrame) -> DataFrame:
    """The content of each report card, escaped for HTML, numbered in card order.

    Cards sort by lower-cased name, ties by first appearance.
    """
    shown = display_image(profiles)
    cards = shown.select(
        "entity",
        "first_ord",
        tx.html_escape("entity").alias("name"),
        F.transform("value_list", lambda x: tx.html_escape(x)).alias("tags"),
        "value_count",
        (F.col("value_count") > 1).alias("multi"),
        tx.html_escape("display").alias("image"),
        "label",
    )
    ordered = with_positions(cards, [F.lower("entity"), F.col("first_ord"), F.col("entity")])
    return ordered.select("pos", "name", "tags", "value_count", "multi", "image", "label")
