"""Validation, deduplication and enrichment of entity/value pairs.

Pairs are any DataFrame with `entity`, `value` and a unique, orderable column
(`ord` by default) that gives input order. Row order decides which duplicate
survives, so it is always taken from that column, never from partition order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtables.config import DEFAULT, Params
from webtables.functions import text as tx


def normalize_columns(pairs: DataFrame, order_col: str = "ord") -> DataFrame:
    """One normalization pass over entity and value (null becomes '')."""
    return pairs.select(
        order_col,
        tx.normalize("entity").alias("entity_normalized"),
        tx.normalize("value").alias("value_normalized"),
    )


def plausible_name(name: Column, params: Params = DEFAULT) -> Column:
    """A name of `min_length` or more code points whose lower case holds no blocked term.

    Blocked terms match as substrings, so 'Grouperfin' is rejected. False for null.
    """
    long_enough = F.coalesce(F.length(name) >= params.min_length, F.lit(False))
    return long_enough & ~tx.contains_any(F.lower(name), params.blocked_terms)


def filter_entity_names(pairs: DataFrame, params: Params = DEFAULT, order_col: str = "ord") -> DataFrame:
    """Pairs whose raw entity is a plausible name, one row each, repeats kept."""
    return pairs.filter(plausible_name(F.col("entity"), params)).select(order_col, "entity")


def reject_reason(entity: Column, value: Column, params: Params = DEFAULT) -> Column:
    """The first validation check a pair fails, or null when it passes.

    Checks see text stripped at both ends but not normalized:
    missing_field (null, or empty once stripped), bad_entity (too short or a
    blocked term), bad_value (too short or a placeholder), same_text (equal
    ignoring case).
    """
    e = tx.strip_ws(entity)
    v = tx.strip_ws(value)
    missing = entity.isNull() | value.isNull() | (e == "") | (v == "")
    bad_value = (F.length(v) < params.min_length) | tx.is_placeholder(v, params.placeholders)
    return (
        F.when(missing, F.lit("missing_field"))
        .when(~plausible_name(e, params), F.lit("bad_entity"))
        .when(bad_value, F.lit("bad_value"))
        .when(F.lower(e) == F.lower(v), F.lit("same_text"))
    )


def validate_pairs(pairs: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Pairs that pass every check, unchanged, duplicates included."""
    return pairs.filter(reject_reason(F.col("entity"), F.col("value"), params).isNull())


def rejected_pairs(pairs: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Pairs that fail a check, unchanged, plus `reject_reason`."""
    reason = reject_reason(F.col("entity"), F.col("value"), params)
    return pairs.withColumn("reject_reason", reason).filter(F.col("reject_reason").isNotNull())


def rejection_summary(pairs: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per validation check, how many pairs fail it first and how many distinct raw entities they carry.

    Shows which rule drops most of the input. The count of entities is exact;
    both counts combine per map task before the shuffle.
    """
    rejects = rejected_pairs(pairs, params)
    return rejects.groupBy("reject_reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_pairs"),
        F.countDistinct("entity").cast("bigint").alias("n_entities"),
    )


def dedup_key_columns() -> list[Column]:
    """The duplicate key: lower-cased normalized entity and value."""
    return [
        F.lower(tx.normalize("entity")).alias("_key_entity"),
        F.lower(tx.normalize("value")).alias("_key_value"),
    ]


def dedupe_pairs(pairs: DataFrame, order_col: str = "ord") -> DataFrame:
    """Keep the first row by `order_col`, unchanged, per duplicate key.

    `row_number() == 1` lets Spark place a per-partition group limit before the
    shuffle, so a key repeated millions of times ships one row per map task.
    """
    cols = pairs.columns
    w = Window.partitionBy("_key_entity", "_key_value").orderBy(F.col(order_col))
    return (
        pairs.select("*", *dedup_key_columns())
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select(*cols)
    )


def enrich_pairs(pairs: DataFrame) -> DataFrame:
    """Add the ten feature columns.

    Counts and compound flags read the raw text. `has_image` is true when a
    non-empty `local_image_path` exists; `image_download_successful` copies
    `download_success`. Columns absent from the input count as null.
    """
    has_path = "local_image_path" in pairs.columns
    has_flag = "download_success" in pairs.columns
    return pairs.withColumns(
        {
            "entity_normalized": tx.normalize("entity"),
            "value_normalized": tx.normalize("value"),
            "entity_word_count": tx.word_count("entity"),
            "value_word_count": tx.word_count("value"),
            "entity_char_count": tx.char_count("entity"),
            "value_char_count": tx.char_count("value"),
            "is_compound_entity": tx.is_compound("entity"),
            "is_compound_value": tx.is_compound("value"),
            "has_image": tx.non_empty("local_image_path") if has_path else F.lit(False),
            "image_download_successful": (
                F.coalesce(F.col("download_success"), F.lit(False)) if has_flag else F.lit(False)
            ),
        }
    )


def process_pairs(pairs: DataFrame, params: Params = DEFAULT, order_col: str = "ord") -> DataFrame:
    """Validate, then deduplicate, then enrich."""
    return enrich_pairs(dedupe_pairs(validate_pairs(pairs, params), order_col))
