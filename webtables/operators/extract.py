"""From scanned table rows to entity/value pairs, with native expressions only.

Input is the output of `scan_html_tables`: one row per `<tr>` carrying its
table's classes and header texts, so table selection and the value column are
decided row by row with no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtables.config import DEFAULT, Params
from webtables.functions import text as tx
from webtables.operators.clean import plausible_name

KEYS = ["page_id", "table_idx", "row_idx"]


def header_matches(h: Column, params: Params = DEFAULT) -> Column:
    """A header cell names the value column: its lower case contains a keyword."""
    return tx.contains_any(F.lower(h), params.header_keywords)


def is_data_table(params: Params = DEFAULT) -> Column:
    """The table has the class token and a header cell naming the value column."""
    return F.coalesce(F.array_contains("classes", params.table_class), F.lit(False)) & F.coalesce(
        F.exists("headers", lambda h: header_matches(h, params)), F.lit(False)
    )


def value_index(params: Params = DEFAULT) -> Column:
    """Zero-based position of the first header cell naming the value column, or -1."""
    flags = F.transform("headers", lambda h: header_matches(h, params))
    return (F.array_position(flags, F.lit(True)) - 1).cast("int")


def select_tables(rows: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Kept tables with their row count, header row included."""
    kept = rows.filter(is_data_table(params))
    return kept.groupBy("page_id", "table_idx").agg(F.count(F.lit(1)).cast("int").alias("n_rows"))


def locate_value_column(rows: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """For every table, the value column index (or -1), read from its header row."""
    return rows.filter(F.col("row_idx") == 0).select("page_id", "table_idx", value_index(params).alias("value_index"))


def _cell(i: int | Column, field: str) -> Column:
    idx = F.lit(i) if isinstance(i, int) else i
    return F.get(F.col("cells"), idx)[field]


def entity_link(href: Column, params: Params = DEFAULT) -> Column:
    """The link key: an href without the wiki prefix, null for any other href."""
    prefix = params.link_prefix
    return F.when(href.startswith(prefix), F.substring(href, len(prefix) + 1, 1 << 30))


def data_rows(rows: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Data rows of kept tables, with the value column index.

    The index also tells whether a header names the value column. Exploded from
    an array of one, it is worked out once a row and not at every later mention.
    """
    classed = rows.filter((F.col("row_idx") > 0) & F.array_contains("classes", params.table_class))
    return classed.select("*", F.explode(F.array(value_index(params))).alias("v")).filter("v >= 0")


def extract_entity_links(rows: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Normalized entity text and link key of the entity cell of every data row."""
    kept = data_rows(rows, params).filter(F.size("cells") > params.entity_index)
    return kept.select(
        *KEYS,
        tx.normalize(_cell(params.entity_index, "text")).alias("entity"),
        entity_link(_cell(params.entity_index, "href"), params).alias("link"),
    )


def row_texts(rows: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Data rows of kept tables with entity, link and the normalized texts of the value cell.

    `value_text` is the line-break text that `split_values` splits, `value_plain` the text without breaks.
    Like the index, the texts are worked out once a row.
    """
    value_cell = F.get(F.col("cells"), F.col("v"))
    texts = F.struct(
        tx.normalize(_cell(params.entity_index, "text")).alias("entity"),
        entity_link(_cell(params.entity_index, "href"), params).alias("link"),
        tx.normalize(value_cell["text"]).alias("value_plain"),
        tx.normalize(value_cell["text_br"]).alias("value_text"),
    )
    return data_rows(rows, params).select(*KEYS, "v", "cells", F.inline(F.array(texts)))


def has_value(params: Params = DEFAULT) -> Column:
    """A row of `row_texts` can give pairs.

    It needs a cell at the value index, an entity of `min_length` code points,
    and a value cell that is neither empty nor a placeholder.
    """
    return (
        (F.size("cells") > F.greatest(F.col("v"), F.lit(0)))
        & (F.length("entity") >= params.min_length)
        & (F.col("value_plain") != "")
        & ~tx.is_placeholder(F.col("value_plain"), params.placeholders)
    )


def filter_table_rows(rows: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Data rows that can give pairs, with entity, link and `value_text`."""
    return row_texts(rows, params).filter(has_value(params)).select(*KEYS, "entity", "link", "value_text")


def _value_pieces(value_text: Column, params: Params) -> Column:
    """The pieces of a cell text that can be values, as an array."""
    # Each separator becomes the same mark, a white space that no separator has, and the text is split once.
    # The text's own marks become another white space, which normalizing treats alike.
    mark, other = [c for c in tx.WS_CHARS if c != " " and not any(c in sep for sep in params.separators)][:2]
    marked = F.translate(value_text, mark, other)
    for sep in params.separators:
        marked = F.replace(marked, F.lit(sep), F.lit(mark))
    pieces = F.split(marked, mark, -1)
    cleaned = F.transform(pieces, lambda p: tx.normalize(p))
    return F.filter(
        cleaned,
        lambda p: (F.length(p) >= params.min_length) & ~F.lower(p).isin(list(params.placeholders)),
    )


def split_value_text(value_text: Column, params: Params = DEFAULT) -> Column:
    """The values of a cell text, as an array.

    Split on each separator in turn (every piece of the previous step is split
    again), normalize the pieces, and keep those of `min_length` code points
    that are not placeholders. When nothing is left the whole text is the value.
    """
    kept = _value_pieces(value_text, params)
    return F.when(F.size(kept) > 0, kept).otherwise(F.array(value_text))


def split_values(candidates: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One row per value of each candidate row's `value_text`, numbered by `value_idx`.

    The values are those of `split_value_text`; the text is split once.
    """
    cols = [c for c in candidates.columns if c != "value_text"]
    pieces = candidates.select("*", F.posexplode_outer(_value_pieces(F.col("value_text"), params)).alias("_idx", "_piece"))
    return pieces.select(
        *cols, F.coalesce("_idx", F.lit(0)).alias("value_idx"), F.coalesce("_piece", "value_text").alias("value")
    )


def extract_pairs_from_rows(rows: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Raw pairs of scanned rows: select tables, filter rows, split values."""
    pairs = split_values(filter_table_rows(rows, params), params)
    return pairs.select(*KEYS, "value_idx", "entity", "value", "link")


def extract_pairs_by_position(rows: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Header-free pairs: the first cell and the first usable one of the next three.

    Works on every data row of every table; the name must be plausible and
    nothing is split.
    """
    body = rows.filter((F.col("row_idx") > 0) & (F.size("cells") >= 2))
    following = F.transform(F.slice("cells", 2, 3), lambda c: tx.normalize(c["text"]))
    usable = F.filter(
        following, lambda x: (x != "") & ~F.lower(x).isin(list(params.placeholders))
    )
    picked = body.select(
        *KEYS,
        tx.normalize(_cell(0, "text")).alias("entity"),
        F.get(usable, 0).alias("value"),
    )
    return picked.filter(
        F.col("value").isNotNull() & (F.col("entity") != "") & plausible_name(F.col("entity"), params)
    )
