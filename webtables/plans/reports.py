"""Plain-text and HTML reports, built and written as ordered Spark output.

Reports are never assembled as one string on the driver: lines are numbered
with a range-partitioned sort and written as text shards whose order follows
the part-file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtables.config import DEFAULT, Params
from webtables.operators.ordering import with_positions


def text_report_lines(pairs: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Numbered lines of the plain-text report over raw pairs.

    A title, a rule of 50 '=', a blank line, one `ENTITY: V1, V2` line per
    distinct raw entity in code-point order (distinct values, code-point
    order), a blank line, the number of entities and the number of pairs,
    repeats included. Rows with a null entity or value are not pairs.
    """
    spark = pairs.sparkSession
    rows = pairs.filter(F.col("entity").isNotNull() & F.col("value").isNotNull()).select("entity", "value")
    # One pass over the pairs: the totals come from the numbered entity lines,
    # which are checkpointed, so an expensive source is read once.
    per_entity = rows.groupBy("entity").agg(
        F.array_join(F.sort_array(F.collect_set("value")), ", ").alias("values"),
        F.count(F.lit(1)).alias("n_pairs"),
    )
    numbered = with_positions(per_entity, [F.col("entity")])
    body = numbered.select(
        (F.col("pos") + 3).alias("line_no"), F.concat(F.col("entity"), F.lit(": "), F.col("values")).alias("line")
    )
    head = spark.createDataFrame(
        [(1, params.report_title), (2, "=" * 50), (3, "")], "line_no bigint, line string"
    )
    counts = numbered.agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("n_pairs"), F.lit(0)).cast("bigint").alias("m")
    )
    tail = counts.select(
        F.inline(
            F.array(
                F.struct((F.col("n") + 4).alias("line_no"), F.lit("").alias("line")),
                F.struct(
                    (F.col("n") + 5).alias("line_no"),
                    F.concat(F.lit(params.report_entities_label + ": "), F.col("n").cast("string")).alias("line"),
                ),
                F.struct(
                    (F.col("n") + 6).alias("line_no"),
                    F.concat(F.lit(params.report_pairs_label + ": "), F.col("m").cast("string")).alias("line"),
                ),
            )
        )
    )
    return head.unionByName(body).unionByName(tail.select(F.col("line_no").cast("bigint"), "line"))


def write_ordered_text(
    lines: DataFrame, path: str, order_cols: list[str], text_col: str, mode: str = "errorifexists"
) -> None:
    """Write one text line per row into the new folder `path`; part files follow `order_cols`."""
    lines.orderBy(*order_cols).select(text_col).write.mode(mode).text(path)


CARD_TEMPLATE = (
    '<div class="card" data-pos="%s"><h2>%s</h2><div class="image %s">%s</div>'
    '<p class="count">%s value%s%s</p><ul class="tags">%s</ul></div>'
)


def card_html(cards: DataFrame, image_base: str = "") -> DataFrame:
    """One HTML fragment per card row of `profile_cards`; text is already escaped.

    `image_base` leads from the report to the asset store and goes before local image paths.
    """
    base = F.when(F.col("image").rlike("(?i)^https?:"), "").otherwise(image_base)
    image = F.when(
        F.col("image").isNotNull(),
        F.concat(F.lit('<img src="'), base, F.col("image"), F.lit('" alt="'), F.col("name"), F.lit('">')),
    ).otherwise(F.lit('<span class="placeholder">no image</span>'))
    tags = F.array_join(F.transform("tags", lambda t: F.concat(F.lit("<li>"), t, F.lit("</li>"))), "")
    html = F.format_string(
        CARD_TEMPLATE,
        F.col("pos"),
        F.col("name"),
        F.col("label"),
        image,
        F.col("value_count"),
        F.when(F.col("value_count") == 1, F.lit("")).otherwise(F.lit("s")),
        F.when(F.col("multi"), F.lit(' <span class="multi">multiple</span>')).otherwise(F.lit("")),
        tags,
    )
    return cards.select(F.lit(1).alias("section"), F.col("pos"), html.alias("html"))


def panel_html(stats: DataFrame, title: str) -> DataFrame:
    """The head of the page and the statistics panel, from the `report_stats` row."""
    figures = [
        ("n_entities", "Entities"),
        ("n_with_image", "With a local image"),
        ("n_values", "Values"),
        ("n_multi_valued", "Multi-valued entities"),
        ("n_distinct_values", "Distinct values"),
    ]
    items = [
        F.concat(F.lit(f'<div class="stat"><span>{label}</span><b>'), F.col(c).cast("string"), F.lit("</b></div>"))
        for c, label in figures
    ]
    escaped_title = title.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
    head = F.lit(
        f'<!DOCTYPE html><html><head><meta charset="utf-8"><title>{escaped_title}</title></head>'
        f"<body><h1>{escaped_title}</h1>"
    )
    panel = F.concat(F.lit('<div class="stats">'), *items, F.lit("</div><div class=\"cards\">"))
    return stats.select(F.lit(0).alias("section"), F.lit(0).cast("bigint").alias("pos"), F.concat(head, panel).alias("html"))


def html_report_parts(cards: DataFrame, stats: DataFrame, title: str, image_base: str = "") -> DataFrame:
    """All fragments of the HTML report, ordered by (section, pos)."""
    spark = cards.sparkSession
    tail = spark.createDataFrame([(2, 0, "</div></body></html>")], "section int, pos bigint, html string")
    return panel_html(stats, title).unionByName(card_html(cards, image_base)).unionByName(tail)
