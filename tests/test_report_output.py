"""Reports written as text shards read back in order, whole and escaped."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import pairs_df
from webtables.operators import profiles
from webtables.plans import reports


def _read_back(path):
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as f:
            lines += f.read().splitlines()
    return lines


def test_ordered_text_follows_the_order_across_shards(spark):
    rows = spark.range(0, 1000, 1, 8).select(
        (F.col("id") * 7919 % 1000).alias("line_no"), F.format_string("line %04d", F.col("id") * 7919 % 1000).alias("line")
    )
    out = tempfile.mkdtemp(prefix="report-") + "/text"
    # Keep the sorted ranges apart, as they would be on a large input.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        reports.write_ordered_text(rows.repartition(8), out, ["line_no"], "line")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(glob.glob(os.path.join(out, "part-*"))) > 1
    assert _read_back(out) == [f"line {i:04d}" for i in range(1000)]


def test_html_report_is_one_escaped_document(spark):
    # Made-up pairs with markup in names and values.
    pairs = pairs_df(
        spark,
        [("<b>Fox</b>", "vulpine & sly"), ("owl", "strigine"), ("Owl", "\"wise\""), ("ant", "formic"), ("ant", "it's")],
    )
    prof = profiles.entity_profiles(pairs)
    cards = profiles.profile_cards(prof)
    parts = reports.html_report_parts(cards, profiles.report_stats(prof), "Creatures <test>")
    out = tempfile.mkdtemp(prefix="report-") + "/html"
    reports.write_ordered_text(parts, out, ["section", "pos"], "html")
    doc = "\n".join(_read_back(out))
    assert doc.startswith("<!DOCTYPE html>") and doc.endswith("</html>")
    assert "Creatures &lt;test&gt;" in doc and "<b>Fox</b>" not in doc and "&lt;b&gt;Fox&lt;/b&gt;" in doc
    assert "vulpine &amp; sly" in doc and "&quot;wise&quot;" in doc and "it&#x27;s" in doc
    names = [line.split("<h2>")[1].split("</h2>")[0] for line in doc.splitlines() if "<h2>" in line]
    assert names == ["&lt;b&gt;Fox&lt;/b&gt;", "ant", "owl", "Owl"]
