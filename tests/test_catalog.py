"""Analyses over several pages, on small made-up pages: chains of names, repeated fetches, gaps."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import split_plans
from webtables.operators import analyze, catalog
from webtables.operators.components import components
from webtables.plans import pipelines, reports

PAGE = "page_id bigint, url string, fetched_at timestamp, status int, html string"
RAW = "page_id bigint, entity string, value string, link string"
T0 = dt.datetime(2026, 3, 1)


def page(*rows):
    """A page with one table whose rows are (name, link, value)."""
    cells = "".join(f'<tr><td><a href="/wiki/{link}">{name}</a></td><td>{value}</td></tr>' for name, link, value in rows)
    return f'<table class="wikitable"><tr><th>Name</th><th>Collateral adjective</th></tr>{cells}</table>'


def crawl(spark, fetches):
    """Pages from (url, minute, status, html), numbered from 1."""
    rows = [(i, url, T0 + dt.timedelta(minutes=m), status, html) for i, (url, m, status, html) in enumerate(fetches, 1)]
    return spark.createDataFrame(rows, PAGE)


def test_a_chain_of_names_is_one_entity(spark):
    chain = [(1, f"Name{i:02d}", f"value{i}", f"Link{i + step}") for i in range(30) for step in (0, 1)]
    alone = [(2, "Other", "otherish", None), (2, "Third", "thirdish", ""), (2, "NAME05", "fifth", None), (2, "x", "short", "Link3")]
    got = {r.entity: r for r in catalog.merged_catalog(spark.createDataFrame([*chain, *alone], RAW)).collect()}
    assert set(got) == {"name00", "other", "third"}
    assert got["name00"].names == [f"name{i:02d}" for i in range(30)] and len(got["name00"].links) == 31
    assert "fifth" in got["name00"].value_list and got["other"].links == []


def test_components_equal_repeated_merging(spark):
    rng = random.Random(2)
    edges = [(f"n{rng.randrange(400):03d}", f"n{rng.randrange(400):03d}") for _ in range(260)]
    low = {n: n for e in edges for n in e}
    for _ in low:
        for a, b in edges:
            low[a] = low[b] = min(low[a], low[b])
    got = components(spark.createDataFrame([*edges, *edges[:9], ("n000", None)], "src string, dst string")).collect()
    assert {r.node: r.root for r in got} == {n: r for n, r in low.items() if n != r}


def test_changes_of_a_page_fetched_three_times(spark):
    lion, ox, cat = ("Lion", "Lion", "leonine"), ("Ox", "Ox", "bovine"), ("Cat", "Cat", "feline")
    pages = crawl(
        spark,
        [
            ("u", 30, 200, page(("LION", "Lion", "Leonine [2]"), cat)),
            ("u", 10, 200, page(lion, ox)),
            ("u", 20, 503, None),
            ("u", 25, 200, page(ox, lion, lion)),
            ("u", 40, 200, "<p>no table</p>"),
            ("v", 10, 200, page(lion)),
        ],
    )
    usable = pages.where("status = 200")
    steps = catalog.following_fetches(usable)
    assert {(r.url, r.previous_page_id, r.page_id) for r in steps.collect()} == {("u", 2, 4), ("u", 4, 1), ("u", 1, 5)}
    changes = catalog.recrawl_changes(pipelines.extract_pairs(usable), steps).collect()
    assert {(r.page_id, r.entity, r.change) for r in changes} == {
        (1, "ox", "removed"), (1, "cat", "added"), (5, "lion", "removed"), (5, "cat", "removed"),
    }


def test_gaps_are_names_without_a_value_on_any_page(spark):
    pages = crawl(
        spark,
        [
            ("u", 1, 200, page(("Lion", "Lion", "—"), ("Ox", "Ox", "N/A"), ("Cat", "Cat", ""), ("See also", "S", "—"))),
            ("u", 2, 200, page(("LION", "Lion", "none"))),
            ("v", 3, 200, page(("Ox", "Ox", "bovine"), ("Lion", "Lion", "lion"))),
        ],
    )
    known = spark.createDataFrame([("Cat", "Feline"), ("cat", "catty"), ("Dog", "canine")], "entity string, value string")
    got = catalog.value_gaps(pipelines.scan_pages(pages), pages, known).collect()
    assert {(r.entity, r.n_urls, tuple(r.known_values)) for r in got} == {("lion", 2, ()), ("cat", 1, ("catty", "feline"))}


def test_extraction_figures_and_report_lines(spark):
    pages = crawl(spark, [("u", 1, 200, page(("Lion", "Lion", "leonine, regal"), ("lion", "Lion", "regal"), ("Ox", "Ox", "bovine")))])
    pairs = pipelines.extract_pairs(pages)
    seen = pairs.withColumn("image_url", F.when(F.col("entity") == "Ox", F.lit("i")).when(F.col("entity") == "Lion", F.lit("")))
    assert tuple(analyze.extraction_stats(seen).first()) == (4, 3, 3, 1)
    assert analyze.extraction_stats(pairs).first().n_with_image == 0
    assert tuple(analyze.extraction_stats(seen.limit(0)).first()) == (0, 0, 0, 0)
    lines = [r.line for r in reports.text_report_lines(pairs).orderBy("line_no").collect()]
    assert lines[3:7] == ["Lion: leonine, regal", "Ox: bovine", "lion: regal", ""]
    assert lines[7].endswith(": 3") and lines[8].endswith(": 4")


@pytest.mark.parametrize("hub", ["value", "entity"])
def test_links_of_a_hub_are_split_over_tasks(spark, hub):
    other = "entity" if hub == "value" else "value"
    links = spark.range(30_000).selectExpr(
        f"IF(id % 3 > 0, 'hub', concat('t', id % 50)) AS {hub}_normalized", f"sha2(string(id), 256) AS {other}_normalized"
    ).repartition(16)
    for degrees in split_plans(spark, [lambda: analyze.graph_degrees(links)]):
        assert degrees.where("term = 'hub'").first().degree == 20_000
