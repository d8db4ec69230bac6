"""Streams over files that arrive in several parts, stopped and restarted between parts.

The final tables must equal the batch jobs over all rows, whatever the arrival
order, and a restart must neither lose nor repeat output.
"""

import datetime as dt
import os
import random
import tempfile
from collections import Counter

import pytest

from tests.conftest import PAIR_SCHEMA
from webtables.operators import assets, lookup, profiles
from webtables.operators.clean import process_pairs
from webtables.plans import pipelines
from webtables.sources import tables
from webtables.streaming import streams


def _arrive(df, folder, name, parts):
    """Write `df` as one Parquet file per part, in the order given, under `folder/name.parquet/`."""
    target = os.path.join(folder, f"{name}.parquet")
    for i, part in enumerate(parts):
        df.filter(part).coalesce(1).write.mode("append").parquet(target)
        yield i


def _run_in_parts(spark, name, df, parts, start):
    """Deliver `parts` one by one, running the stream to completion after each."""
    folder = tempfile.mkdtemp(prefix=f"stream-{name}-")
    for _ in _arrive(df, folder, name, parts):
        start(tables.read_stream(spark, folder, name, max_files_per_trigger=1), folder).awaitTermination()
    return folder


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_profiles_stream_orders_by_ord_not_arrival(spark):
    # Made-up pairs. Row 0 arrives last but has the smallest ord, so it
    # replaces the survivor of its duplicate key, which sits under another
    # stripped entity (' red fox' strips to 'red fox', row 2's entity is 'Red fox').
    rows = [
        (0, " red fox", "vulpine", "Red_fox", None),
        (1, "Wolf", "lupine", "", "http://img.test/w.png"),
        (2, "Red fox", "Vulpine ", "Red_fox_2", "http://img.test/f.png"),
        (3, "Wolf", "lupine [1]", None, None),
        (4, "Wolf", "canine", "Wolf", None),
        (5, "", "none", None, None),
        (6, "Bear", "ursine", None, None),
    ]
    df = spark.createDataFrame(rows, PAIR_SCHEMA)
    parts = ["ord >= 4", "ord in (2, 3)", "ord = 1", "ord = 0"]

    def start(stream, folder):
        return streams.entity_profiles_stream(stream, f"{folder}/out", f"{folder}/ck")

    folder = _run_in_parts(spark, "term_pairs", df, parts, start)
    got = streams.current_profiles(spark, f"{folder}/out")
    want = profiles.entity_profiles(process_pairs(df)).select(
        "entity", "value_list", "value_count", "link", "image_url", "first_ord"
    )
    assert _rows(got) == _rows(want)
    entities = {r["entity"] for r in got.collect()}
    assert "Red fox" not in entities and "red fox" in entities


def test_lookup_stream_keeps_earliest_reply(spark):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    ok = '{"title": "x", "thumbnail": {"source": "https://img.test/a.png"}}'
    rows = [
        (1, "https://api.test/A", t + dt.timedelta(hours=2), 200, ok, None),
        (2, "https://api.test/A", t + dt.timedelta(hours=1), 500, "<html>", None),
        (3, "https://api.test/B", t, 200, ok, None),
        (4, "https://api.test/B", t, 200, "{'thumbnail': 1}", None),
        (5, "https://api.test/C", t, None, None, "timeout"),
    ]
    df = spark.createDataFrame(rows, tables.SUMMARY_RESPONSES)
    parts = ["request_id in (1, 4)", "request_id in (3, 5)", "request_id = 2"]

    def start(stream, folder):
        return streams.thumbnail_lookup_stream(stream, f"{folder}/out", f"{folder}/ck")

    folder = _run_in_parts(spark, "summary_responses", df, parts, start)
    got = streams.current_lookups(spark, f"{folder}/out")
    want = lookup.lookup_table(df).select("url", "first_request_id", "image_url")
    assert _rows(got) == _rows(want)
    assert {r["url"]: r["first_request_id"] for r in got.collect()}["https://api.test/A"] == 2


def test_download_stats_stream_counts_each_response_once(spark):
    t = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, "https://img.test/a.png", "img.test", 200, "image/png", "10", 10, None, None, t),
        (2, "https://img.test/b.png", "img.test", 404, "text/html", None, 0, None, None, t),
        (3, "https://img.test/c.png", "img.test", None, None, None, None, "timeout", "timed out", t),
        (4, "https://img.test/d.png", "IMG.TEST", 200, " image/png", "", 5, None, None, t),
    ]
    df = spark.createDataFrame(rows + [rows[0], rows[2]], tables.ASSET_RESPONSES)
    # Repeats of ids 1 and 3 arrive in later files than the originals.
    parts = ["response_id in (1, 2)", "response_id in (1, 3)", "response_id in (3, 4)"]

    def start(stream, folder):
        return streams.download_stats_stream(stream, f"{folder}/out", f"{folder}/ck")

    folder = _run_in_parts(spark, "asset_responses", df, parts, start)
    got = spark.read.parquet(f"{folder}/out")
    want = assets.classify_downloads(df).groupBy("outcome", "reason").count()
    assert _rows(got) == _rows(want)
    assert sum(r["n"] for r in got.collect()) == 4


def test_extract_stream_restart_gives_each_pair_once(spark):
    table = (
        "<table class='wikitable'><tr><th>Animal</th><th>Adjective</th></tr>"
        "<tr><td><a href='/wiki/Fox'>Fox</a></td><td>vulpine, foxy</td></tr></table>"
    )
    pages = spark.createDataFrame(
        [(i, f"https://wiki.test/p{i}", dt.datetime(2026, 5, 1), 200, table if i % 3 else "<p>no table</p>") for i in range(9)],
        tables.CRAWL_PAGES,
    )
    parts = ["page_id >= 6", "page_id < 3", "page_id between 3 and 5"]

    def start(stream, folder):
        return streams.extract_pairs_stream(stream, f"{folder}/out", f"{folder}/ck")

    folder = _run_in_parts(spark, "crawl_pages", pages, parts, start)
    # A second run over the same checkpoint finds nothing new and writes nothing.
    start(tables.read_stream(spark, folder, "crawl_pages"), folder).awaitTermination()
    got = spark.read.parquet(f"{folder}/out")
    want = pipelines.extract_pairs(pages).select(*streams.PAIR_COLUMNS)
    assert _rows(got) == _rows(want)
    assert got.count() == 12


def test_a_new_pair_is_appended_and_a_replay_changes_nothing(spark):
    rows = [(0, "Fox", "vulpine", "Fox", None), (1, "fox", "Vulpine", None, "http://img.test/f.png"), (2, "Owl", "strigine", None, None)]
    df = spark.createDataFrame(rows, PAIR_SCHEMA)

    def files(folder):
        return {name: os.path.getmtime(f"{folder}/out/{name}") for name in os.listdir(f"{folder}/out") if name.startswith("part-")}

    def start(stream, folder, checkpoint="ck"):
        return streams.entity_profiles_stream(stream, f"{folder}/out", f"{folder}/{checkpoint}")

    folder = _run_in_parts(spark, "term_pairs", df, ["ord < 2"], start)
    before = files(folder)
    for _ in _arrive(df, folder, "term_pairs", ["ord = 2"]):
        start(tables.read_stream(spark, folder, "term_pairs"), folder).awaitTermination()
    # What was stored for other pairs stays as it was, and only the new pair is added.
    after = files(folder)
    assert before.items() <= after.items()
    added = spark.read.parquet(*[f"{folder}/out/{name}" for name in after.keys() - before.keys()])
    assert [r["entity"] for r in added.collect()] == ["Owl"]
    first = _rows(streams.current_profiles(spark, f"{folder}/out"))
    # A lost checkpoint replays everything.
    start(tables.read_stream(spark, folder, "term_pairs"), folder, "new").awaitTermination()
    assert _rows(streams.current_profiles(spark, f"{folder}/out")) == first


def test_a_stream_without_rows_gives_an_empty_table(spark):
    def start(stream, folder):
        return streams.thumbnail_lookup_stream(stream, f"{folder}/out", f"{folder}/ck")

    folder = _run_in_parts(spark, "summary_responses", spark.createDataFrame([], tables.SUMMARY_RESPONSES), ["true"], start)
    assert streams.current_lookups(spark, f"{folder}/out").count() == 0


def _catalog_pages(seed):
    """Made-up fetches of a few pages whose tables change: names in several cases, links, failures, empty pages."""
    rng = random.Random(seed)
    names = ["Lion", "LION", "lion [1]", "Ox", "ox", "Red fox", "Owl", "Elk"]
    for page_id in range(1, 41):
        rows = "".join(
            f'<tr><td><a href="/wiki/L{rng.randrange(9)}">{rng.choice(names)}</a></td><td>{rng.choice(["aa", "AA", "bb, cc", "dd", "N/A"])}</td></tr>'
            for _ in range(rng.randrange(5))
        )
        html = f'<table class="wikitable"><tr><th>Name</th><th>Adjective</th></tr>{rows}</table>'
        fetched = dt.datetime(2026, 3, 1) + dt.timedelta(minutes=rng.randrange(30))
        status = rng.choice([200, 200, 200, 304, 503, None])
        yield page_id, f"https://wiki.test/{rng.randrange(9)}", fetched, status, html if rng.random() < 0.9 else None


@pytest.mark.parametrize(("seed", "files"), [(1, 1), (2, 4)])
def test_current_catalog_equals_the_catalog_of_the_latest_fetches(spark, tmp_path, seed, files):
    from webtables.plans import pipelines
    from webtables.streaming.current_catalog import current_catalog_stream, read_catalog

    fetches = list(_catalog_pages(seed))
    schema = "page_id bigint, url string, fetched_at timestamp, status int, html string"
    order = random.Random(seed).sample(fetches, len(fetches))
    for i in range(files):
        # The run is stopped and started again after every second file.
        spark.createDataFrame(order[i::files], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/pages")
        if i % 2 or i == files - 1:
            pages = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/pages")
            current_catalog_stream(pages, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    usable = [f for f in fetches if f[3] in (200, 304) and f[4] is not None]
    latest = {f[1]: f for f in sorted(usable, key=lambda f: (f[2], f[0]))}
    want = pipelines.catalog_from_pages(spark.createDataFrame(list(latest.values()), schema))
    got = read_catalog(spark, f"{tmp_path}/out")
    assert got.count() > 1 and sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    from webtables.streaming.current_catalog import read_catalog, update_catalog

    schema = "page_id bigint, url string, fetched_at timestamp, status int, html string"
    fetches = list(_catalog_pages(4))
    for number, part in enumerate((fetches[:20], fetches[20:], fetches[20:])):
        update_catalog(spark.createDataFrame(part, schema), min(number, 1), str(tmp_path))
        if number == 1:
            before = sorted(map(repr, read_catalog(spark, str(tmp_path)).collect()))
    assert sorted(map(repr, read_catalog(spark, str(tmp_path)).collect())) == before
