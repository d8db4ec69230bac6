"""Fetch jobs through a made-up in-memory transport: retries, failures as rows, size caps, safe publishing."""

import io
import os
import tempfile

import pytest

from webtables.config import Params
from webtables.operators import assets
from webtables.sources import fetch
from webtables.sources.fetch import Reply, TransportError


def _transport(replies):
    """Answers by URL from `replies`; a list is consumed one reply per attempt."""

    def get(url, max_bytes):
        r = replies[url]
        if isinstance(r, list):
            r = r[0] if len(r) == 1 else r.pop(0)
        if isinstance(r, Exception):
            raise r
        if max_bytes is not None and r.body is not None and len(r.body) > max_bytes:
            return Reply(status=r.status, headers=r.headers, body=None, n_bytes=max_bytes + 1, truncated=True)
        return r

    return get


def test_fetch_urls_retries_and_keeps_failures_as_rows(spark):
    # Made-up hosts and pages.
    replies = {
        "https://a.test/ok": Reply(status=200, headers={"content-type": "text/html"}, body=b"<table></table>"),
        "https://a.test/flaky": [Reply(status=503), Reply(status=200, body=b"late")],
        "https://b.test/slow": TransportError("timeout", "timed out"),
        "https://b.test/gone": Reply(status=404, body=b"missing"),
    }
    urls = spark.createDataFrame([(u,) for u in replies] + [("https://a.test/ok",), (None,)], "url string")
    rows = {
        r["url"]: r
        for r in fetch.fetch_urls(urls, _transport(replies), retries=2, initial_delay=0.0, request_delay=0.0).collect()
    }
    assert set(rows) == set(replies)
    assert rows["https://a.test/ok"]["body"] == "<table></table>"
    assert rows["https://a.test/flaky"]["status"] == 200 and rows["https://a.test/flaky"]["attempts"] == 2
    assert rows["https://b.test/slow"]["error_kind"] == "timeout" and rows["https://b.test/slow"]["status"] is None
    assert rows["https://b.test/gone"]["status"] == 404


def test_fetch_pages_serves_every_page_id(spark):
    replies = {"https://a.test/p": Reply(status=200, body=b"<p>x</p>")}
    plan = spark.createDataFrame([("https://a.test/p", "a.test", [3, 7])], "url string, host string, page_ids array<bigint>")
    out = tempfile.mkdtemp(prefix="pages-") + "/responses"
    pages = fetch.fetch_pages(plan, out, _transport(replies), initial_delay=0.0, request_delay=0.0)
    assert sorted((r["page_id"], r["html"]) for r in pages.collect()) == [(3, "<p>x</p>"), (7, "<p>x</p>")]


def test_fetch_assets_publishes_only_complete_images(spark):
    small = Params(max_bytes=10)
    png = {"content-type": "image/png"}
    replies = {
        "https://i.test/ok.png": Reply(status=200, headers=png, body=b"12345"),
        "https://i.test/exact.png": Reply(status=200, headers=png, body=b"1234567890"),
        "https://i.test/big.png": Reply(status=200, headers=png, body=b"12345678901"),
        "https://i.test/declared.png": Reply(status=200, headers={**png, "content-length": "99"}, body=b"1"),
        "https://i.test/page": Reply(status=200, headers={"content-type": "text/html"}, body=b"<html>"),
        "https://i.test/empty.png": Reply(status=200, headers=png, body=b""),
        "https://i.test/down.png": TransportError("connection", "refused"),
    }
    plan = spark.createDataFrame(
        [(f"assets/{i:02d}/f{i}.png", u, "pending", None) for i, u in enumerate(replies)]
        + [("assets/99/kept.png", "https://i.test/kept.png", "skipped", 42)],
        "path string, asset_url string, status string, stored_bytes bigint",
    )
    root = tempfile.mkdtemp(prefix="store-")
    manifest = fetch.fetch_and_label_assets(
        plan, root, root + "-log", _transport(replies), small, retries=0, initial_delay=0.0
    )
    got = {r["asset_url"]: (r["outcome"], r["reason"]) for r in manifest.collect()}
    assert got == {
        "https://i.test/ok.png": ("successful", "ok"),
        "https://i.test/exact.png": ("successful", "ok"),
        "https://i.test/big.png": ("failed", "body_too_large"),
        "https://i.test/declared.png": ("failed", "declared_too_large"),
        "https://i.test/page": ("failed", "not_image"),
        "https://i.test/empty.png": ("failed", "empty"),
        "https://i.test/down.png": ("failed", "request_error"),
        "https://i.test/kept.png": ("skipped", "exists"),
    }
    stored = sorted(os.path.relpath(os.path.join(d, f), root) for d, _, fs in os.walk(root) for f in fs)
    assert stored == ["assets/00/f0.png", "assets/01/f1.png"]
    assert open(os.path.join(root, "assets/01/f1.png"), "rb").read() == b"1234567890"


def test_download_reason_matches_log_labels(spark):
    log = spark.createDataFrame(
        [(200, "image/png", "", 5, None), (200, "IMAGE/PNG", "12.5", 5, None), (None, None, None, None, "timeout")],
        "status int, content_type string, content_length string, n_bytes bigint, error_kind string",
    )
    reason = assets.download_reason(*(log[c] for c in log.columns))
    assert [r[0] for r in log.select(reason).collect()] == ["ok", "unexpected", "timeout"]


def test_list_objects_walks_the_whole_store(spark):
    from webtables.sources.store import list_objects

    root = tempfile.mkdtemp(prefix="store-")
    files = {"top.txt": b"x", "assets/ab/ab12_fox_image.jpg": b"12345", "assets/ab/ab13_owl_image.png": b"",
             "assets/cd/deep/er/x_image.gif": b"123", "other/y.bin": b"77"}
    for rel, data in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as f:
            f.write(data)
    got = {r["path"]: r["n_bytes"] for r in list_objects(spark, root).collect()}
    assert got == {rel: len(data) for rel, data in files.items()}
    assert list_objects(spark, root + "/missing").count() == 0
    empty = assets.find_empty_assets(list_objects(spark, root))
    assert [r["path"] for r in empty.collect()] == ["assets/ab/ab13_owl_image.png"]


class _Answer(io.BytesIO):
    """A made-up HTTP answer that counts the bytes read from it."""

    status = 200

    def __init__(self, body, **headers):
        super().__init__(body)
        self.headers = {k.replace("_", "-"): v for k, v in headers.items()}


@pytest.mark.parametrize(
    ("headers", "read"),
    [
        ({"Content_Type": "text/html"}, 0),
        ({"Content_Type": "image/png", "Content_Length": "5000"}, 0),
        ({"Content_Type": "image/png", "Content_Length": "50"}, 50),
    ],
)
def test_image_bodies_are_read_only_after_their_headers(monkeypatch, headers, read):
    answer = _Answer(b"x" * 50, **headers)
    monkeypatch.setattr(fetch.urllib.request, "urlopen", lambda request, timeout: answer)
    reply = fetch.http_transport()("https://img.test/a", 1000)
    assert len(reply.body or b"") == read


def test_error_bodies_are_cut_and_pages_use_their_charset(monkeypatch):
    def fail(request, timeout):
        raise fetch.urllib.error.HTTPError("u", 500, "m", {}, io.BytesIO(b"x" * 10 * fetch.ERROR_BYTES))

    monkeypatch.setattr(fetch.urllib.request, "urlopen", fail)
    assert len(fetch.http_transport()("https://wiki.test/a", None).body) == fetch.ERROR_BYTES
    body = "Grévy"
    assert fetch.decode_page(body.encode("latin-1"), "text/html; charset=ISO-8859-1") == body
    assert fetch.decode_page(body.encode(), "text/html") == fetch.decode_page(body.encode(), "text/html; charset=nope") == body


class _Stopped(BaseException):
    """Ends a task at once, as a lost executor would."""


def _logging_transport(folder, stop_at=None):
    """Answers every made-up URL, notes each request as a file, and stops the run at one URL."""

    def get(url, max_bytes):
        if url == stop_at:
            raise _Stopped()
        with open(os.path.join(folder, "asked"), "a") as f:
            f.write(url + "\n")
        if url.endswith("7"):
            raise TransportError("timeout", "timed out")
        return Reply(status=200, headers={"content-type": "image/png"}, body=url.encode())

    return get


def test_a_stopped_fetch_asks_only_for_urls_without_an_answer(spark, tmp_path):
    urls = [f"https://{'big' if i % 4 else i}.test/{i}" for i in range(120)]
    plan = spark.createDataFrame([(u, [i]) for i, u in enumerate(urls)], "url string, page_ids array<bigint>")
    options = {"retries": 0, "initial_delay": 0.0, "request_delay": 0.0, "per_host_round": 20}
    out, asked = str(tmp_path / "answers"), tmp_path / "asked"
    with pytest.raises(Exception):
        fetch.fetch_pages(plan, out, _logging_transport(tmp_path, stop_at=urls[50]), **options)
    answered = {r.url for r in spark.read.parquet(out).collect()}
    assert 0 < len(answered) < len(urls)
    asked.write_text("")
    pages = fetch.fetch_pages(plan, out, _logging_transport(tmp_path), **options)
    assert sorted(asked.read_text().split()) == sorted(set(urls) - answered)
    assert {(r.page_id, r.html, r.error_kind) for r in pages.collect()} == {
        (i, None, "timeout") if u.endswith("7") else (i, u, None) for i, u in enumerate(urls)
    }
    asked.write_text("")
    fetch.fetch_pages(plan, out, _logging_transport(tmp_path), **options)
    assert asked.read_text() == "" and spark.read.parquet(out).count() == len(urls)


def test_stopped_downloads_go_on_where_they_stopped(spark, tmp_path):
    urls = [f"https://img.test/{i}" for i in range(60)]
    plan = spark.createDataFrame(
        [(f"assets/{i}.png", u, "pending", None) for i, u in enumerate(urls)],
        "path string, asset_url string, status string, stored_bytes bigint",
    )
    places = str(tmp_path / "store"), str(tmp_path / "log")
    options = {"retries": 0, "initial_delay": 0.0, "per_host_round": 10}
    with pytest.raises(Exception):
        fetch.fetch_and_label_assets(plan, *places, _logging_transport(tmp_path, stop_at=urls[30]), **options)
    answered = {r.asset_url for r in spark.read.parquet(places[1]).collect()}
    (tmp_path / "asked").write_text("")
    manifest = fetch.fetch_and_label_assets(plan, *places, _logging_transport(tmp_path), **options)
    assert set((tmp_path / "asked").read_text().split()) == set(urls) - answered != set(urls)
    assert sorted(r.asset_url for r in manifest.collect()) == sorted(urls)


def test_a_large_host_does_not_add_rounds_without_end(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fetch, "MOST_ROUNDS", 3)
    rounds = []
    urls = spark.createDataFrame([(f"https://big.test/{i}",) for i in range(60)], "url string")
    answers = fetch.in_rounds(urls, "url", str(tmp_path / "answers"), lambda rows: rounds.append(rows) or rows, per_host_round=2)
    assert len(rounds) == 3
    assert sorted(answers.collect()) == sorted(urls.collect())


def test_fetching_nothing_gives_an_empty_table(spark, tmp_path):
    plan = spark.createDataFrame([], "url string, page_ids array<bigint>")
    assert fetch.fetch_pages(plan, str(tmp_path / "answers"), _logging_transport(tmp_path)).count() == 0


def test_a_stopped_catalog_run_goes_on_from_its_last_stage(spark, tmp_path):
    from webtables.plans import pipelines

    # Made-up site: one page, one lookup reply, one picture.
    html = '<table class="wikitable"><tr><th>a</th><th>adjective</th></tr><tr><td><a href="/wiki/Ox">Ox</a></td><td>bovine</td></tr></table>'
    reply = '{"thumbnail": {"source": "https://img.test/ox.png"}}'

    def site(stop_at):
        def get(url, max_bytes):
            if stop_at in url:
                raise _Stopped()
            with open(tmp_path / "asked", "a") as f:
                f.write(url + "\n")
            if "img" in url:
                return Reply(status=200, headers={"content-type": "image/png"}, body=b"123")
            return Reply(status=200, body=(reply if "summary" in url else html).encode())

        return get

    targets = spark.createDataFrame([(1, "https://wiki.test/list"), (2, "https://wiki.test/list")], "page_id bigint, url string")
    options = {"retries": 0, "initial_delay": 0.0, "request_delay": 0.0}
    for stop_at in ("summary", "img"):
        with pytest.raises(Exception):
            pipelines.build_catalog(targets, str(tmp_path), site(stop_at), fetch_options=options, run_id="one")
    for _ in range(2):
        catalog = pipelines.build_catalog(targets, str(tmp_path), site("nothing"), fetch_options=options, run_id="one")
        assert [(r.entity, r.value_list, r.has_image) for r in catalog.collect()] == [("Ox", ["bovine"], True)]
    assert len((tmp_path / "asked").read_text().split()) == 3
