"""Links of pages: the examples of RFC 3986, and new targets on small made-up pages."""

import pytest

from webtables.sources.page_links import new_crawl_targets, page_links, resolve

BASE = "http://a/b/c/d;p?q"


@pytest.mark.parametrize(
    ("link", "want"),
    [
        ("g", "http://a/b/c/g"), ("./g", "http://a/b/c/g"), ("g/", "http://a/b/c/g/"), ("/g", "http://a/g"),
        ("//g", "http://g"), ("?y", "http://a/b/c/d;p?y"), ("g?y", "http://a/b/c/g?y"), ("#s", BASE), ("g#s", "http://a/b/c/g"),
        (";x", "http://a/b/c/;x"), ("g;x?y#s", "http://a/b/c/g;x?y"), ("", BASE), (".", "http://a/b/c/"), ("./", "http://a/b/c/"),
        ("..", "http://a/b/"), ("../g", "http://a/b/g"), ("../..", "http://a/"), ("../../../g", "http://a/g"), ("/./g", "http://a/g"),
        ("/../g", "http://a/g"), ("g.", "http://a/b/c/g."), ("..g", "http://a/b/c/..g"), ("./g/.", "http://a/b/c/g/"),
        ("g/../h", "http://a/b/c/h"), ("g;x=1/../y", "http://a/b/c/y"), ("g?y/../x", "http://a/b/c/g?y/../x"),
        ("g:h", None), ("http:g", None), ("mailto:x@y.test", None), ("https://", None), ("http://:80/x", None),
        (" HTTPS://Me@Wiki.Test:80/A/../%7eB/?#x\n", "https://Me@wiki.test:80/%7eB/?"), ("/wi\tki/\nX Y", "http://a/wiki/X Y"),
    ],
)
def test_links_resolve_by_the_standard(link, want):
    assert resolve(BASE, link) == want


def test_links_are_read_from_tags_only():
    html = """<A HREF='/x?a=1&amp;b=2'>x</A><!-- <a href="/no"> --><script>"<a href='/no'>"</script><style><a href=/no></style>
        <![odd]><a name=top><a href>here</a><a href="/y"/><area href="/no"><a href='/x?a=1&amp;b=2#again'>"""
    assert page_links("http://w.test", html) == {"http://w.test/x?a=1&b=2", "http://w.test", "http://w.test/y"}


def test_new_targets_are_counted_by_page_url(spark):
    pages = spark.createDataFrame(
        [
            ("http://w.test/1", "<a href=/new><a href=/new#part><a href=/old>"),
            ("http://w.test/1", "<a href=/new>"),
            ("http://w.test/2", "<a href='HTTP://W.test/x/../new'><a href=3>"),
            ("http://w.test/4", None),
            ("http://w.test/5", "no links"),
        ],
        "url string, html string",
    )
    targets = spark.createDataFrame([(" http://W.TEST/old#x",), ("http://w.test/old",), (None,), ("nothing",)], "url string")
    found = new_crawl_targets(pages, targets)
    assert {tuple(r) for r in found.collect()} == {("http://w.test/new", 2), ("http://w.test/3", 1)}
    assert new_crawl_targets(pages, targets.union(found.select("url"))).count() == 0


def test_links_are_not_joined_with_the_targets(spark):
    pages = spark.createDataFrame([("http://w.test/1", "<a href=/new>")], "url string, html string")
    found = new_crawl_targets(pages, spark.createDataFrame([("http://w.test/old",)], "url string"))
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
