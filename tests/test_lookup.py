import datetime as dt

from tests.conftest import pairs_df, split_plans
from webtables.operators import lookup

REPLY = "request_id bigint, url string, requested_at timestamp, status int, body string, error string"
T0 = dt.datetime(2026, 3, 1)


def replies(spark, rows):
    return spark.createDataFrame(
        [(i, url, T0 + dt.timedelta(seconds=s), st, body, err) for i, (url, s, st, body, err) in enumerate(rows)],
        REPLY,
    )


def test_thumbnail_cases(spark):
    found = '{"title":"Lion","thumbnail":{"source":"https://img.test/lion.jpg","width":250,"height":188}}'
    rows = [
        ("u1", 0, 200, found, None),
        ("u2", 0, 200, '{"title":"Lion","extract":"no picture"}', None),
        ("u3", 0, 304, None, None),
        ("u4", 0, None, None, "Network error"),
        ("u5", 0, 404, found, None),
        ("u6", 0, 200, found.replace('"', "'"), None),
        ("u7", 0, 200, found + " trailing", None),
        ("u8", 0, 200, found[:40], None),
        ("u9", 0, 200, '{"thumbnail":{"source":null}}', None),
        ("u10", 0, 200, found + "  \n", None),
        ("u11", 0, 200, found + "]", None),
        ("u12", 0, 200, '{"thumbnail":{"source":12}}', None),
        ("u13", 0, 500, "<html>oops</html>", None),
        ("u14", 0, 200, "", None),
    ]
    got = {r["url"]: r["image_url"] for r in lookup.extract_thumbnails(replies(spark, rows)).collect()}
    ok = "https://img.test/lion.jpg"
    assert got == {
        "u1": ok, "u2": None, "u3": None, "u4": None, "u5": None, "u6": None, "u7": None, "u8": None,
        "u9": None, "u10": ok, "u11": None, "u12": None, "u13": None, "u14": None,
    }


def test_first_reply_wins_even_when_failed(spark):
    good = '{"thumbnail":{"source":"https://img.test/a.jpg"}}'
    rows = [("a", 5, 200, good, None), ("a", 1, 500, "x", None), ("b", 3, 200, good, None), ("b", 3, 200, "{}", None)]
    got = {r["url"]: (r["first_request_id"], r["image_url"], r["n_requests"]) for r in lookup.lookup_table(replies(spark, rows)).collect()}
    assert got == {"a": (1, None, 2), "b": (2, "https://img.test/a.jpg", 2)}


def test_attach_keeps_every_pair(spark):
    base = "https://api.atlas.wiki.test/rest/page/summary/"
    good = '{"thumbnail":{"source":"https://img.test/lion.jpg"}}'
    r = replies(spark, [(base + "Lion", 0, 200, good, None), (base + "a%20b", 0, 200, good, None)])
    p = pairs_df(spark, [("Lion", "Leonine", "Lion"), ("Cat", "Feline", None), ("Dog", "Canine", ""), ("AB", "x1", "a b"), ("Ox", "bovine", "Ox")])
    out = {x["ord"]: x["image_url"] for x in lookup.attach_thumbnails(p, r).collect()}
    assert out == {0: "https://img.test/lion.jpg", 1: None, 2: None, 3: "https://img.test/lion.jpg", 4: None}
    req = {x["link"]: x["lookup_url"] for x in lookup.build_lookup_requests(p).collect()}
    assert req == {"Lion": base + "Lion", "a b": base + "a%20b", "Ox": base + "Ox"}


def test_decode_links_first_option(spark):
    from pyspark.sql import functions as F

    from webtables.config import Params
    from webtables.operators.lookup import lookup_url

    links = spark.createDataFrame([("Gr%C3%A9vy",), ("C++",), ("a%zz b",), ("Red fox",)], "link string")
    base = Params().lookup_base

    def urls(params):
        return [r[0][len(base):] for r in links.select(lookup_url(F.col("link"), params)).collect()]

    assert urls(Params()) == ["Gr%25C3%25A9vy", "C%2B%2B", "a%25zz%20b", "Red%20fox"]
    assert urls(Params(decode_links_first=True)) == ["Gr%C3%A9vy", "C%2B%2B", "a%25zz%20b", "Red%20fox"]


def test_long_replies_and_repeated_keys_give_their_thumbnail(spark):
    thumbnail = '"thumbnail": {"source": "https://img.test/a.png", "width": 3}'
    bodies = [
        '{"title": "a", "title": "b", ' + thumbnail + "}",
        '{"extract": "' + "x" * 25_000_000 + '", ' + thumbnail + "}",
        "{" + thumbnail + "} trailing",
        "[{" + thumbnail + "}]",
    ]
    df = spark.createDataFrame([(i, "u", 200, b) for i, b in enumerate(bodies)], "request_id long, url string, status int, body string")
    got = {r.request_id: r.image_url for r in lookup.extract_thumbnails(df).collect()}
    assert got == {0: "https://img.test/a.png", 1: "https://img.test/a.png", 2: None, 3: None}


def test_only_strict_objects_give_a_thumbnail(spark):
    found = '"source": "https://img.test/a.png"'
    bodies = {
        '{"thumbnail": {%s}, "coordinates": NaN}' % found: None,
        '{"thumbnail": {%s, "width": +INF}}' % found: None,
        '{"thumbnail": {%s, "width": 01}}' % found: None,
        '{"thumbnail": "{\\"source\\": \\"https://img.test/a.png\\"}"}': None,
        '{"thumbnail": [{%s}]}' % found: None,
        '{"thumbnail": {"source": {"source": "x", "source": "y"}}}': None,
        '{"thumbnail": {%s, "width": 1, "width": 2}}' % found: "https://img.test/a.png",
        '{"thumbnail": {"source": "x", %s}}' % found: "https://img.test/a.png",
        '{"thumbnail": {"source": "NaN"}}': "NaN",
        '{"thumbnail": {"source": "12"}}': "12",
    }
    got = lookup.extract_thumbnails(replies(spark, [(b, 0, 200, b, None) for b in bodies])).collect()
    assert {r.url: r.image_url for r in got} == bodies


def test_a_hot_link_is_split_over_tasks(spark):
    base = "https://api.atlas.wiki.test/rest/page/summary/"
    answers = spark.range(300).selectExpr(
        "id AS request_id", f"concat('{base}', id) AS url", "current_timestamp() AS requested_at", "200 AS status",
        """concat('{"thumbnail": {"source": "i', id, '"}}') AS body""",
    )
    pairs = spark.range(40_000).selectExpr(
        "id AS ord", "'e' AS entity", "'v' AS value", "IF(id % 4 > 0, '7', string(id % 300)) AS link", "'' AS image_url"
    ).repartition(16)
    for plan in split_plans(spark, [lambda: lookup.lookup_image_urls(pairs, answers), lambda: lookup.attach_thumbnails(pairs, answers)]):
        assert plan.count() == 40_000 and plan.where("image_url = 'i7'").count() == 30_000
