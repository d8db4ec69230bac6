import datetime as dt

from tests.conftest import pairs_df
from webtables.operators import assets, clean, lookup
from webtables.plans import pipelines
from webtables.sources import tables

RESP = (
    "response_id bigint, asset_url string, host string, status int, content_type string, content_length string, "
    "n_bytes bigint, error_kind string, error string, received_at timestamp"
)
T0 = dt.datetime(2026, 3, 1)
MAX = 15_728_640


def responses(spark, rows):
    return spark.createDataFrame(
        [(i, url, "h", st, ct, cl, nb, ek, None, T0 + dt.timedelta(seconds=s)) for i, (url, s, st, ct, cl, nb, ek) in enumerate(rows)],
        RESP,
    )


def test_download_reasons(spark):
    rows = [
        ("ok", 0, 200, "image/png", "10", MAX, None),
        ("big_body", 0, 200, "image/png", None, MAX + 1, None),
        ("empty", 0, 200, "image/png", "", 0, None),
        ("html", 0, 200, "text/html", "10", 10, None),
        ("timeout", 0, None, None, None, None, "timeout"),
        ("refused", 0, None, None, None, None, "connection"),
        ("gone", 0, 404, "image/png", "10", 10, None),
        ("abc", 0, 200, "IMAGE/PNG", "abc", 10, None),
        ("float", 0, 200, "image/png", "12.5", 10, None),
        ("declared", 0, 200, "image/png", str(MAX + 1), 10, None),
        ("exact", 0, 200, "image/jpeg", str(MAX), MAX, None),
        ("disk", 0, 200, "image/png", "10", 10, "storage"),
        ("space", 0, 200, " image/png", "10", 10, None),
        ("nulltype", 0, 200, None, "10", 10, None),
        ("nobytes", 0, 200, "image/png", None, None, None),
    ]
    got = {r["asset_url"]: (r["outcome"], r["reason"]) for r in assets.classify_downloads(responses(spark, rows)).collect()}
    assert got == {
        "ok": ("successful", "ok"), "big_body": ("failed", "body_too_large"), "empty": ("failed", "empty"),
        "html": ("failed", "not_image"), "timeout": ("failed", "timeout"), "refused": ("failed", "request_error"),
        "gone": ("failed", "request_error"), "abc": ("failed", "unexpected"), "float": ("failed", "unexpected"),
        "declared": ("failed", "declared_too_large"), "exact": ("successful", "ok"), "disk": ("failed", "storage_error"),
        "space": ("failed", "not_image"), "nulltype": ("failed", "not_image"), "nobytes": ("failed", "empty"),
    }


def test_redelivered_responses_count_once(spark):
    df = responses(spark, [("a", 0, 200, "image/png", "1", 1, None)])
    twice = df.unionByName(df)
    assert assets.classify_downloads(twice).count() == 1


def test_plan_manifest_and_results(spark):
    pairs = pairs_df(spark, [
        ("Red Fox", "vulpine", None, "https://img.test/fox.PNG?x=1"),
        ("Red Fox", "sly", None, "https://img.test/fox.PNG?x=1"),
        ("Lion", "leonine", None, None),
        ("Cat", "feline", None, ""),
        ("Dog", "canine", None, "https://img.test/dog.gif"),
    ])
    processed = clean.process_pairs(pairs)
    paths = {r["ord"]: r for r in assets.plan_asset_paths(processed).collect()}
    assert paths[0]["file_name"] == "red_fox_image.png" and paths[0]["path"] == paths[1]["path"]
    assert paths[2]["asset_url"] == "http://files.commons.test/wiki/File:Lion.jpg"
    assert paths[2]["path"].startswith("assets/") and paths[2]["path"].endswith("_lion_image.jpg")
    stored = spark.createDataFrame(
        [(paths[2]["path"], 5, T0), (paths[3]["path"], 0, T0)], "path string, n_bytes bigint, modified_at timestamp"
    )
    plan = {r["path"]: r for r in assets.plan_asset_downloads(processed, stored).collect()}
    assert len(plan) == 4
    assert plan[paths[0]["path"]]["n_pairs"] == 2
    assert plan[paths[2]["path"]]["status"] == "skipped" and plan[paths[3]["path"]]["status"] == "pending"
    resp = responses(spark, [
        ("https://img.test/fox.PNG?x=1", 0, 500, None, None, None, None),
        ("https://img.test/fox.PNG?x=1", 9, 200, "image/png", "3", 3, None),
        ("https://img.test/dog.gif", 0, 200, "text/html", None, 3, None),
    ])
    manifest = assets.download_manifest(assets.plan_asset_downloads(processed, stored), resp)
    m = {r["path"]: (r["outcome"], r["reason"], r["n_bytes"]) for r in manifest.collect()}
    assert m == {
        paths[0]["path"]: ("successful", "ok", 3),
        paths[2]["path"]: ("skipped", "exists", 5),
        paths[4]["path"]: ("failed", "not_image", None),
    }
    stats = assets.download_stats(manifest).first().asDict()
    assert stats == {"attempted": 3, "successful": 1, "failed": 1, "skipped": 1}
    res = {r["ord"]: r for r in assets.attach_download_results(assets.plan_asset_paths(processed), manifest).collect()}
    assert len(res) == 5
    assert res[0]["local_image_path"] == res[1]["local_image_path"] == paths[0]["path"]
    assert res[3]["download_status"] is None and res[3]["download_success"] is None and res[3]["has_image"] is False
    assert res[4]["download_success"] is False and res[2]["download_success"] is True


def test_merge_manifest_is_an_upsert(spark):
    cols = "path string, asset_url string, outcome string, reason string, n_bytes bigint"
    prior = spark.createDataFrame([("a", "u", "failed", "timeout", None), ("b", "u", "successful", "ok", 4)], cols)
    new = spark.createDataFrame([("a", "u", "successful", "ok", 9)], cols)
    once = sorted(map(tuple, assets.merge_asset_manifest(prior, new).collect()))
    twice = sorted(map(tuple, assets.merge_asset_manifest(assets.merge_asset_manifest(prior, new), new).collect()))
    assert once == twice == [("a", "u", "successful", "ok", 9), ("b", "u", "successful", "ok", 4)]


def test_empty_assets(spark):
    stored = spark.createDataFrame(
        [("assets/aa/x_image.jpg", 0, T0), ("assets/aa/y_image.jpg.incomplete", 0, T0), ("assets/aa/z.txt", 0, T0),
         ("assets/aa/w_image.png", 3, T0), ("x_image.d/readme", 0, T0)],
        "path string, n_bytes bigint, modified_at timestamp",
    )
    got = sorted(r["path"] for r in assets.find_empty_assets(stored).collect())
    assert got == ["assets/aa/x_image.jpg", "assets/aa/y_image.jpg.incomplete"]


def test_fallback_turned_off_plans_only_own_urls(spark):
    from webtables.config import Params
    from webtables.operators import clean

    pairs = pairs_df(spark, [("Fox", "vulpine", None, "http://img.test/fox.png"), ("Owl", "strigine", None, None)])
    processed = clean.process_pairs(pairs)
    empty_store = spark.createDataFrame([], "path string, n_bytes bigint")
    on = assets.plan_asset_downloads(processed, empty_store)
    off = assets.plan_asset_downloads(processed, empty_store, Params(fallback_template=None))
    assert on.count() == 2
    assert [r["asset_url"] for r in off.collect()] == ["http://img.test/fox.png"]


def test_catalog_takes_looked_up_and_downloaded_images(spark):
    # Made-up pairs: one brings its image, one gets it from the lookup, one download fails.
    pairs = pairs_df(spark, [
        ("Red Fox", "vulpine", "Fox", "https://img.test/fox.png"),
        ("Lion", "leonine", "Lion", None),
        ("Cat", "feline", None, "https://img.test/cat.png"),
    ])
    found = '{"thumbnail": {"source": "https://img.test/lion.png"}}'
    urls = {r["link"]: r["lookup_url"] for r in lookup.build_lookup_requests(pairs).collect()}
    replies = spark.createDataFrame([(1, urls["Lion"], T0, 200, found, None), (2, urls["Fox"], T0, 200, found, None)], tables.SUMMARY_RESPONSES)
    answers = responses(spark, [
        ("https://img.test/fox.png", 0, 200, "image/png", "9", 9, None),
        ("https://img.test/lion.png", 0, 200, "image/png", "9", 9, None),
        ("https://img.test/cat.png", 0, 404, None, None, None, None),
    ])
    nothing = spark.createDataFrame([], tables.STORED_OBJECTS)
    got = {r["entity"]: r for r in pipelines.catalog_with_images(pairs, replies, nothing, answers).collect()}
    assert {e: r["image_url"] for e, r in got.items()} == {
        "Red Fox": "https://img.test/fox.png", "Lion": "https://img.test/lion.png", "Cat": "https://img.test/cat.png",
    }
    assert {e for e, r in got.items() if r["has_image"]} == {"Red Fox", "Lion"}
    assert got["Lion"]["image_path"].endswith("lion_image.png") and got["Cat"]["image_path"] is None
