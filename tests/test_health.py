"""Rejection breakdown, per-host download health and the lookup retry list on small made-up logs."""

import datetime as dt

from tests.conftest import pairs_df
from webtables.operators import assets, clean, lookup
from webtables.sources import tables


def test_rejection_summary_counts_first_failing_check(spark):
    rows = [("Fox", "vulpine"), (None, "x"), ("Fox", "Fox"), ("See also", "lupine"), ("Wolf", "—"), ("Wolf", "N/A"), ("", "")]
    got = {r["reject_reason"]: (r["n_pairs"], r["n_entities"]) for r in clean.rejection_summary(pairs_df(spark, rows)).collect()}
    assert got == {"missing_field": (2, 1), "same_text": (1, 1), "bad_entity": (1, 1), "bad_value": (2, 1)}


def test_host_health_counts_each_response_once(spark):
    t = dt.datetime(2026, 4, 1)
    row = lambda i, host, status, ctype, length, n, kind: (i, f"https://{host}/{i}.png", host, status, ctype, length, n, kind, None, t)
    rows = [
        row(1, "IMG.test", 200, "image/png", "10", 10, None),
        row(1, "IMG.test", 200, "image/png", "10", 10, None),
        row(2, "img.test", None, None, None, None, "timeout"),
        row(3, "img.test", 200, "text/html", None, 5, None),
        row(4, "big.test", 200, "image/png", "99999999", 5, None),
    ]
    df = spark.createDataFrame(rows, tables.ASSET_RESPONSES)
    got = {r["host"]: r for r in assets.host_download_health(df).collect()}
    assert got["img.test"]["n_responses"] == 3 and got["img.test"]["n_successful"] == 1
    assert got["img.test"]["n_timeouts"] == 1 and got["img.test"]["n_not_image"] == 1
    assert str(got["img.test"]["failure_rate"]) == "0.6667"
    assert got["big.test"]["n_too_large"] == 1 and str(got["big.test"]["failure_rate"]) == "1.0000"


def test_retry_list_uses_latest_reply(spark):
    t = dt.datetime(2026, 3, 1)
    h = dt.timedelta(hours=1)
    rows = [
        (1, "u/a", t, 503, None, None), (2, "u/a", t + h, 200, "{}", None),   # recovered
        (3, "u/b", t, 200, "{}", None), (4, "u/b", t + h, 429, None, None),   # busy last
        (5, "u/c", t, None, None, "reset"),                                    # never answered
        (6, "u/d", t, 404, None, None),                                        # final answer
    ]
    df = spark.createDataFrame(rows, tables.SUMMARY_RESPONSES)
    got = {r["url"]: (r["latest_request_id"], r["n_requests"]) for r in lookup.lookup_retry_list(df).collect()}
    assert got == {"u/b": (4, 2), "u/c": (5, 1)}
