"""Crawl bookkeeping: which stored pages can be parsed, and what to fetch per host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtables.functions import text as tx


def usable(status: Column, html: Column) -> Column:
    return F.coalesce(status.between(200, 399) & html.isNotNull(), F.lit(False))


def usable_pages(pages: DataFrame) -> DataFrame:
    """Every stored fetch with whether it can be parsed and why not.

    reason is ok, transport_error (no status), http_error (outside 200-399) or
    empty_body (a good status without HTML).
    """
    ok = usable(F.col("status"), F.col("html"))
    reason = (
        F.when(ok, F.lit("ok"))
        .when(F.col("status").isNull(), F.lit("transport_error"))
        .when(~F.col("status").between(200, 399), F.lit("http_error"))
        .otherwise(F.lit("empty_body"))
    )
    has_table = ok & F.coalesce(F.col("html").rlike("(?i)<table"), F.lit(False))
    return pages.select("page_id", "url", ok.alias("usable"), reason.alias("reason"), has_table.alias("has_table"))


def parseable_pages(pages: DataFrame) -> DataFrame:
    """Pages fit for parsing: status 200-399 with HTML.

    Written as plain comparisons (a filter drops nulls by itself), so the
    status range and the null check reach the Parquet scan.
    """
    return pages.filter(F.col("status").between(200, 399) & F.col("html").isNotNull())


def url_host(url: Column) -> Column:
    """Lower-cased host: the text after '://' up to '/', '?', '#' or the end."""
    return F.lower(F.regexp_extract(tx.strip_ws(url), r"://([^/?#]*)", 1))


def plan_page_fetches(targets: DataFrame) -> DataFrame:
    """One request per distinct target URL (compared exactly) with the page ids it serves."""
    per_url = targets.groupBy("url").agg(F.sort_array(F.collect_list("page_id")).alias("page_ids"))
    return per_url.select("url", url_host(F.col("url")).alias("host"), "page_ids")


def host_fetch_plan(fetches: DataFrame) -> DataFrame:
    """Distinct URLs per host, so each host can be throttled on its own."""
    return fetches.groupBy("host").agg(F.countDistinct("url").cast("bigint").alias("n_urls"))


def pending_page_fetches(targets: DataFrame, pages: DataFrame) -> DataFrame:
    """The target URLs without a usable stored page: never tried, or only failed.

    URLs are compared without white space around them. Carries all page ids that
    ask for the URL, the number of attempts and the status of the latest one.
    Fetching these and storing the answers leaves fewer; in the end none.
    """
    url = tx.strip_ws("url").alias("url")
    wanted = targets.groupBy(url).agg(F.sort_array(F.collect_list("page_id")).alias("page_ids"))
    tried = pages.groupBy(url).agg(
        F.max(usable(F.col("status"), F.col("html"))).alias("done"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.max_by("status", F.struct("fetched_at", "page_id")).alias("last_status"),
    )
    pending = wanted.join(tried, "url", "left").where(~F.coalesce("done", F.lit(False)))
    return pending.select("url", "page_ids", F.coalesce("n_attempts", F.lit(0)).cast("bigint").alias("n_attempts"), "last_status")
