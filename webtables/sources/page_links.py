"""The links of stored HTML pages, as full URLs.

A link is read where the page's tags are: markup inside comments, scripts and
styles is none. It is resolved against the URL of its page by RFC 3986. Two
spellings of a URL count as one if they differ only in white space around it,
tabs and line breaks inside, dot segments, the fragment, or the case of scheme
and host; everything else may matter to the server and stays as it is.
"""

from __future__ import annotations

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtables.sources import html_tables
from webtables.sources.html_tables import PageParser, last_attr

# Executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(html_tables)

#: Scheme, authority, path and query of a URL; what follows is the fragment.
_PARTS = re.compile(r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?", re.DOTALL)
_BREAKS = str.maketrans("", "", "\t\n\r")
_LINKS_PER_BATCH = 8192


class LinkScanner(PageParser):
    """Collects the `href` of every `<a>` of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: set[str] = set()

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            href = last_attr(attrs, "href")
            if href is not None:
                self.hrefs.add(href)


def _without_dots(path: str) -> str:
    kept: list[str] = []
    segments = path.split("/")[1:]
    for segment in segments:
        if segment == "..":
            del kept[-1:]
        elif segment != ".":
            kept.append(segment)
    if segments and segments[-1] in (".", ".."):
        kept.append("")
    return "".join(f"/{segment}" for segment in kept)


def resolve(base: str, link: str) -> str | None:
    """The web address that `link` has on the page `base`, or None if it is no http or https URL with a host."""
    scheme, authority, path, query = _PARTS.match(link.strip().translate(_BREAKS)).groups()
    if scheme is None:
        scheme, base_authority, base_path, base_query = _PARTS.match(base.strip().translate(_BREAKS)).groups()
        if authority is None:
            authority = base_authority
            if not path:
                path, query = base_path, base_query if query is None else query
            elif not path.startswith("/"):
                path = f"{base_path.rpartition('/')[0]}/{path}"
    if scheme is None or scheme.lower() not in ("http", "https"):
        return None
    user, at, host = (authority or "").rpartition("@")
    if not re.sub(r":\d*$", "", host):
        return None
    return f"{scheme.lower()}://{user}{at}{host.lower()}{_without_dots(path)}" + ("" if query is None else f"?{query}")


def page_links(url: str, html: str) -> set[str]:
    """The distinct web addresses that the page links to."""
    scanner = LinkScanner()
    scanner.feed(html)
    scanner.close()
    return {link for link in (resolve(url, href) for href in scanner.hrefs) if link is not None}


def _link_batches(batches):
    urls: list[str] = []
    links: list[str] = []

    def flush():
        return pa.record_batch({"page_url": pa.array(urls, pa.string()), "url": pa.array(links, pa.string())})

    for batch in batches:
        for url, html in zip(batch.column("url"), batch.column("html")):
            url = url.as_py() or ""
            try:
                found = page_links(url, html.as_py())
            except Exception:
                continue
            for link in found:
                urls.append(url)
                links.append(link)
                if len(links) >= _LINKS_PER_BATCH:
                    yield flush()
                    urls, links = [], []
    yield flush()


def scan_links(pages: DataFrame) -> DataFrame:
    """One row (page_url, url) for each distinct link of each page of `pages` (url, html).

    A page that the tokenizer cannot read gives none.
    """
    linking = pages.select("url", "html").where(F.col("html").rlike("(?i)<a"))
    return html_tables.map_pages(linking, _link_batches, "page_url string, url string")


def _address_batches(batches):
    for batch in batches:
        yield pa.record_batch({"url": pa.array([resolve("", url) for url in batch.column("url").to_pylist()], pa.string())})


def same_spelling(urls: DataFrame) -> DataFrame:
    """The distinct web addresses of `urls` (url), spelled as `scan_links` spells them."""
    return urls.select("url").where("url is not null").distinct().mapInArrow(_address_batches, "url string").where("url is not null").distinct()


def new_crawl_targets(pages: DataFrame, targets: DataFrame) -> DataFrame:
    """Addresses that `pages` link to and `targets` lacks, with the number of page URLs that link to each.

    Repeated links and further fetches of a page count once. An address that
    nearly every page links to is counted in parts before it is shuffled. The
    targets are counted along instead of joined, as a join would sort all links.
    """
    links = scan_links(pages).distinct().select("url", F.lit(False).alias("known"))
    both = links.unionByName(same_spelling(targets).select("url", F.lit(True).alias("known")))
    counted = both.groupBy("url").agg(F.count(F.lit(1)).alias("n_urls"), F.max("known").alias("known"))
    return counted.where("NOT known").select("url", "n_urls")
