"""A stored catalog that follows the pages: what a newer fetch drops goes, what it adds comes in.

Under the catalog's folder lie

- `fetches/batch=<n>`: the fetches that micro-batch n made current (url, fetched_at, page_id);
- `pairs/batch=<n>`: the valid pairs of those fetches, so no page is parsed again;
- `catalog/batch=<n>`: the whole catalog after the micro-batch.

A micro-batch works out anew only the names that its pages state or have stopped stating, and
takes all other profiles over. Each part is written once per batch. A batch that is
repeated after a failure goes on from the parts that are finished, so no page is lost or
counted twice, and order of arrival does not matter.
"""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from webtables.config import DEFAULT, Params
from webtables.operators import clean, crawl, profiles
from webtables.operators.catalog import name_of
from webtables.plans import pipelines
from webtables.session import stage_table, unfinished

FETCHES = "url string, fetched_at timestamp, page_id bigint"
PAIRS = "page_id bigint, table_idx int, row_idx int, value_idx int, entity string, value string, link string, name string"
CATALOG = "entity string, value_list array<string>, value_count bigint, link string"


def _before(spark: SparkSession, path: str, schema: str, batch: int) -> DataFrame:
    """The rows that micro-batches before `batch` wrote to `path`."""
    stage_table(spark, f"{path}/batch=-1", lambda: spark.createDataFrame([], schema))
    return spark.read.schema(f"{schema}, batch bigint").parquet(path).where(F.col("batch") < batch).drop("batch")


def _latest(fetches: DataFrame) -> DataFrame:
    """The current fetch of each URL: the latest, ties by larger page id."""
    return fetches.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("latest"))


def _profiles(pairs: DataFrame, params: Params) -> DataFrame:
    processed = clean.process_pairs(pipelines.with_source_order(pairs), params)
    return profiles.entity_profiles(processed).select("entity", "value_list", "value_count", "link")


def update_catalog(batch: DataFrame, number: int, path: str, params: Params = DEFAULT) -> None:
    """Take the pages of micro-batch `number` into the catalog at `path`."""
    spark = batch.sparkSession
    pages = crawl.parseable_pages(batch)
    known = _before(spark, f"{path}/fetches", FETCHES, number)
    stated = _before(spark, f"{path}/pairs", PAIRS, number)

    def newer() -> DataFrame:
        # An older fetch that arrives late loses against the one already known.
        before = _latest(known).withColumnRenamed("latest", "known")
        arrived = _latest(pages).join(before, "url", "left").where("known IS NULL OR latest > known")
        return arrived.select("url", "latest.fetched_at", "latest.page_id")

    fresh = stage_table(spark, f"{path}/fetches/batch={number}", newer)

    def parsed() -> DataFrame:
        # Parsing costs far more than moving a page, so only pages that count are parsed.
        pairs = pipelines.extract_pairs(pages.join(fresh.select("page_id"), "page_id", "left_semi"), params)
        return clean.validate_pairs(pairs, params).withColumn("name", name_of("entity"))

    added = stage_table(spark, f"{path}/pairs/batch={number}", parsed)

    def updated() -> DataFrame:
        replaced = _latest(known).join(fresh.select("url"), "url", "left_semi").select("latest.page_id")
        dropped = stated.join(replaced, "page_id", "left_semi")
        names = added.select("name").union(dropped.select("name")).distinct()
        current = _latest(known.unionByName(fresh)).select("latest.page_id")
        pairs = stated.unionByName(added).join(names, "name", "left_semi").join(current, "page_id", "left_semi")
        kept = read_catalog(spark, path, number).withColumn("name", name_of("entity")).join(names, "name", "left_anti")
        return kept.drop("name").unionByName(_profiles(pairs, params))

    stage_table(spark, f"{path}/catalog/batch={number}", updated)


def read_catalog(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The catalog after the latest finished micro-batch (`before` a given one)."""
    fs, folder = pafs.FileSystem.from_uri(f"{path}/catalog")
    entries = fs.get_file_info(pafs.FileSelector(folder, allow_not_found=True))
    batches = sorted((int(e.base_name.removeprefix("batch=")) for e in entries if e.base_name.startswith("batch=")), reverse=True)
    for batch in batches:
        if (before is None or batch < before) and not unfinished(f"{path}/catalog/batch={batch}"):
            return spark.read.schema(CATALOG).parquet(f"{path}/catalog/batch={batch}")
    return spark.createDataFrame([], CATALOG)


def current_catalog_stream(
    pages: DataFrame, path: str, checkpoint: str, params: Params = DEFAULT, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the catalog at `path` equal to what the latest fetches of arriving `pages` say.

    Of the catalogs that this run has written, the last two are kept: readers may still use the one before.
    """
    written: list[str] = []

    def take(batch: DataFrame, number: int) -> None:
        target = f"{path}/catalog/batch={number}"
        new = unfinished(target)
        update_catalog(batch, number, path, params)
        if new:
            written.append(target)
        while len(written) > 2:
            fs, folder = pafs.FileSystem.from_uri(written.pop(0))
            fs.delete_dir(folder)

    stream = pages.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    return stream.trigger(**(trigger or {"availableNow": True})).start()
