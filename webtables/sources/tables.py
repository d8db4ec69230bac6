"""Declared schemas of the stored inputs and readers for them.

Reading with a declared schema skips inference and fails fast when a writer
changes a column type. Each table is one Parquet file or folder named
`<name>.parquet` under a base folder given by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CRAWL_TARGETS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

CRAWL_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

TERM_PAIRS = T.StructType(
    [
        T.StructField("ord", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("image_url", T.StringType()),
    ]
)

SUMMARY_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

ASSET_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("asset_url", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("content_length", T.StringType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("error_kind", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

STORED_OBJECTS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "crawl_targets": CRAWL_TARGETS,
    "crawl_pages": CRAWL_PAGES,
    "term_pairs": TERM_PAIRS,
    "summary_responses": SUMMARY_RESPONSES,
    "asset_responses": ASSET_RESPONSES,
    "stored_objects": STORED_OBJECTS,
}


def table_location(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(base_dir, name))


def crawl_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "crawl_targets")


def crawl_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "crawl_pages")


def term_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "term_pairs")


def summary_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "summary_responses")


def asset_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "asset_responses")


def stored_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stored_objects")


def _is_single_file(spark: SparkSession, location: str) -> bool:
    """True when `location` is one file rather than a folder of files."""
    files = spark.read.schema("x int").parquet(location).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith("/" + location.rstrip("/").rsplit("/", 1)[-1])


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one stored table as a stream of the files that arrive in it.

    A table stored as a folder streams its files; a table stored as a single
    file streams that file from its parent folder. The declared schema is used,
    as a stream cannot infer one.
    """
    location = table_location(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_single_file(spark, location):
        return reader.parquet(location)
    parent, file_name = location.rsplit("/", 1)
    return reader.option("pathGlobFilter", file_name).parquet(parent)
