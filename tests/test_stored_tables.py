"""Jobs over the stored sample tables, checked against independent DuckDB statements."""

import os

import pytest

from tests.compare import diff, duck_connection, duck_rows, spark_rows
from webtables.operators import clean
from webtables.plans import jobs, pipelines
from webtables.sources import tables
from webtables.plans.oracle_sql import ORACLE_SQL, PAGE_PAIR_SQL


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_statement(spark, base_dir, name):
    got = spark_rows(getattr(jobs, name)(spark, base_dir))
    want = duck_rows(duck_connection(base_dir), ORACLE_SQL[name])
    assert got == want, diff(got, want)


@pytest.fixture(scope="module")
def page_pairs(spark, base_dir):
    """The extracted pairs, whose rules `test_extract` and `test_extract_model` test."""
    return jobs.extract_pairs(spark, base_dir).toArrow()


@pytest.mark.parametrize("name", sorted(PAGE_PAIR_SQL))
def test_page_job_matches_statement(spark, base_dir, page_pairs, name):
    got = spark_rows(getattr(jobs, name)(spark, base_dir))
    con = duck_connection(base_dir)
    con.register("raw_pairs", page_pairs)
    want = duck_rows(con, PAGE_PAIR_SQL[name])
    assert got == want, diff(got, want)


def test_funnel_is_consistent(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    f = jobs.pages_funnel_stats(spark, base).first()
    assert f["n_pages"] >= f["n_usable"] > 0
    assert f["n_raw_pairs"] >= f["n_valid"] >= f["n_duplicates"]
    assert f["n_raw_pairs"] == jobs.extract_pairs(spark, base).count()
    assert f["n_profiles"] == jobs.catalog_from_pages(spark, base).count()
    raw = pipelines.with_source_order(pipelines.extract_pairs(tables.crawl_pages(spark, base)))
    valid = clean.validate_pairs(raw)
    assert f["n_valid"] == valid.count()
    assert f["n_duplicates"] == valid.count() - clean.dedupe_pairs(valid).count()
    assert f["n_tables"] == jobs.select_tables(spark, base).count()


def test_approx_distinct_within_bound(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    a = jobs.approx_distinct_terms(spark, base).first()
    s = jobs.processing_stats(spark, base).first()
    assert abs(a["n_entities"] - s["unique_entities"]) <= 0.05 * s["unique_entities"]
    assert abs(a["n_values"] - s["unique_values"]) <= 0.05 * s["unique_values"]


def test_extract_stream_equals_batch_extraction(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = spark_rows(jobs.extract_pairs_stream(spark, base))
    want = spark_rows(jobs.extract_pairs(spark, base))
    assert got == want, diff(got, want)


def test_merged_manifest_is_idempotent_and_per_source(spark, data_root):
    small, base = os.path.join(data_root, "sf0.001"), os.path.join(data_root, "sf0.01")
    jobs.merge_asset_manifest(spark, small).count()
    first = spark_rows(jobs.merge_asset_manifest(spark, base))
    again = spark_rows(jobs.merge_asset_manifest(spark, base))
    manifest = spark_rows(jobs.download_manifest(spark, base))
    assert first == again == manifest, diff(first, manifest)


def test_invariants_on_stored_tables(spark, base_dir):
    stats = jobs.download_stats(spark, base_dir).first()
    assert stats["attempted"] == stats["successful"] + stats["failed"] + stats["skipped"]
    n_pairs = tables.term_pairs(spark, base_dir).count()
    n_processed = jobs.process_pairs(spark, base_dir).count()
    assert jobs.attach_download_results(spark, base_dir).count() == n_processed
    assert jobs.lookup_image_urls(spark, base_dir).count() == n_pairs
    assert jobs.attach_thumbnails(spark, base_dir).count() == n_pairs
    funnel = jobs.processing_stats(spark, base_dir).first()
    assert funnel["valid_entries"] == n_processed + funnel["duplicate_entries"]
    assert jobs.validate_pairs(spark, base_dir).count() + jobs.rejected_pairs(spark, base_dir).count() == n_pairs
    assert sum(r["n_pairs"] for r in jobs.rejection_summary(spark, base_dir).collect()) == n_pairs - funnel["valid_entries"]


def test_unfinished_runs_are_passed_over(tmp_path):
    from webtables.session import latest_run

    for name, finished in (("run-1", True), ("run-2", True), ("run-3", False)):
        (tmp_path / name).mkdir()
        if finished:
            (tmp_path / name / "_SUCCESS").touch()
    assert latest_run(str(tmp_path)) == f"{tmp_path}/run-2"
    assert latest_run(str(tmp_path / "run-1")) is None
