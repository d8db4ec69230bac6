import os
import tempfile

import pytest

from webtables.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="webtables-test-")
    session = build_session(
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.webtables.output.dir": os.path.join(scratch, "tables"),
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


PAIR_SCHEMA = "ord bigint, entity string, value string, link string, image_url string"


def pairs_df(spark, rows):
    """Pairs numbered in the order given."""
    return spark.createDataFrame(
        [(i, *(list(r) + [None] * (4 - len(r)))) for i, r in enumerate(rows)], PAIR_SCHEMA
    )


def pages_df(spark, pages):
    return spark.createDataFrame(
        [(i, f"https://wiki.test/p{i}", 200, html) for i, html in enumerate(pages)],
        "page_id bigint, url string, status int, html string",
    )


def split_plans(spark, jobs):
    """The results of `jobs`, each of which must split a hot key of a join, with thresholds as low as the test's tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        for job in jobs:
            df = job()
            df.collect()
            assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
            yield df
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)
