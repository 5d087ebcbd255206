import os

import pytest
from hypothesis import HealthCheck, settings

from duesbook.runtime import build_session
from duesbook.settings import (
    BROADCAST_MAX_BYTES,
    HOT_KEY_MIN_ROWS,
    HOT_KEY_SAMPLE_FRACTION,
)
from tests.support.books import make_edge_case_tables, make_skewed_tables
from tests.support.results import QueryResultCache
from tests.support.rows import write_tables

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    local_conf = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "8g",
        # Thousands of tiny jobs gain nothing from the optimising JIT compiler, which would double their CPU time.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        # Lets all sessions and streams share their generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("duesbook-tests", local_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """A session that mimics large-table plans by disabling automatic broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """A session with thresholds low enough to salt and split hot keys and shuffle the fees, even on tiny tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for setting, value in {
        HOT_KEY_SAMPLE_FRACTION: 1,
        HOT_KEY_MIN_ROWS: 2,
        BROADCAST_MAX_BYTES: 0,
    }.items():
        session.conf.set(setting.name, value)
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Map each test dataset name to its directory of tables."""
    data_dir = os.environ["TEST_DATA_DIR"]
    generated_dir = tmp_path_factory.mktemp("tables")
    return {
        "small": f"{data_dir}/sf0.001",
        "medium": f"{data_dir}/sf0.01",
        "awkward": write_tables(
            generated_dir / "awkward", **make_edge_case_tables(seed=0)
        ),
        "lopsided": write_tables(
            generated_dir / "lopsided", parts=3, **make_skewed_tables(seed=4)
        ),
        "empty": write_tables(generated_dir / "empty"),
    }


@pytest.fixture(scope="session")
def result_of(spark, cramped_spark, folders):
    cache = QueryResultCache(
        folders, sessions=dict.fromkeys(folders, spark) | {"lopsided": cramped_spark}
    )
    yield cache
    cache.close()


@pytest.fixture(scope="session", autouse=True)
def start_queries_ahead(request):
    """Prefetch query results for the selected tests marked ``ahead`` while the other tests run."""
    for item in request.session.items:
        if item.get_closest_marker("ahead"):
            request.getfixturevalue("result_of").prefetch(
                **item.callspec.params, urgent=False
            )


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: item.get_closest_marker("ahead") is not None)
