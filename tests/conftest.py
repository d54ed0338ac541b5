import os
from itertools import takewhile
from pathlib import Path

import pytest

from reelkin import settings
from reelkin.session import build_session
from tests import datasets

# Thresholds low enough that a few dozen rows exercise every large-data code path.
LOW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    settings.BROADCAST_ROWS.key: "0",
    settings.MODEL_CELLS.key: "0",
    settings.JOIN_TILE_ROWS.key: "4",
    settings.SCORE_TILE_ROWS.key: "16",
    settings.TASK_ROWS.key: "40",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.crossJoin.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tight_limits(configure):
    configure(LOW_THRESHOLD_CONF)


@pytest.fixture(params=["within limits", "beyond limits"])
def both_strategies(request, configure):
    if request.param == "beyond limits":
        configure(LOW_THRESHOLD_CONF)


@pytest.fixture
def executed_plans(spark):
    """Return a function that gets the physical plans of the test's queries, including writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(i) for i in reversed(range(executions.size())))

    baseline_id = next((execution.executionId() for execution in iter_executions()), -1)

    def get_plans():
        new_executions = takewhile(
            lambda execution: execution.executionId() > baseline_id, iter_executions()
        )
        plans = "\n".join(
            execution.physicalPlanDescription() for execution in new_executions
        )
        assert plans, "No query has run."
        return plans

    return get_plans


def get_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return datasets.write_tables(
        tmp_path_factory.mktemp("odd"), **datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def unrated_dir(tmp_path_factory):
    return datasets.write_tables(
        tmp_path_factory.mktemp("unrated"),
        **datasets.make_tables_without_valid_ratings(),
    )
