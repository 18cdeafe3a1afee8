"""Shared fixtures: the Spark session, test datasets and Spark configuration overrides."""

import os
from pathlib import Path

import pytest

from placeloom import build_session
from placeloom.operators.joins import BLOCK_SETTING, BROADCAST_SETTING
from tests.awkward import generate_edge_case_tables
from tests.support import Dataset, settings, write_dataset


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small():
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium():
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session", params=["medium", "awkward"])
def data(request):
    """Parametrize a test over a realistic dataset and a synthetic edge case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def with_tight_broadcasts(spark):
    """Lower the broadcast threshold so medium tables exceed it, but keys and small subsets don't."""
    conf = {BROADCAST_SETTING: "200000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, conf):
        yield


@pytest.fixture
def many_small_tasks(spark):
    """Disable partition coalescing and shrink Arrow batches to simulate large tables."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins and treat even keys with few rows as skewed."""
    conf = {
        BROADCAST_SETTING: "-1",
        BLOCK_SETTING: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        yield
