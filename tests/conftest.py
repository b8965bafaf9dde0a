"""Shared pytest fixtures."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from scentboard.session import build_session
from tests.support.settings import as_on_a_cluster, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the input tables at several scale factors."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def scratch_tables(spark):
    """Return a function listing the entries the test has left in the checkpoint directory."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    return lambda: sorted(
        path.name for path in set(checkpoint_dir.iterdir()) - existing_paths
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def like_a_cluster(spark):
    """Run one test inside the ``as_on_a_cluster`` context."""
    with as_on_a_cluster(spark):
        yield
