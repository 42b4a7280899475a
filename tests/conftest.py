"""Shared fixtures for the Spark session, data directories and configuration."""

import logging
import os
import sys
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from cashtide.operators.skew import SLICE_ROWS_OPTION
from cashtide.session import build_session
from cashtide.sources.store import CHECKPOINT_DIR, Store
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    options = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # On tiny tables, much of the runtime is spent rendering plans and spawning Hadoop's per-file subprocesses.
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.extraJavaOptions": (
            "-Djdk.lang.Process.launchMechanism=VFORK"
            if sys.platform == "linux"
            else ""
        ),
    }
    session = build_session(options)
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(autouse=True)
def quiet_log(caplog) -> None:
    """Reset the log level to WARNING, since the CLI increases verbosity."""
    caplog.set_level(logging.WARNING, "cashtide")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a setter for session options and restore the original values after the test."""
    original_values = {}

    def set_option(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_option
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_slices(configure) -> None:
    """Lower the skew threshold to 50 rows per group so that small tables exercise the hot-key code paths."""
    configure(SLICE_ROWS_OPTION, 50)
