from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from martkit.session import CHECKPOINT_DIR, ROWS_PER_SLICE, create_session
from tests.awkward import generate_edge_case_sources
from tests.support import write_sources

# Tests run thousands of tiny jobs, so fast JIT compilation matters more than highly optimized code.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a non-UTC time zone, since results must not depend on the session time zone."""
    conf = {
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = create_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small source dataset with nulls, ties, duplicates and hot keys, and return its path."""
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_sources(seed=1)
    )


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides the session configuration until the end of the test."""
    original_conf = {}

    def override_conf(conf: dict) -> None:
        for key, value in conf.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["whole keys", "sliced keys"])
def either_way(
    request: pytest.FixtureRequest, configure: Callable[[dict], None]
) -> None:
    """Run a test twice: with the default slice size, and with one small enough to split hot keys."""
    if request.param == "sliced keys":
        configure({ROWS_PER_SLICE: 7})
