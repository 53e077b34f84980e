from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from streetdues.session import build_session
from streetdues.sources.folders import Folder
from streetdues.sources.scratch import get_scratch_root
from streetdues.sources.warehouse import Warehouse
from tests.awkward import write_empty_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            # Use highly compressed map statuses so shuffle size estimates are as coarse as on a large cluster.
            "spark.shuffle.minNumPartitionsToHighlyCompress": "16",
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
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
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex[:8]}_"
    )


@pytest.fixture
def new_scratch(spark):
    """Return a function that lists directories created in the shared scratch space since the test started."""
    scratch_dir = Folder(spark, f"{get_scratch_root(spark)}/streetdues")
    existing_dirs = set(scratch_dir.children())
    return lambda: set(scratch_dir.children()) - existing_dirs


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
