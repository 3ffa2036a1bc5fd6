import logging
import os
from pathlib import Path

import pytest

from tests import awkward
from tests.support import session_settings, write_tables
from vasculum.session import get_or_create_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The same query plans run against several datasets, so keep their generated code cached.
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    session = get_or_create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return awkward.tables(seed=1)


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory, awkward_rows) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small inputs stay spread across shuffle partitions, as large ones would."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def reported(caplog):
    """Return a function that looks up the metrics most recently logged by a job."""
    caplog.set_level(logging.INFO, "vasculum")
    return lambda job: [
        record.figures
        for record in caplog.records
        if getattr(record, "job", None) == job
    ][-1]
