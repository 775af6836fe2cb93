import os
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables
from wattmart.plans import bootstrap
from wattmart.scratch import CHECKPOINT_DIR_KEY
from wattmart.session import build_session, settings
from wattmart.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        },
    )
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create a warehouse with all eleven tables, populating only the calendar."""
    store = Warehouse(spark, str(tmp_path / "warehouse"))
    bootstrap.create_tables(store)
    bootstrap.fill_calendar(store)
    return store


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so joins are planned as if both sides were large."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small inputs span multiple partitions, as large ones do."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
