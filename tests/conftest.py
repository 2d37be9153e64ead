import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests import made_up
from tillhouse.session import build_session
from tillhouse.storage.scratch import CHECKPOINT_SETTING
from tillhouse.storage.warehouse import Warehouse

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            **TEST_SETTINGS,
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_at_scale(settings):
    """Disable auto-broadcast joins and partition coalescing so small tables are planned like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def broadcast_joins(monkeypatch) -> list[str]:
    """Capture the broadcast joins planned for every Parquet write in the test, including intermediate results."""
    joins = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plan_lines = (
            writer._df._jdf.queryExecution().sparkPlan().toString().splitlines()
        )
        joins.extend(line for line in plan_lines if "Broadcast" in line)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return joins


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write in the test, including intermediate results."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def in_process_database(spark, tmp_path_factory) -> str:
    """Return the JDBC URL of an in-memory Derby database embedded in the Spark JVM."""
    log_file = tmp_path_factory.mktemp("derby") / "derby.log"
    spark.sparkContext._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(log_file)
    )
    return "jdbc:derby:memory:tests;create=true"


def _data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("messy"), **made_up.generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))
