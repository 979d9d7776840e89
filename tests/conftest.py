"""Shared fixtures: a single SparkSession and the test data directories."""

import os
from pathlib import Path

import pytest

from candleflow.session import build_session
from tests.awkward_tables import write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "candleflow-tests",
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            # Use only the C1 JIT compiler, which is faster for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A half-hour offset and DST expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(data_root, tmp_path_factory) -> dict[str, Path]:
    generated_dirs = {
        name: tmp_path_factory.mktemp(name) for name in ("awkward", "empty")
    }
    for name, output_dir in generated_dirs.items():
        write_tables(output_dir, empty=name == "empty")
    return {"captured": data_root / "sf0.01", **generated_dirs}


@pytest.fixture(params=["captured", "awkward", "empty"])
def data_dir(request, data_dirs) -> Path:
    """Parametrize a test over the captured, edge-case and empty data directories."""
    return data_dirs[request.param]
