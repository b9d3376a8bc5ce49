import os
from pathlib import Path

import pytest

from flowsieve.session import build_session
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Allow two attempts per task so tests can simulate retries after executor loss.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # This zone has a DST gap at 02:00 on 10 March 2024, which must not shift flow timestamps.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory):
    """Return a directory of small synthetic tables covering the edge cases the jobs must handle."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write_tables(output_dir, schemas_from=Path(tiny_dir))
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    awkward_data.write_tables(output_dir, schemas_from=Path(tiny_dir), empty=True)
    return str(output_dir)
