import os
from pathlib import Path

import pytest

from rollcall.operators import components, offsets, skew
from rollcall.session import build_session
from tests.awkward import awkward_tables
from tests.builders import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "rollcall-tests",
        {
            # Retry failed tasks once to mimic cluster behavior.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with DST and a half-hour offset to catch time-zone-dependent results.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def cramped(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the large-scale code paths."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 5)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "NAMED_KEYS", 40)
    monkeypatch.setattr(components, "EDGES_PER_TASK", 40)
    monkeypatch.setattr(offsets, "OFFSETS_PER_BLOCK", 8)
