import os

import pytest

from tablesync.operators import changes, skew
from tablesync.session import session_builder
from tests.rough_data import generate_fuzz_tables
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that retries failed tasks once, using a non-UTC time zone to catch time zone dependencies."""
    session = (
        session_builder()
        .master("local[*, 2]")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples_root):
    return os.path.join(samples_root, "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples_root):
    return os.path.join(samples_root, "sf0.1")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("rough"), **generate_fuzz_tables(seed=1)
    )


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the size thresholds so that small datasets exercise the code paths for hot keys and large inputs."""
    monkeypatch.setattr(changes, "MAX_BROADCAST_KEYS", 3)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 12)
    monkeypatch.setattr(skew, "COPIES_PER_CHUNK", 3)
    monkeypatch.setattr(skew, "FILTER_BITS", 128)
