import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from routecast.operators import skew
from routecast.session import build_session
from tests.odd_dataset import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Small inputs should span multiple partitions, and results must not depend on the time zone.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def small_groups_can_be_hot():
    """Remove the minimum hot-key size so that test keys with only dozens of rows trigger skew handling."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MIN_HOT_ROWS", 0)
        yield


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, odd_dir):
    """Create a dataset in which every table except ``saved_models`` is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for path in Path(odd_dir).iterdir():
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem == "saved_models" else table.slice(0, 0),
            data_dir / path.name,
        )
    return str(data_dir)


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
