import os
from pathlib import Path

import pytest

from retailflow.session import build_session
from retailflow.sources.dataset import Dataset
from retailflow.sources.scratch import SHARED_FOLDER_SETTING
from tests.support import shop
from tests.support.awkward import EdgeCaseShopGenerator

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        "local[*]",
        {
            "spark.driver.memory": "8g",
            # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Far from UTC and with daylight saving, to verify that no job depends on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def watched_spark(spark, tmp_path_factory):
    """Return a Spark session with an isolated scratch directory."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path_factory.mktemp("scratch")))
    return session


@pytest.fixture
def scratch_in_use(watched_spark):
    """Return a function that lists the name prefixes of `watched_spark`'s scratch folders."""
    root = Path(watched_spark.conf.get(SHARED_FOLDER_SETTING))
    return lambda: sorted(folder.name.rpartition("-")[0] for folder in root.iterdir())


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the datasets")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop_dir(data_root) -> str:
    """Return the path to a realistic dataset of about 10,000 events."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    """Return the path to the shop dataset at ten times the scale of `shop_dir`."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return EdgeCaseShopGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables) -> str:
    return shop.write_dataset(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return shop.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def datasets(shop_dir, awkward_dir, empty_dir) -> list[str]:
    return [shop_dir, awkward_dir, empty_dir]


@pytest.fixture
def dataset_of(spark, tmp_path_factory):
    """Return a factory that builds a dataset from events landed in the given order."""

    def create_dataset(*events: dict) -> Dataset:
        rows = shop.landed(events)
        folder = shop.write_dataset(
            tmp_path_factory.mktemp("dataset"),
            purchases=[row for row in rows if "payment" in row],
            user_activity=[row for row in rows if "payment" not in row],
        )
        return Dataset(spark, folder)

    return create_dataset
