import os
from pathlib import Path

import pytest

from leafline.session import session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("leafline-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", tmp_path_factory.mktemp("shared").as_uri())
        .config("spark.ui.showConsoleProgress", "false")
        # Deliberately too small to hold the largest test image fully in memory.
        .config("spark.driver.memory", "1800m")
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    """Provide the path to the standard dataset and, if available, its variant with nulls and duplicates."""
    dataset_dir = data_root / request.param
    if request.param == "odd" and not dataset_dir.is_dir():
        pytest.skip("The test data has no odd copy")
    return str(dataset_dir)


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark session options for the duration of one test."""
    original_options = {}

    def configure(options):
        for key, value in options.items():
            original_options.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield configure
    for key, value in original_options.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configured):
    """Disable partition coalescing and automatic broadcast joins so small inputs shuffle like large ones."""
    configured(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
