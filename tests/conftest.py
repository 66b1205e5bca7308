import os

import pytest
from pyspark.sql import SparkSession

from tests.support import write_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Codegen dominates runtime on small tables; these settings let Spark reuse compiled code.
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_folder(name):
    """Return the path of a sample dataset under TEST_DATA_DIR."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tables():
    """Directory of the default sample tables."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny_tables():
    """Directory of sample tables with a tenth of the default row count."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def large_tables():
    """Directory of sample tables with ten times the default row count."""
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def rough_tables(tiny_tables, tmp_path_factory):
    """Tiny tables with extra missing values, infinities and bad labels, shuffled over 3 files."""
    dirty_dir = tmp_path_factory.mktemp("rough")
    write_dirty_tables(tiny_tables, dirty_dir)
    return str(dirty_dir)


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_slices(set_conf):
    """Disable AQE partition coalescing so that small datasets still span several partitions."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
