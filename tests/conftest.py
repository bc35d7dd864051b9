import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests import awkward_shop
from tests.support import (
    LARGE_SCALE_CONF,
    SAMPLE_DATE,
    assert_scalable_plan,
    write_data_dir,
)
from tillworks.functions.dates import RUN_DATE_ENV_VAR
from tillworks.session import get_or_create_session


@pytest.fixture(scope="session", autouse=True)
def sample_date():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(RUN_DATE_ENV_VAR, SAMPLE_DATE.isoformat())
        yield


@pytest.fixture(scope="session", autouse=True)
def scalable_writes():
    """Check the query plan of every DataFrame a test writes, since the plan is lost once the data is read back."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert_scalable_plan(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Denver",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Checksum files double the cost of every small write to local disk.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        # Otherwise each of the many small state stores preallocates tens of megabytes of disk.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
        "spark.driver.memory": "6g",
        # Test runs are too short to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = get_or_create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("awkward"), awkward_shop.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides: dict):
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def split_hot_keys(settings):
    """Lower the per-task row limit so that small tables exercise the large-scale code paths."""
    with settings(LARGE_SCALE_CONF):
        yield
