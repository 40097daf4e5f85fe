from contextlib import contextmanager
from itertools import count

import pytest

from tests import datasets, support
from tests.support import get_data_dir, write_dataset
from tillbook.session import build_session
from tillbook.sources.warehouse import Warehouse

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST to expose time-zone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Compilation dominates thousands of tiny jobs, so use a fast JIT and cache codegen.
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.buffer.pageSize": "2m",
            # Each local file spawns a subprocess, so skip checksum files and _SUCCESS markers.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with support.as_if_large(spark):
        yield


@pytest.fixture
def scalable_plans_only(spark):
    with support.scalable_plans_only(spark):
        yield


@pytest.fixture
def stopped_before_commit(monkeypatch):
    """Return a context manager that fails a job after it writes its data but before it commits."""

    def fail_commit(*_):
        raise InterruptedError("stopped for the test")

    @contextmanager
    def inject_commit_failure():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr("tillbook.sources.files.Folder.publish_text", fail_commit)
            yield

    return inject_commit_failure


@pytest.fixture
def make_folder(tmp_path):
    """Return a factory that writes a dataset from rows by table name, overriding any base tables."""
    counter = count()
    return lambda base=None, **tables: write_dataset(
        tmp_path / f"tables{next(counter)}", (base or {}) | tables
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def hand_checked(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("hand_checked"), datasets.HAND_CHECKED_TABLES
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), datasets.awkward(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def realistic():
    return get_data_dir("sf0.01")
