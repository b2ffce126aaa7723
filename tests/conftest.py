import contextlib
import itertools
import os

import pytest

from blotter.session import build_session
from blotter.sources import versioned
from tests import tables
from tests.helpers import settings


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture(scope="session")
def spark():
    # Use a DST time zone to verify that wall-clock results do not depend on the session time zone.
    session = build_session(
        "blotter-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
            # The suite runs thousands of tiny jobs, so JVM warm-up dominates the runtime.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            # Hadoop forks a process for each local file it writes or renames, including checksums.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing."
                "FileSystemBasedCheckpointFileManager"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small tables are partitioned like large ones."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def town_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def city_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("odd"), **tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return tables.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["town", "odd", "empty"])
def data_dir(request):
    """Parametrize over the datasets, disabling partition coalescing for the edge-case one."""
    if request.param == "odd":
        request.getfixturevalue("many_partitions")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a context manager that crashes the job just before its n-th write is committed."""

    @contextlib.contextmanager
    def crash_before_commit(n, error=SimulatedCrash):
        create_marker = versioned.create_marker
        call_counter = itertools.count(1)

        def create_marker_or_crash(*args):
            if next(call_counter) == n:
                raise SimulatedCrash("stopped by the test")
            create_marker(*args)

        with monkeypatch.context() as patch, pytest.raises(
            error, match="stopped by the test"
        ):
            patch.setattr(versioned, "create_marker", create_marker_or_crash)
            yield

    return crash_before_commit
