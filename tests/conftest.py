"""Shared pytest fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallyvane import scratch
from tallyvane.session import build_session
from tallyvane.sources.tables import Table
from tests.compare import get_physical_plan
from tests.crashes import CommitTracker
from tests.messy_market import MessyMarket
from tests.tables import write_dataset

# The tests run thousands of tiny jobs. These settings reduce per-job overhead, which is mostly
# compiling code that runs once and the shell commands that Hadoop spawns for every local file.
_JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms3g"
    " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)
_SMALL_JOB_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.shuffle.compress": "false",
    "spark.broadcast.compress": "false",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            **_SMALL_JOB_SETTINGS,
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{_JAVA_OPTIONS} -Dderby.system.home={temp_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "tables"),
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Write a small dataset of edge cases and return its directory."""
    return write_dataset(tmp_path_factory.mktemp("messy"), **MessyMarket().tables())


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def commits(monkeypatch):
    """Track all table commits and allow injecting a crash just before or after one."""
    tracker = CommitTracker()
    original_commit = Table._commit

    def tracked_commit(table, base, df, *args):
        tracker.check("before", table.path)
        original_commit(table, base, df, *args)
        tracker.last_plan = get_physical_plan(df)
        tracker.made.append(table.path)
        tracker.check("after", table.path)

    monkeypatch.setattr(Table, "_commit", tracked_commit)
    return tracker


@pytest.fixture(scope="module")
def plan_log():
    """Capture physical plans for a test module before writes and checkpoints truncate lineage."""
    plans = []
    original_write = DataFrameWriter.parquet
    original_checkpoint = scratch.checkpoint

    def logged_write(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    def logged_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", logged_write)
        patch.setattr(scratch, "checkpoint", logged_checkpoint)
        yield plans


@pytest.fixture
def written_plans(plan_log):
    """Return a function that lists the current test's write and checkpoint plans so far."""
    start_index = len(plan_log)
    return lambda: plan_log[start_index:]
