"""Spark task sizing that keeps tasks small as the input grows.

Spark sizes tasks by compressed bytes. A price row takes a few bytes on disk but about a hundred in
a sort or aggregation, so a default 128 MB task would need gigabytes of memory.
"""

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from tallyvane import scratch

_TASK_BYTES = 16 * 1024**2
# Upper bound on the ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_EXPANSION_FACTOR = 4
# Beyond this many scan tasks, increase the task size instead to limit scheduling overhead.
_MAX_SCAN_TASKS = 20_000
_MAX_FILES_PER_TASK = 32
# Each open output file uses several megabytes for buffers and dictionaries.
_MAX_OPEN_FILES = 8

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_FILE_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def bounded_tasks(
    spark: SparkSession, input_bytes: int = 0, scans_finer_by: int = 1
) -> AbstractContextManager[None]:
    """Temporarily configure Spark to scale task count, rather than task size, with ``input_bytes``.

    Session settings that already produce smaller tasks are left unchanged.
    """
    task_bytes = max(_TASK_BYTES, input_bytes // _MAX_SCAN_TASKS)
    scan_bytes = max(_TASK_BYTES // scans_finer_by, input_bytes // _MAX_SCAN_TASKS)
    size_limits = {
        _MAX_PARTITION_BYTES_KEY: scan_bytes,
        _FILE_OPEN_COST_KEY: scan_bytes // _MAX_FILES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
    }
    overrides = {
        key: str(size)
        for key, size in size_limits.items()
        if _parse_byte_size(spark.conf.get(key)) > size
    }
    num_partitions = _SHUFFLE_EXPANSION_FACTOR * input_bytes // task_bytes
    if num_partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)):
        overrides[_SHUFFLE_PARTITIONS_KEY] = str(num_partitions)
    return scratch.settings(spark, overrides)


def holding_tasks(
    spark: SparkSession, input_bytes: int
) -> AbstractContextManager[None]:
    """Apply :func:`bounded_tasks` to a job that sorts or aggregates in its scan stage.

    Scan tasks are sized to process about as many rows as post-shuffle tasks.
    """
    return bounded_tasks(spark, input_bytes, scans_finer_by=_SHUFFLE_EXPANSION_FACTOR)


@contextmanager
def copying_tasks(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Apply :func:`bounded_tasks` to a write that copies a table's existing rows to new files.

    By default, Spark buffers all of a task's rows to sort them by partition. Here each task reads
    few enough files to keep one writer open per partition. A task that spans more partitions still
    falls back to sorting.
    """
    with bounded_tasks(spark, input_bytes):
        open_cost_bytes = (
            _parse_byte_size(spark.conf.get(_MAX_PARTITION_BYTES_KEY))
            // _MAX_OPEN_FILES
        )
        # Add one because Spark falls back to sorting as soon as it reaches the writer limit.
        overrides = {
            _FILE_OPEN_COST_KEY: str(open_cost_bytes),
            _MAX_CONCURRENT_WRITERS_KEY: str(_MAX_OPEN_FILES + 1),
        }
        with scratch.settings(spark, overrides):
            yield


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
