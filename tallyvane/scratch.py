"""Helpers for materializing intermediate results so that they survive executor loss.

All files are written to the shared directory set by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_WRITE_SETTINGS = {
    # Shuffle files are no longer needed once the result is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # If a retried task partitions its rows differently, rerun all consumers of the first attempt.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}
_materialized_dirs: WeakKeyDictionary[DataFrame, tuple] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It may be left unset only in local mode."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyvane-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputation and truncate lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so Spark has accurate size statistics.

    Use this instead of :func:`checkpoint` in iterative algorithms. A checkpoint inherits its plan's
    size estimate, which every self-join squares until planning takes longer than execution. The
    directory is deleted on application exit, or earlier by :func:`delete_materialized`.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    with settings(spark, _WRITE_SETTINGS):
        rows.write.parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.deleteOnExit(hadoop_path)
    _materialized_dirs[materialized] = file_system, hadoop_path
    return materialized


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files behind :func:`materialize_to_parquet` results that won't be read again."""
    for df in dfs:
        file_system, hadoop_path = _materialized_dirs.pop(df)
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Other threads see them, so none may affect results."""
    previous_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.set(key, value)
