"""Versioned Parquet tables with atomic commits and idempotent loads.

Plain Parquet has no ``MERGE INTO`` and cannot be overwritten while it is being read. Each write
therefore goes to a new directory and, once it succeeds, is committed with a numbered manifest that
lists the table's current directories::

    <table>/data/write=w<id>/<partition>=<value>/part-*.parquet
    <table>/versions/0000000001.json

Files are never deleted or modified in place. A table supports one writer at a time. Partitions that
appends have fragmented across too many directories are compacted to keep the manifest small.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyvane.operators.merge import merge
from tallyvane.sizing import bounded_tasks, copying_tasks, holding_tasks
from tallyvane.sources import schemas
from tallyvane.sources.files import Folder

# A quarter of the Parquet default, to reduce writer memory and improve data skipping.
_ROW_GROUP_BYTES = 32 * 1024**2
_FOLDERS_TO_COMPACT = 8
# A load can be resumed until this many other loads have written to the table.
_REMEMBERED_LOADS = 1000


class LoadStep(NamedTuple):
    """A numbered write within a load. A table commits each step once, making loads resumable."""

    load_id: str
    number: int = 0


_SEED_STEP = LoadStep("seed")


class _TableVersion(NamedTuple):
    number: int
    folders: list[str]
    last_steps: dict[str, int]


def new_load_id() -> str:
    """Generate a unique ID for a load that does not resume an earlier one."""
    return uuid.uuid4().hex


def _parse_partition_path(folder: str) -> str:
    return folder.partition("/")[2]


class Table:
    """A versioned table that supports appends and full overwrites.

    ``partition_by`` maps each partition column name to its SQL expression. Files are sorted by
    ``sort_by``, which should be a unique key, so that filters on it can skip pages. Rows with the
    same ``cluster_by`` values share a file. With ``few_partitions``, each task writes a sorted file
    to every partition, which avoids a shuffle. ``input_bytes`` returns the number of bytes a write
    may have to read, which determines its task count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        partition_by: Mapping[str, str] | None = None,
        sort_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        few_partitions: bool = False,
        input_bytes: Callable[[], int] = lambda: 0,
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schemas.parse(columns)
        self.partition_by = dict(partition_by or {})
        self._file_order = list(dict.fromkeys([*self.partition_by, *sort_by]))
        self._sort_by = list(sort_by)
        self._cluster_by = list(cluster_by)
        self._few_partitions = few_partitions
        self._input_bytes = input_bytes
        self._data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/versions")
        self._last_seen = _TableVersion(0, [], {})

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current().number > 0

    def has_taken(self, step: LoadStep) -> bool:
        """Return whether this load step has already been committed."""
        last_step = self._current().last_steps.get(step.load_id)
        return last_step is not None and last_step >= step.number

    def is_seeded(self) -> bool:
        """Return whether the table has been seeded with its initial rows."""
        return self.has_taken(_SEED_STEP)

    def partitions(self) -> set[str]:
        """Return the non-empty partitions as paths such as ``price_year=2017``."""
        return {_parse_partition_path(folder) for folder in self._current().folders}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, including partition columns. Later writes do not affect it."""
        return self._read_folders(self._folders(partitions))

    def read_near(self, df: DataFrame, *partition_columns: str) -> DataFrame:
        """Read only the partitions that match ``df`` on ``partition_columns`` (all by default)."""
        column_names = partition_columns or list(self.partition_by)
        values_df = df.select(
            *[F.expr(self.partition_by[name]) for name in column_names]
        ).distinct()
        target_values = {tuple(map(str, row)) for row in values_df.collect()}

        def is_target_partition(partition: str) -> bool:
            partition_spec = dict(
                segment.split("=") for segment in partition.split("/")
            )
            return tuple(partition_spec[name] for name in column_names) in target_values

        return self.read(set(filter(is_target_partition, self.partitions())))

    def overwrite(
        self, df: DataFrame, step: LoadStep | None = None, in_order: bool = False
    ) -> None:
        """Replace all rows. Set ``in_order`` for presorted input to skip the shuffle and sort."""
        if step is None or not self.has_taken(step):
            df = self._conformed(df) if in_order else self._laid_out(df)
            self._commit(self._current(), df, self._folders(), step)

    def append(self, df: DataFrame, step: LoadStep | None = None) -> None:
        """Append rows without deduplicating them."""
        if step is None or not self.has_taken(step):
            self._commit(self._current(), self._laid_out(df), (), step)
            self._compact_crowded_partitions()

    def seed(self, df: DataFrame) -> None:
        """Seed the table with its initial rows. Subsequent calls are no-ops."""
        self.append(df, _SEED_STEP)

    def compact(self) -> None:
        """Compact the small files left by repeated appends into fewer, larger files."""
        self.overwrite(self.read())

    def unused_folders(self) -> list[str]:
        """List directories from old versions and failed writes for a retention job to delete."""
        unreferenced = set(self._data.glob(self._leaves("write=*"))) - set(
            self._current().folders
        )
        return [f"{self._data.path}/{folder}" for folder in sorted(unreferenced)]

    def _current(self) -> _TableVersion:
        """Return the latest version, using exponential search to avoid listing all manifests."""
        version_number, stride = self._last_seen.number, 1
        while stride:
            if self._versions.exists(f"{version_number + stride:010d}.json"):
                version_number = version_number + stride
                stride = 2 * stride
            else:
                stride //= 2
        if version_number > self._last_seen.number:
            self._last_seen = _TableVersion(
                **self._versions.read_json(f"{version_number:010d}.json")
            )
        return self._last_seen

    def _folders(self, partitions: Collection[str] | None = None) -> set[str]:
        folders = self._current().folders
        return {
            name
            for name in folders
            if partitions is None or _parse_partition_path(name) in partitions
        }

    def _read_folders(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return self._conformed(schemas.empty_table(self.spark, self.schema))
        paths = [f"{self._data.path}/{folder}" for folder in sorted(folders)]
        df = self.spark.read.load(
            paths, "parquet", self.schema, basePath=self._data.path
        )
        return df.select(*dict.fromkeys([*self.schema.names, *self.partition_by]))

    def _compact_crowded_partitions(self) -> None:
        folder_counts = Counter(map(_parse_partition_path, self._folders()))
        if fragmented := {
            name
            for name, count in folder_counts.items()
            if count >= _FOLDERS_TO_COMPACT
        }:
            df = self._laid_out(self.read(fragmented))
            self._commit(self._current(), df, self._folders(fragmented), None)

    def _leaves(self, write_dir: str) -> str:
        return "/".join([write_dir, *[f"{name}=*" for name in self.partition_by]])

    def _conformed(self, df: DataFrame) -> DataFrame:
        schemas.check_columns(df.schema, self.schema, self.path)
        partition_exprs = {
            name: F.expr(expr) for name, expr in self.partition_by.items()
        }
        return df.to(self.schema).withColumns(partition_exprs)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return self._arranged(self._conformed(df))

    def _arranged(self, df: DataFrame) -> DataFrame:
        df = self._dealt_to_files(df)
        return df.sortWithinPartitions(*self._file_order) if self._file_order else df

    def _dealt_to_files(self, df: DataFrame) -> DataFrame:
        if self._cluster_by:
            return df.repartition(*self._cluster_by)
        if self._few_partitions:
            return df
        # Sampling range bounds evaluates the input twice. With AQE, partitioned tables avoid this.
        aqe_enabled = (
            df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
        )
        if self._sort_by and not (self.partition_by and aqe_enabled):
            return df.repartitionByRange(*self._file_order)
        # Rebalancing coalesces small partitions and splits large ones into evenly sized files.
        return df.hint("rebalance", *self.partition_by)

    def _commit(
        self,
        base_version: _TableVersion,
        df: DataFrame,
        replaced_folders: Collection[str],
        step: LoadStep | None,
        task_sizing: Callable[
            [SparkSession, int], AbstractContextManager[None]
        ] = bounded_tasks,
    ) -> None:
        """Write ``df``, then commit it in place of ``replaced_folders`` in ``base_version``."""
        write_dir = f"write=w{uuid.uuid4().hex}"
        writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer = writer.option("compression", "zstd")
        input_bytes = self._input_bytes()
        # Streaming micro-batches have their own SparkSession, so configure both sessions.
        with task_sizing(self.spark, input_bytes), task_sizing(
            df.sparkSession, input_bytes
        ):
            writer.partitionBy(*self.partition_by).parquet(
                f"{self._data.path}/{write_dir}"
            )
        retained_folders = [
            folder for folder in base_version.folders if folder not in replaced_folders
        ]
        steps = [LoadStep(*entry) for entry in base_version.last_steps.items()]
        if step:
            steps = [entry for entry in steps if entry.load_id != step.load_id] + [step]
        new_version = _TableVersion(
            base_version.number + 1,
            retained_folders + self._data.glob(self._leaves(write_dir)),
            dict(
                [entry for entry in steps if entry == _SEED_STEP]
                + steps[-_REMEMBERED_LOADS:]
            ),
        )
        self._versions.create_json(
            f"{new_version.number:010d}.json", new_version._asdict()
        )
        self._last_seen = new_version


class WideningTable(Table):
    """An unpartitioned table with schema evolution: appends may add undeclared columns.

    These columns are null for rows that were appended without them.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str):
        super().__init__(spark, path, columns)

    def _read_folders(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return super()._read_folders(folders)
        paths = [f"{self._data.path}/{folder}" for folder in folders]
        df = self.spark.read.parquet(*paths, mergeSchema=True)
        return df.select(
            *self.schema.names, *sorted(set(df.columns) - set(self.schema.names))
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        schemas.check_columns(df.schema, self.schema, self.path)
        return df


class KeyedTable(Table):
    """A table with one row per key, maintained by upserts.

    Each row records the ``load_id`` that last wrote it and that load's ``merge_action``. If
    ``newest_by`` is set, a row is never replaced by one with a lower value in that column.
    Partition expressions may reference only key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        partition_by: Mapping[str, str] | None = None,
        newest_by: str | None = None,
        **write_options,
    ):
        all_columns = f"{columns}, load_id string, merge_action string"
        super().__init__(
            spark, path, all_columns, partition_by, sort_by=keys, **write_options
        )
        self._columns = columns
        self._writing = write_options
        self.keys = list(keys)
        self.value_columns = self.schema.names[:-2]
        self._newest_by = newest_by

    def stage(self, name: str = "batch") -> Table:
        """Return the staging table for a merge. It retains each batch until the next is staged."""
        path = f"{self.path}/stage/{name}"
        return Table(
            self.spark, path, self._columns, self.partition_by, **self._writing
        )

    def seed(self, df: DataFrame) -> None:
        """Seed the table once with stored rows, one per key. Loaded rows always count as newer."""
        if sequence_column := self._newest_by:
            df = df.withColumn(
                sequence_column, F.lit(None).cast(self.schema[sequence_column].dataType)
            )
        self.upsert(df, _SEED_STEP)

    def upsert(
        self,
        updates_df: DataFrame,
        step: LoadStep,
        keep_if: Column | str = "true",
        stage_name: str = "batch",
    ) -> None:
        """Upsert ``updates_df``, which must have one row per key.

        Only the affected partitions are read and rewritten. An update that fails ``keep_if``
        deletes its key from the table. Existing rows are not re-sorted, so a rewritten file
        contains multiple sorted runs until :meth:`compact` merges them.
        """
        if self.has_taken(step):
            return
        base_version = self._current()
        audit_columns = {
            "load_id": F.lit(step.load_id),
            "merge_action": F.lit("inserted"),
        }
        if not base_version.folders:
            # Skip staging when the table is empty, as there is nothing to merge with.
            inserts_df = self._laid_out(
                updates_df.filter(keep_if).withColumns(audit_columns)
            )
            self._commit(base_version, inserts_df, (), step, holding_tasks)
            return
        staging_table = self.stage(stage_name)
        staging_table.overwrite(updates_df)
        staged_df = staging_table.read().withColumns(audit_columns)
        affected_folders = self._folders(staging_table.partitions())
        existing_df = self._read_folders(affected_folders)
        merged_df = (
            merge(
                existing_df,
                staged_df,
                self._file_order,
                self._newest_by,
                self._arranged,
            )
            .withColumn("merge_action", F.expr("if(replaced, 'updated', merge_action)"))
            .drop("replaced")
            .filter(keep_if)
        )
        self._commit(base_version, merged_df, affected_folders, step, copying_tasks)

    def rows(self) -> DataFrame:
        """Return the current rows without derived partition columns or audit columns."""
        return self.read().select(*self.value_columns)

    def rows_after(self, load_id: str) -> DataFrame:
        """Return the current rows with the given load's merge action: inserted, updated or kept."""
        action = F.when(F.col("load_id") == load_id, F.col("merge_action")).otherwise(
            "kept"
        )
        return self.read().select(*self.value_columns, action.alias("merge_action"))
