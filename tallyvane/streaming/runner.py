"""Run streaming queries with exactly-once writes to their target tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyvane import scratch
from tallyvane.sources.dataset import Dataset
from tallyvane.sources.files import Folder
from tallyvane.sources.loaded import open_dataset, open_warehouse
from tallyvane.sources.tables import KeyedTable, LoadStep, new_load_id
from tallyvane.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Streams:
    """Source, sink and trigger settings for streaming queries.

    With an ``interval`` such as "5 minutes", a stream runs until it is stopped. Otherwise it
    processes all available files and terminates; the next run resumes from the checkpoint.
    """

    data: Dataset
    warehouse: Warehouse
    interval: str | None = None
    files_per_batch: int = 10_000

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        warehouse_dir: str | None = None,
        **trigger_options,
    ) -> "Streams":
        """Open the source dataset and target warehouse, resolving them as a batch load does."""
        dataset = open_dataset(spark, data_dir)
        return cls(dataset, open_warehouse(dataset, warehouse_dir), **trigger_options)

    def read(self, table_name: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return self.data.stream(table_name, self.files_per_batch)

    def start(
        self,
        name: str,
        df: DataFrame,
        write_batch: Callable[[DataFrame, LoadStep], None],
    ) -> StreamingQuery:
        """Call ``write_batch`` with each micro-batch of new or updated rows and its load step.

        After a failure, Spark replays the unfinished batch with the same batch ID, and tables that
        already committed that step skip it. The load ID is stored with the checkpoint, so a stream
        started from a new checkpoint is not mistaken for a replay.
        """
        checkpoint = Folder(
            self.data.spark, f"{self.warehouse.root}/checkpoints/{name}"
        )
        load_id = checkpoint.setdefault_json("load_id.json", f"{name}-{new_load_id()}")
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(
                    batch_df, LoadStep(load_id, batch_id)
                )
            )
            .start()
        )

    def keep(
        self, name: str, aggregates: DataFrame, table: KeyedTable
    ) -> StreamingQuery:
        """Keep ``table`` in sync with a streaming aggregation by upserting the changed groups."""

        def write_batch(updates: DataFrame, step: LoadStep) -> None:
            # Evaluating the batch updates the state store, so it must be materialised exactly
            # once, even if the table has already committed this batch.
            table.upsert(scratch.checkpoint(updates), step)

        return self.start(name, aggregates, write_batch)
