"""Shared context for load jobs: input data, target warehouse, load ID and quarantine handling."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.feeds.formats import Feed
from tallyvane.feeds.responses import get_rejected_records
from tallyvane.sources.dataset import Dataset
from tallyvane.sources.loaded import open_dataset, open_warehouse
from tallyvane.sources.tables import LoadStep, new_load_id
from tallyvane.sources.warehouse import Warehouse
from tallyvane.universe.companies import CompanyFilter

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Load:
    """A single run of a load job.

    Each write is a numbered step that the target table records in the same commit as the data.
    Rerunning with the same ``load_id`` therefore skips completed steps and runs the rest.
    """

    data: Dataset
    warehouse: Warehouse
    load_id: str

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        warehouse_dir: str | None = None,
        load_id: str | None = None,
    ) -> "Load":
        """Start a new load, or resume the one identified by ``load_id``."""
        data = open_dataset(spark, data_dir)
        load = cls(data, open_warehouse(data, warehouse_dir), load_id or new_load_id())
        log.info("load %s writes to %s", load.load_id, load.warehouse.root)
        return load

    def step(self, number: int = 0) -> LoadStep:
        """Return the identifier for write ``number`` of this load. Steps are numbered per table."""
        return LoadStep(self.load_id, number)


def split_seq_ranges(df: DataFrame, num_batches: int) -> list[tuple[int, int]]:
    """Split the ``seq`` range evenly into up to ``num_batches`` inclusive (first, last) ranges."""
    if num_batches < 1:
        raise ValueError(
            f"the number of deliveries must be positive, not {num_batches}"
        )
    min_seq, max_seq = df.agg(F.min("seq"), F.max("seq")).first()
    if min_seq is None:
        return []
    starts = [
        min_seq + (max_seq + 1 - min_seq) * n // num_batches
        for n in range(num_batches + 1)
    ]
    return [
        (start, next_start - 1)
        for start, next_start in pairwise(starts)
        if start < next_start
    ]


@contextmanager
def quarantining(
    screened: DataFrame,
    feed: Feed,
    warehouse: Warehouse,
    step: LoadStep,
    companies: CompanyFilter = CompanyFilter(None),
) -> Iterator[DataFrame]:
    """Quarantine rejected records for ``companies`` and cache ``screened`` within the context."""
    with scratch.cached(screened):
        rejected = companies.afterwards(get_rejected_records(screened))
        warehouse.quarantine(feed.name).append(
            rejected.withColumn("load_id", F.lit(step.load_id)), step
        )
        yield screened
