"""Storage for a job's side outputs, such as models, coefficients and quality metrics."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyvane import scratch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Reports:
    """The report directory for one run. Reports from earlier runs are never overwritten."""

    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str | None, job_name: str) -> "Reports":
        """Open reports at ``root``, defaulting to a new shared scratch path for ``job_name``."""
        return cls(root or scratch.new_scratch_path(spark, job_name))

    def path(self, name: str) -> str:
        """Return the path of the named report."""
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report as Parquet and return a DataFrame backed by the written files."""
        df.write.parquet(self.path(name))
        log.info("wrote %s", self.path(name))
        return df.sparkSession.read.schema(df.schema).parquet(self.path(name))
