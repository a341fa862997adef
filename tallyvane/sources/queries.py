"""Full table scan queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyvane.research.views import read_relation
from tallyvane.sources.loaded import open_dataset


def scan_table(
    spark: SparkSession, data_dir: str, table: str = "statement_lines"
) -> DataFrame:
    """Return all rows of a schema-validated input table or of a research view."""
    return read_relation(open_dataset(spark, data_dir), table)
