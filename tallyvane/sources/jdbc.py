"""JDBC reads and writes, for teams that keep some of their data in a SQL database.

Every transformation in this library takes DataFrames, so JDBC tables can replace Parquet tables.
The database's JDBC driver JAR must be on Spark's classpath.
"""

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Database:
    """A JDBC data source. ``options`` are Spark JDBC options, such as credentials.

    ``connections`` limits the number of concurrent connections per read or write.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    rows_per_trip: int = 10_000

    def table(self, table_name: str, split_by: str = "company_id") -> DataFrame:
        """Read a table or view in parallel, range-partitioned on a numeric or date column."""
        unpartitioned_df = self._read(dbtable=table_name)
        lower_bound, upper_bound = unpartitioned_df.agg(
            F.min(split_by), F.max(split_by)
        ).first()
        if lower_bound is None:
            return unpartitioned_df
        return self._read(
            dbtable=table_name,
            partitionColumn=split_by,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=self.connections,
        )

    def query(self, text: str) -> DataFrame:
        """Read the result of a query in the database's SQL dialect over a single connection."""
        return self._read(query=text)

    def append(self, table_name: str, df: DataFrame) -> None:
        """Insert rows by column name. Not idempotent: a retried task can insert duplicates."""
        self._write(table_name, df, "append")

    def replace_stage(self, table_name: str, df: DataFrame) -> None:
        """Truncate a staging table, preserving its definition, and load a new batch."""
        self._write(table_name, df, "overwrite")

    def stage_and_merge(
        self, staging_table: str, df: DataFrame, merge_sql: str
    ) -> None:
        """Overwrite a staging table with ``df``, then merge it into its target in the database.

        ``merge_sql`` is a native ``MERGE`` or a procedure call such as ``{call upsert_prices}``.
        It runs in a single transaction, so a failure raises and leaves the target unchanged.
        """
        self.replace_stage(staging_table, df)
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                connection.createStatement().execute(merge_sql)
            except Exception:
                connection.rollback()
                raise
            connection.commit()

    def _read(self, **options) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(
            url=self.url, fetchsize=self.rows_per_trip
        )
        return reader.options(**self.options).options(**options).load()

    def _write(self, table_name: str, df: DataFrame, mode: str) -> None:
        # Repartition explicitly: Spark would coalesce, limiting the whole final stage's parallelism.
        writer = df.repartition(self.connections).write.format("jdbc").mode(mode)
        writer = writer.options(
            url=self.url, batchsize=self.rows_per_trip, truncate=True
        )
        writer.options(**self.options).save(dbtable=table_name)
