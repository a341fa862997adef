"""Open a dataset from a plain data directory or from a warehouse loaded from one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyvane.operators.skew import skew_join
from tallyvane.prices.quotes import current_prices
from tallyvane.sources.dataset import Dataset
from tallyvane.sources.tables import KeyedTable
from tallyvane.sources.warehouse import SETTINGS_FILE, Warehouse


class LoadedDataset(Dataset):
    """A dataset that merges the stored input tables with the rows loaded into a warehouse.

    Loaded statement lines and prices replace stored rows with the same key, loaded profiles extend
    each company's history, and a loaded catalog replaces the stored one. ``price_quotes`` still
    returns the raw quotes, while ``prices`` returns the merged table.
    """

    def __init__(self, warehouse: Warehouse, data_dir: str | None = None):
        super().__init__(warehouse.spark, data_dir or warehouse.data_dir)
        self.warehouse = warehouse
        self._stored = Dataset(self.spark, self.folder.path)
        sources = {
            "ticker_catalog": [warehouse.catalog],
            "companies": [warehouse.companies, warehouse.profiles],
            "statement_lines": [warehouse.statements],
        }
        self._loaded = {
            name for name in sources if any(table.exists() for table in sources[name])
        }

    @property
    def prices(self) -> DataFrame:
        """The merged price table, or the raw quotes if no prices have been loaded yet."""
        if not self.warehouse.prices.exists():
            return super().prices
        stored_df = current_prices(self._stored.or_empty("price_quotes"))
        return _merge_with_stored(stored_df, self.warehouse.prices)

    def has(self, name: str) -> bool:
        """Return whether the table exists in the warehouse or the data directory."""
        return name in self._loaded or super().has(name)

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with all its columns. Loaded tables keep only the declared columns."""
        return self[name] if name in self._loaded else super().as_stored(name)

    def _read(self, name: str, declared_schema: StructType) -> DataFrame:
        if name not in self._loaded:
            return super()._read(name, declared_schema)
        if name == "ticker_catalog":
            # company_id is unique in the loaded catalog, so it can serve as the catalog position.
            df = self.warehouse.catalog.read().withColumn(
                "catalog_pos", F.col("company_id")
            )
        elif name == "companies":
            df = self._profile_history()
        else:
            df = _merge_with_stored(
                self._stored.or_empty(name), self.warehouse.statements
            )
        return df.select(*declared_schema.names)

    def _profile_history(self) -> DataFrame:
        history_table = self.warehouse.companies
        history_df = (
            history_table.read()
            if history_table.exists()
            else self._stored.or_empty("companies")
        )
        upserted_df = self.warehouse.profiles.rows().filter("source_seq is not null")
        join_keys = ["company_id", "loaded_at"]
        new_versions_df = skew_join(
            upserted_df,
            history_df.select(*join_keys).distinct(),
            join_keys,
            "left_anti",
        )
        return history_df.unionByName(new_versions_df, allowMissingColumns=True)


def _merge_with_stored(stored_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the table's rows, plus stored rows with unmatched keys if it has not been seeded."""
    loaded_df = table.rows()
    if table.is_seeded():
        return loaded_df
    unmatched_df = stored_df.join(loaded_df, table.keys, "left_anti")
    return loaded_df.unionByName(unmatched_df, allowMissingColumns=True)


def open_dataset(spark: SparkSession, path: str) -> Dataset:
    """Open ``path`` as a :class:`LoadedDataset` if it is a warehouse, else as a plain dataset."""
    dataset = Dataset(spark, path)
    return (
        LoadedDataset(Warehouse(spark, path))
        if dataset.folder.exists(SETTINGS_FILE)
        else dataset
    )


def open_warehouse(dataset: Dataset, root: str | None) -> Warehouse:
    """Open the target warehouse at ``root``, defaulting to the dataset's warehouse or a new one."""
    if root is None and isinstance(dataset, LoadedDataset):
        return dataset.warehouse
    return Warehouse.for_dataset(dataset, root)
