"""Read the input tables (landed responses and stored tables) from a data directory."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyvane.sources import schemas
from tallyvane.sources.files import DataFile, Folder

# Supported file formats, in order of preference, and their reader options.
_READ_OPTIONS_BY_FORMAT = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {"mode": "FAILFAST", "header": "true", "enforceSchema": "false"},
}

# Below this input size per core, a scan has too few row groups to use every core.
_BYTES_PER_CORE = 128 * 1024**2
# This many on-disk bytes of response bodies hold a few hundred thousand records, which one task
# can easily sort.
_BYTES_PER_PARSING_TASK = 4 * 1024**2


class Dataset:
    """A directory containing each input table as a file or subdirectory ``<name>.<format>``.

    ``data["companies"]`` returns a table with its declared schema. Tables are opened and validated
    on first access, so a job requires only the tables it reads.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._read(name, schemas.parse(schemas.INPUTS[name]))
        return self._opened[name]

    @property
    def prices(self) -> DataFrame:
        """The source rows for current prices. For a plain dataset, these are all raw quotes."""
        return self["price_quotes"]

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its declared columns, followed by any extra columns in its files."""
        declared_schema = self[name].schema
        file_format = self._format_of(name)
        path = f"{self.folder.path}/{name}.{file_format}"
        if self.folder.first_file(f"{name}.{file_format}") is None:
            return self[name]
        inferred_schema = self.spark.read.load(
            path, file_format, **_READ_OPTIONS_BY_FORMAT[file_format]
        ).schema
        schema = StructType(
            [
                *declared_schema,
                *(f for f in inferred_schema if f.name not in declared_schema.names),
            ]
        )
        return self.spark.read.load(
            path, file_format, schema, **_READ_OPTIONS_BY_FORMAT[file_format]
        ).to(schema)

    def or_empty(self, name: str) -> DataFrame:
        """Return a stored table, or an empty DataFrame if it is missing, as on an initial load."""
        if self.has(name):
            return self[name]
        return schemas.empty_table(self.spark, schemas.parse(schemas.INPUTS[name]))

    def landed(self, name: str) -> DataFrame:
        """Return a raw response table, partitioned for parsing the response bodies."""
        return self._for_parsing(self[name], name)

    def stream(self, name: str, max_files_per_trigger: int) -> DataFrame:
        """Read a table as a streaming file source."""
        schema = self[name].schema
        file_format = self._format_of(name)
        # The streaming file source rejects a path to a single file but accepts a glob matching it.
        pattern = f"{self.folder.path}/{{{name}.{file_format}}}"
        options = _READ_OPTIONS_BY_FORMAT[file_format] | {
            "maxFilesPerTrigger": max_files_per_trigger
        }
        stream_df = self.spark.readStream.load(pattern, file_format, schema, **options)
        return (
            self._for_parsing(stream_df, name) if name in schemas.LANDED else stream_df
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists in the data directory."""
        return self._format_of(name) is not None

    def size(self, name: str) -> int:
        """Return the table's size on disk in bytes, or 0 if it does not exist."""
        file_format = self._format_of(name)
        return self.folder.size(f"{name}.{file_format}") if file_format else 0

    def _format_of(self, name: str) -> str | None:
        return next(
            (
                fmt
                for fmt in _READ_OPTIONS_BY_FORMAT
                if self.folder.exists(f"{name}.{fmt}")
            ),
            None,
        )

    def _read(self, name: str, declared_schema: StructType) -> DataFrame:
        file_format = self._format_of(name)
        if file_format is None:
            raise FileNotFoundError(f"{self.folder.path} has no table {name}")
        relative_path = f"{name}.{file_format}"
        if file_format == "parquet" and (
            sample_file := self.folder.first_file(relative_path)
        ):
            partition_fields = [
                field
                for field in declared_schema
                if f"/{field.name}=" in sample_file.address
            ]
            actual_schema = StructType(
                [*partition_fields, *_read_file_schema(self.spark, sample_file)]
            )
            schemas.check_columns(actual_schema, declared_schema, name)
        path = f"{self.folder.path}/{relative_path}"
        df = self.spark.read.load(
            path, file_format, declared_schema, **_READ_OPTIONS_BY_FORMAT[file_format]
        )
        # Restore the declared column order, since Spark moves partition columns to the end.
        return (
            df
            if df.columns == declared_schema.names
            else df.select(*declared_schema.names)
        )

    def _for_parsing(self, responses_df: DataFrame, name: str) -> DataFrame:
        """Repartition a small response table across all cores for parsing.

        Response bodies are highly compressible, so even a small table is expensive to parse. A
        large table keeps its scan partitioning to avoid shuffling the bodies.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        table_bytes = self.size(name)
        if table_bytes < num_cores * _BYTES_PER_CORE:
            tasks_per_core = 1 + table_bytes // (num_cores * _BYTES_PER_PARSING_TASK)
            return responses_df.repartition(num_cores * tasks_per_core, "seq")
        return responses_df


@lru_cache(maxsize=256)
def _read_file_schema(spark: SparkSession, file: DataFile) -> StructType:
    """Return a Parquet schema, cached per file version because reading a footer runs a Spark job."""
    return spark.read.parquet(file.address).schema
