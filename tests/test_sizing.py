"""Test that task sizes stay bounded as the input grows."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tallyvane.plans.queries import upsert_prices
from tallyvane.prices.quotes import current_prices
from tallyvane.sizing import bounded_tasks
from tallyvane.sources.dataset import Dataset
from tallyvane.sources.tables import KeyedTable, LoadStep
from tallyvane.sources.warehouse import Warehouse
from tallyvane.streaming.queries import stream_weekly_bars
from tests.compare import (
    assert_tables_equal,
    run_sql_definition,
    get_physical_plan,
    rows,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_bounded_tasks_scales_partitions_with_input_and_restores_conf(spark, settings):
    def get_conf():
        return [
            spark.conf.get(key)
            for key in (
                MAX_PARTITION_BYTES_KEY,
                ADVISORY_PARTITION_SIZE_KEY,
                SHUFFLE_PARTITIONS_KEY,
            )
        ]

    settings(
        {
            MAX_PARTITION_BYTES_KEY: "1GB",
            ADVISORY_PARTITION_SIZE_KEY: "8m",
            SHUFFLE_PARTITIONS_KEY: "8",
        }
    )
    for input_bytes, partitions in [(0, "8"), (2**30, "256"), (2**32, "1024")]:
        with bounded_tasks(spark, input_bytes):
            assert get_conf() == [str(2**24), "8m", partitions]
        assert get_conf() == ["1GB", "8m", "8"]


@pytest.fixture
def task_bytes(spark, messy, settings, monkeypatch):
    """Lower the target task size so the small `messy` quotes table splits into six tasks."""
    size = Dataset(spark, messy).size("price_quotes") // 6
    monkeypatch.setattr("tallyvane.sizing._TASK_BYTES", size)
    settings(
        {
            MAX_PARTITION_BYTES_KEY: "128m",
            ADVISORY_PARTITION_SIZE_KEY: "64m",
            SHUFFLE_PARTITIONS_KEY: "2",
        }
    )
    return size


def test_upsert_bounds_task_size_for_every_write(spark, messy, task_bytes, monkeypatch):
    task_counts = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        scan_partitions = Dataset(spark, messy)["price_quotes"].rdd.getNumPartitions()
        task_counts.append(
            (scan_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    assert_tables_equal(
        upsert_prices(spark, messy), run_sql_definition("upsert_prices", messy)
    )
    assert len(task_counts) == 3 and all(
        scan >= 6 and shuffle >= 24 for scan, shuffle in task_counts
    )


def test_quote_stream_bounds_task_size_per_micro_batch(
    spark, messy, task_bytes, monkeypatch
):
    task_counts = []

    def current_prices_spy(quotes):
        task_counts.append(quotes.rdd.getNumPartitions())
        return current_prices(quotes)

    monkeypatch.setattr("tallyvane.streaming.quotes.current_prices", current_prices_spy)
    assert_tables_equal(
        stream_weekly_bars(spark, messy),
        run_sql_definition("stream_weekly_bars", messy),
    )
    assert task_counts and min(task_counts) >= 6


def test_initial_load_sorts_in_smaller_scan_partitions(
    spark, tmp_path, messy, monkeypatch
):
    lines = Dataset(spark, messy)["statement_lines"].filter("statement_type = 'bs'")
    lines.repartition(16).write.parquet(f"{tmp_path}/statement_lines.parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    dataset = Dataset(session, tmp_path)
    monkeypatch.setattr("tallyvane.sizing._TASK_BYTES", dataset.size("statement_lines"))
    table = Warehouse.for_dataset(dataset).statements
    table.seed(dataset["statement_lines"])
    rows_per_task = [
        pq.read_metadata(file).num_rows for file in table.read().inputFiles()
    ]
    assert max(rows_per_task) <= lines.count() / 4
    assert_tables_equal(table.rows().drop("source_seq"), lines)


@pytest.mark.parametrize("max_keys", [0, 1000])
def test_upsert_does_not_sort_unchanged_rows(spark, tmp_path, monkeypatch, max_keys):
    writes = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        writes.append(
            (
                get_physical_plan(writer._df),
                int(spark.conf.get(MAX_CONCURRENT_WRITERS_KEY)),
            )
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    monkeypatch.setattr("tallyvane.operators.skew.MAX_BROADCAST_KEYS", max_keys)
    schema = "company bigint, day bigint, note string"
    table = KeyedTable(
        spark, tmp_path, schema, ["company", "day"], {"half": "int(day % 2)"}
    )
    key_exprs = ["nullif(id div 10, 0) as company", "id % 10 as day"]
    table.seed(spark.range(100).selectExpr(*key_exprs, "'old' as note"))
    updates = [(None, 1, "new"), (7, 2, None), (7, 10, "")]
    table.upsert(spark.createDataFrame(updates, schema), LoadStep("load"))

    plan, max_writers = writes[-1]
    assert "Sort" not in plan[: plan.index("Union")]
    # Spark adds its own sort before the write unless concurrent output file writers are enabled.
    assert max_writers > 1 and spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"
    result = table.rows_after("load")
    assert rows(result.filter("merge_action = 'kept'"), "note") == [("old",)] * 98
    assert set(rows(result.filter("merge_action != 'kept'"))) == {
        (None, 1, "new", "updated"),
        (7, 2, None, "updated"),
        (7, 10, "", "inserted"),
    }


def test_upsert_handles_more_partitions_than_max_open_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyvane.operators.skew.MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr("tallyvane.sizing._MAX_OPEN_FILES", 2)
    table = KeyedTable(spark, tmp_path, "id bigint", ["id"], {"part": "int(id % 8)"})
    table.seed(spark.range(0, 200, 3))
    table.upsert(spark.range(199, -1, -1), LoadStep("load"))
    ids_per_file = [
        pq.ParquetFile(file).read()["id"].to_pylist()
        for file in table.read().inputFiles()
    ]
    assert all(ids == sorted(ids) for ids in ids_per_file)
    assert rows(table.read(), "id", "part") == [(n, n % 8) for n in range(200)]
