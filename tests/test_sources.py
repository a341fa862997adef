"""Tests for input datasets, warehouse tables, the checkpoint directory and JDBC databases."""

import datetime as dt
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.sources.dataset import Dataset
from tallyvane.sources.files import Folder
from tallyvane.sources.jdbc import Database
from tallyvane.sources.schemas import SchemaError
from tallyvane.sources.tables import KeyedTable, LoadStep, Table
from tallyvane.sources.warehouse import Warehouse, compute_bucket_count
from tests.compare import assert_tables_equal, get_physical_plan, rows
from tests.tables import append_input_file

SCHEMA = "day int, close double, seq bigint"


@pytest.fixture
def batch(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, tmp_path, SCHEMA, ["day"], {"week": "int(day / 7)"}, newest_by="seq"
    )


def test_schema_validation_reports_all_errors(spark, tmp_path):
    append_input_file(
        tmp_path,
        "filings",
        pa.table({"company_id": ["1"], "filing_date": [dt.date.today()]}),
    )
    with pytest.raises(
        SchemaError, match="company_id should be bigint.*fiscal_year.*absent"
    ):
        Dataset(spark, tmp_path)["filings"]


def test_columns_are_resolved_by_name_and_upcast(spark, tmp_path):
    columns = {"note": ["x"], "ticker": ["A"], "list_id": pa.array([1], pa.int32())}
    append_input_file(tmp_path, "watchlists", pa.table(columns))
    watchlists = Dataset(spark, tmp_path)["watchlists"]
    assert watchlists.dtypes == [("list_id", "bigint"), ("ticker", "string")]
    assert rows(watchlists) == [(1, "A")]


def test_reads_partitioned_and_empty_tables(spark, tmp_path):
    watchlists = spark.createDataFrame(
        [(1, "A"), (2, "B")], "list_id bigint, ticker string"
    )
    watchlists.write.partitionBy("list_id").parquet(
        str(tmp_path / "watchlists.parquet")
    )
    (tmp_path / "filings.parquet").mkdir()
    assert rows(Dataset(spark, tmp_path)["watchlists"]) == [(1, "A"), (2, "B")]
    assert Dataset(spark, tmp_path)["filings"].isEmpty()


def test_reads_json_lines_and_csv_tables(spark, tmp_path):
    (tmp_path / "watchlists.csv").write_text("list_id,ticker\n1,A\n")
    (tmp_path / "catalog_responses.json").write_text('{"body": "[]", "seq": 7}\n')
    (tmp_path / "filings.csv").write_text(
        "fiscal_year,company_id,filing_date\n2017,1,\n"
    )
    dataset = Dataset(spark, tmp_path)
    assert rows(dataset["watchlists"]) == [(1, "A")]
    assert rows(dataset["catalog_responses"], "seq", "body") == [(7, "[]")]
    with pytest.raises(Exception, match="CSV header does not conform"):
        dataset["filings"].collect()


def test_overwrite_is_idempotent_but_append_is_not(spark, tmp_path, batch):
    target = Table(spark, tmp_path, SCHEMA)
    assert target.read().isEmpty()
    for write, expected in [(target.append, 2), (target.overwrite, 1)]:
        write(batch((1, 1.0, 1)))
        write(batch((1, 1.0, 1)))
        assert target.read().count() == expected


def test_load_step_is_idempotent_even_after_compaction(spark, tmp_path, batch):
    target = Table(spark, tmp_path, SCHEMA)
    for step in [
        LoadStep("a", 0),
        LoadStep("a", 0),
        LoadStep("a", 1),
        LoadStep("a", 0),
        LoadStep("b", 0),
    ]:
        target.append(batch((1, 1.0, 1)), step)
    target.compact()
    target.append(batch((1, 1.0, 1)), LoadStep("b", 0))
    assert target.read().count() == 3
    assert len(target.read().inputFiles()) == 1


def test_repeated_appends_trigger_compaction_and_expire_load_ids(
    spark, tmp_path, batch, monkeypatch
):
    monkeypatch.setattr("tallyvane.sources.tables._FOLDERS_TO_COMPACT", 3)
    monkeypatch.setattr("tallyvane.sources.tables._REMEMBERED_LOADS", 4)
    target = Table(spark, tmp_path, SCHEMA)
    target.seed(batch((0, 1.0, 0)))
    for day in range(1, 10):
        target.append(batch((day, 1.0, 0)), LoadStep(f"load{day}"))
    reopened = Table(spark, tmp_path, SCHEMA)
    assert rows(reopened.read(), "day") == [(day,) for day in range(10)]
    assert len(reopened.read().inputFiles()) == 2 and reopened.is_seeded()
    assert [reopened.has_taken(LoadStep(f"load{day}")) for day in (5, 6, 9)] == [
        False,
        True,
        True,
    ]


def test_auto_compaction_rewrites_only_the_fragmented_partition(spark, tmp_path, batch):
    target = Table(spark, tmp_path, SCHEMA, {"week": "int(day / 7)"})
    target.append(batch((8, 1.0, 0)))
    untouched_files = target.read(["week=1"]).inputFiles()
    for seq in range(15):
        target.append(batch((1, 1.0, seq)))
    assert len(target.read(["week=0"]).inputFiles()) == 1
    assert target.read(["week=1"]).inputFiles() == untouched_files
    assert rows(target.read(), "day", "seq") == [
        *((1, seq) for seq in range(15)),
        (8, 0),
    ]


def test_partition_pruning_reads_only_the_batch_partitions(spark, tmp_path, batch):
    target = Table(spark, tmp_path, SCHEMA, {"week": "int(day / 7)", "half": "seq % 2"})
    target.append(batch(*[(day, 1.0, seq) for day in (1, 8) for seq in (0, 1)]))
    pruned_df = target.read_near(batch((2, 0.0, 0), (9, 0.0, 1)))
    assert (
        rows(pruned_df, "day", "seq") == [(1, 0), (8, 1)]
        and len(pruned_df.inputFiles()) == 2
    )


def test_delete_materialized_only_deletes_tracked_dataframes(spark):
    materialized_df = scratch.materialize_to_parquet(spark.range(3))
    files = [
        Path(file.removeprefix("file://")) for file in materialized_df.inputFiles()
    ]
    with pytest.raises(KeyError):
        scratch.delete_materialized(spark.read.parquet(str(files[0].parent)))
    assert files[0].exists()
    scratch.delete_materialized(materialized_df)
    assert not files[0].parent.exists()


def test_upsert_updates_inserts_and_preserves_rows(table, batch):
    table.seed(batch((1, 10.0, 99), (2, 11.0, 99), (3, 12.0, 99)))
    updates = batch((2, 21.0, 1), (3, None, 2), (40, 13.0, 3))
    table.upsert(updates, LoadStep("first"))
    assert rows(table.rows_after("first"), "day", "close", "merge_action") == [
        (1, 10.0, "kept"),
        (2, 21.0, "updated"),
        (3, None, "updated"),
        (40, 13.0, "inserted"),
    ]
    rows_before = rows(table.rows())
    table.upsert(updates, LoadStep("again"))
    table.upsert(batch((2, 5.0, 0)), LoadStep("older"))
    assert rows(table.rows()) == rows_before
    assert rows(table.stage().read(), "day") == [(2,)]


def test_seeding_partitioned_table_evaluates_input_once(spark, table, batch):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            row_counter.add(len(record_batch))
            yield record_batch

    seed_df = batch(*[(day, 1.0, 0) for day in range(20)])
    table.seed(seed_df.mapInArrow(count_rows, seed_df.schema))
    assert table.rows().count() == row_counter.value == 20


def test_parsing_parallelism_scales_with_input_size(spark, messy, monkeypatch):
    dataset = Dataset(spark, messy)
    cores = spark.sparkContext.defaultParallelism
    bytes_per_task = dataset.size("statement_responses") // (3 * cores) + 1
    monkeypatch.setattr(
        "tallyvane.sources.dataset._BYTES_PER_PARSING_TASK", bytes_per_task
    )
    assert dataset.landed("statement_responses").rdd.getNumPartitions() == 3 * cores


def test_late_seed_does_not_overwrite_upserted_rows(table, batch):
    table.upsert(batch((1, 2.0, 1)), LoadStep("stream"))
    table.seed(batch((1, 1.0, 99), (2, 1.0, 99)))
    table.seed(batch((3, 1.0, 99)))
    assert rows(table.rows()) == [(1, 2.0, 1), (2, 1.0, None)]


def test_upsert_rewrites_only_affected_partitions(table, batch):
    table.seed(batch((1, 1.0, 0), (8, 1.0, 0), (15, 1.0, 0)))
    snapshot = table.read()
    table.upsert(batch((9, 2.0, 1)), LoadStep("load"))
    (replaced_file,) = set(snapshot.inputFiles()) - set(table.read().inputFiles())
    (unused_dir,) = table.unused_folders()
    assert "week=1" in unused_dir and unused_dir in replaced_file
    assert rows(snapshot, "day") == [(1,), (8,), (15,)]
    assert rows(table.read_near(batch((13, 0.0, 0))), "day") == [(8,), (9,)]


def test_large_upsert_writes_one_file_per_partition(
    table, batch, settings, monkeypatch
):
    monkeypatch.setattr("tallyvane.operators.skew.MAX_BROADCAST_KEYS", 0)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    days = [None, *range(28)]
    table.seed(batch(*[(day, 1.0, 0) for day in days[::2]]))
    table.upsert(batch(*[(day, 2.0, 1) for day in days]), LoadStep("load"))
    assert len(table.read().inputFiles()) == len(table.partitions()) == 5
    assert set(rows(table.rows_after("load"), "day", "close", "merge_action")) == {
        (day, 2.0, "updated" if day in days[::2] else "inserted") for day in days
    }


def test_deleting_last_row_empties_partition(table, batch):
    table.seed(batch((1, 1.0, 0), (8, 1.0, 0)))
    table.upsert(
        batch((8, None, 1), (30, None, 1)),
        LoadStep("load"),
        keep_if="close is not null",
    )
    assert rows(table.rows(), "day") == [(1,)]


def test_failed_upsert_raises_and_leaves_table_unchanged(table, batch):
    table.seed(batch((1, 1.0, 0)))
    updates = batch((1, 2.0, 1), (2, 2.0, 1))
    failing_predicate = F.when(F.col("day") == 2, F.raise_error("disk full")).otherwise(
        True
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.upsert(updates, LoadStep("load"), keep_if=failing_predicate)
    with pytest.raises(SchemaError):
        table.upsert(updates.drop("close"), LoadStep("load"))
    assert rows(table.rows(), "close") == [(1.0,)]
    table.upsert(updates, LoadStep("load"))
    assert rows(table.rows(), "close") == [(2.0,), (2.0,)]


def test_existing_version_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.create_json("1.json", "mine")
    with pytest.raises(FileExistsError):
        folder.create_json("1.json", "theirs")
    assert folder.setdefault_json("1.json", "theirs") == "mine"


def test_bucket_count_scales_with_size_and_is_fixed_at_creation(spark, tmp_path):
    assert [
        compute_bucket_count(size) for size in (0, 10**11, 10**12, 10**14)
    ] == [1, 4, 32, 1024]
    dataset = Dataset(spark, tmp_path)
    root = str(tmp_path / "warehouse")
    Warehouse.for_dataset(dataset, root, company_buckets=4)
    assert Warehouse.for_dataset(dataset, root, company_buckets=8).company_buckets == 4


def test_large_warehouse_partitions_statements_by_type_year_and_bucket(
    spark, messy, tmp_path
):
    dataset = Dataset(spark, messy)
    lines = dataset["statement_lines"].filter(
        "company_id = 1 and statement_type in ('bs', 'cf')"
    )
    table = Warehouse.for_dataset(dataset, str(tmp_path), company_buckets=64).statements
    table.seed(lines)
    assert_tables_equal(table.rows().drop("source_seq"), lines)
    targets, years, buckets = map(
        set, zip(*[path.split("/") for path in table.partitions()])
    )
    assert targets == {"target=balance_sheets", "target=cash_flows"}
    assert len(years) > 1 and len(buckets) == 1


def test_seeding_table_with_few_partitions_avoids_shuffle(
    spark, messy, tmp_path, commits
):
    dataset = Dataset(spark, messy)
    table = Warehouse.for_dataset(dataset, str(tmp_path), company_buckets=4).statements
    table.seed(dataset["statement_lines"])
    assert "Exchange" not in commits.last_plan
    assert_tables_equal(table.rows().drop("source_seq"), dataset["statement_lines"])


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in scratch.materialize_to_parquet(spark.range(3)).inputFiles()
    )
    checkpointed_df = scratch.checkpoint(spark.range(3))
    assert any(Path(checkpoint_dir).glob("*/rdd-*/part-*"))
    assert checkpointed_df.count() == 3


def test_checkpoint_dir_is_optional_only_in_local_mode():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session)
    session.sparkContext.master = "local[2]"
    checkpoint_dir = scratch.get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_database_round_trip(spark):
    # Spark's bundled Derby runs embedded in the test JVM and does not open a port.
    database = Database(
        spark, "jdbc:derby:memory:round_trip;create=true", connections=3
    )
    prices = spark.range(10).selectExpr("id as company_id", "id / 2 as close_adj")
    database.append("prices", prices)
    database.append("prices", prices.select("close_adj", "company_id"))
    stored_df = database.table("prices")
    assert rows(stored_df) == sorted(rows(prices) * 2)
    assert "numPartitions=3" in get_physical_plan(stored_df)

    database.replace_stage("prices", prices.filter("company_id < 2"))
    assert rows(database.query('select "company_id" from prices')) == [(0,), (1,)]
    database.replace_stage("prices", prices.filter("false"))
    assert database.table("prices").isEmpty()


def test_database_merge_from_staging_table_is_atomic(spark, batch):
    database = Database(spark, "jdbc:derby:memory:merging;create=true", connections=2)
    database.append("prices", batch((1, 10.0, 0), (2, 11.0, 0)))
    merge_sql = """
        merge into prices p using stage s on p."day" = s."day"
        when matched then update set "close" = s."close"
        when not matched then insert values (s."day", s."close", s."seq")"""
    database.stage_and_merge("stage", batch((2, None, 1), (3, 12.0, 1)), merge_sql)
    with pytest.raises(Py4JJavaError, match="more than one DELETE or UPDATE"):
        database.stage_and_merge(
            "stage", batch((4, 1.0, 2), (1, 1.0, 2), (1, 2.0, 3)), merge_sql
        )
    merged_df = database.table("prices", split_by="day")
    assert rows(merged_df, "day", "close") == [(1, 10.0), (2, None), (3, 12.0)]
