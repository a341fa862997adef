"""Tests for batch loads: argument handling, quarantine and crash recovery."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallyvane.plans import queries
from tallyvane.plans.companies import NoUsableResponseError
from tallyvane.quality.queries import profile_history, response_rejects
from tallyvane.sources.dataset import Dataset
from tallyvane.sources.queries import scan_table
from tallyvane.sources.schemas import STORED
from tallyvane.sources.warehouse import Warehouse
from tallyvane.statements.queries import roic_panel
from tests.compare import assert_tables_equal, connect, run_sql_definition, rows
from tests.crashes import SimulatedCrash
from tests.messy_market import MessyMarket
from tests.tables import append_input_file, write_dataset


@pytest.fixture
def warehouse(tmp_path):
    return str(tmp_path / "warehouse")


def test_failed_download_preserves_existing_catalog(spark, tmp_path, warehouse):
    responses = [
        {"seq": 1, "body": [{"simId": 1, "ticker": "A"}, {"simId": "pending"}]}
    ]
    queries.catalog_load(
        spark, write_dataset(tmp_path / "good", catalog_responses=responses), warehouse
    )
    bad_dir = write_dataset(
        tmp_path / "bad", catalog_responses=[{"seq": 2, "body": {"error": "busy"}}]
    )
    with pytest.raises(NoUsableResponseError):
        queries.catalog_load(spark, bad_dir, warehouse)
    tables = Warehouse(spark, warehouse)
    assert rows(tables.catalog.read()) == [(1, "A", None, 1)]
    assert rows(tables.quarantine("catalog").read(), "seq", "record_pos", "reason") == [
        (1, 1, "unreadable_company_id"),
        (2, None, "other_error"),
    ]


def test_profile_load_appends_once_per_load_id(spark, tmp_path, warehouse):
    data_dir = write_dataset(
        tmp_path / "data",
        companies=[{"company_id": 1}] * 3,
        profile_responses=[
            {"seq": 1, "company_id": 1, "body": {"simId": 77, "ticker": "A"}}
        ],
    )
    for load_id, appended, total in [("one", 3, 6), ("one", 3, 6), ("two", 6, 12)]:
        profiles_df = queries.profile_load(spark, data_dir, warehouse, load_id)
        counts = Counter(rows(profiles_df, "company_id", "appended"))
        assert counts == {(1, True): appended, (1, False): total - appended}


def test_refresh_quarantines_all_rejects_and_is_idempotent(spark, messy, warehouse):
    first_run_df = queries.statement_refresh(spark, messy, warehouse)
    quarantined = rows(
        Warehouse(spark, warehouse).quarantine("statement").read(), "seq", "reason"
    )
    responses = run_sql_definition("response_rejects", messy).to_pylist()
    lines = run_sql_definition("coerce_line_types", messy).to_pylist()
    rejects = [r for r in responses if r["feed"] == "statement"] + [
        r for r in lines if r["reason"]
    ]
    assert quarantined == sorted(
        (reject["seq"], reject["reason"]) for reject in rejects
    )

    rerun_df = queries.statement_refresh(spark, messy, warehouse)
    assert_tables_equal(
        rerun_df.drop("merge_action"), first_run_df.drop("merge_action")
    )
    assert rerun_df.where("merge_action = 'inserted'").isEmpty()


def test_backfill_recovers_from_crash_between_statement_types(
    spark, messy, warehouse, commits
):
    Warehouse.for_dataset(Dataset(spark, messy), warehouse, company_buckets=2)
    commits.crash("before", "statements", 3)
    with pytest.raises(SimulatedCrash):
        queries.statement_backfill(spark, messy, warehouse, "backfill")
    partial_df = Warehouse(spark, warehouse).statements.rows_after("backfill")
    assert set(rows(partial_df.where("merge_action != 'kept'"), "statement_type")) == {
        ("bs",)
    }

    resumed_df = queries.statement_backfill(spark, messy, warehouse, "backfill")
    assert_tables_equal(resumed_df, run_sql_definition("statement_backfill", messy))
    assert commits.count("statements") == 3


def test_backfill_round_reports_row_counts_for_sampled_ticker(spark, messy, warehouse):
    report = queries.statement_backfill_round(spark, messy, warehouse, seed=1).collect()
    (ticker,) = {row.drawn_ticker for row in report}
    missing_pdf = run_sql_definition("missing_companies", messy).to_pandas().dropna()
    candidates = missing_pdf[missing_pdf["statement_type"] == "bs"]["ticker"].tolist()
    assert ticker in candidates

    catalog = MessyMarket().tables()["ticker_catalog"]
    company_ids = {
        entry["company_id"] for entry in catalog if entry["ticker"] == ticker
    }
    keyed_actions = [
        ((line["fiscal_year"], line["statement_type"]), line["merge_action"])
        for line in run_sql_definition("statement_backfill", messy).to_pylist()
        if line["company_id"] in company_ids and line["period_type"] == "fy"
    ]
    totals = Counter(key for key, _ in keyed_actions)
    staged = Counter(key for key, action in keyed_actions if action != "kept")
    assert sorted(report) == [
        (
            year,
            stmt_type,
            len(candidates),
            ticker,
            staged[year, stmt_type],
            totals[year, stmt_type],
        )
        for year in range(2008, 2018)
        for stmt_type in ("bs", "pl")
    ]
    loaded_df = (
        Warehouse(spark, warehouse).statements.rows().where("source_seq is not null")
    )
    assert loaded_df.count() == staged.total() > 0


def test_price_load_selects_all_companies_or_specified_company(spark, tmp_path):
    body = {
        "priceData": [
            {"date": f"2017-{day}", "closeAdj": 1} for day in ("01-31", "02-01")
        ]
    }
    data_dir = write_dataset(
        tmp_path,
        companies=[{"company_id": company} for company in range(26)],
        price_responses=[{"seq": n, "company_id": n, "body": body} for n in range(27)],
    )
    assert rows(queries.price_load(spark, data_dir), "company_id") == [
        (n,) for n in range(26)
    ]
    single_company_df = queries.price_load(
        spark,
        data_dir,
        company_id="26",
        start_date="2017-02-01",
        end_date=dt.date(2017, 2, 1),
    )
    assert rows(single_company_df) == [(26, dt.date(2017, 2, 1), 1.0, None, "inserted")]


@pytest.mark.parametrize(
    "arguments",
    [{"company_id": "AAA"}, {"company_id": 1.5}, {"start_date": "2017-01-01"}],
)
def test_price_load_rejects_invalid_arguments_before_writing(
    spark, messy, tmp_path, arguments
):
    with pytest.raises(ValueError):
        queries.price_load(spark, messy, str(tmp_path), **arguments)
    assert not any(tmp_path.iterdir())


def test_price_history_resumes_without_reprocessing_or_data_loss(
    spark, messy, warehouse, commits
):
    prices = Warehouse.for_dataset(
        Dataset(spark, messy), warehouse, company_buckets=2
    ).prices
    commits.crash("before", "prices", 3)
    with pytest.raises(SimulatedCrash):
        queries.price_history_load(spark, messy, warehouse, "history", rounds=2)

    log_df = queries.price_history_load(spark, messy, warehouse, "history", rounds=5)
    assert_tables_equal(log_df, run_sql_definition("price_history_load", messy))
    assert (commits.count("prices"), commits.count("quarantine/price")) == (3, 2)
    rewrite_counts = Counter(
        path.partition("/price_year")[2] for path in prices.unused_folders()
    )
    assert set(rewrite_counts.values()) == {1}


def test_price_upsert_is_idempotent_and_independent_of_batching(
    spark, messy, warehouse
):
    expected = run_sql_definition("upsert_prices", messy)
    assert_tables_equal(
        queries.upsert_prices(spark, messy, warehouse, deliveries=3), expected
    )
    assert_tables_equal(
        queries.upsert_prices(spark, messy, warehouse, deliveries=1), expected
    )


def test_study_is_published_only_after_all_loads(spark, messy, warehouse, commits):
    commits.crash("before", "prices", 2)
    with pytest.raises(SimulatedCrash):
        queries.refresh_and_study(spark, messy, warehouse, "nightly")
    assert not Warehouse(spark, warehouse).study.exists()

    resumed_df = queries.refresh_and_study(spark, messy, warehouse, "nightly")
    assert_tables_equal(resumed_df, run_sql_definition("refresh_and_study", messy))
    assert [commits.count(table) for table in ("profiles", "statements", "prices")] == [
        2,
        2,
        2,
    ]
    # Queries against the warehouse path read the merged statement lines.
    columns = ["company_id", "fiscal_year", "roic"]
    published = set(rows(resumed_df, *columns))
    assert published <= set(rows(roic_panel(spark, warehouse), *columns))
    assert not published <= set(rows(roic_panel(spark, messy), *columns))


def test_refresh_without_responses_matches_study_of_stored_data(spark, tmp_path):
    stored = {
        name: table for name, table in MessyMarket().tables().items() if name in STORED
    }
    data_dir = write_dataset(tmp_path, **stored)
    assert_tables_equal(
        queries.refresh_and_study(spark, data_dir),
        run_sql_definition("roic_study_market", data_dir),
    )


def test_warehouse_bootstraps_from_raw_responses_only(spark, tmp_path, warehouse):
    company = {"seq": 1, "company_id": 7}
    statement = company | {"fiscal_year": 2017, "statement_type": "bs"}
    append_input_file(
        tmp_path,
        "catalog_responses",
        [{"seq": 1, "body": [{"simId": 7, "ticker": "A"}]}],
    )
    append_input_file(
        tmp_path, "profile_responses", [company | {"body": {"ticker": "A"}}]
    )
    append_input_file(
        tmp_path,
        "statement_responses",
        [statement | {"body": {"values": [{"tid": 1}]}}],
    )
    append_input_file(
        tmp_path,
        "price_responses",
        [company | {"body": {"priceData": [{"date": "2017-01-03"}]}}],
    )
    queries.catalog_load(spark, str(tmp_path), warehouse)
    queries.upsert_profiles(spark, warehouse)
    assert rows(queries.price_load(spark, warehouse), "company_id") == [(7,)]
    lines_df = queries.statement_backfill(spark, warehouse)
    assert rows(lines_df, "line_id", "ticker") == [("7_2017_fy_1", "A")]


def test_published_study_is_clustered_by_company_and_sorted_by_year(
    spark, messy, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    files = [
        pq.read_table(file)
        for file in queries.roic_study_market(spark, messy).inputFiles()
    ]
    assert len(files) > 1
    for file in files:
        keys = [(row["company_id"], row["fiscal_year"]) for row in file.to_pylist()]
        assert keys == sorted(keys)
    file_counts = Counter(
        company for file in files for company in set(file["company_id"].to_pylist())
    )
    assert set(file_counts.values()) == {1}


def test_rejects_table_preserves_raw_bodies(spark, messy, warehouse):
    response_rejects(spark, messy, warehouse)
    rejects_df = Warehouse(spark, warehouse).rejects.read().where("feed = 'price'")
    raw_responses = (
        connect(messy).sql("SELECT seq, body FROM price_responses").fetchall()
    )
    assert set() < set(rows(rejects_df, "seq", "body")) < set(raw_responses)


def test_warehouse_scan_returns_stored_appended_and_upserted_profiles(
    spark, tmp_path, warehouse
):
    data_dir = write_dataset(
        tmp_path / "data",
        companies=[{"company_id": 1, "ticker": "OLD"}],
        profile_responses=[
            {"seq": n, "company_id": n, "body": {"ticker": "NEW"}} for n in (1, 2)
        ],
    )

    def read_profiles():
        return rows(scan_table(spark, warehouse, "companies"), "company_id", "ticker")

    queries.profile_load(spark, data_dir, warehouse)
    assert read_profiles() == [(1, "NEW"), (1, "OLD")]
    queries.upsert_profiles(spark, data_dir, warehouse)
    assert read_profiles() == [(1, "NEW"), (1, "OLD"), (2, "NEW")]
    assert profile_history(spark, warehouse).where("company_id = 1").count() == 2


def test_single_day_load_rewrites_one_partition_without_shuffling_existing_rows(
    spark, tmp_path, warehouse, commits
):
    days = [dt.date(2017, month, day) for month in (1, 2, 3) for day in (3, 4)]
    body = {"priceData": [{"date": "2017-02-03", "closeAdj": 9}]}
    data_dir = write_dataset(
        tmp_path / "data",
        companies=[{"company_id": 1}],
        price_quotes=[
            {"seq": n, "company_id": 1, "price_date": day} for n, day in enumerate(days)
        ],
        price_responses=[{"seq": 1, "company_id": 1, "body": body}],
    )
    prices = Warehouse.for_dataset(
        Dataset(spark, data_dir), warehouse, company_buckets=4
    ).prices
    merged_df = queries.price_load(
        spark, warehouse, start_date=days[2], end_date=days[2]
    )
    action_counts = Counter(rows(merged_df, "close_adj", "merge_action"))
    assert action_counts == {(None, "kept"): 5, (9, "updated"): 1}
    (rewritten_partition,) = prices.unused_folders()
    assert "price_year=2017/price_month=2/" in rewritten_partition
    assert "partitioning(" not in commits.last_plan


def test_price_history_parses_bodies_once(spark, messy, written_plans):
    queries.price_history_load(spark, messy, rounds=3)
    assert sum("from_json" in plan for plan in written_plans()) == 1


def test_profile_fields_load_evolves_schema_and_preserves_raw_values(
    spark, tmp_path, warehouse
):
    # Synthetic body with a duplicate key, unusual key names and numbers a parser would normalize.
    raw_body = r"""{"name": "x", "name": "\u00e9 1.50", "Name": "", "a.b c": 1.50, "gone": null,
        "": 1e3, "deep": {"z": [-0.0, true, "\/\ud83d\ude42"], "a": null}}"""
    data_dir = write_dataset(
        tmp_path / "data",
        companies=[{"company_id": 1}] * 2,
        profile_responses=[
            {"seq": 1, "company_id": 1, "body": {"simId": 7}},
            {"seq": 2, "company_id": 2, "body": {"simId": 2}},
            {"seq": 3, "company_id": 1, "body": '{"cut": '},
        ],
    )
    assert rows(queries.profile_fields_load(spark, data_dir, warehouse)) == [
        (1, 1, "simId", "7")
    ]
    append_input_file(
        tmp_path / "data",
        "profile_responses",
        [{"seq": 4, "company_id": 1, "body": raw_body}],
    )
    assert rows(queries.profile_fields_load(spark, data_dir, warehouse)) == [
        (1, 1, "simId", "7"),
        (4, 1, "", "1e3"),
        (4, 1, "Name", ""),
        (4, 1, "a.b c", "1.50"),
        (4, 1, "deep", '{"z":[-0.0,true,"/🙂"],"a":null}'),
        (4, 1, "name", "é 1.50"),
    ]
    wide_df = Warehouse(spark, warehouse).profile_fields.read()
    assert rows(wide_df, "source_seq", "f_sim_id", "f_name") == [
        (1, "7", None),
        (4, None, "é 1.50"),
    ]
