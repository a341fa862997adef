"""Tests for the ROIC study against hand-calculated results."""

import datetime as dt
import math
import random

import pyarrow.compute as pc
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyvane.prices import queries as price_queries
from tallyvane.research import queries, study
from tallyvane.research.peers import find_roic_streaks
from tallyvane.sources.dataset import Dataset
from tallyvane.statements import queries as statement_queries
from tallyvane.statements.roic import build_panel_from_views
from tests.compare import (
    assert_tables_equal,
    run_sql_definition,
    get_physical_plan,
    rows,
)
from tests.messy_market import MessyMarket
from tests.tables import append_input_file, write_dataset

INF = math.inf
ABSENT = object()

# company, year, invested capital, EBIT, filing price
YEARS = [
    (1, 2010, 100, 10, 5),
    (1, 2011, 300, 40, 10),
    (1, 2012, 500, 100, 20),
    (1, 2013, 300, -400, 10),
    (1, 2014, 500, 800, 30),
    (1, 2015, 700, 60, 15),
    (2, 2010, 100, ABSENT, ABSENT),
    (2, 2012, 300, 30, 8),
    (2, 2013, 100, ABSENT, 99),
    (2, 2014, 300, 60, None),
    (2, 2015, 500, 200, 12),
    (3, 2010, 100, ABSENT, ABSENT),
    (3, 2011, 100, 5, 4),
    (3, 2012, -100, 7, 5),
    (3, 2013, 100, 0, 6),
    (3, 2014, -300, 10, 10),
    (3, 2015, 500, 300, 20),
    (3, 2016, 500, 50, 10),
    (4, 2010, 100, ABSENT, ABSENT),
    (4, 2011, 100, 1, 0),
    (4, 2012, 100, 2, 1),
    (4, 2013, 100, 3, 4),
]

# company, year, average capital, ROIC, the three forward returns
EXPECTED_UNSCREENED_ROWS = [
    (1, 2011, 200, 0.2, 1, 0, 0.5),
    (1, 2012, 400, 0.25, -0.5, 0.5, 0.5),
    (1, 2013, 400, -1, 2, 0.5, None),
    (1, 2014, 400, 2, -0.5, None, None),
    (1, 2015, 600, 0.1, None, None, None),
    (2, 2012, 200, 0.15, 0, 0.5, None),
    (2, 2014, 200, 0.3, 0.5, None, None),
    (2, 2015, 400, 0.5, None, None, None),
    (3, 2011, 100, 0.05, 0.25, 1.5, 3),
    (3, 2012, 0, INF, 1, 3, 0),
    (3, 2014, -100, -0.1, 1, 0, None),
    (3, 2015, 100, 3, -0.5, None, None),
    (3, 2016, 500, 0.1, None, None, None),
    (4, 2011, 100, 0.01, INF, INF, None),
    (4, 2012, 100, 0.02, 3, None, None),
    (4, 2013, 100, 0.03, None, None, None),
]
EXPECTED_KEYS_BY_ROIC = [
    (1, 2014),
    (2, 2014),
    (1, 2012),
    (1, 2011),
    (2, 2012),
    (3, 2011),
    (1, 2013),
]


@pytest.fixture(scope="module")
def worked(tmp_path_factory):
    lines, filings, quotes = [], [], []
    for seq, (company, year, capital, ebit, price) in enumerate(YEARS):
        key = {"company_id": company, "fiscal_year": year}
        filing_date = dt.date(year + 1, 3, 1)
        for statement_type, value in (("bs", capital), ("pl", ebit)):
            if value is not ABSENT:
                lines.append(
                    key
                    | {
                        "statement_type": statement_type,
                        "tid": 1,
                        "value_chosen": value,
                    }
                )
        if price is not ABSENT:
            filings.append(key | {"filing_date": filing_date})
            quotes.append(
                key | {"seq": seq, "price_date": filing_date, "close_adj": price}
            )
    return write_dataset(
        tmp_path_factory.mktemp("worked"),
        statement_lines=lines,
        filings=filings,
        price_quotes=quotes,
        companies=[
            {"company_id": company, "ticker": f"T{company}"} for company in (1, 2, 3, 4)
        ],
        line_weights=[
            {
                "metric": "invested_capital",
                "statement_type": "bs",
                "tid": 1,
                "weight": 1,
            },
            {"metric": "ebit", "statement_type": "pl", "tid": 1, "weight": 1},
        ],
    )


def collect_company_years(df):
    return [(row.company_id, row.fiscal_year) for row in df.collect()]


def test_forward_returns_before_screening(spark, worked):
    columns = [
        "company_id",
        "fiscal_year",
        "avg_invested_capital",
        "roic",
        *study.FORWARD_RETURNS,
    ]
    assert (
        rows(queries.forward_returns(spark, worked), *columns)
        == EXPECTED_UNSCREENED_ROWS
    )


def test_screens_are_inclusive_and_rows_are_sorted_by_roic(spark, worked):
    result = study.run_study(study.StudyInputs.stored(Dataset(spark, worked)))
    assert collect_company_years(result.rows) == EXPECTED_KEYS_BY_ROIC
    assert result.shapes == {
        "invested_capital": (22, 5),
        "ebit": (18, 5),
        "study": (7, 13),
    }
    assert (
        collect_company_years(queries.sort_by_roic(spark, worked))
        == EXPECTED_KEYS_BY_ROIC
    )


def test_attrition_reports_exclusion_reason_per_company_year(spark, worked):
    outcomes = {row[:2]: row[2] for row in rows(queries.study_attrition(spark, worked))}
    assert {key for key, outcome in outcomes.items() if outcome == "kept"} == set(
        EXPECTED_KEYS_BY_ROIC
    )
    assert [outcomes[3, year] for year in range(2010, 2017)] == [
        "no_ebit",
        "kept",
        "capital_not_positive",
        "zero_over_zero",
        "capital_not_positive",
        "roic_outside_band",
        "no_next_return",
    ]
    assert (outcomes[1, 2010], outcomes[4, 2011]) == ("first_year", "return_above_cap")


def test_universe_and_screens_are_configurable(spark, worked):
    study_df = queries.roic_study(
        spark, worked, [3, 4, 4], roic_band=(0, 3), return_cap=3
    )
    assert collect_company_years(study_df) == [(3, 2015), (3, 2011), (4, 2012)]


def test_empty_universe_returns_empty_study(spark, worked):
    assert queries.roic_study(spark, worked, company_ids=[]).isEmpty()
    assert queries.roic_study_sector(spark, worked, "No Such Sector").isEmpty()


def test_forward_return_over_three_row_horizon(spark, worked):
    filled_df = study.with_filled_price(queries.join_roic_prices(spark, worked))
    returns = filled_df.withColumn("gain", study.forward_return(0, 3))
    assert rows(returns.filter("company_id = 1 and fiscal_year = 2011"), "gain") == [
        (2.0,)
    ]


def test_streak_threshold_is_inclusive_and_missing_year_ends_streak(spark):
    roic_by_year = {
        2008: 0.2,
        2009: 0.15,
        2010: 0.4,
        2012: 0.3,
        2013: 0.3,
        2014: 0.149,
        2015: 0.3,
    }
    panel = spark.createDataFrame(
        [(1, *item) for item in roic_by_year.items()],
        "company_id bigint, fiscal_year int, roic double",
    )
    assert rows(find_roic_streaks(panel)) == [
        (1, 2008, 2010, 3, 0.15, pytest.approx(0.25))
    ]


def test_history_is_partitioned_by_company_and_sorted_within_partitions(spark, worked):
    history = statement_queries.sort_company_history(spark, worked)
    actual = history.select(
        F.spark_partition_id(), "company_id", "fiscal_year"
    ).collect()
    assert actual == sorted(actual)
    assert len({row[:2] for row in actual}) == 4


def test_build_panel_from_views_treats_nan_as_missing(spark):
    capital = spark.createDataFrame(
        [
            (1, year, value)
            for year, value in enumerate([10.0, 30.0, math.nan, 10.0, 10.0, 10.0])
        ],
        "company_id bigint, fiscal_year int, invested_capital double",
    )
    ebit = spark.createDataFrame(
        [(1, year, 5.0, None if year == 4 else "audited") for year in range(6)],
        "company_id bigint, fiscal_year int, ebit double, note string",
    )
    assert rows(build_panel_from_views(capital, ebit), "fiscal_year", "roic") == [
        (1, 0.25),
        (5, 0.5),
    ]


def test_sql_parameters_are_bound_not_interpolated(spark, worked):
    sql = "select count(*) from ebit join companies using (company_id) where ebit.ticker = :name"
    for ticker, expected in [("T4", 3), ("T4' or '1' = '1", 0)]:
        assert (
            queries.sql_query(spark, worked, sql, {"name": ticker}).first()[0]
            == expected
        )


def test_study_scans_statement_lines_once_with_pushdown_and_column_pruning(
    spark, worked, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan_lines = get_physical_plan(queries.forward_returns(spark, worked)).splitlines()
    (statement_scan,) = [
        line for line in plan_lines if "statement_lines.parquet" in line
    ]
    assert "EqualTo(period_type,fy)" in statement_scan
    assert "standardised_name" not in statement_scan
    assert not any("received_at" in line or "split_coef" in line for line in plan_lines)


def test_company_and_date_filters_are_pushed_down(spark, worked, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert "In(company_id, [1,2])" in get_physical_plan(
        statement_queries.roic_panel(spark, worked, [1, 2])
    )
    assert "LessThanOrEqual(price_date" in get_physical_plan(
        price_queries.filter_date_range(spark, worked)
    )


def test_study_is_single_lazy_plan_with_one_company_shuffle_per_join_side(
    spark, worked, settings, written_plans
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    returns = queries.forward_returns(spark, worked)
    plan = get_physical_plan(returns)
    assert written_plans() == []
    assert plan.count("price_quotes.parquet") == plan.count("companies.parquet") == 1
    assert (
        plan.count("Exchange hashpartitioning") == 6 and "ShuffledHashJoin" not in plan
    )
    plan_lines = get_physical_plan(returns.filter("company_id = 4")).splitlines()
    assert any(
        "price_quotes.parquet" in line and "EqualTo(company_id,4)" in line
        for line in plan_lines
    )


def test_sql_query_does_not_reuse_views_from_previous_dataset(
    spark, worked, messy, tmp_path
):
    def count_filings(data_dir):
        sql = "select count(*) from identifier(:t)"
        return queries.sql_query(spark, data_dir, sql, {"t": "filings"}).first()[0]

    for data_dir in (worked, messy):
        assert count_filings(data_dir) == Dataset(spark, data_dir)["filings"].count()
    with pytest.raises(AnalysisException, match="filings"):
        count_filings(tmp_path)


def test_study_is_unchanged_when_universe_is_too_large_to_broadcast(
    spark, messy, monkeypatch
):
    monkeypatch.setattr("tallyvane.operators.skew.MAX_BROADCAST_KEYS", 0)
    assert_tables_equal(
        queries.roic_study_sector(spark, messy),
        run_sql_definition("roic_study_sector", messy),
    )


def test_company_results_are_independent_of_row_order_and_other_companies(
    spark, messy, tmp_path
):
    for name, table in MessyMarket().tables().items():
        subset_rows = [row for row in table if row.get("company_id", 0) < 20]
        random.Random(0).shuffle(subset_rows)
        for file_index in range(3):
            append_input_file(tmp_path, name, subset_rows[file_index::3])
    all_returns = queries.forward_returns(spark, messy).toArrow()
    subset_returns = queries.forward_returns(spark, tmp_path)
    assert_tables_equal(subset_returns, all_returns.filter(pc.field("company_id") < 20))
