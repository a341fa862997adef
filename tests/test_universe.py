"""Tests for company universe selection and request planning."""

from collections import Counter

import pytest

from tallyvane.universe import queries
from tallyvane.universe.companies import filter_by_companies
from tallyvane.universe.requests import (
    StatementRequests,
    missing_companies,
    build_request_batches,
)
from tallyvane.universe.tickers import find_companies_by_tickers
from tests.compare import run_sql_definition, rows


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(
        [(1, 10, "A"), (2, 20, "B"), (3, 10, "A"), (4, 30, None), (5, 40, "a")],
        "catalog_pos bigint, company_id bigint, ticker string",
    )


def test_request_grid_has_no_duplicates(catalog):
    requests = StatementRequests([2010, 2011, 2012, 2012], ["fy", "Q1"], ["bs"])
    grid = rows(
        requests.grid(find_companies_by_tickers(catalog, ["A", "B", "unknown"]))
    )
    assert len(grid) == len(set(grid)) == 12


def test_request_grid_without_years_is_empty(catalog):
    assert StatementRequests(fiscal_years=[]).grid(catalog).isEmpty()


@pytest.mark.parametrize("types", [["cf"], ["BS"], [], "bs"])
def test_missing_companies_accepts_only_roic_statement_types(catalog, types):
    with pytest.raises(ValueError, match="statement types"):
        missing_companies(catalog, catalog, types)


def test_statement_requests_reject_unknown_statement_type():
    with pytest.raises(ValueError, match="statement types"):
        StatementRequests(statement_types=["eq"])


def test_company_filter_ignores_duplicate_ids(spark, catalog):
    company_ids_df = spark.createDataFrame([(20,), (20,)], "company_id int")
    for companies in ([20, 20], company_ids_df):
        assert rows(filter_by_companies(catalog, companies)) == [(2, 20, "B")]
    assert filter_by_companies(catalog, []).isEmpty()


def test_only_last_request_batch_is_partial(spark):
    batches = build_request_batches(spark.range(0, 510, 10).toDF("company_id"))
    assert Counter(batch_no for batch_no, in rows(batches, "batch_no")) == {
        0: 25,
        1: 25,
        2: 1,
    }


def test_sample_is_drawn_from_missing_companies(spark, samples):
    missing = run_sql_definition("missing_companies", samples / "sf0.01").to_pylist()
    candidates = {
        tuple(row.values())[1:] for row in missing if row["statement_type"] == "bs"
    }
    sample = rows(queries.sample_missing_tickers(spark, samples / "sf0.01"))
    assert [row[0] for row in sample] == [1, 2, 3, 4, 5]
    assert len({row[1:4] for row in sample} & candidates) == 5
    assert {row[4] for row in sample} == {len(candidates)}
