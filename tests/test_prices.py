"""Test price lookup boundary cases and compare sketch estimates with exact counts."""

import datetime as dt
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyvane.prices import queries
from tallyvane.prices.calendar import flag_empty_ranges, with_last_quote_date
from tallyvane.prices.filings import (
    compute_calendar_forward_returns,
    with_price_as_of_filing,
)
from tallyvane.prices.quotes import DateRange, current_prices
from tallyvane.prices.series import compute_rolling_volatility
from tallyvane.quality.prices import find_price_spikes
from tests.compare import connect, run_sql_definition, get_physical_plan, rows

day = dt.date.fromisoformat


def make_quotes_df(spark, *quotes):
    return spark.createDataFrame(
        [(seq, 1, day(date), close, None) for seq, (date, close) in enumerate(quotes)],
        "seq bigint, company_id bigint, price_date date, close_adj double, split_coef double",
    )


def make_reports_df(spark, *filing_dates):
    return spark.createDataFrame(
        [(1, year, day(date)) for year, date in enumerate(filing_dates)],
        "company_id bigint, fiscal_year int, filing_date date",
    )


def test_last_quote_date_is_correct_across_bitmap_boundaries(spark):
    dates = [dt.date(1970, 1, 1) + dt.timedelta(n) for n in range(-200, 400)]
    quote_dates = {
        *random.Random(0).sample(dates[20:330], 25),
        *[dates[n] for n in (199, 200, 263, 520)],
    }
    lookups = spark.createDataFrame(
        [(1, date) for date in dates], "company_id bigint, asked date"
    )
    quotes = make_quotes_df(spark, *[(str(date), 1.0) for date in quote_dates])
    actual = with_last_quote_date(lookups, quotes, "asked")
    assert rows(actual, "asked", "price_date") == [
        (date, max((d for d in quote_dates if d <= date), default=None))
        for date in dates
    ]


def test_price_as_of_filing_uses_latest_quote_on_or_before_filing_date(spark):
    quotes = make_quotes_df(
        spark,
        ("2017-01-05", 1.0),
        ("2017-01-05", 2.0),
        ("2017-01-09", 3.0),
        ("2017-01-09", None),
    )
    reports = make_reports_df(
        spark, "2017-01-04", "2017-01-05", "2017-01-08", "2019-01-01"
    )
    assert rows(
        with_price_as_of_filing(reports, quotes), "fiscal_year", "close_adj"
    ) == [
        (1, 2.0),
        (2, 2.0),
        (3, None),
    ]


def test_date_range_is_inclusive_and_empty_when_reversed(spark):
    expected = {(1, 5): False, (5, 9): False, (1, 4): True, (6, 9): True, (9, 1): True}
    ranges = spark.createDataFrame(
        [
            (1, dt.date(2017, 1, start), dt.date(2017, 1, end))
            for start, end in expected
        ],
        "company_id bigint, start_date date, end_date date",
    )
    actual = flag_empty_ranges(
        ranges, make_quotes_df(spark, ("2017-01-05", None))
    ).collect()
    assert {(row[1].day, row[2].day): row.range_is_empty for row in actual} == expected


def test_forward_returns_handle_leap_days_and_stale_prices(spark):
    quotes = make_quotes_df(
        spark,
        ("2016-02-29", 10.0),
        ("2017-02-28", 15.0),
        ("2017-03-01", 99.0),
        ("2018-01-24", 20.0),
        ("2019-01-23", 30.0),
    )
    returns = compute_calendar_forward_returns(
        make_reports_df(spark, "2016-02-29"), quotes
    )
    assert rows(returns, "return_1y", "return_2y", "return_3y") == [(0.5, 1.0, None)]


def test_price_spikes_exceed_4x_ratio_and_exclude_series_endpoints(spark):
    closes = [99.0, 2.0, 8.0, 2.0, 8.5, 2.0, 0.5, 2.0, 99.0]
    quotes = make_quotes_df(
        spark, *[(f"2017-01-0{n}", close) for n, close in enumerate(closes, 1)]
    )
    assert rows(find_price_spikes(quotes), "close_adj", "direction") == [(8.5, "up")]


def test_volatility_uses_90_day_window_including_current_day(spark):
    returns = spark.createDataFrame(
        [
            (1, day("2017-01-01") + dt.timedelta(n), r)
            for n, r in [(0, 0.5), (89, 0.1), (90, 0.3)]
        ],
        "company_id bigint, price_date date, daily_return double",
    )
    actual = rows(compute_rolling_volatility(returns, min_observations=2))
    assert [row[2] for row in actual] == [1, 2, 2]
    assert actual[0][3] is None
    assert actual[2][3] == pytest.approx(np.std([0.1, 0.3], ddof=1) * 252**0.5)


def test_quote_deduplication_uses_partial_hash_aggregation_before_shuffle(spark):
    plan = get_physical_plan(current_prices(make_quotes_df(spark, ("2017-01-05", 1.0))))
    assert plan.index("Exchange") < plan.index("partial_max_by")
    assert "Sort" not in plan


@pytest.mark.parametrize(
    "ends", [("2017-01-01", None), (None, "2017-01-01"), ("soon", "later")]
)
def test_date_range_rejects_incomplete_or_malformed_bounds(ends):
    with pytest.raises(ValueError):
        DateRange.parse(*ends)


@pytest.fixture(params=["messy", "sf0.1"])
def market(request, messy, samples):
    return messy if request.param == "messy" else samples / request.param


def test_approx_quantiles_are_within_rank_error_bound(spark, market):
    returns = run_sql_definition("daily_returns", market).to_pandas(
        date_as_object=False
    )
    by_year = returns.groupby(returns["price_date"].dt.year)["daily_return"]
    actual = rows(queries.approx_return_quantiles(spark, market))
    assert len(actual) == 5 * by_year.ngroups
    for year, probability, count, estimate in actual:
        values = np.sort(by_year.get_group(year))
        ranks = np.flatnonzero(values == estimate) + 1
        assert count == len(values)
        assert np.abs(ranks - probability * count).min() <= 0.001 * count + 1


def test_approx_coverage_is_close_to_exact_counts(spark, market):
    exact = connect(market).sql("""
        SELECT grain, period_start, count(*), count(DISTINCT company_id),
               count(DISTINCT (company_id, price_date))
        FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain,
                     unnest([date_trunc('month', price_date), date_trunc('year', price_date), NULL])
                         ::DATE AS period_start
              FROM price_quotes)
        GROUP BY ALL ORDER BY ALL""")
    actual = rows(queries.approx_price_coverage(spark, market))
    for approx_row, exact_row in zip(actual, exact.fetchall(), strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_panel_is_written_in_order_without_sorting_forward_filled_rows(
    spark, messy, commits
):
    panel = queries.daily_price_panel(spark, messy)
    after_explode, explode_node, _ = commits.last_plan.partition(
        "Generate explode(sequence"
    )
    assert (
        explode_node and "Sort" not in after_explode and "Exchange" not in after_explode
    )
    companies = []
    for file in panel.inputFiles():
        keys = pq.ParquetFile(file.removeprefix("file://")).read(
            ["company_id", "price_date"]
        )
        assert keys.equals(
            keys.sort_by([(name, "ascending") for name in keys.column_names])
        )
        companies += keys["company_id"].unique().to_pylist()
    assert companies and len(companies) == len(set(companies))
