"""Queries over the price history."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyvane import scratch
from tallyvane.prices import filings, panel, series, sketches
from tallyvane.prices.calendar import flag_empty_ranges
from tallyvane.prices.quotes import DateRange, current_prices
from tallyvane.sizing import bounded_tasks
from tallyvane.sources.loaded import open_dataset, open_warehouse
from tallyvane.universe.companies import filter_by_companies
from tallyvane.universe.tickers import resolve_watchlist_members


def filter_date_range(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
) -> DataFrame:
    """Return the current prices in a date range, defaulting to the range a price load covers."""
    date_range = DateRange.parse(start_date, end_date)
    return current_prices(open_dataset(spark, data_dir).prices).filter(
        date_range.holds("price_date")
    )


def price_range_probe(
    spark: SparkSession,
    data_dir: str,
    company_id: int | None = None,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
) -> DataFrame:
    """Flag date ranges with no stored prices, for the given company or for every price request."""
    dataset = open_dataset(spark, data_dir)
    if company_id is not None:
        request_rows = [(None, company_id, *DateRange.parse(start_date, end_date))]
        schema = "seq bigint, company_id bigint, start_date date, end_date date"
        company_prices = filter_by_companies(dataset.prices, [company_id])
        return flag_empty_ranges(
            spark.createDataFrame(request_rows, schema), company_prices
        )
    if start_date or end_date:
        raise ValueError("a date range needs a company id")
    ranges = dataset["price_responses"].select(
        "seq", "company_id", "start_date", "end_date"
    )
    return flag_empty_ranges(ranges, dataset.prices)


def price_at_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each annual report with the share price as of its filing date."""
    dataset = open_dataset(spark, data_dir)
    return filings.price_at_filing(
        dataset["filings"], dataset.prices, dataset["companies"]
    )


def price_known_at_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare point-in-time and revised filing prices to expose look-ahead bias in the study."""
    dataset = open_dataset(spark, data_dir)
    return filings.price_known_at_filing(dataset["filings"], dataset["price_quotes"])


def calendar_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns to the first, second and third anniversaries of each filing."""
    dataset = open_dataset(spark, data_dir)
    return filings.compute_calendar_forward_returns(dataset["filings"], dataset.prices)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns for all companies."""
    return series.daily_returns(open_dataset(spark, data_dir).prices)


def daily_price_panel(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_age_days: int = 35,
) -> DataFrame:
    """Publish a cleaned, forward-filled close and its age for every company and trading day.

    Invalid closes and spikes are written to the ``quarantine/price_panel`` table.
    """
    dataset = open_dataset(spark, data_dir)
    warehouse = open_warehouse(dataset, warehouse_dir)
    with bounded_tasks(spark, warehouse.input_bytes):
        prices = scratch.materialize_to_parquet(current_prices(dataset.prices))
        warehouse.bad_prices.overwrite(panel.bad_prices(prices))
        warehouse.price_panel.overwrite(
            panel.build_daily_panel(prices, max_age_days), in_order=True
        )
    scratch.delete_materialized(prices)
    return warehouse.price_panel.read()


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly price bars with month-on-month returns."""
    return series.build_monthly_bars(open_dataset(spark, data_dir).prices).drop(
        "last_date"
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's annualised volatility over a rolling 90-day window."""
    return series.compute_rolling_volatility(daily_returns(spark, data_dir))


def unadjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct unadjusted prices from adjusted closes and subsequent splits."""
    return series.unadjusted_prices(open_dataset(spark, data_dir).prices)


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted monthly index for each sector."""
    dataset = open_dataset(spark, data_dir)
    return series.sector_index(
        series.build_monthly_bars(dataset.prices), dataset["companies"]
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a market model for every company and year."""
    return series.market_beta(daily_returns(spark, data_dir))


def watchlist_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist member's return correlation and beta against the rest of its list."""
    dataset = open_dataset(spark, data_dir)
    members = resolve_watchlist_members(
        dataset["watchlists"], dataset["ticker_catalog"]
    )
    return series.compute_watchlist_comovement(
        members, series.daily_returns(dataset.prices)
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each year's daily returns."""
    return sketches.estimate_return_quantiles(daily_returns(spark, data_dir))


def approx_price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct companies and company-days with quotes per month, per year and overall."""
    return sketches.estimate_price_coverage(
        open_dataset(spark, data_dir)["price_quotes"]
    )


def approx_busiest_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by quote count, to detect excessive polling."""
    return sketches.get_top_companies_by_quote_count(
        open_dataset(spark, data_dir)["price_quotes"]
    )
