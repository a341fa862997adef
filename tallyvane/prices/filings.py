"""As-of prices and forward returns for annual report filing dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane.functions.dates import to_utc_date
from tallyvane.functions.numeric import nan_to_null
from tallyvane.operators.asof import asof_join
from tallyvane.operators.dedup import keep_latest
from tallyvane.prices.quotes import current_prices, get_valid_prices
from tallyvane.sources.schemas import COMPANY_YEAR, PRICE_KEY
from tallyvane.universe.companies import get_latest_profiles


def get_original_filing_dates(filings: DataFrame) -> DataFrame:
    """Return the earliest filing date of each annual report. Later dates are amendments."""
    dated_filings = filings.filter("filing_date is not null")
    return dated_filings.groupBy(*COMPANY_YEAR).agg(
        F.min("filing_date").alias("filing_date")
    )


def with_price_as_of_filing(reports: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add the latest current price on or before ``filing_date``, dropping unmatched reports.

    The result is partitioned by company, which downstream joins and windows can reuse.
    """
    return asof_join(
        reports,
        current_prices(quotes),
        key="company_id",
        probe_day="filing_date",
        fact_day="price_date",
        columns=["price_date", "close_adj"],
    ).filter("price_date is not null")


def price_at_filing(
    filings: DataFrame, quotes: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return each annual report of a known company with the share price as of its filing date.

    There is no staleness limit, and a null close does not fall back to an earlier price.
    """
    priced_filings = with_price_as_of_filing(get_original_filing_dates(filings), quotes)
    return priced_filings.join(
        get_latest_profiles(companies, "ticker", "sector_name"), "company_id"
    ).select(
        "company_id",
        "ticker",
        "sector_name",
        "fiscal_year",
        "filing_date",
        "price_date",
        F.col("close_adj").alias("close_adj_at_filing_date"),
    )


def price_known_at_filing(filings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the point-in-time price and the latest revised price for each filing date."""
    known_from = F.greatest("price_date", to_utc_date("received_at")).alias(
        "known_from"
    )
    quote_versions = quotes.select(*PRICE_KEY, "seq", "close_adj", known_from)
    final_prices = with_price_as_of_filing(
        get_original_filing_dates(filings), quotes
    ).withColumnsRenamed({"price_date": "final_date", "close_adj": "final_close"})
    return asof_join(
        final_prices,
        keep_latest(
            quote_versions, ["company_id", "known_from"], ["price_date", "seq"]
        ),
        key="company_id",
        probe_day="filing_date",
        fact_day="known_from",
        columns=["price_date", "seq", "close_adj"],
    ).select(
        *COMPANY_YEAR,
        "filing_date",
        F.col("price_date").alias("known_date"),
        nan_to_null("close_adj").alias("known_close"),
        "final_date",
        "final_close",
    )


def compute_calendar_forward_returns(
    filings: DataFrame,
    quotes: DataFrame,
    years: Sequence[int] = (1, 2, 3),
    max_age_days: int = 35,
) -> DataFrame:
    """Compute returns from each filing date to its anniversaries, excluding stale prices."""
    probes = (
        get_original_filing_dates(filings)
        .withColumn("years_ahead", F.explode(F.lit([0, *years])))
        .withColumn("day", F.expr("add_months(filing_date, 12 * years_ahead)"))
    )
    horizon_prices = asof_join(
        probes,
        get_valid_prices(quotes),
        key="company_id",
        probe_day="day",
        fact_day="price_date",
        columns=["price_date", "close_adj"],
    ).filter(F.datediff("day", "price_date") <= max_age_days)
    closes = {
        n: F.max(F.when(F.col("years_ahead") == n, F.col("close_adj")))
        for n in [0, *years]
    }
    return_cols = [(closes[n] / closes[0] - 1).alias(f"return_{n}y") for n in years]
    return (
        horizon_prices.groupBy(*COMPANY_YEAR, "filing_date")
        .agg(closes[0].alias("start_close"), *return_cols)
        .filter("start_close is not null")
    )
