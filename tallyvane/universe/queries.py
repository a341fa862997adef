"""Queries for company selection and request planning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyvane.sources.loaded import open_dataset
from tallyvane.universe import companies, requests, tickers
from tallyvane.universe.companies import DEFAULT_SECTOR
from tallyvane.universe.requests import ROIC_STATEMENT_TYPES, StatementRequests
from tallyvane.universe.tickers import find_companies_by_tickers


def project_company_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company IDs for the profile load: one per stored profile, including duplicates."""
    return companies.company_ids(open_dataset(spark, data_dir)["companies"])


def distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs of all companies with a profile."""
    return companies.distinct_companies(open_dataset(spark, data_dir)["companies"])


def filter_sector(
    spark: SparkSession, data_dir: str, sector: str = DEFAULT_SECTOR
) -> DataFrame:
    """Return the stored profiles in the given sector."""
    return companies.filter_profiles_by_sector(
        open_dataset(spark, data_dir)["companies"], sector
    )


def filter_null_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored profiles with a null sector."""
    return companies.filter_profiles_by_sector(
        open_dataset(spark, data_dir)["companies"], None
    )


def resolve_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each watchlist's tickers to companies."""
    data = open_dataset(spark, data_dir)
    members = tickers.resolve_watchlist_members(
        data["watchlists"], data["ticker_catalog"]
    )
    return tickers.with_ticker(members, data["ticker_catalog"]).select(
        "list_id", "company_id", "ticker", "matched_tickers"
    )


def lookup_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the ticker that would be assigned to each statement response's lines."""
    data = open_dataset(spark, data_dir)
    responses = data["statement_responses"].select("seq", "company_id")
    return tickers.with_ticker(responses, data["ticker_catalog"])


def ticker_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies whose shared or reused tickers make lookups ambiguous."""
    data = open_dataset(spark, data_dir)
    return tickers.build_identity_groups(data["ticker_catalog"], data["companies"])


def request_grid(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str] | None = None,
    fiscal_years: Sequence[int] = StatementRequests.fiscal_years,
    period_types: Sequence[str] = StatementRequests.period_types,
    statement_types: Sequence[str] = StatementRequests.statement_types,
) -> DataFrame:
    """Build the statement request grid. Defaults to ten annual periods for the whole catalog."""
    catalog = open_dataset(spark, data_dir)["ticker_catalog"]
    selected_df = (
        catalog if tickers is None else find_companies_by_tickers(catalog, tickers)
    )
    statement_requests = StatementRequests(fiscal_years, period_types, statement_types)
    return statement_requests.grid(companies.distinct_companies(selected_df))


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statement requests in the grid that are still pending."""
    data = open_dataset(spark, data_dir)
    return requests.find_pending_requests(
        data["ticker_catalog"],
        data["statement_lines"],
        data.landed("statement_responses"),
    )


def pending_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to retry because every price request for them has failed."""
    return requests.find_pending_price_ranges(
        open_dataset(spark, data_dir).landed("price_responses")
    )


def missing_companies(
    spark: SparkSession,
    data_dir: str,
    statement_types: Sequence[str] = ROIC_STATEMENT_TYPES,
) -> DataFrame:
    """Return catalog entries with no stored balance sheet or no stored income statement."""
    data = open_dataset(spark, data_dir)
    return requests.missing_companies(
        data["ticker_catalog"], data["statement_lines"], statement_types
    )


def sample_missing_tickers(
    spark: SparkSession,
    data_dir: str,
    statement_type: str = "bs",
    size: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return a seeded random sample of catalog entries whose statements are not loaded yet."""
    data = open_dataset(spark, data_dir)
    return requests.sample_missing_tickers(
        data["ticker_catalog"], data["statement_lines"], statement_type, size, seed
    )


def request_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 25
) -> DataFrame:
    """Assign the known companies to consecutive batches for price requests."""
    return requests.build_request_batches(
        open_dataset(spark, data_dir)["companies"], batch_size
    )
