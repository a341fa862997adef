"""Entry points for the batch loads. Each writes to a warehouse and returns the stored result.

A load writes to ``warehouse_dir``. If omitted, it uses ``data_dir`` when that is a warehouse, and
otherwise creates a new one in the session's shared folder. To resume an interrupted load, pass
the same warehouse and ``load_id``.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyvane.feeds.formats import STATEMENT
from tallyvane.feeds.responses import validate_responses
from tallyvane.feeds.statements import build_staged_lines
from tallyvane.plans import companies, prices, profile_fields, statements, study
from tallyvane.plans.load import Load
from tallyvane.prices.quotes import DateRange
from tallyvane.research.study import StudyInputs
from tallyvane.sources.schemas import PRICE_KEY
from tallyvane.universe.companies import distinct_companies
from tallyvane.universe.requests import StatementRequests


def catalog_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load the downloaded company lists into a catalog with one row per company."""
    return companies.load_catalog(Load.open(spark, data_dir, warehouse_dir, load_id))


def profile_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Append one landed profile to the companies table for each matching existing row."""
    load = Load.open(spark, data_dir, warehouse_dir, load_id)
    return companies.append_profiles(load, per_stored_row=True)


def profile_fields_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Load all profile fields, adding columns as needed; return non-null values in long format."""
    load = Load.open(spark, data_dir, warehouse_dir, load_id)
    return profile_fields.load_profile_fields(load, deliveries)


def append_rows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Append one landed profile per company, whether or not the company is already stored."""
    return companies.append_profiles(Load.open(spark, data_dir, warehouse_dir, load_id))


def upsert_profiles(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Upsert the landed profiles into a table with exactly one profile per company."""
    load = Load.open(spark, data_dir, warehouse_dir, load_id)
    return companies.upsert_profiles(load).drop("source_seq")


def route_statements(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Seed a warehouse with the stored lines, routing each statement type to its own target."""
    load = Load.open(spark, data_dir, warehouse_dir)
    stored_lines = load.data["statement_lines"]
    load.warehouse.statements.seed(stored_lines)
    return load.warehouse.statements.read().select("target", *stored_lines.columns)


def stage_overwrite(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Dry-run the refresh: overwrite the staging table with the landed lines without merging."""
    load = Load.open(spark, data_dir, warehouse_dir)
    validated = validate_responses(load.data.landed(STATEMENT.table), STATEMENT)
    staging_table = load.warehouse.statements.stage()
    staging_table.overwrite(build_staged_lines(validated, load.data["ticker_catalog"]))
    return staging_table.read().select(*staging_table.schema.names)


def statement_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Upsert all landed statements, filling missing values with zero."""
    load = Load.open(spark, data_dir, warehouse_dir, load_id)
    return statements.refresh_statements(load).drop("source_seq")


def upsert_statements(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Upsert all landed statements, keeping missing values null."""
    load = Load.open(spark, data_dir, warehouse_dir, load_id)
    return statements.refresh_statements(load, zero_fill=False)


def statement_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
    fiscal_years: Sequence[int] = StatementRequests.fiscal_years,
    period_types: Sequence[str] = StatementRequests.period_types,
    statement_types: Sequence[str] = StatementRequests.statement_types,
) -> DataFrame:
    """Backfill companies with no balance sheet yet. Defaults to ten years of annual statements."""
    requests = StatementRequests(fiscal_years, period_types, statement_types)
    load = Load.open(spark, data_dir, warehouse_dir, load_id)
    return statements.backfill_statements(load, requests).drop("source_seq")


def statement_backfill_round(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
    size: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Backfill statements for ``size`` random tickers not yet loaded, and return line counts."""
    load = Load.open(spark, data_dir, warehouse_dir, load_id)
    return statements.backfill_sample(load, size, seed)


def price_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
    company_id: int | str | None = None,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
) -> DataFrame:
    """Upsert landed prices for one company or all known companies. Defaults to January 2017."""
    dates = DateRange.parse(start_date, end_date)
    company_ids = None if company_id is None else [prices.parse_company_id(company_id)]
    load = Load.open(spark, data_dir, warehouse_dir, load_id)
    selected_companies = company_ids or distinct_companies(load.data["companies"])
    return prices.load_prices(load, selected_companies, dates).drop("source_seq")


def price_history_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
    rounds: int = 4,
) -> DataFrame:
    """Load the full landed price history in resumable rounds and return the per-company log."""
    return prices.load_price_history(
        Load.open(spark, data_dir, warehouse_dir, load_id), rounds
    )


def upsert_prices(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
    target: str = "quoted_prices",
    keys: Sequence[str] = tuple(PRICE_KEY),
    deliveries: int = 2,
) -> DataFrame:
    """Upsert the flat quotes into a price table in successive batches."""
    load = Load.open(spark, data_dir, warehouse_dir, load_id)
    table = load.warehouse.quoted_prices(target, keys)
    prices.upsert_quotes(load.data["price_quotes"], table, load.load_id, deliveries)
    return table.rows()


def roic_study_market(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the study for the whole market on the stored tables, and publish it."""
    load = Load.open(spark, data_dir, warehouse_dir)
    return study.publish_study(load, StudyInputs.stored(load.data))


def refresh_and_study(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load the landed responses and publish the study in one restartable run."""
    return study.refresh_and_study(Load.open(spark, data_dir, warehouse_dir, load_id))
