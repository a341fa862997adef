"""Queries over the landed responses.

In addition to the statement table, these expose the rows at each ingestion stage so that a stored
value can be traced back to its source response.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyvane.feeds import statements
from tallyvane.feeds.companies import get_landed_catalog
from tallyvane.feeds.formats import CATALOG, PRICE, PROFILE, STATEMENT, Feed
from tallyvane.feeds.responses import (
    get_accepted_records,
    validate_responses,
    with_status,
)
from tallyvane.operators.dedup import keep_latest
from tallyvane.operators.union import union_by_name
from tallyvane.sources.loaded import open_dataset
from tallyvane.sources.reports import Reports
from tallyvane.sources.schemas import STATEMENT_KEY
from tallyvane.universe.companies import distinct_companies, filter_by_companies
from tallyvane.universe.requests import StatementRequests

log = logging.getLogger(__name__)


def _read_validated(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return validate_responses(open_dataset(spark, data_dir).landed(feed.table), feed)


def _read_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return _read_validated(spark, data_dir, feed).filter("record_pos is not null")


def _filter_ok_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    return with_status(responses, feed).filter("status = 'ok'")


def statement_table(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str] | None = None,
    fiscal_years: Sequence[int] = StatementRequests.fiscal_years,
    period_types: Sequence[str] = StatementRequests.period_types,
    statement_types: Sequence[str] = StatementRequests.statement_types,
    extra_fields: Sequence[str] = (),
    reports_dir: str | None = None,
) -> DataFrame:
    """Return statement lines in long format, by default ten years for every watchlist ticker.

    Requests with no valid response are written to the ``unanswered`` report.
    """
    dataset = open_dataset(spark, data_dir)
    result = statements.statement_table(
        dataset.landed(STATEMENT.table),
        dataset["ticker_catalog"],
        dataset["watchlists"] if tickers is None else tickers,
        StatementRequests(fiscal_years, period_types, statement_types),
        extra_fields,
    )
    reports = Reports.open(spark, reports_dir, "statement-table")
    unanswered = reports.write("unanswered", result.unanswered)
    log.info("%d statement requests have no usable response", unanswered.count())
    return result.lines


def ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed catalog, one row per company, without writing it."""
    return get_landed_catalog(_read_validated(spark, data_dir, CATALOG))


def ingest_profiles(
    spark: SparkSession, data_dir: str, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Return one typed row per valid profile response, with any extra fields as strings."""
    responses = open_dataset(spark, data_dir).landed(PROFILE.table)
    feed = PROFILE.carrying(extra_fields, beside=responses.columns)
    profiles = get_accepted_records(validate_responses(responses, feed))
    return profiles.select("seq", "company_id", *feed.columns, "fetched_at")


def ingest_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid response and line count per annual request for catalog companies."""
    dataset = open_dataset(spark, data_dir)
    ok_responses = _filter_ok_responses(
        StatementRequests().matching(dataset.landed(STATEMENT.table)), STATEMENT
    )
    latest = keep_latest(
        ok_responses.select(*STATEMENT_KEY, "seq", "record_count"),
        STATEMENT_KEY,
        ["seq"],
    )
    return filter_by_companies(latest, dataset["ticker_catalog"])


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid price responses for known companies, with their record counts."""
    known_companies = distinct_companies(open_dataset(spark, data_dir)["companies"])
    return filter_by_companies(filter_price_errors(spark, data_dir), known_companies)


def filter_statement_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statement responses, excluding errors and missing or malformed bodies."""
    ok_responses = _filter_ok_responses(
        open_dataset(spark, data_dir).landed(STATEMENT.table), STATEMENT
    )
    return ok_responses.select("seq", *STATEMENT_KEY, "record_count")


def filter_price_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price responses, excluding errors and missing or malformed bodies."""
    ok_responses = _filter_ok_responses(
        open_dataset(spark, data_dir).landed(PRICE.table), PRICE
    )
    return ok_responses.select(
        "seq", "company_id", "start_date", "end_date", "record_count"
    )


def explode_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode statement responses into one row per line item, with its position."""
    lines = _read_records(spark, data_dir, STATEMENT)
    return lines.select("seq", "record_pos", "tid", "standardised_name")


def explode_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode price responses into one row per price, with its rejection reason, if any."""
    prices = _read_records(spark, data_dir, PRICE)
    return prices.select("seq", "record_pos", "company_id", *PRICE.columns, "reason")


def tag_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each landed line with its request key, which the payload does not include."""
    return _read_records(spark, data_dir, STATEMENT).select(
        "seq", "record_pos", *STATEMENT_KEY, "tid"
    )


def coerce_line_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed line cast to the storage types, with its rejection reason, if any."""
    lines = _read_records(spark, data_dir, STATEMENT)
    return lines.select("seq", "record_pos", *STATEMENT.columns, "reason")


def zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted lines with nulls zero-filled, as they are during a load."""
    lines = statements.fill_nulls_with_zero(
        get_accepted_records(_read_validated(spark, data_dir, STATEMENT))
    )
    return lines.select("seq", "record_pos", *STATEMENT.columns)


def line_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id under which each accepted line is stored."""
    lines = statements.with_line_id(
        get_accepted_records(_read_validated(spark, data_dir, STATEMENT))
    )
    return lines.select("seq", "record_pos", "statement_type", "line_id")


def union_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and newly landed lines. Only landed lines have a ``source_seq``."""
    dataset = open_dataset(spark, data_dir)
    staged_lines = statements.build_staged_lines(
        _read_validated(spark, data_dir, STATEMENT), dataset["ticker_catalog"]
    )
    return union_by_name([dataset["statement_lines"], staged_lines])
