"""Load jobs for financial statements: refresh from all landed data, and backfill."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane.feeds.formats import STATEMENT, STATEMENT_TYPES
from tallyvane.feeds.responses import validate_responses
from tallyvane.feeds.statements import build_staged_lines
from tallyvane.operators.skew import skew_join
from tallyvane.plans.load import Load, quarantining
from tallyvane.universe.companies import CompanyFilter
from tallyvane.universe.requests import (
    StatementRequests,
    missing_companies,
    sample_missing_tickers,
)
from tallyvane.universe.tickers import find_companies_by_tickers, get_distinct_listings


def refresh_statements(load: Load, zero_fill: bool = True) -> DataFrame:
    """Stage and upsert all landed statements, so that restated lines replace old ones.

    All statement types are committed atomically. Returns the merged lines.
    """
    statements = load.warehouse.statements
    statements.seed(load.data.or_empty("statement_lines"))
    validated = validate_responses(load.data.landed(STATEMENT.table), STATEMENT)
    with quarantining(validated, STATEMENT, load.warehouse, load.step()):
        lines = build_staged_lines(validated, load.data["ticker_catalog"], zero_fill)
        statements.upsert(lines, load.step())
    return statements.rows_after(load.load_id)


def backfill_statements(
    load: Load, requests: StatementRequests = StatementRequests()
) -> DataFrame:
    """Load the requested statements for every ticker whose company has no balance sheet yet.

    The work list is persisted first. Recomputing it on restart would exclude companies whose
    balance sheets were already committed, so their income statements would never be loaded.
    """
    statements = load.warehouse.statements
    catalog = load.data["ticker_catalog"]
    statements.seed(load.data.or_empty("statement_lines"))
    work_list = load.warehouse.work_list(load.load_id, "company_id bigint")
    pending_companies = missing_companies(catalog, statements.read(), ["bs"])
    work_list.seed(find_companies_by_tickers(catalog, pending_companies))
    _load_statements_by_type(load, work_list.read(), requests)
    return statements.rows_after(load.load_id)


def backfill_sample(
    load: Load,
    size: int = 1,
    seed: int = 0,
    requests: StatementRequests = StatementRequests(),
) -> DataFrame:
    """Backfill a random sample of tickers not yet loaded, and return their line counts.

    The result has one row per sampled ticker, fiscal year and statement type. Raises if there
    are fewer than ``size`` candidates.
    """
    statements = load.warehouse.statements
    statements.seed(load.data.or_empty("statement_lines"))
    catalog = load.data["ticker_catalog"].filter("ticker is not null")
    work_list = load.warehouse.work_list(
        load.load_id, "ticker string, candidates bigint"
    )
    if not work_list.exists():
        sample = sample_missing_tickers(catalog, statements.read(), "bs", size, seed)
        work_list.overwrite(sample.select("ticker", "candidates").distinct())
    sampled_tickers = work_list.read()
    listings = skew_join(
        get_distinct_listings(catalog), sampled_tickers, ["ticker"], "left_semi"
    )
    _load_statements_by_type(load, listings, requests)

    statement_keys = ["fiscal_year", "period_type", "statement_type"]
    line_counts = (
        requests.matching(statements.rows_after(load.load_id), listings)
        .groupBy("company_id", *statement_keys)
        .agg(
            F.expr("count_if(merge_action != 'kept') as staged"),
            F.expr("count(*) as after"),
        )
        .join(listings, "company_id")
    )
    return (
        requests.grid(sampled_tickers)
        .join(line_counts, ["ticker", *statement_keys], "left")
        .groupBy(
            "fiscal_year",
            "statement_type",
            "candidates",
            F.expr("ticker as drawn_ticker"),
        )
        .agg(
            F.expr("coalesce(sum(staged), 0)").alias("lines_staged"),
            F.expr("coalesce(sum(after), 0)").alias("lines_after"),
        )
    )


def _load_statements_by_type(
    load: Load, companies: DataFrame, requests: StatementRequests
) -> None:
    """Parse the responses once, then upsert each type into its target via its own staging table."""
    company_filter = CompanyFilter(companies)
    responses = load.data.landed(STATEMENT.table)
    validated = validate_responses(
        company_filter.at_scan(requests.matching(responses)), STATEMENT
    )
    with quarantining(
        validated, STATEMENT, load.warehouse, load.step(), company_filter
    ):
        lines = company_filter.afterwards(
            build_staged_lines(validated, load.data["ticker_catalog"])
        )
        for i, statement_type in enumerate(STATEMENT_TYPES):
            if statement_type in requests.statement_types:
                load.warehouse.statements.upsert(
                    lines.filter(F.col("statement_type") == statement_type),
                    load.step(i),
                    stage_name=statement_type,
                )
