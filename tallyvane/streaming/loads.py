"""Streaming ingestion of landed responses, using the same rules as the batch loads."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyvane.feeds.formats import PRICE, STATEMENT
from tallyvane.feeds.prices import landed_prices
from tallyvane.feeds.responses import get_accepted_records, validate_responses
from tallyvane.feeds.statements import build_staged_lines
from tallyvane.plans.load import quarantining
from tallyvane.sources.tables import LoadStep
from tallyvane.statements.metrics import filter_annual_lines, compute_annual_metrics
from tallyvane.statements.roic import (
    ROIC_METRICS,
    is_complete,
    build_roic_candidates,
    roic_panel,
)
from tallyvane.streaming.runner import Streams
from tallyvane.universe.companies import distinct_companies, filter_by_companies


def load_prices(streams: Streams) -> StreamingQuery:
    """Upsert prices as responses arrive. An older response never overwrites a newer one."""
    warehouse = streams.warehouse

    def write_batch(responses: DataFrame, step: LoadStep) -> None:
        with quarantining(
            validate_responses(responses, PRICE), PRICE, warehouse, step
        ) as validated:
            warehouse.prices.upsert(landed_prices(validated), step)

    return streams.start("prices", streams.read(PRICE.table), write_batch)


def load_statements(streams: Streams) -> StreamingQuery:
    """Upsert statement lines as responses arrive. Lines missing from a later response are kept."""
    warehouse = streams.warehouse
    catalog = streams.data["ticker_catalog"]

    def write_batch(responses: DataFrame, step: LoadStep) -> None:
        with quarantining(
            validate_responses(responses, STATEMENT), STATEMENT, warehouse, step
        ) as validated:
            warehouse.statements.upsert(build_staged_lines(validated, catalog), step)

    return streams.start("statements", streams.read(STATEMENT.table), write_batch)


def keep_roic_current(streams: Streams) -> StreamingQuery:
    """Upsert incoming statements and recompute ROIC for the affected companies.

    A balance sheet also changes the next year's average capital, so all years of an affected
    company are recomputed. This stream also writes the statement table: run it instead of
    :func:`load_statements`, not alongside it.
    """
    dataset = streams.data
    warehouse = streams.warehouse
    weights = dataset["line_weights"]
    companies = dataset["companies"]
    warehouse.statements.seed(dataset.or_empty("statement_lines"))
    warehouse.roic.seed(roic_panel(warehouse.statements.read(), weights, companies))

    def write_batch(responses: DataFrame, step: LoadStep) -> None:
        with quarantining(
            validate_responses(responses, STATEMENT), STATEMENT, warehouse, step
        ) as validated:
            warehouse.statements.upsert(
                build_staged_lines(validated, dataset["ticker_catalog"]), step
            )
            affected_companies = distinct_companies(
                filter_annual_lines(get_accepted_records(validated))
            )
            lines = warehouse.statements.read_near(affected_companies, "company_bucket")
            metrics = filter_by_companies(
                compute_annual_metrics(lines, weights, ROIC_METRICS), affected_companies
            )
            warehouse.roic.upsert(
                build_roic_candidates(metrics, companies), step, keep_if=is_complete()
            )

    return streams.start("roic", streams.read(STATEMENT.table), write_batch)
