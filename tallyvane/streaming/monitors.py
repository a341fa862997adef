"""Streaming monitors for feed health and completeness."""

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyvane.feeds.formats import NO_DATA_ERRORS, PRICE, STATEMENT
from tallyvane.feeds.responses import with_status
from tallyvane.operators.union import union_by_name
from tallyvane.sources.schemas import COMPANY_YEAR
from tallyvane.streaming.runner import Streams


def watch_request_health(streams: Streams) -> StreamingQuery:
    """Count requests by outcome, per feed and UTC hour.

    No-data responses do not count as failures. An hour is flagged with an alert if at least three
    of its requests failed and the failure rate exceeds 20%.
    """
    requests = union_by_name(
        with_status(streams.read(feed.table), feed).select(
            F.lit(feed.name).alias("feed"), "fetched_at", "status", "error_text"
        )
        for feed in (STATEMENT, PRICE)
    )
    hourly_stats = (
        requests.groupBy(
            "feed", F.window("fetched_at", "1 hour")["start"].alias("hour_start")
        )
        .agg(
            F.count("*").alias("calls"),
            F.expr("count_if(status = 'ok')").alias("ok_calls"),
            F.count_if(F.col("error_text").isin(*NO_DATA_ERRORS)).alias(
                "no_data_calls"
            ),
        )
        .withColumn("failed_calls", F.expr("calls - ok_calls - no_data_calls"))
        .withColumn("alert", F.expr("failed_calls >= 3 and 5 * failed_calls > calls"))
    )
    return streams.keep(
        "request_health", hourly_stats, streams.warehouse.request_health
    )


def pair_statements(streams: Streams) -> StreamingQuery:
    """Track when each company-year has both annual statements, or which one is still missing.

    Uses an aggregation instead of a stream-stream join because the balance sheet and income
    statement can arrive arbitrarily far apart, and an unmatched one must be emitted immediately.
    """
    annual_responses = streams.read(STATEMENT.table).filter(
        "period_type = 'fy' and statement_type in ('bs', 'pl')"
    )
    pairs = (
        with_status(annual_responses, STATEMENT)
        .filter("record_count > 0")
        .groupBy(*COMPANY_YEAR)
        .agg(
            F.expr("min(if(statement_type = 'bs', fetched_at, null))").alias("bs_at"),
            F.expr("min(if(statement_type = 'pl', fetched_at, null))").alias("pl_at"),
        )
        .withColumn(
            "waiting_for", F.when(F.isnull("bs_at"), "bs").when(F.isnull("pl_at"), "pl")
        )
        .withColumn(
            "complete_at", F.when(F.isnull("waiting_for"), F.greatest("bs_at", "pl_at"))
        )
    )
    return streams.keep("statement_pairs", pairs, streams.warehouse.statement_pairs)
