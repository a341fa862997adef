"""Entry points that run a stream over all available files and return its output table.

When rerun with the same ``warehouse_dir``, a stream processes only new files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyvane.research.study import diff_studies
from tallyvane.sizing import bounded_tasks
from tallyvane.sources.warehouse import Warehouse
from tallyvane.streaming import loads, monitors, quotes, study
from tallyvane.streaming.runner import Streams


def _run_stream_to_completion(
    stream: Callable[[Streams], StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
) -> Warehouse:
    streams = Streams.open(spark, data_dir, warehouse_dir)
    # This session's config controls how a micro-batch is split into tasks before any table write.
    with bounded_tasks(spark):
        stream(streams).awaitTermination()
    return streams.warehouse


def stream_price_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the price table as price responses arrive."""
    return _run_stream_to_completion(
        loads.load_prices, spark, data_dir, warehouse_dir
    ).prices.rows()


def stream_statement_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the statement tables as statement responses arrive."""
    return _run_stream_to_completion(
        loads.load_statements, spark, data_dir, warehouse_dir
    ).statements.rows()


def stream_roic_panel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the ROIC table as new and restated statements arrive."""
    return _run_stream_to_completion(
        loads.keep_roic_current, spark, data_dir, warehouse_dir
    ).roic.rows()


def stream_study_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the warehouse and study, and return the study's diff from its initial snapshot."""
    warehouse = _run_stream_to_completion(
        study.keep_study_current, spark, data_dir, warehouse_dir
    )
    return diff_studies(warehouse.opening_study.read(), warehouse.live_study.rows())


def stream_latest_price(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each company's latest price."""
    return _run_stream_to_completion(
        quotes.keep_latest_prices, spark, data_dir, warehouse_dir
    ).latest_prices.rows()


def stream_weekly_bars(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain weekly price bars, routing quotes more than a week late to a separate table."""
    return _run_stream_to_completion(
        quotes.keep_weekly_bars, spark, data_dir, warehouse_dir
    ).weekly_bars.rows()


def stream_quote_dedup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the quote stream and return the distinct quotes."""
    table = _run_stream_to_completion(
        quotes.pass_on_new_quotes, spark, data_dir, warehouse_dir
    ).distinct_quotes
    return table.read().select(*table.schema.names)


def stream_request_health(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Monitor hourly request failures for the statement and price feeds."""
    warehouse = _run_stream_to_completion(
        monitors.watch_request_health, spark, data_dir, warehouse_dir
    )
    return warehouse.request_health.rows()


def stream_statement_pairs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Pair arriving balance sheets with their income statements."""
    warehouse = _run_stream_to_completion(
        monitors.pair_statements, spark, data_dir, warehouse_dir
    )
    return warehouse.statement_pairs.rows()
