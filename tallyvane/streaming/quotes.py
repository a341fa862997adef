"""Streaming queries over the flat price quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyvane.functions.dates import to_utc_date
from tallyvane.operators.skew import skew_join
from tallyvane.prices.quotes import (
    current_prices,
    is_finite_positive,
    replace_nan_with_null,
)
from tallyvane.prices.series import build_bar_aggregates
from tallyvane.sources.tables import LoadStep
from tallyvane.streaming.runner import Streams


def keep_latest_prices(streams: Streams) -> StreamingQuery:
    """Maintain a table of each company's latest price.

    A correction for the latest date updates the price; a late quote for an older date does not.
    """
    quote_struct = F.struct("price_date", F.col("seq").alias("source_seq"), "close_adj")
    latest_prices = (
        replace_nan_with_null(streams.read("price_quotes"))
        .groupBy("company_id")
        .agg(F.max(quote_struct).alias("newest"), F.count("*").alias("quotes_seen"))
        .select("company_id", "newest.*", "quotes_seen")
    )
    return streams.keep("latest_prices", latest_prices, streams.warehouse.latest_prices)


def keep_weekly_bars(streams: Streams, max_delay_days: int = 7) -> StreamingQuery:
    """Maintain weekly bars, applying corrections and routing late quotes to a separate table.

    Each micro-batch recomputes the affected weeks. If a correction invalidates a week's only
    price, that week's bar is deleted.
    """
    warehouse = streams.warehouse
    bar_keys = ["company_id", "week_start"]
    is_late = F.datediff(to_utc_date("received_at"), "price_date") > max_delay_days
    is_valid = is_finite_positive(F.col("close_adj"))
    null_if_invalid = {
        name: F.when(is_valid, F.col(name)) for name in ("price_date", "close_adj")
    }

    def with_week_start(prices: DataFrame) -> DataFrame:
        return prices.withColumn("week_start", F.trunc("price_date", "week"))

    def write_batch(quotes: DataFrame, step: LoadStep) -> None:
        warehouse.late_quotes.append(quotes.filter(is_late), step)
        on_time_quotes = quotes.filter(~is_late)
        warehouse.on_time_prices.upsert(current_prices(on_time_quotes), step)
        bars = (
            with_week_start(warehouse.on_time_prices.read_near(on_time_quotes))
            .join(
                with_week_start(on_time_quotes).select(*bar_keys).distinct(),
                bar_keys,
                "left_semi",
            )
            .withColumns(null_if_invalid)
            .groupBy(*bar_keys)
            .agg(*build_bar_aggregates())
        )
        warehouse.weekly_bars.upsert(bars, step, keep_if="price_days > 0")

    return streams.start("weekly_bars", streams.read("price_quotes"), write_batch)


def pass_on_new_quotes(streams: Streams) -> StreamingQuery:
    """Append each distinct quote once, regardless of how late its duplicates arrive.

    The target table is the only deduplication state. Built-in streaming deduplication would copy
    it all into the state store and shuffle every duplicate of a frequently polled quote to one
    task, causing skew.
    """
    table = streams.warehouse.distinct_quotes
    dedup_keys = table.schema.names

    def write_batch(quotes: DataFrame, step: LoadStep) -> None:
        new_quotes = replace_nan_with_null(quotes).select(*dedup_keys).distinct()
        if table.exists():
            # Safe to broadcast: calendar dates have low cardinality.
            batch_dates = F.broadcast(quotes.select("price_date").distinct())
            existing_quotes = table.read_near(quotes).join(
                batch_dates, "price_date", "left_semi"
            )
            new_quotes = skew_join(new_quotes, existing_quotes, dedup_keys, "left_anti")
        table.append(new_quotes, step)

    return streams.start("distinct_quotes", streams.read("price_quotes"), write_batch)
