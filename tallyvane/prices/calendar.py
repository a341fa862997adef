"""Trading calendar and per-company quote dates, encoded as 64-day bitmaps.

Each bitmap summarises all quotes for about 45 trading days and is aggregated map-side, so
date-only queries shuffle a small fraction of the quote data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane.operators.asof import asof_join
from tallyvane.operators.skew import skew_join


def build_trading_calendar(quotes: DataFrame) -> DataFrame:
    """Return each distinct quote date with its index and the previous and next trading dates.

    The result has at most one row per calendar day, regardless of input size.
    """
    trading_dates = quotes.select("price_date").distinct()
    return (
        trading_dates.agg(F.sort_array(F.collect_list("price_date")).alias("days"))
        .selectExpr("days", "posexplode(days) as (number, price_date)")
        .selectExpr(
            "*", "get(days, number - 1) as before", "get(days, number + 1) as after"
        )
        .selectExpr("price_date", "struct(number, before, after) as day")
    )


def build_quote_day_bitmaps(quotes: DataFrame) -> DataFrame:
    """Build a ``days`` bitmap, ``first_day`` and ``last_day`` per company and 64-day block."""
    block = F.expr("shiftright(unix_date(price_date), 6)").alias("block")
    return quotes.groupBy("company_id", block).agg(
        F.min("price_date").alias("first_day"),
        F.max("price_date").alias("last_day"),
        F.expr("bit_or(shiftleft(1L, unix_date(price_date) & 63))").alias("days"),
    )


def with_last_quote_date(
    probes: DataFrame, quotes: DataFrame, date_col: str
) -> DataFrame:
    """Add ``price_date``: the company's latest quote date on or before ``date_col``, or null."""
    joined = asof_join(
        probes,
        build_quote_day_bitmaps(quotes),
        key="company_id",
        probe_day=date_col,
        fact_day="first_day",
        columns=["last_day", "days"],
    )
    # Shift the probe date's bit to the highest position; leading zeros count days since a quote.
    days_back = F.expr(
        f"64 - length(bin(shiftleft(days, 63 - (unix_date({date_col}) & 63))))"
    )
    price_date = F.when(
        F.col(date_col) < F.col("last_day"), F.date_sub(date_col, days_back)
    ).otherwise(F.col("last_day"))
    return joined.select(*probes.columns, price_date.alias("price_date"))


def flag_empty_ranges(ranges: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add ``range_is_empty``: the company has no quote from ``start_date`` to ``end_date``."""
    join_keys = ["company_id", "end_date"]
    last_quote_dates = with_last_quote_date(
        ranges.select(*join_keys).distinct(), quotes, "end_date"
    )
    return skew_join(ranges, last_quote_dates, join_keys).selectExpr(
        *ranges.columns, "coalesce(price_date < start_date, true) as range_is_empty"
    )
