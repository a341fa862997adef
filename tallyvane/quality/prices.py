"""Gap and spike detection for the price history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane.prices.calendar import build_trading_calendar
from tallyvane.prices.quotes import get_valid_prices
from tallyvane.prices.series import price_history_window, with_spikes


def price_gaps(quotes: DataFrame) -> DataFrame:
    """Return the ranges of missing trading days between each company's consecutive valid prices."""
    calendar = build_trading_calendar(quotes)
    return (
        get_valid_prices(quotes)
        .withColumn("previous_date", F.lag("price_date").over(price_history_window()))
        .join(F.broadcast(calendar.toDF("price_date", "resumed")), "price_date")
        .join(F.broadcast(calendar.toDF("previous_date", "paused")), "previous_date")
        .selectExpr(
            "company_id",
            "paused.after as gap_start",
            "resumed.before as gap_end",
            "resumed.number - paused.number - 1L as missing_days",
        )
        .filter("missing_days > 0")
    )


def find_price_spikes(quotes: DataFrame, factor: float = 4.0) -> DataFrame:
    """Return closes that are more than ``factor`` times above or below both adjacent closes."""
    return with_spikes(get_valid_prices(quotes), factor).filter("direction is not null")
