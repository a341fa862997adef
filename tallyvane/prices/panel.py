"""Cleaned, forward-filled price panel with one row per company and trading day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane.prices.calendar import build_trading_calendar
from tallyvane.prices.quotes import current_prices, is_finite_positive, get_valid_prices
from tallyvane.prices.series import price_history_window, with_spikes
from tallyvane.sources.schemas import PRICE_KEY


def bad_prices(quotes: DataFrame) -> DataFrame:
    """Return current prices that are missing, invalid or spikes, with a rejection ``reason``."""
    close = F.col("close_adj")
    reason = F.when(close.isNull(), "missing_close").when(
        ~is_finite_positive(close), "impossible_close"
    )
    checked_prices = current_prices(quotes).select(
        *PRICE_KEY, close, reason.alias("reason")
    )
    spikes = with_spikes(get_valid_prices(quotes))
    spikes = spikes.selectExpr(*PRICE_KEY, "close_adj", "'spike_' || direction")
    return checked_prices.union(spikes).filter("reason is not null")


def build_daily_panel(quotes: DataFrame, max_age_days: int = 35) -> DataFrame:
    """Forward-fill valid, non-spike closes over trading days, from each company's first to last.

    A close older than ``max_age_days`` is set to null, but its row is kept. Each price is exploded
    into the trading days before the next one, which avoids a cross join with the calendar. Each
    company's output rows are contiguous and sorted by date.
    """
    calendar = build_trading_calendar(quotes).select("price_date", "day.number")
    fill_end = F.coalesce(F.lead("since").over(price_history_window()) - 1, "since")
    age_days = F.datediff("day", "price_date")
    fresh_close = F.when(age_days <= max_age_days, F.col("close_adj"))
    return (
        with_spikes(get_valid_prices(quotes))
        .filter("direction is null")
        .join(F.broadcast(calendar.toDF("price_date", "since")), "price_date")
        .withColumn("until", fill_end)
        .withColumn("number", F.explode(F.sequence("since", "until")))
        .join(F.broadcast(calendar.toDF("day", "number")), "number")
        .select("company_id", "day", fresh_close, "price_date", age_days)
        .toDF(*PRICE_KEY, "close_adj", "source_date", "age_days")
    )
