"""Time series of each company's prices: returns, bars, volatility, splits and benchmarks."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tallyvane.functions import statistics
from tallyvane.operators.skew import fan_out_join
from tallyvane.prices.quotes import current_prices, is_finite_positive, get_valid_prices
from tallyvane.sources.schemas import PRICE_KEY
from tallyvane.universe.companies import get_latest_profiles

TRADING_DAYS_PER_YEAR = 252


def price_history_window() -> WindowSpec:
    """Return a per-company window ordered by date. Requires one row per company and date."""
    return Window.partitionBy("company_id").orderBy("price_date")


def with_spikes(prices: DataFrame, factor: float = 4.0) -> DataFrame:
    """Add adjacent closes, and a ``direction`` for closes over ``factor`` times above or below both."""
    close = F.col("close_adj")
    prev_close = F.col("previous_close")
    next_close = F.col("next_close")
    is_up = (close > prev_close * factor) & (close > next_close * factor)
    is_down = (close < prev_close / factor) & (close < next_close / factor)
    window = price_history_window()
    return prices.withColumns(
        {
            "previous_close": F.lag(close).over(window),
            "next_close": F.lead(close).over(window),
        }
    ).withColumn("direction", F.when(is_up, "up").when(is_down, "down"))


def daily_returns(
    quotes: DataFrame, max_gap_days: int = 5, spikes: bool = True
) -> DataFrame:
    """Compute returns between consecutive valid prices at most ``max_gap_days`` apart.

    If ``spikes`` is false, returns that start or end at a spike are excluded.
    """
    window = price_history_window()
    spike_direction = F.coalesce("direction", F.lag("direction").over(window))
    return (
        with_spikes(get_valid_prices(quotes))
        .select(
            *PRICE_KEY,
            F.lag("price_date").over(window).alias("previous_date"),
            "close_adj",
            F.expr("close_adj / previous_close - 1").alias("daily_return"),
            (F.lit(True) if spikes else spike_direction.isNull()).alias("_counts"),
        )
        .filter(
            F.col("_counts")
            & (F.datediff("price_date", "previous_date") <= max_gap_days)
        )
        .drop("_counts")
    )


def build_bar_aggregates() -> list[Column]:
    """Return the aggregate expressions for a price bar: first, high, low, last and count."""
    return [
        F.min_by("close_adj", "price_date").alias("first_close"),
        F.max("close_adj").alias("high_close"),
        F.min("close_adj").alias("low_close"),
        F.max_by("close_adj", "price_date").alias("last_close"),
        F.count("close_adj").alias("price_days"),
    ]


def build_monthly_bars(quotes: DataFrame) -> DataFrame:
    """Build one bar per company and month, closing on ``last_date``, with its monthly return."""
    bars = (
        get_valid_prices(quotes)
        # Repartition by company so the monthly aggregation and the window share one shuffle.
        .repartition("company_id")
        .groupBy("company_id", F.trunc("price_date", "month").alias("month_start"))
        .agg(*build_bar_aggregates(), F.max("price_date").alias("last_date"))
    )
    window = Window.partitionBy("company_id").orderBy("month_start")
    has_previous_month = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    monthly_return = F.col("last_close") / F.lag("last_close").over(window) - 1
    return bars.withColumn("monthly_return", F.when(has_previous_month, monthly_return))


def compute_rolling_volatility(
    returns: DataFrame, window_days: int = 90, min_observations: int = 20
) -> DataFrame:
    """Compute the annualised standard deviation of daily returns over a trailing window."""
    window = (
        Window.partitionBy("company_id")
        .orderBy(F.unix_date("price_date"))
        .rangeBetween(1 - window_days, Window.currentRow)
    )
    volatility = F.col("deviation") * math.sqrt(TRADING_DAYS_PER_YEAR)
    return returns.select(
        *PRICE_KEY,
        F.count("*").over(window).alias("observations"),
        F.stddev_samp("daily_return").over(window).alias("deviation"),
    ).select(
        *PRICE_KEY,
        "observations",
        F.when(F.col("observations") >= min_observations, volatility).alias(
            "volatility"
        ),
    )


def unadjusted_prices(quotes: DataFrame) -> DataFrame:
    """Reconstruct unadjusted prices by multiplying each close by all later split coefficients."""
    later_dates_window = (
        Window.partitionBy("company_id")
        .orderBy(F.desc("price_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    valid_split = F.when(is_finite_positive(F.col("split_coef")), F.col("split_coef"))
    split_factor = F.coalesce(
        F.product(valid_split).over(later_dates_window), F.lit(1.0)
    )
    return (
        current_prices(quotes)
        .select(*PRICE_KEY, "close_adj", split_factor.alias("split_factor"))
        .withColumn("close_unadjusted", F.expr("close_adj * split_factor"))
    )


def sector_index(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute an equal-weighted monthly index per sector, with a base value of 100."""
    cumulative_window = Window.partitionBy("sector_name").orderBy("month_start")
    return (
        bars.filter("monthly_return is not null")
        .join(get_latest_profiles(companies, "sector_name"), "company_id")
        .groupBy("sector_name", "month_start")
        .agg(
            F.count("*").alias("members"),
            F.avg("monthly_return").alias("sector_return"),
        )
        .withColumn(
            "index_level",
            100 * F.product(1 + F.col("sector_return")).over(cumulative_window),
        )
    )


def market_beta(
    returns: DataFrame, min_companies: int = 5, min_observations: int = 20
) -> DataFrame:
    """Regress daily returns on the equal-weighted market return for each company and year."""
    market_returns = (
        returns.groupBy("price_date")
        .agg(
            F.avg("daily_return").alias("market_return"),
            F.count("*").alias("companies"),
        )
        .filter(F.col("companies") >= min_companies)
    )
    x, y = "market_return", "daily_return"
    # Safe to broadcast: at most one row per calendar day, regardless of the number of companies.
    return (
        returns.join(F.broadcast(market_returns), "price_date")
        .groupBy("company_id", F.year("price_date").alias("price_year"))
        .agg(
            F.count("*").alias("observations"),
            statistics.intercept(x, y).alias("alpha"),
            statistics.slope(x, y).alias("beta"),
            (statistics.correlation(x, y) ** 2).alias("r_squared"),
        )
        .filter((F.col("observations") >= min_observations) & F.isnotnull("beta"))
    )


def compute_watchlist_comovement(
    members: DataFrame, returns: DataFrame, min_observations: int = 20
) -> DataFrame:
    """Compute each member's correlation and beta against the other members' mean daily return.

    This shows which holdings diversify a watchlist. The cost is linear in the list size, whereas
    pairwise correlations would be quadratic.
    """
    x, y = "others_return", "daily_return"
    member_returns = fan_out_join(
        returns.select(*PRICE_KEY, y),
        members.select("list_id", "company_id"),
        "company_id",
    )
    window = Window.partitionBy("list_id", "price_date")
    # Sum the rows on either side: subtracting a member's own return would leave rounding error.
    preceding_sum, following_sum = (
        F.sum(y).over(window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
        for order in (F.asc("company_id"), F.desc("company_id"))
    )
    peer_count = F.count("*").over(window) - 1
    return (
        member_returns.withColumn(
            x,
            F.try_divide(
                F.zeroifnull(preceding_sum) + F.zeroifnull(following_sum), peer_count
            ),
        )
        .filter(F.isnotnull(x))
        .groupBy("list_id", "company_id")
        .agg(
            F.count("*").alias("observations"),
            statistics.correlation(x, y).alias("correlation"),
            statistics.slope(x, y).alias("beta"),
        )
        .filter(F.col("observations") >= min_observations)
    )
