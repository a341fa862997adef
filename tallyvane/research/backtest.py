"""Point-in-time backtests that use each ROIC only after publication, to avoid look-ahead bias."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.operators.asof import asof_join
from tallyvane.prices.filings import get_original_filing_dates
from tallyvane.research.relation import with_roic_quintile
from tallyvane.sources.schemas import COMPANY_YEAR

_REPORT_COLUMNS = ["fiscal_year", "filing_date", "avg_invested_capital", "roic"]


def get_published_roic(panel: DataFrame, filings: DataFrame) -> DataFrame:
    """Join the ROIC panel to original filing dates, dropping company-years without one."""
    return panel.join(get_original_filing_dates(filings), COMPANY_YEAR).select(
        "company_id", *_REPORT_COLUMNS
    )


def with_point_in_time_roic(prices: DataFrame, published_roic: DataFrame) -> DataFrame:
    """As-of join each row to the latest fiscal year filed before its ``price_date``.

    Unmatched rows are dropped. A late filing for an older year never supersedes a newer year.
    """
    return (
        asof_join(
            prices,
            published_roic.withColumn("usable_from", F.date_add("filing_date", 1)),
            key="company_id",
            probe_day="price_date",
            fact_day="usable_from",
            columns=_REPORT_COLUMNS,
        )
        .filter("fiscal_year is not null")
        .withColumn("age_days", F.datediff("price_date", "filing_date"))
    )


def build_monthly_portfolios(
    month_ends: DataFrame, published_roic: DataFrame, max_age_days: int = 550
) -> DataFrame:
    """Assign companies to next month's quintile portfolios by point-in-time ROIC at month end.

    ``month_ends`` has each company's last ``price_date`` of every month; its other columns are
    passed through. ``month_start`` is the first day of the holding month.
    """
    eligible = (
        with_point_in_time_roic(month_ends, published_roic)
        .filter(
            (F.col("avg_invested_capital") > 0) & (F.col("age_days") <= max_age_days)
        )
        .selectExpr(
            *month_ends.columns,
            "roic",
            "add_months(trunc(price_date, 'month'), 1) as month_start"
        )
    )
    return with_roic_quintile(eligible, period="month_start").drop("price_date")


def backtest_portfolios(
    monthly_bars: DataFrame, published_roic: DataFrame
) -> DataFrame:
    """Backtest equal-weighted quintile portfolios, rebalanced monthly with no transaction costs.

    A missing monthly return is treated as 0. Holdings depend only on month-end data, so the
    as-of join runs on the monthly bars rather than the daily prices.
    """
    company_window = Window.partitionBy("company_id").orderBy("month_start")
    # The next bar's monthly return is null unless that bar is for the following calendar month.
    holding_return = F.coalesce(
        F.lead("monthly_return").over(company_window), F.lit(0.0)
    )
    month_ends = scratch.checkpoint(
        monthly_bars.select(
            "company_id",
            F.col("last_date").alias("price_date"),
            holding_return.alias("earned"),
        )
    )
    cumulative_window = Window.partitionBy("quintile").orderBy("month_start")
    return (
        build_monthly_portfolios(month_ends, published_roic)
        .filter(F.col("month_start") <= month_ends.agg(F.max("price_date")).scalar())
        .groupBy("month_start", "quintile")
        .agg(F.count("*").alias("holdings"), F.avg("earned").alias("portfolio_return"))
        .withColumn(
            "growth", F.product(1 + F.col("portfolio_return")).over(cumulative_window)
        )
    )


def post_filing_drawdown(
    prices: DataFrame, published_roic: DataFrame, days: int = 365
) -> DataFrame:
    """Compute the maximum drawdown and its trough date within ``days`` days after each filing."""
    cumulative_window = Window.partitionBy(*COMPANY_YEAR).orderBy("price_date")
    # The join pairs each price with one report per fiscal year; the date filter keeps about one.
    # The window and the aggregation reuse the join's partitioning by company.
    return (
        prices.join(published_roic, "company_id")
        .filter(F.datediff("price_date", "filing_date").between(0, days))
        .withColumn(
            "drawdown",
            F.col("close_adj") / F.max("close_adj").over(cumulative_window) - 1,
        )
        .groupBy(*COMPANY_YEAR)
        .agg(
            F.first("filing_date").alias("filing_date"),
            F.first("roic").alias("roic"),
            F.count("*").alias("price_days"),
            F.min("drawdown").alias("max_drawdown"),
            F.min(F.struct("drawdown", "price_date"))["price_date"].alias(
                "trough_date"
            ),
        )
        .filter("price_days >= 2")
    )
