"""Event study of abnormal returns around filings that report a change in ROIC."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.prices.filings import get_original_filing_dates
from tallyvane.sources.schemas import COMPANY_YEAR
from tallyvane.statements.roic import company_history_window


def compute_roic_changes(panel: DataFrame, filings: DataFrame) -> DataFrame:
    """Return the filing date and whether ROIC rose, for each report with a prior-year report."""
    previous = F.lag(F.struct("fiscal_year", "roic")).over(company_history_window())
    return (
        panel.withColumn("previous", previous)
        .filter("previous.fiscal_year = fiscal_year - 1")
        .join(get_original_filing_dates(filings), COMPANY_YEAR)
        .selectExpr("company_id", "filing_date", "roic > previous.roic as roic_rose")
    )


def compute_abnormal_returns(
    events: DataFrame,
    returns: DataFrame,
    days_before: int = 20,
    days_after: int = 60,
    min_companies: int = 5,
) -> DataFrame:
    """Compute mean and cumulative market-adjusted returns by trading day relative to the filing.

    A trading day has at least ``min_companies`` returns, and day 0 is the first on or after the
    filing date. Filings outside the range of trading days are excluded.
    """
    # The market series has one row per day, so an unpartitioned window and a broadcast are safe.
    date_window = Window.orderBy("price_date")
    market_returns = scratch.checkpoint(
        returns.groupBy("price_date")
        .agg(
            F.avg("daily_return").alias("market_return"),
            F.count("*").alias("companies"),
        )
        .filter(F.col("companies") >= min_companies)
        .withColumn("number", F.row_number().over(date_window))
        .withColumn(
            "since", F.coalesce(F.lag("price_date").over(date_window) + 1, "price_date")
        )
    )
    day_zero_lookup = market_returns.selectExpr(
        "explode(sequence(since, price_date))", "number"
    )
    event_day = F.col("number") - F.col("day_zero")
    mean_returns = (
        events.join(
            F.broadcast(day_zero_lookup.toDF("filing_date", "day_zero")), "filing_date"
        )
        .join(returns.join(F.broadcast(market_returns), "price_date"), "company_id")
        .filter(event_day.between(-days_before, days_after))
        .groupBy("roic_rose", event_day.alias("event_day"))
        .agg(
            F.count("*").alias("observations"),
            F.expr("avg(daily_return - market_return)").alias("mean_abnormal"),
        )
    )
    cumulative_window = Window.partitionBy("roic_rose").orderBy("event_day")
    return mean_returns.withColumn(
        "cumulative_abnormal", F.sum("mean_abnormal").over(cumulative_window)
    )
