"""Survival analysis of time to delisting, used to assess survivorship bias."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.operators.dedup import keep_earliest
from tallyvane.prices.filings import get_original_filing_dates
from tallyvane.research.relation import with_roic_quintile
from tallyvane.sources.schemas import COMPANY_YEAR


def estimate_listing_survival(
    panel: DataFrame,
    filings: DataFrame,
    prices: DataFrame,
    max_inactive_days: int = 365,
) -> DataFrame:
    """Estimate a Kaplan-Meier curve per ROIC quintile, by days since a company's first report.

    A company is delisted if its last price is more than ``max_inactive_days`` before the market's
    last price date, and censored otherwise. Each curve has at most one row per calendar day.
    """
    last_price_dates = scratch.checkpoint(
        prices.groupBy("company_id").agg(F.max("price_date").alias("end"))
    )
    market_end_date = last_price_dates.agg(F.max("end")).scalar()
    reports = (
        with_roic_quintile(panel.select(*COMPANY_YEAR, "roic"))
        .join(get_original_filing_dates(filings), COMPANY_YEAR)
        .join(last_price_dates, "company_id")
        .filter("filing_date <= end")
    )
    counts = (
        keep_earliest(reports, ["company_id"], ["fiscal_year"])
        .withColumn(
            "is_delisted", F.datediff(market_end_date, "end") > max_inactive_days
        )
        .groupBy("quintile", F.datediff("end", "filing_date").alias("duration_days"))
        .agg(
            F.expr("count_if(is_delisted)").alias("delisted"),
            F.expr("count_if(not is_delisted)").alias("censored"),
        )
    )
    quintile_window = Window.partitionBy("quintile")
    at_risk = F.sum(F.expr("delisted + censored")).over(
        quintile_window.orderBy(F.desc("duration_days"))
    )
    survival = F.product(F.expr("1 - delisted / at_risk")).over(
        quintile_window.orderBy("duration_days")
    )
    return counts.select(
        "quintile", "duration_days", at_risk.alias("at_risk"), "delisted", "censored"
    ).withColumn("survival", survival)
