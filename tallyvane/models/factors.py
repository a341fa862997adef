"""Latent factor model of daily returns, and the alpha of ROIC portfolios relative to it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.operators.factorisation import factorise
from tallyvane.operators.union import union_by_name
from tallyvane.prices.series import TRADING_DAYS_PER_YEAR
from tallyvane.research.backtest import build_monthly_portfolios
from tallyvane.sources.reports import Reports

_TYPICAL_LOG_RETURN = 0.02


def decompose_returns(
    returns: DataFrame, reports: Reports, factors: int = 3, seed: int = 0
) -> DataFrame:
    """Compute each daily log return (``total``) and its factor-explained component (``shared``).

    Returns are not clipped. The fit downweights outliers, so a crash or a bad closing price stays
    in the company's residual. Writes daily factor returns to the ``factors`` report.
    """
    entries = returns.select(
        F.col("company_id").alias("row"),
        F.unix_date("price_date").alias("column"),
        (F.log1p("daily_return") / _TYPICAL_LOG_RETURN).alias("value"),
    )
    fit = factorise(entries, factors, seed)
    price_date = F.date_from_unix_date("column").alias("price_date")
    factor_returns = F.transform("factors", lambda factor: factor * _TYPICAL_LOG_RETURN)
    reports.write(
        "factors", fit.columns.select(price_date, factor_returns.alias("returns"))
    )
    return fit.cells.select(
        F.col("row").alias("company_id"),
        price_date,
        (F.col("value") * _TYPICAL_LOG_RETURN).alias("total"),
        (F.col("fitted") * _TYPICAL_LOG_RETURN).alias("shared"),
    )


def roic_alpha(decomposed: DataFrame, published_roic: DataFrame) -> DataFrame:
    """Compute annualised returns for the ROIC quintile portfolios and the high-minus-low spread.

    ``alpha`` is the return not explained by the factors. An absolute ``t_statistic`` above about 2
    indicates significance. Months are weighted by their number of daily returns, so sparsely
    covered early years do not dominate later ones.
    """
    quintiles = scratch.checkpoint(
        _monthly_quintile_returns(decomposed, published_roic)
    )
    spread = (
        quintiles.filter("quintile in (1, 5)")
        .groupBy("month_start")
        .agg(
            F.count("*").alias("legs"),
            F.expr("1 / sum(1 / days)").alias("days"),
            F.expr("sum(if(quintile = 5, total, -total))").alias("total"),
            F.expr("sum(if(quintile = 5, own, -own))").alias("own"),
        )
        .filter("legs = 2")
    )
    portfolios = union_by_name(
        [
            quintiles.withColumn("portfolio", F.expr("concat('quintile_', quintile)")),
            spread.withColumn("portfolio", F.lit("high_minus_low")),
        ]
    )
    return (
        portfolios.groupBy("portfolio")
        .agg(
            F.count("*").alias("months"),
            F.expr("sum(days * total) / sum(days)").alias("annual_return"),
            F.expr("sum(days * own) / sum(days)").alias("alpha"),
            F.expr("sum(days * own * own) / sum(days)").alias("square"),
        )
        .selectExpr(
            "portfolio",
            "months",
            "annual_return",
            "annual_return - alpha as factor_return",
            "alpha",
            "alpha * sqrt(try_divide(nullif(months - 1, 0), abs(square - alpha * alpha)))"
            " as t_statistic",
        )
    )


def _monthly_quintile_returns(
    decomposed: DataFrame, published_roic: DataFrame
) -> DataFrame:
    """Compute annualised ``total`` and residual (``own``) returns per month and ROIC quintile."""
    monthly_returns = scratch.checkpoint(
        decomposed.groupBy(
            "company_id", F.trunc("price_date", "month").alias("month_start")
        ).agg(
            F.max("price_date").alias("price_date"),
            F.count("*").alias("days"),
            F.sum("total").alias("total"),
            F.sum("shared").alias("shared"),
        )
    )
    years_held = F.sum("days") / TRADING_DAYS_PER_YEAR
    return (
        build_monthly_portfolios(
            monthly_returns.select("company_id", "price_date"), published_roic
        )
        .join(monthly_returns, ["company_id", "month_start"])
        .groupBy("month_start", "quintile")
        .agg(
            F.sum("days").alias("days"),
            (F.sum("total") / years_held).alias("total"),
            (F.sum(F.expr("total - shared")) / years_held).alias("own"),
        )
    )
