"""Reasons for excluding company-years from the study, used to assess survivorship bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.prices.filings import get_original_filing_dates
from tallyvane.research.study import (
    Screens,
    StudyInputs,
    has_positive_capital,
    join_metrics_with_returns,
)
from tallyvane.sources.schemas import COMPANY_YEAR
from tallyvane.statements.metrics import compute_annual_metrics
from tallyvane.statements.roic import ROIC_METRICS, build_roic_candidates


def classify_attrition(inputs: StudyInputs, screens: Screens = Screens()) -> DataFrame:
    """Set ``outcome`` to kept or an exclusion reason for each company-year with either metric."""
    metrics = scratch.checkpoint(
        compute_annual_metrics(inputs.lines, inputs.weights, ROIC_METRICS)
    )
    roic_candidates = build_roic_candidates(metrics, inputs.companies).select(
        *COMPANY_YEAR, "ticker", "avg_invested_capital", "roic"
    )
    returns = join_metrics_with_returns(metrics, inputs.filing_prices()).selectExpr(
        *COMPANY_YEAR, "true as priced", "pct_change_fwd"
    )
    outcome = (
        F.when(F.isnull("invested_capital"), "no_capital")
        .when(F.isnull("ebit"), "no_ebit")
        .when(F.isnull("avg_invested_capital"), "first_year")
        .when(F.isnull("roic"), "zero_over_zero")
        .when(F.isnull("ticker"), "no_ticker")
        .when(F.isnull("filing_date"), "not_filed")
        .when(F.isnull("priced"), "no_price")
        .when(~has_positive_capital(), "capital_not_positive")
        .when(~screens.roic_in_band(), "roic_outside_band")
        .when(F.isnull("pct_change_fwd"), "no_next_return")
        .when(~screens.return_within_cap(), "return_above_cap")
        .otherwise("kept")
    )
    return (
        metrics.join(roic_candidates, COMPANY_YEAR, "left")
        .join(get_original_filing_dates(inputs.filings), COMPANY_YEAR, "left")
        .join(returns, COMPANY_YEAR, "left")
        .select(*COMPANY_YEAR, outcome.alias("outcome"))
    )
