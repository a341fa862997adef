"""Return on invested capital: annual EBIT divided by the average of opening and closing capital."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tallyvane.functions.numeric import nan_to_null, safe_divide
from tallyvane.operators.skew import skew_join
from tallyvane.statements.metrics import compute_annual_metrics, with_current_ticker
from tallyvane.universe.companies import Companies, filter_by_companies

ROIC_METRICS = ("invested_capital", "ebit")
PANEL_COLUMNS = [
    "company_id",
    "ticker",
    "fiscal_year",
    "invested_capital",
    "avg_invested_capital",
    "ebit",
    "roic",
]


def company_history_window() -> WindowSpec:
    """Return a window partitioned by company and ordered by fiscal year.

    Each company has one row per year, so partitions stay small and skew is not a concern.
    """
    return Window.partitionBy("company_id").orderBy("fiscal_year")


def with_average_capital(capital: DataFrame) -> DataFrame:
    """Add the average of the current and previous row's capital, even across gaps in years."""
    opening_capital = F.lag("invested_capital").over(company_history_window())
    return capital.withColumn(
        "avg_invested_capital", (F.col("invested_capital") + opening_capital) / 2
    )


def with_roic(df: DataFrame) -> DataFrame:
    """Add pre-tax ROIC. Zero average capital yields infinity, or null if EBIT is also zero."""
    return df.withColumn(
        "roic", safe_divide(F.col("ebit"), F.col("avg_invested_capital"))
    )


def join_on_shared_columns(capital: DataFrame, ebit: DataFrame) -> DataFrame:
    """Inner join two metric views on their shared columns. Null-safe, so null tickers match."""
    return skew_join(
        capital, ebit, [name for name in capital.columns if name in ebit.columns]
    )


def compute_yearly_roic(metrics: DataFrame) -> DataFrame:
    """Compute ROIC for each :func:`compute_annual_metrics` row with both capital and EBIT.

    Incomplete years, where ROIC is null, are retained.
    """
    # Average before filtering: a year without EBIT still supplies the next year's opening capital.
    metrics_with_avg = with_average_capital(
        metrics.filter("invested_capital is not null")
    )
    return with_roic(metrics_with_avg.filter("ebit is not null"))


def build_roic_candidates(metrics: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the output of :func:`compute_yearly_roic` with each company's current ticker."""
    return with_current_ticker(compute_yearly_roic(metrics), companies)


def is_complete() -> Column:
    """Return a predicate for years with no missing values.

    A non-null ROIC, even an infinite one, implies that its inputs are non-null.
    """
    return F.expr("ticker is not null and roic is not null")


def build_panel_from_metrics(metrics: DataFrame, companies: DataFrame) -> DataFrame:
    """Build the ROIC panel from precomputed metrics."""
    return (
        build_roic_candidates(metrics, companies)
        .filter(is_complete())
        .select(*PANEL_COLUMNS)
    )


def roic_panel(
    lines: DataFrame,
    weights: DataFrame,
    companies: DataFrame,
    company_ids: Companies = None,
) -> DataFrame:
    """Compute ROIC per company and fiscal year, optionally filtered to ``company_ids``."""
    metrics = filter_by_companies(
        compute_annual_metrics(lines, weights, ROIC_METRICS), company_ids
    )
    return build_panel_from_metrics(metrics, companies)


def build_panel_from_views(
    capital: DataFrame, ebit: DataFrame, company_ids: Companies = None
) -> DataFrame:
    """Build the panel from caller-supplied ``invested_capital`` and ``ebit`` per company-year.

    Extra columns are preserved, and rows with a missing value in any column are dropped.
    """
    capital = filter_by_companies(capital, company_ids).withColumn(
        "invested_capital", nan_to_null("invested_capital")
    )
    return with_roic(
        join_on_shared_columns(with_average_capital(capital), ebit)
    ).dropna()


def decompose_roic(
    lines: DataFrame, weights: DataFrame, companies: DataFrame
) -> DataFrame:
    """Decompose ROIC into margin times turnover for panel years with positive average capital.

    ``last_year`` holds the previous fiscal year's metrics, if that year is also in the result.
    ``incremental_roic`` is the year-over-year change in EBIT divided by the change in capital.
    """
    metrics = compute_annual_metrics(lines, weights, [*ROIC_METRICS, "revenue"])
    metrics_struct = F.struct("fiscal_year", "invested_capital", "ebit", "roic")
    return (
        build_roic_candidates(metrics, companies)
        .filter(is_complete())
        .filter("avg_invested_capital > 0")
        .withColumn("before", F.lag(metrics_struct).over(company_history_window()))
        .withColumn(
            "last_year",
            F.expr("if(before.fiscal_year = fiscal_year - 1, before, null)"),
        )
        .selectExpr(
            *PANEL_COLUMNS,
            "revenue",
            "try_divide(ebit, revenue) as margin",
            "revenue / avg_invested_capital as turnover",
            "try_divide(ebit - last_year.ebit, invested_capital - last_year.invested_capital)"
            " as incremental_roic",
            "last_year",
        )
    )
