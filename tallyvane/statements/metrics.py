"""Annual metrics computed as weighted sums of statement lines, defined by a weights table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane.operators.skew import broadcast_if_small
from tallyvane.sources.schemas import COMPANY_YEAR
from tallyvane.universe.companies import get_latest_profiles


def filter_annual_lines(lines: DataFrame) -> DataFrame:
    """Return annual report lines, excluding uppercase "FY" duplicates to avoid double counting."""
    return lines.filter("period_type = 'fy'")


def compute_annual_metrics(
    lines: DataFrame, weights: DataFrame, metric_names: Sequence[str]
) -> DataFrame:
    """Compute the given metrics per company and fiscal year in a single scan of the lines.

    Each metric gets a ``<metric>`` column, null if no line matches its formula, and a
    ``<metric>_lines`` column that counts the matching lines. Null line values are treated as 0.
    """
    metric_weights = weights.filter(F.col("metric").isin(list(metric_names))).select(
        "metric", "statement_type", "tid", "weight"
    )
    weighted_amount = F.expr("cast(coalesce(value_chosen, 0) as double) * weight")
    agg_exprs = []
    for metric in metric_names:
        metric_amount = F.when(F.col("metric") == metric, weighted_amount)
        agg_exprs += [
            F.sum(metric_amount).alias(metric),
            F.count(metric_amount).alias(f"{metric}_lines"),
        ]
    matched_lines = filter_annual_lines(lines).join(
        broadcast_if_small(metric_weights), ["statement_type", "tid"]
    )
    return matched_lines.groupBy(*COMPANY_YEAR).agg(*agg_exprs)


def with_current_ticker(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the ticker from each company's latest profile, or null if it has no profile."""
    return df.join(get_latest_profiles(companies, "ticker"), "company_id", "left")


def build_view_from_metrics(
    metrics: DataFrame, companies: DataFrame, metric: str
) -> DataFrame:
    """Build a single-metric view from precomputed metrics."""
    return with_current_ticker(metrics.filter(F.isnotnull(metric)), companies).select(
        "company_id",
        "ticker",
        "fiscal_year",
        metric,
        F.col(f"{metric}_lines").alias("lines_used"),
    )


def build_metric_view(
    lines: DataFrame, weights: DataFrame, companies: DataFrame, metric: str
) -> DataFrame:
    """Compute one metric per company and fiscal year, with the count of contributing lines."""
    return build_view_from_metrics(
        compute_annual_metrics(lines, weights, [metric]), companies, metric
    )
