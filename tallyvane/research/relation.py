"""Analyses of ROIC against forward returns: scatter grids, quintile returns and correlations."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane.functions import statistics
from tallyvane.functions.numeric import is_finite
from tallyvane.operators.bootstrap import bootstrap_means
from tallyvane.operators.ranking import (
    median_by_position,
    with_mean_rank,
    with_position,
    with_quintile,
)
from tallyvane.research.study import FORWARD_RETURNS, Screens, has_positive_capital
from tallyvane.sources.schemas import COMPANY_YEAR

ROIC, RETURN = "roic", "pct_change_fwd"


def filter_finite_returns(study: DataFrame) -> DataFrame:
    """Keep only finite returns. Zero prices produce infinite returns, which corrupt aggregates."""
    return study.filter(is_finite(RETURN))


def with_roic_quintile(df: DataFrame, period: str = "fiscal_year") -> DataFrame:
    """Add each row's ROIC ``quintile`` within its period; 5 is the highest."""
    return with_quintile(df, [period], [ROIC, "company_id"])


def build_scatter_grid(
    study: DataFrame, marked_companies: DataFrame, cells_per_unit: int = 10
) -> DataFrame:
    """Count points per (ROIC, return) grid cell, both overall and for ``marked_companies``."""
    company_flags = (
        marked_companies.select("company_id").distinct().withColumn("mark", F.lit(True))
    )
    return (
        study.join(company_flags, "company_id", "left")
        .groupBy(
            F.floor(F.col(ROIC) * cells_per_unit).alias("roic_cell"),
            F.floor(F.col(RETURN) * cells_per_unit).alias("return_cell"),
        )
        .agg(F.count("*").alias("points"), F.count("mark").alias("marked_points"))
    )


def compute_quintile_returns(study: DataFrame) -> DataFrame:
    """Compute the mean and median next-period return by fiscal year and ROIC quintile."""
    group_cols = ["fiscal_year", "quintile"]
    quintiles = with_roic_quintile(study.select(*COMPANY_YEAR, ROIC, RETURN))
    return (
        with_position(quintiles, group_cols, [RETURN])
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("observations"),
            F.avg(ROIC).alias("mean_roic"),
            F.avg(RETURN).alias("mean_return"),
            median_by_position(RETURN).alias("median_return"),
        )
    )


def bootstrap_quintile_spread(
    study: DataFrame, num_resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute each year's top-minus-bottom ROIC quintile return spread, with a bootstrap 95% CI."""
    extreme_quintiles = with_roic_quintile(
        study.select(*COMPANY_YEAR, ROIC, RETURN)
    ).filter("quintile in (1, 5)")
    means = bootstrap_means(
        extreme_quintiles, ["fiscal_year", "quintile"], RETURN, num_resamples, seed
    )
    spreads = means.groupBy("fiscal_year", "resample").agg(
        F.expr("max(group_size) filter (where quintile = 5)").alias("top_count"),
        F.expr("max(group_size) filter (where quintile = 1)").alias("bottom_count"),
        F.expr("sum(if(quintile = 5, mean, -mean))").alias("spread"),
    )
    resampled_spread = F.expr("if(resample > 0, spread, null)")
    return (
        spreads.filter("top_count >= 2 and bottom_count >= 2")
        .groupBy("fiscal_year", "top_count", "bottom_count")
        .agg(
            F.min_by("spread", "resample").alias("spread"),
            F.stddev_samp(resampled_spread).alias("std_error"),
            F.percentile(resampled_spread, 0.025).alias("ci_low"),
            F.percentile(resampled_spread, 0.975).alias("ci_high"),
        )
    )


def fit_linear_regression(study: DataFrame) -> DataFrame:
    """Compute the correlation and OLS fit of next-period return on ROIC, per sector and overall."""
    return (
        study.rollup("sector_name")
        .agg(
            F.expr("if(grouping(sector_name) = 1, 'market', 'sector')").alias("grain"),
            F.count("*").alias("observations"),
            statistics.correlation(ROIC, RETURN).alias("correlation"),
            statistics.slope(ROIC, RETURN).alias("slope"),
            statistics.intercept(ROIC, RETURN).alias("intercept"),
        )
        .select(
            "grain", "sector_name", "observations", "correlation", "slope", "intercept"
        )
    )


def rank_correlation(study: DataFrame) -> DataFrame:
    """Compute the Spearman correlation between ROIC and each forward return, per fiscal year."""
    group_cols = ["fiscal_year", "horizon"]
    pairs = (
        study.select(*COMPANY_YEAR, ROIC, F.posexplode(F.array(*FORWARD_RETURNS)))
        .filter(is_finite("col"))
        .withColumn("horizon", F.col("pos") + 1)
    )
    # Unpivot so that both variables are ranked in a single sort.
    unpivoted = pairs.selectExpr(
        *group_cols, "company_id", "posexplode(array(roic, col)) as (side, value)"
    )
    ranks = (
        with_mean_rank(unpivoted, [*group_cols, "side"], "value")
        .groupBy(*group_cols, "company_id")
        .agg(
            F.min_by("mean_rank", "side").alias("x"),
            F.max_by("mean_rank", "side").alias("y"),
        )
    )
    return ranks.groupBy(*group_cols).agg(
        F.count("*").alias("observations"),
        statistics.correlation("x", "y").alias("rank_correlation"),
    )


def compute_screen_sensitivity(
    unscreened: DataFrame,
    roic_limits: Sequence[float] = (0.5, 1.0, 2.0),
    return_caps: Sequence[float] = (1.0, 2.0, 5.0),
) -> DataFrame:
    """Compute study statistics for every combination of ROIC limit and return cap in one pass."""
    thresholds = [
        F.struct(
            F.lit(float(limit)).alias("roic_max"), F.lit(float(cap)).alias("return_cap")
        )
        for limit, cap in product(roic_limits, return_caps)
    ]
    key_cols = ["roic_max", "return_cap"]
    summary = (
        filter_finite_returns(unscreened)
        .filter(has_positive_capital() & (F.col(ROIC) >= Screens.roic_min))
        .select(ROIC, RETURN, F.inline(F.array(*thresholds)))
        .filter("roic <= roic_max and pct_change_fwd <= return_cap")
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("observations"),
            F.avg(RETURN).alias("mean_return"),
            statistics.correlation(ROIC, RETURN).alias("correlation"),
        )
    )
    grid = unscreened.sparkSession.tvf.inline(F.array(*thresholds))
    return grid.join(summary, key_cols, "left").fillna({"observations": 0})
