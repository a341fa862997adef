"""Huber regression of forward return on ROIC, fitted for all sectors at once.

Each fit is parameterised by its ``slope`` and its ``level`` at the sector's mean ROIC (``centre``).
Inliers (``near``) have residuals within the threshold and contribute to the Hessian of the loss;
all other points are outliers (``far``).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.functions.statistics import has_multiple_values
from tallyvane.operators.dedup import keep_earliest
from tallyvane.operators.skew import broadcast_if_small, skew_join
from tallyvane.operators.union import union_by_name

# Scales the outlier weights in a candidate step. 0 gives Newton's method, which converges quickly
# near the minimum; 1 gives iteratively reweighted least squares, which never increases the loss.
_DAMPING_FACTORS = [4.0**exponent for exponent in range(-10, 1)]
_TOLERANCE = 1e-12
_MAX_ITERATIONS = 200

# Averaged per sector to give a fit's loss, negative gradient (``pull``) and Hessian terms.
_MEAN_EXPRESSIONS = {
    "mean_loss": "clipped * (error - clipped / 2)",
    "pull": "clipped",
    "pull_x": "clipped * x",
    "near": "near",
    "near_x": "near * x",
    "near_xx": "near * x * x",
    "far": "far",
    "far_x": "far * x",
    "far_xx": "far * x * x",
}


def fit_huber_regression(
    study: DataFrame, threshold: float = 0.25, min_rows: int = 10
) -> DataFrame:
    """Fit a linear model per sector by minimising the mean Huber loss.

    The loss is quadratic up to ``threshold`` and linear beyond it. Each iteration evaluates several
    candidate steps per unconverged sector and keeps the best. An iteration is a join and an
    aggregation, so a sector of any size is distributed across all tasks.
    """
    points = scratch.checkpoint(
        study.selectExpr("sector_name", "roic", "pct_change_fwd as y")
    )
    can_be_fitted = has_multiple_values("roic") & (F.count("*") >= min_rows)
    trials = (
        points.groupBy("sector_name")
        .agg(F.when(can_be_fitted, F.avg("roic")).alias("centre"))
        .filter("centre is not null")
        .selectExpr("*", "0d as level", "0d as slope")
    )
    converged = []
    for _ in range(_MAX_ITERATIONS):
        fits = scratch.materialize_to_parquet(
            _with_convergence_flag(_select_best_trials(points, trials, threshold))
        )
        converged.append(fits.filter("is_settled"))
        unconverged = fits.filter("not is_settled")
        if unconverged.isEmpty():
            intercept_expr = "level - slope * centre as intercept"
            return union_by_name(converged).selectExpr(
                "sector_name", "observations", "slope", intercept_expr, "mean_loss"
            )
        trials = _with_damped_steps(unconverged, _DAMPING_FACTORS).selectExpr(
            "sector_name",
            "centre",
            "caution",
            "level + level_step as level",
            "slope + slope_step as slope",
        )
    raise RuntimeError(f"the robust fit did not converge in {_MAX_ITERATIONS} passes")


def _select_best_trials(
    points: DataFrame, trials: DataFrame, threshold: float
) -> DataFrame:
    residuals = skew_join(
        points, broadcast_if_small(trials), ["sector_name"]
    ).selectExpr(
        *trials.columns,
        "roic - centre as x",
        "y - level - slope * x as error",
        f"greatest(least(error, {threshold}d), -{threshold}d) as clipped",
        "if(error = clipped, 1d, 0d) as near",
        "if(error = clipped, 0d, clipped / error) as far",
    )
    scored = residuals.groupBy(*trials.columns).agg(
        F.count("*").alias("observations"),
        *[F.expr(f"avg({term}) as {name}") for name, term in _MEAN_EXPRESSIONS.items()],
    )
    return keep_earliest(
        scored.drop("caution"), ["sector_name"], ["mean_loss", "slope", "level"]
    )


def _with_convergence_flag(fits: DataFrame) -> DataFrame:
    """Flag a fit as converged when the least damped step predicts a negligible loss reduction."""
    improvement = F.expr("(pull * level_step + pull_x * slope_step) / (1 + mean_loss)")
    least_damped = _with_damped_steps(fits, [min(_DAMPING_FACTORS)])
    return least_damped.select(
        *fits.columns, (improvement <= _TOLERANCE).alias("is_settled")
    )


def _with_damped_steps(fits: DataFrame, damping_factors: Sequence[float]) -> DataFrame:
    """Solve the 2x2 system for the Newton step, once per damping factor (``caution``)."""
    return fits.withColumn(
        "caution", F.explode(F.lit(list(damping_factors)))
    ).selectExpr(
        "*",
        "near + caution * far as w",
        "near_x + caution * far_x as w_x",
        "near_xx + caution * far_xx as w_xx",
        "w * w_xx - w_x * w_x as determinant",
        "coalesce(try_divide(w_xx * pull - w_x * pull_x, determinant), 0) as level_step",
        "coalesce(try_divide(w * pull_x - w_x * pull, determinant), 0) as slope_step",
    )
