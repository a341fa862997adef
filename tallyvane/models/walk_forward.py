"""Walk-forward return prediction from ROIC and size, refitted each year on prior years only."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.sources.reports import Reports

# The two predictors, followed by the target.
_VARIABLES = ("roic", "log_size", "pct_change_fwd")
_COEFFICIENTS = ("intercept", "roic_coefficient", "size_coefficient")
_FIT_SCHEMA = pa.schema(
    {"fiscal_year": pa.int32(), "training_rows": pa.int64()}
    | dict.fromkeys(_COEFFICIENTS, pa.float64())
)
# Predictors whose squared correlation is within this tolerance of 1 have no unique solution.
_COLLINEARITY_TOLERANCE = 1e-10


def walk_forward_returns(
    study: DataFrame, reports: Reports, min_rows: int = 30
) -> DataFrame:
    """Predict each row's forward return with OLS and write the ``coefficients`` report.

    Yearly means and covariances are computed in one pass, then pooled over prior years for each
    fit. Years with too few training rows or no unique solution get no predictions.
    """
    features_df = scratch.checkpoint(
        study.withColumn("log_size", F.log("avg_invested_capital")).select(
            "company_id", "fiscal_year", *_VARIABLES
        )
    )
    moments = sorted(_yearly_moments(features_df).collect())
    fits = [
        {"fiscal_year": row.fiscal_year} | fit
        for i, row in enumerate(moments)
        if (fit := _fit_pooled_ols(moments[:i], min_rows))
    ]
    fits_df = study.sparkSession.createDataFrame(
        pa.Table.from_pylist(fits, _FIT_SCHEMA)
    )
    # Safe to broadcast: one fit per fiscal year, regardless of the number of companies.
    return features_df.join(
        F.broadcast(reports.write("coefficients", fits_df)), "fiscal_year"
    ).selectExpr(
        "company_id",
        "fiscal_year",
        "training_rows",
        "intercept + roic_coefficient * roic + size_coefficient * log_size as predicted_return",
        "pct_change_fwd",
    )


def _yearly_moments(df: DataFrame) -> DataFrame:
    covariances = [
        F.array(*[F.covar_pop(a, b) for b in _VARIABLES]) for a in _VARIABLES
    ]
    return df.groupBy("fiscal_year").agg(
        F.count("*").alias("size"),
        F.array(*map(F.avg, _VARIABLES)).alias("means"),
        F.array(*covariances).alias("covariances"),
        F.array(*map(F.min, _VARIABLES[:2])).alias("lows"),
        F.array(*map(F.max, _VARIABLES[:2])).alias("highs"),
    )


def _fit_pooled_ols(moments: Sequence[Row], min_rows: int) -> dict | None:
    training_rows = sum(row.size for row in moments)
    if training_rows < max(min_rows, 1):
        return None
    _, counts, means, covariances, minima, maxima = map(np.array, zip(*moments))
    pooled_mean = np.average(means, axis=0, weights=counts)
    between_year_cov = np.einsum("yi,yj->yij", means - pooled_mean, means - pooled_mean)
    pooled_cov = np.average(covariances + between_year_cov, axis=0, weights=counts)
    predictor_cov = pooled_cov[:2, :2]
    has_constant_predictor = (minima.min(axis=0) == maxima.max(axis=0)).any()
    if (
        has_constant_predictor
        or np.linalg.det(predictor_cov)
        <= _COLLINEARITY_TOLERANCE * predictor_cov.diagonal().prod()
    ):
        return None
    slopes = np.linalg.solve(predictor_cov, pooled_cov[:2, 2])
    coefficients = [pooled_mean[2] - slopes @ pooled_mean[:2], *slopes]
    return {"training_rows": training_rows} | dict(zip(_COEFFICIENTS, coefficients))
