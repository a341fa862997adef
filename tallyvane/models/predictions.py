"""Models trained on early fiscal years and tested on later ones.

Each row's features use only the company's statements up to that fiscal year.
"""

from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.functions.numeric import clip
from tallyvane.models.training import REPORTED_DIGITS
from tallyvane.operators.ranking import (
    median_by_position,
    with_mean_rank,
    with_position,
)
from tallyvane.research.study import Screens
from tallyvane.sources.reports import Reports
from tallyvane.sources.schemas import COMPANY_YEAR
from tallyvane.statements.roic import company_history_window

LAST_TRAINING_YEAR = 2013


def score_outperformers(
    study: DataFrame,
    decomposed: DataFrame,
    reports: Reports,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Predict the probability that each test row exceeds its fiscal year's median return.

    Writes the logistic regression ``model`` and a ``quality`` report comparing its test ROC AUC
    with a ROIC-only baseline. If the training set is empty, every probability is 0.5.
    """
    ranked_returns = with_position(
        study.select(*COMPANY_YEAR, "pct_change_fwd"),
        ["fiscal_year"],
        ["pct_change_fwd"],
    )
    median = median_by_position("pct_change_fwd").alias("median")
    medians = ranked_returns.groupBy("fiscal_year").agg(median)
    # Safe to broadcast: one median per fiscal year, regardless of the number of companies.
    labels = ranked_returns.join(F.broadcast(medians), "fiscal_year").selectExpr(
        *COMPANY_YEAR,
        "pct_change_fwd > median as outperformed",
        "double(outperformed) as label"
    )
    # Clip ratios to a plausible range so that a misreported line item cannot dominate the fit.
    features = {
        "return_on_capital": _clip_and_fill("roic", -0.5, 0.75),
        "change_in_roic": _clip_and_fill("roic - last_year.roic", -0.25, 0.25),
        "profit_margin": _clip_and_fill("margin", -0.5, 0.5),
        "log_size": F.log("avg_invested_capital"),
    }
    rows = scratch.checkpoint(
        labels.join(decomposed.withColumns(features), COMPANY_YEAR)
    )
    is_training = F.col("fiscal_year") <= last_training_year
    scored = _fit_and_predict(
        LogisticRegression(regParam=0.01, elasticNetParam=0.5, family="binomial"),
        features,
        training=rows.filter(is_training),
        rows=rows.filter(~is_training),
        prediction=vector_to_array(F.col("probability"))[1],
        untrained=F.lit(0.5),
        reports=reports,
    ).selectExpr(*COMPANY_YEAR, "roic", "outperformed", "predicted as probability")
    reports.write("quality", _area_under_curve(scored))
    return scored


def forecast_roic(
    panel: DataFrame,
    reports: Reports,
    last_training_year: int = LAST_TRAINING_YEAR,
    screens: Screens = Screens(),
) -> DataFrame:
    """Forecast next year's ROIC by mean reversion for test rows that pass the ROIC screen.

    Writes the linear regression ``model`` and a ``quality`` report comparing its test mean squared
    error with a no-change baseline. Falls back to that baseline if the training set is empty.
    """
    history_window = company_history_window()
    next_row = F.lead(F.struct("fiscal_year", "roic")).over(history_window)
    features = {
        "latest_roic": F.col("roic"),
        "usual_roic": F.avg("roic").over(history_window),
    }
    next_roic = F.when(
        next_row["fiscal_year"] == F.col("fiscal_year") + 1, next_row["roic"]
    )
    rows = scratch.checkpoint(
        panel.filter(screens.roic_in_band())
        .select(*COMPANY_YEAR, "roic")
        .withColumns(features | {"label": next_roic})
    )
    is_training = F.col("fiscal_year") <= last_training_year
    forecast = _fit_and_predict(
        LinearRegression(regParam=1e-4, solver="normal"),
        features,
        training=rows.filter(is_training & F.isnotnull("label")),
        rows=rows.filter(~is_training),
        prediction=clip(F.col("prediction"), screens.roic_min, screens.roic_max),
        untrained=F.col("roic"),
        reports=reports,
    ).selectExpr(
        *COMPANY_YEAR, "roic", "label as next_roic", "predicted as predicted_roic"
    )
    metrics = forecast.selectExpr(
        "count(next_roic) as observations",
        "avg(pow(predicted_roic - next_roic, 2)) as model_error",
        "avg(pow(roic - next_roic, 2)) as no_change_error",
    )
    reports.write("quality", metrics)
    return forecast


def _clip_and_fill(ratio_expr: str, lower: float, upper: float) -> Column:
    return F.coalesce(clip(F.expr(ratio_expr), lower, upper), F.lit(0.0))


def _fit_and_predict(
    estimator: Estimator,
    features: Mapping[str, Column],
    training: DataFrame,
    rows: DataFrame,
    prediction: Column,
    untrained: Column,
    reports: Reports,
) -> DataFrame:
    """Fit, save and reload a model, then use it to add a ``predicted`` column to ``rows``."""
    if training.isEmpty():
        return rows.withColumn("predicted", untrained)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    Pipeline(stages=[assembler, estimator]).fit(training).save(reports.path("model"))
    scored = PipelineModel.load(reports.path("model")).transform(rows)
    return scored.withColumn("predicted", F.round(prediction, REPORTED_DIGITS))


def _area_under_curve(scored: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of each score from the ranks of the positive class."""
    scores = scored.unpivot(
        [*COMPANY_YEAR, "outperformed"], ["probability", "roic"], "score", "value"
    )
    return (
        with_mean_rank(scores, ["score"], "value")
        .groupBy("score")
        .agg(
            F.count("*").alias("observations"),
            F.count_if("outperformed").alias("winners"),
            F.expr("avg(mean_rank) filter (where outperformed)").alias("winners_rank"),
        )
        .selectExpr(
            "score",
            "observations",
            "try_divide(winners_rank - (winners + 1) / 2, observations - winners) as area",
        )
    )
