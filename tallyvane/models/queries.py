"""Entry points for the models.

Reports are written to ``reports_dir``, which defaults to a new directory under the session's
shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyvane.models import factors, predictions, walk_forward
from tallyvane.models.anomalies import rank_anomalies
from tallyvane.models.clusters import cluster_companies
from tallyvane.models.fixed_effects import fit_fixed_effects
from tallyvane.models.robust_fit import fit_huber_regression
from tallyvane.models.sectors import impute_sectors
from tallyvane.operators.neighbours import nearest_neighbours
from tallyvane.prices.series import daily_returns
from tallyvane.research.backtest import get_published_roic
from tallyvane.research.relation import filter_finite_returns
from tallyvane.research.study import (
    StudyInputs,
    has_positive_capital,
    build_screened_study,
)
from tallyvane.sources.loaded import open_dataset
from tallyvane.sources.reports import Reports
from tallyvane.statements.reshape import (
    SHARES,
    common_size_statements,
    get_latest_common_size_statements,
)
from tallyvane.statements.roic import decompose_roic, roic_panel


def _load_inputs(spark: SparkSession, data_dir: str) -> StudyInputs:
    return StudyInputs.stored(open_dataset(spark, data_dir))


def _build_market_study(inputs: StudyInputs) -> DataFrame:
    return filter_finite_returns(build_screened_study(inputs))


def robust_roic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust regression of forward return on ROIC for each sector."""
    return fit_huber_regression(_build_market_study(_load_inputs(spark, data_dir)))


def roic_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of ROIC on forward return with company and year fixed effects."""
    return fit_fixed_effects(_build_market_study(_load_inputs(spark, data_dir)))


def walk_forward_returns(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None
) -> DataFrame:
    """Predict each year's returns from ROIC and size using a model fitted on prior years."""
    reports = Reports.open(spark, reports_dir, "walk-forward")
    return walk_forward.walk_forward_returns(
        _build_market_study(_load_inputs(spark, data_dir)), reports
    )


def outperformer_classifier(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None
) -> DataFrame:
    """Predict each company's probability of exceeding the median return in the held-out years."""
    inputs = _load_inputs(spark, data_dir)
    decomposed = decompose_roic(inputs.lines, inputs.weights, inputs.companies)
    reports = Reports.open(spark, reports_dir, "outperformers")
    return predictions.score_outperformers(
        _build_market_study(inputs), decomposed, reports
    )


def roic_forecast(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None
) -> DataFrame:
    """Forecast each company's next-year ROIC in the held-out years."""
    dataset = open_dataset(spark, data_dir)
    panel = roic_panel(
        dataset["statement_lines"], dataset["line_weights"], dataset["companies"]
    )
    reports = Reports.open(spark, reports_dir, "roic-forecast")
    return predictions.forecast_roic(panel.filter(has_positive_capital()), reports)


def similar_companies(
    spark: SparkSession, data_dir: str, peers: int = 5, seed: int = 0
) -> DataFrame:
    """Find each company's market-wide nearest neighbours by its latest common-size statements."""
    shares = get_latest_common_size_statements(
        open_dataset(spark, data_dir)["statement_lines"]
    )
    neighbours = nearest_neighbours(shares, "company_id", list(SHARES), peers, seed)
    return neighbours.toDF("company_id", "peer_rank", "peer_id", "distance")


def company_clusters(
    spark: SparkSession,
    data_dir: str,
    reports_dir: str | None = None,
    clusters: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Cluster companies into peer groups by their latest common-size statements."""
    shares = get_latest_common_size_statements(
        open_dataset(spark, data_dir)["statement_lines"]
    )
    return cluster_companies(
        shares, Reports.open(spark, reports_dir, "clusters"), clusters, seed
    )


def sector_imputation(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Impute missing sectors and make out-of-fold predictions for companies with a known sector."""
    dataset = open_dataset(spark, data_dir)
    reports = Reports.open(spark, reports_dir, "sectors")
    common_size = common_size_statements(dataset["statement_lines"])
    return impute_sectors(common_size, dataset["companies"], reports, seed=seed)


def statement_anomalies(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None
) -> DataFrame:
    """Return statement lines with suspected unit errors or zero-filled gaps, most likely first."""
    dataset = open_dataset(spark, data_dir)
    reports = Reports.open(spark, reports_dir, "anomalies")
    return rank_anomalies(dataset["statement_lines"], dataset["companies"], reports)


def return_factors(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Decompose each ROIC portfolio's return into a latent factor component and a residual."""
    inputs = _load_inputs(spark, data_dir)
    reports = Reports.open(spark, reports_dir, "factors")
    decomposed = factors.decompose_returns(
        daily_returns(inputs.quotes), reports, seed=seed
    )
    return factors.roic_alpha(
        decomposed, get_published_roic(inputs.panel(), inputs.filings)
    )
