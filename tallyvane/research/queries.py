"""Query entry points for the ROIC study, its intermediate steps and downstream analyses."""

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.operators.union import union_by_name
from tallyvane.prices.quotes import get_valid_prices
from tallyvane.prices.series import daily_returns, build_monthly_bars
from tallyvane.research import backtest, events, peers, relation, study, survival, views
from tallyvane.research.attrition import classify_attrition
from tallyvane.research.study import Screens, StudyInputs, has_positive_capital
from tallyvane.sources.dataset import Dataset
from tallyvane.sources.loaded import open_dataset
from tallyvane.sources.schemas import COMPANY_YEAR
from tallyvane.statements.roic import roic_panel
from tallyvane.universe.companies import (
    DEFAULT_SECTOR,
    Companies,
    filter_by_companies,
    get_sector_members,
)
from tallyvane.universe.tickers import (
    find_companies_by_tickers,
    resolve_watchlist_members,
)

log = logging.getLogger(__name__)


def _load_study_inputs(spark: SparkSession, data_dir: str) -> StudyInputs:
    return StudyInputs.stored(open_dataset(spark, data_dir))


def _build_market_study(inputs: StudyInputs) -> DataFrame:
    return relation.filter_finite_returns(study.build_screened_study(inputs))


def _build_positive_capital_panel(dataset: Dataset) -> DataFrame:
    panel = roic_panel(
        dataset["statement_lines"], dataset["line_weights"], dataset["companies"]
    )
    return panel.filter(has_positive_capital())


def _get_published_roic(inputs: StudyInputs) -> DataFrame:
    return backtest.get_published_roic(inputs.panel(), inputs.filings)


def roic_study(
    spark: SparkSession,
    data_dir: str,
    company_ids: Companies = None,
    roic_band: Sequence[float] = (Screens.roic_min, Screens.roic_max),
    return_cap: float = Screens.return_cap,
) -> DataFrame:
    """Return ROIC and forward returns, highest ROIC first. Defaults to companies with no sector."""
    inputs = _load_study_inputs(spark, data_dir)
    universe = (
        get_sector_members(inputs.companies, None)
        if company_ids is None
        else company_ids
    )
    result = study.run_study(inputs, universe, Screens(*roic_band, return_cap))
    for name, (num_rows, num_cols) in result.shapes.items():
        log.info("%s has %d rows and %d columns", name, num_rows, num_cols)
    return result.rows


def roic_study_sector(
    spark: SparkSession, data_dir: str, sector: str = DEFAULT_SECTOR
) -> DataFrame:
    """Return the study for one sector, highest ROIC first."""
    inputs = _load_study_inputs(spark, data_dir)
    return study.sort_by_roic_desc(
        study.build_screened_study(inputs, get_sector_members(inputs.companies, sector))
    )


def watchlist_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study for all watchlists, ranked by ROIC within each list."""
    dataset = open_dataset(spark, data_dir)
    members = resolve_watchlist_members(
        dataset["watchlists"], dataset["ticker_catalog"]
    )
    return peers.rank_study_by_watchlist(
        members, study.build_screened_study(StudyInputs.stored(dataset))
    )


def filter_company(
    spark: SparkSession, data_dir: str, company_ids: Companies = None
) -> DataFrame:
    """Return the study for the given companies. Defaults to all companies on any watchlist."""
    dataset = open_dataset(spark, data_dir)
    if company_ids is None:
        company_ids = find_companies_by_tickers(
            dataset["ticker_catalog"], dataset["watchlists"]
        )
    return study.build_screened_study(StudyInputs.stored(dataset), company_ids)


def union_results(
    spark: SparkSession,
    data_dir: str,
    sectors: Sequence[str | None] = (None, DEFAULT_SECTOR),
) -> DataFrame:
    """Union the study results for several sectors, labeled by a ``cohort`` column."""
    inputs = _load_study_inputs(spark, data_dir)
    market_study = scratch.checkpoint(study.build_screened_study(inputs))
    return union_by_name(
        filter_by_companies(
            market_study, get_sector_members(inputs.companies, sector)
        ).withColumn("cohort", F.lit("no sector" if sector is None else sector))
        for sector in sectors
    )


def join_roic_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ROIC value to its filing price and price date."""
    inputs = _load_study_inputs(spark, data_dir)
    return study.join_prices(inputs.panel(), inputs.filing_prices())


def project_study_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten columns from which the study's returns are computed."""
    return join_roic_prices(spark, data_dir).select(*study.PRICED_COLUMNS)


def forward_fill_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing price with the forward-filled price used to compute returns."""
    filled = study.with_filled_price(join_roic_prices(spark, data_dir))
    return filled.select(*COMPANY_YEAR, "close_adj_at_filing_date", "filled_price")


def forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly ROIC with its filing price and three forward returns, before screening."""
    return study.compute_forward_returns(_load_study_inputs(spark, data_dir))


def forward_return_1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forward return from report t to report t+1."""
    return forward_returns(spark, data_dir).select(*COMPANY_YEAR, "pct_change_fwd")


def forward_return_2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forward return from report t to report t+2."""
    return forward_returns(spark, data_dir).select(*COMPANY_YEAR, "pct_change_fwd2")


def forward_return_3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forward return from report t+1 to report t+3."""
    return forward_returns(spark, data_dir).select(*COMPANY_YEAR, "pct_change_fwd3")


def filter_positive_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the positive-capital screen."""
    return forward_returns(spark, data_dir).filter(has_positive_capital())


def filter_roic_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the ROIC band screen."""
    return forward_returns(spark, data_dir).filter(Screens().roic_in_band())


def filter_return_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the return cap screen."""
    return forward_returns(spark, data_dir).filter(Screens().return_within_cap())


def sort_by_roic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study for the whole market, highest ROIC first."""
    return study.sort_by_roic_desc(
        study.build_screened_study(_load_study_inputs(spark, data_dir))
    )


def head_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows that pass the capital screen, with all columns."""
    return study.preview_rows(filter_positive_capital(spark, data_dir), count)


def study_head(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows that pass the capital screen, with the total row count."""
    screened = scratch.checkpoint(
        filter_positive_capital(spark, data_dir).select(
            "company_id",
            "ticker",
            "fiscal_year",
            "avg_invested_capital",
            "roic",
            "pct_change_fwd",
        )
    )
    return study.preview_rows(
        screened.withColumn("total_rows", screened.agg(F.count("*")).scalar()), count
    )


def study_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each company-year with a metric, report the first study step that excludes it."""
    return classify_attrition(_load_study_inputs(spark, data_dir))


def sql_query(
    spark: SparkSession,
    data_dir: str,
    query: str | None = None,
    parameters: Mapping[str, Any] | Sequence = (),
) -> DataFrame:
    """Run SQL over the tables and views. Defaults to capital and EBIT totals by sector and year."""
    if query is None:
        query = views.SECTOR_TOTALS_SQL
        parameters = parameters or (2008, 2017)
    return views.run_sql(open_dataset(spark, data_dir), query, parameters)


def roic_return_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin ROIC against the next-period return as a 2D histogram."""
    inputs = _load_study_inputs(spark, data_dir)
    grid = relation.build_scatter_grid(
        _build_market_study(inputs), get_sector_members(inputs.companies, None)
    )
    return grid.withColumnRenamed("marked_points", "no_sector_points")


def roic_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize next-period returns by fiscal year and ROIC quintile."""
    return relation.compute_quintile_returns(
        _build_market_study(_load_study_inputs(spark, data_dir))
    )


def roic_spread_bootstrap(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Bootstrap a confidence interval for each year's top-minus-bottom quintile return spread."""
    return relation.bootstrap_quintile_spread(
        _build_market_study(_load_study_inputs(spark, data_dir)), seed=seed
    )


def roic_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of the next-period return on ROIC, per sector and overall."""
    return relation.fit_linear_regression(
        _build_market_study(_load_study_inputs(spark, data_dir))
    )


def roic_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation between ROIC and each forward return, per fiscal year."""
    return relation.rank_correlation(
        study.build_screened_study(_load_study_inputs(spark, data_dir))
    )


def screen_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of the study's results to its outlier thresholds."""
    return relation.compute_screen_sensitivity(forward_returns(spark, data_dir))


def sector_roic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ROIC by sector and year, with totals."""
    dataset = open_dataset(spark, data_dir)
    return peers.summarize_sectors(
        peers.with_sector(_build_positive_capital_panel(dataset), dataset["companies"])
    )


def sector_roic_leaders(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the top companies by ROIC per sector and year, excluding ROIC outliers."""
    dataset = open_dataset(spark, data_dir)
    screened = _build_positive_capital_panel(dataset).filter(Screens().roic_in_band())
    return peers.get_sector_leaders(
        peers.with_sector(screened, dataset["companies"]), top_n
    )


def roic_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ROIC persistence as quintile transitions over one, three and five years."""
    return peers.compute_quintile_transitions(
        _build_positive_capital_panel(open_dataset(spark, data_dir))
    )


def roic_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies with a ROIC of at least 15% for three or more consecutive years."""
    return peers.find_roic_streaks(
        _build_positive_capital_panel(open_dataset(spark, data_dir))
    )


def point_in_time_roic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily price to the latest ROIC published before that date."""
    inputs = _load_study_inputs(spark, data_dir)
    return backtest.with_point_in_time_roic(
        get_valid_prices(inputs.quotes), _get_published_roic(inputs)
    )


def roic_portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest quintile portfolios sorted on published ROIC and rebalanced monthly."""
    inputs = _load_study_inputs(spark, data_dir)
    return backtest.backtest_portfolios(
        build_monthly_bars(inputs.quotes), _get_published_roic(inputs)
    )


def post_filing_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ROIC value with the maximum drawdown in the year after its filing."""
    inputs = _load_study_inputs(spark, data_dir)
    return backtest.post_filing_drawdown(
        get_valid_prices(inputs.quotes), _get_published_roic(inputs)
    )


def filing_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily abnormal returns around filings, grouped by whether ROIC rose."""
    dataset = open_dataset(spark, data_dir)
    roic_changes = events.compute_roic_changes(
        _build_positive_capital_panel(dataset), dataset["filings"]
    )
    return events.compute_abnormal_returns(
        roic_changes, daily_returns(dataset.prices, spikes=False)
    )


def delisting_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of companies in each ROIC quintile that remain listed over time."""
    dataset = open_dataset(spark, data_dir)
    prices = get_valid_prices(dataset.prices)
    return survival.estimate_listing_survival(
        _build_positive_capital_panel(dataset), dataset["filings"], prices
    )
