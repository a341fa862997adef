"""Queries over the stored statements: metric views, ROIC and its intermediate steps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyvane.sources.dataset import Dataset
from tallyvane.sources.loaded import open_dataset
from tallyvane.sources.schemas import COMPANY_YEAR
from tallyvane.statements import reshape, roic
from tallyvane.statements.metrics import compute_annual_metrics, build_metric_view
from tallyvane.universe.companies import Companies


def _load_metric_view(dataset: Dataset, metric: str) -> DataFrame:
    return build_metric_view(
        dataset["statement_lines"],
        dataset["line_weights"],
        dataset["companies"],
        metric,
    )


def _load_capital_and_ebit_views(dataset: Dataset) -> list[DataFrame]:
    return [
        _load_metric_view(dataset, metric).drop("lines_used")
        for metric in roic.ROIC_METRICS
    ]


def invested_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's annual invested capital."""
    return _load_metric_view(open_dataset(spark, data_dir), "invested_capital")


def ebit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's annual earnings before interest and tax (EBIT)."""
    return _load_metric_view(open_dataset(spark, data_dir), "ebit")


def debt_and_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leverage (net debt / EBIT) and cash conversion (free cash flow / EBIT)."""
    dataset = open_dataset(spark, data_dir)
    metric_names = ["ebit", "net_debt", "free_cash_flow"]
    return compute_annual_metrics(
        dataset["statement_lines"], dataset["line_weights"], metric_names
    ).selectExpr(
        *COMPANY_YEAR,
        *metric_names,
        "if(ebit > 0, net_debt / ebit, null) as debt_to_ebit",
        "if(ebit > 0, free_cash_flow / ebit, null) as cash_conversion",
    )


def roic_panel(
    spark: SparkSession, data_dir: str, company_ids: Companies = None
) -> DataFrame:
    """Return ROIC per company and fiscal year, optionally filtered to ``company_ids``."""
    dataset = open_dataset(spark, data_dir)
    return roic.roic_panel(
        dataset["statement_lines"],
        dataset["line_weights"],
        dataset["companies"],
        company_ids,
    )


def sort_company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invested capital partitioned by company and sorted by year, without a global sort."""
    capital = invested_capital(spark, data_dir)
    return capital.repartition("company_id").sortWithinPartitions(*COMPANY_YEAR)


def avg_invested_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invested capital with its two-year average, which is null in a company's first year."""
    return roic.with_average_capital(
        invested_capital(spark, data_dir).drop("lines_used")
    )


def join_capital_ebit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company-years that have both invested capital and EBIT."""
    return roic.join_on_shared_columns(
        *_load_capital_and_ebit_views(open_dataset(spark, data_dir))
    )


def roic_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ROIC before incomplete years are dropped, to show why the panel excludes a year."""
    dataset = open_dataset(spark, data_dir)
    metrics = compute_annual_metrics(
        dataset["statement_lines"], dataset["line_weights"], roic.ROIC_METRICS
    )
    return roic.build_roic_candidates(metrics, dataset["companies"]).select(
        *roic.PANEL_COLUMNS
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROIC from the capital and EBIT views, dropping years with missing values."""
    panel = roic.build_panel_from_views(
        *_load_capital_and_ebit_views(open_dataset(spark, data_dir))
    )
    return panel.select(*roic.PANEL_COLUMNS)


def roic_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose ROIC into margin times capital turnover, and compute incremental ROIC."""
    dataset = open_dataset(spark, data_dir)
    components = roic.decompose_roic(
        dataset["statement_lines"], dataset["line_weights"], dataset["companies"]
    )
    return components.select(
        *COMPANY_YEAR, "roic", "revenue", "margin", "turnover", "incremental_roic"
    )


def pivot_statements(
    spark: SparkSession,
    data_dir: str,
    statement_type: str = "bs",
    items: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot one statement type to a column per line item. Defaults to full balance sheets."""
    if items is None and statement_type != "bs":
        raise ValueError(
            f"name the items to take from statements of type {statement_type}"
        )
    lines = open_dataset(spark, data_dir)["statement_lines"]
    return reshape.pivot_statements(
        lines, statement_type, items or reshape.BALANCE_SHEET_ITEMS
    )


def common_size_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise key line items by assets or revenue to compare companies of different sizes."""
    return reshape.common_size_statements(
        open_dataset(spark, data_dir)["statement_lines"]
    )


def trailing_year_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing twelve-month income statement lines, reconciled with the annual report."""
    return reshape.trailing_year_lines(open_dataset(spark, data_dir)["statement_lines"])
