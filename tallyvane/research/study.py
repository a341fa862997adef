"""The core ROIC study: yearly ROIC joined to the share-price returns after its publication.

Step order is part of the study's definition. Returns are computed over the years that have both
a ROIC and a filing price, and screens are applied last, so a screened-out year's price is still
used in the forward returns of earlier years.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.functions.numeric import safe_divide
from tallyvane.prices.filings import price_at_filing
from tallyvane.quality.coverage import get_table_shapes
from tallyvane.sources.dataset import Dataset
from tallyvane.sources.schemas import COMPANY_YEAR
from tallyvane.statements.metrics import compute_annual_metrics, build_view_from_metrics
from tallyvane.statements.roic import (
    ROIC_METRICS,
    company_history_window,
    roic_panel,
    compute_yearly_roic,
)
from tallyvane.universe.companies import Companies, CompanyFilter

PRICED_COLUMNS = [
    "company_id",
    "ticker",
    "sector_name",
    "fiscal_year",
    "filing_date",
    "invested_capital",
    "avg_invested_capital",
    "ebit",
    "roic",
    "close_adj_at_filing_date",
]

# The (start, end) row offsets of each forward return. The third deliberately starts one row
# ahead; use forward_return(0, 3) for the return over all three periods.
FORWARD_RETURNS = {
    "pct_change_fwd": (0, 1),
    "pct_change_fwd2": (0, 2),
    "pct_change_fwd3": (1, 3),
}


@dataclass(frozen=True)
class StudyInputs:
    """The study's five input tables."""

    lines: DataFrame
    weights: DataFrame
    companies: DataFrame
    filings: DataFrame
    quotes: DataFrame

    @classmethod
    def stored(cls, dataset: Dataset) -> "StudyInputs":
        """Load the inputs from a dataset's stored tables."""
        table_names = ["statement_lines", "line_weights", "companies", "filings"]
        return cls(*[dataset[name] for name in table_names], dataset.prices)

    def of(self, universe: Companies) -> "StudyInputs":
        """Return inputs that restrict the study to the given companies.

        Filtering the filings is enough for correctness; pruning the large tables is an optimization.
        """
        company_filter = CompanyFilter(universe)
        return replace(
            self,
            filings=company_filter.afterwards(company_filter.at_scan(self.filings)),
            lines=company_filter.at_scan(self.lines),
            quotes=company_filter.at_scan(self.quotes),
        )

    def metrics(self) -> DataFrame:
        """Compute invested capital and EBIT per company and fiscal year."""
        return compute_annual_metrics(self.lines, self.weights, ROIC_METRICS)

    def panel(self) -> DataFrame:
        """Compute ROIC per company and fiscal year."""
        return roic_panel(self.lines, self.weights, self.companies)

    def filing_prices(self) -> DataFrame:
        """Return the share price at each annual report's filing date."""
        return price_at_filing(self.filings, self.quotes, self.companies)


@dataclass(frozen=True)
class Screens:
    """Inclusive thresholds for filtering outliers from the study."""

    roic_min: float = -1.0
    roic_max: float = 2.0
    return_cap: float = 2.0

    def roic_in_band(self) -> Column:
        """Return a predicate for ROIC between ``roic_min`` and ``roic_max``."""
        return F.col("roic").between(self.roic_min, self.roic_max)

    def return_within_cap(self) -> Column:
        """Return a predicate for next-period returns up to ``return_cap``; nulls do not pass."""
        return F.col("pct_change_fwd") <= self.return_cap

    def apply(self, df: DataFrame) -> DataFrame:
        """Keep the rows that pass the capital, ROIC band and return cap screens."""
        return df.filter(
            has_positive_capital() & self.roic_in_band() & self.return_within_cap()
        )


class StudyRun(NamedTuple):
    """Study rows by descending ROIC, and (rows, columns) shapes of both metrics and the result."""

    rows: DataFrame
    shapes: dict[str, tuple[int, int]]


def has_positive_capital() -> Column:
    """Return a predicate for positive capital. Negative capital gives a loss a positive ROIC."""
    return F.col("avg_invested_capital") > 0


def join_prices(panel: DataFrame, filing_prices: DataFrame) -> DataFrame:
    """Inner join the ROIC panel to filing prices on company-year, keeping the panel's ticker."""
    return panel.join(filing_prices.drop("ticker"), COMPANY_YEAR)


def with_filled_price(df: DataFrame) -> DataFrame:
    """Add ``filled_price``, the filing price forward-filled within each company."""
    last_known_price = F.last("close_adj_at_filing_date", ignorenulls=True)
    return df.withColumn(
        "filled_price", last_known_price.over(company_history_window())
    )


def forward_return(start: int, end: int) -> Column:
    """Compute the ``filled_price`` return between two offsets. Offsets count rows, not years."""
    start_price, end_price = (
        F.lead("filled_price", offset).over(company_history_window())
        for offset in (start, end)
    )
    return safe_divide(end_price, start_price) - 1


def join_metrics_with_returns(
    metrics: DataFrame, filing_prices: DataFrame
) -> DataFrame:
    """Build the unscreened study from the given metrics and filing prices.

    The ticker comes from ``filing_prices``, so company profiles are joined only once.
    """
    roic = compute_yearly_roic(metrics).filter("roic is not null")
    prices = filing_prices.filter("ticker is not null").withColumnRenamed(
        "fiscal_year", "_year"
    )
    # Both sides are partitioned by company. Keep the year out of the join key to avoid a shuffle.
    joined = roic.join(prices, "company_id").filter(
        "fiscal_year between _year and _year"
    )
    return_cols = [
        forward_return(*offsets).alias(name)
        for name, offsets in FORWARD_RETURNS.items()
    ]
    return with_filled_price(joined).select(*PRICED_COLUMNS, *return_cols)


def compute_forward_returns(inputs: StudyInputs) -> DataFrame:
    """Compute yearly ROIC with three forward returns, before screening."""
    return join_metrics_with_returns(inputs.metrics(), inputs.filing_prices())


def build_screened_study(
    inputs: StudyInputs, universe: Companies = None, screens: Screens = Screens()
) -> DataFrame:
    """Build the study for all companies in ``universe`` and apply the screens."""
    return screens.apply(compute_forward_returns(inputs.of(universe)))


def diff_studies(old: DataFrame, new: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Return the company-years added, removed, or changed in sector, ROIC or next-period return."""

    def select_with_prefix(study: DataFrame, prefix: str) -> DataFrame:
        selected = study.select(*COMPANY_YEAR, "sector_name", "roic", "pct_change_fwd")
        return selected.toDF(
            *COMPANY_YEAR, f"{prefix}_sector", f"{prefix}_roic", f"{prefix}_return"
        )

    def exceeds_tolerance(name: str) -> Column:
        old_value = F.col(f"old_{name}")
        new_value = F.col(f"new_{name}")
        return (old_value != new_value) & (F.abs(old_value - new_value) > tolerance)

    is_changed = (
        ~F.equal_null("old_sector", "new_sector")
        | exceeds_tolerance("roic")
        | exceeds_tolerance("return")
    )
    change_kind = (
        F.when(F.isnull("old_roic"), "added")
        .when(F.isnull("new_roic"), "removed")
        .when(is_changed, "changed")
    )
    value_cols = [
        f"{prefix}_{name}"
        for name in ("sector", "roic", "return")
        for prefix in ("old", "new")
    ]
    joined = select_with_prefix(old, "old").join(
        select_with_prefix(new, "new"), COMPANY_YEAR, "full"
    )
    return joined.filter(change_kind.isNotNull()).select(
        *COMPANY_YEAR, change_kind.alias("change_kind"), *value_cols
    )


def sort_by_roic_desc(df: DataFrame) -> DataFrame:
    """Sort by descending ROIC, breaking ties by company and year."""
    return df.orderBy(F.desc("roic"), *COMPANY_YEAR)


def preview_rows(df: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows, ordered by company and year."""
    return df.orderBy(*COMPANY_YEAR).limit(count)


def run_study(
    inputs: StudyInputs, universe: Companies = None, screens: Screens = Screens()
) -> StudyRun:
    """Run the study eagerly and collect the shapes of the metric views and the result."""
    metrics = scratch.checkpoint(inputs.metrics())
    unscreened = join_metrics_with_returns(metrics, inputs.of(universe).filing_prices())
    screened = scratch.checkpoint(screens.apply(unscreened))
    views = {
        name: build_view_from_metrics(metrics, inputs.companies, name)
        for name in ROIC_METRICS
    }
    shapes = get_table_shapes(views | {"study": screened}).collect()
    return StudyRun(
        sort_by_roic_desc(screened),
        {name: (num_rows, num_cols) for name, num_rows, num_cols in shapes},
    )
