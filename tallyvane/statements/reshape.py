"""Reshape statement lines into pivoted, common-size and trailing twelve-month (TTM) views."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyvane.functions.numeric import clip
from tallyvane.operators.dedup import keep_latest
from tallyvane.sources.schemas import COMPANY_YEAR
from tallyvane.statements.metrics import filter_annual_lines

# The standardised names of the balance-sheet items, in statement order.
BALANCE_SHEET_ITEMS = (
    "Cash",
    "Receivables",
    "Inventory",
    "Current Assets",
    "Plant and Equipment",
    "Intangibles",
    "Long-Term Assets",
    "Total Assets",
    "Payables",
    "Short-Term Debt",
    "Long-Term Debt",
    "Total Liabilities",
    "Equity",
    "Liabilities and Equity",
)

# Common-size ratios: the denominator for each statement type and the numerator for each ratio.
SIZE_ITEMS = {"bs": "Total Assets", "pl": "Revenue"}
SHARES = {
    "cash_share": ("bs", "Cash"),
    "receivables_share": ("bs", "Receivables"),
    "inventory_share": ("bs", "Inventory"),
    "plant_share": ("bs", "Plant and Equipment"),
    "intangibles_share": ("bs", "Intangibles"),
    "debt_share": ("bs", "Long-Term Debt"),
    "cost_share": ("pl", "Cost of Sales"),
    "admin_share": ("pl", "Selling and Admin"),
    "research_share": ("pl", "Research"),
}

_QUARTERS = ["Q1", "Q2", "Q3", "Q4"]


def pivot_statements(
    lines: DataFrame,
    statement_type: str = "bs",
    items: Sequence[str] = BALANCE_SHEET_ITEMS,
) -> DataFrame:
    """Pivot lines to one row per statement and one snake_case column per item.

    If several lines share an item name, the maximum value is used.
    """
    agg_exprs = [
        _line_item_amount(statement_type, item).alias(re.sub(r"\W+", "_", item.lower()))
        for item in items
    ]
    statements = lines.filter(F.col("statement_type") == statement_type)
    return statements.groupBy(*COMPANY_YEAR, "period_type").agg(*agg_exprs)


def common_size_statements(lines: DataFrame) -> DataFrame:
    """Express key line items as shares of total assets or revenue, clipped to [-1, 1].

    Only years where both total assets and revenue are positive are returned.
    """
    item_names = [*SIZE_ITEMS.values(), *[item for _, item in SHARES.values()]]
    amounts = (
        filter_annual_lines(lines)
        .filter(
            F.col("statement_type").isin(*SIZE_ITEMS)
            & F.col("standardised_name").isin(item_names)
        )
        .groupBy(*COMPANY_YEAR)
        .agg(
            *[
                _line_item_amount(kind, item).alias(f"{kind}_size")
                for kind, item in SIZE_ITEMS.items()
            ],
            *[
                _line_item_amount(kind, item).alias(share)
                for share, (kind, item) in SHARES.items()
            ],
        )
    )
    share_exprs = [
        clip(F.expr(f"coalesce({share}, 0) / {kind}_size"), -1.0, 1.0).alias(share)
        for share, (kind, _) in SHARES.items()
    ]
    return amounts.filter("bs_size > 0 and pl_size > 0").select(
        *COMPANY_YEAR, *share_exprs
    )


def get_latest_common_size_statements(lines: DataFrame) -> DataFrame:
    """Return each company's most recent common-size statement."""
    return keep_latest(common_size_statements(lines), ["company_id"], ["fiscal_year"])


def trailing_year_lines(lines: DataFrame) -> DataFrame:
    """Sum income statement lines over a rolling window of four consecutive quarters.

    For Q4 rows, ``annual_gap`` is the reported annual value minus the trailing sum.
    """
    value = F.expr("coalesce(value_chosen, 0)")

    def get_period_value(period: str) -> Column:
        return F.max(F.when(F.col("period_type") == period, value))

    quarterly_lines = (
        lines.filter(
            (F.col("statement_type") == "pl")
            & F.col("period_type").isin("fy", *_QUARTERS)
        )
        .groupBy("company_id", "tid", "fiscal_year")
        .agg(
            F.array(*map(get_period_value, _QUARTERS)).alias("values"),
            get_period_value("fy").alias("annual"),
        )
        .selectExpr(*COMPANY_YEAR, "tid", "annual", "posexplode(values) as (q, value)")
        .filter("value is not null")
    )
    ttm_window = (
        Window.partitionBy("company_id", "tid")
        .orderBy(F.expr("fiscal_year * 4L + q"))
        .rangeBetween(-3, Window.currentRow)
    )
    return (
        quarterly_lines.withColumn("trailing_value", F.sum("value").over(ttm_window))
        .withColumn("found", F.count("*").over(ttm_window))
        .filter("found = 4")
        .selectExpr(
            "company_id",
            "tid",
            "fiscal_year",
            "q + 1 as fiscal_quarter",
            "trailing_value",
            "if(q = 3, annual - trailing_value, null) as annual_gap",
        )
    )


def _line_item_amount(statement_type: str, item: str) -> Column:
    is_item = (F.col("statement_type") == statement_type) & (
        F.col("standardised_name") == item
    )
    return F.max(F.when(is_item, F.col("value_chosen")))
