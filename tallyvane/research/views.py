"""SQL access to the stored tables and the research views."""

import threading
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from tallyvane.prices.filings import price_at_filing
from tallyvane.sources.dataset import Dataset
from tallyvane.sources.schemas import LANDED, STORED
from tallyvane.statements.metrics import build_metric_view
from tallyvane.statements.roic import ROIC_METRICS

VIEWS = (*STORED, *ROIC_METRICS, "price_at_filing")
RELATIONS = (*LANDED, *VIEWS)
# Temp views are session-scoped, so calls on different datasets must resolve them under a lock.
_TEMP_VIEW_LOCK = threading.Lock()

SECTOR_TOTALS_SQL = """
    SELECT sector_name, fiscal_year, count(*) AS company_count,
           sum(invested_capital) AS total_invested_capital, sum(ebit) AS total_ebit
    FROM invested_capital
    JOIN ebit USING (company_id, fiscal_year)
    JOIN price_at_filing USING (company_id, fiscal_year)
    WHERE fiscal_year BETWEEN ? AND ?
    GROUP BY sector_name, fiscal_year
"""


def read_relation(dataset: Dataset, name: str) -> DataFrame:
    """Read a research view, or a full input table with all its stored columns, by name."""
    if name in ROIC_METRICS:
        return build_metric_view(
            dataset["statement_lines"],
            dataset["line_weights"],
            dataset["companies"],
            name,
        )
    if name == "price_at_filing":
        return price_at_filing(dataset["filings"], dataset.prices, dataset["companies"])
    if name not in RELATIONS:
        raise ValueError(
            f"no table or view is called {name!r}; there are {', '.join(RELATIONS)}"
        )
    return dataset.as_stored(name)


def register_views(dataset: Dataset) -> None:
    """Register the stored tables and research views as temp views.

    A view whose source files are missing is dropped, so it cannot resolve to a previous dataset.
    """
    for name in VIEWS:
        try:
            read_relation(dataset, name).createOrReplaceTempView(name)
        except FileNotFoundError:
            dataset.spark.catalog.dropTempView(name)


def run_sql(
    dataset: Dataset, query: str, parameters: Mapping[str, Any] | Sequence = ()
) -> DataFrame:
    """Run SQL over the views. Parameters are bound to ``:name`` or ``?``, not interpolated."""
    sql_args = dict(parameters) if isinstance(parameters, Mapping) else list(parameters)
    with _TEMP_VIEW_LOCK:
        register_views(dataset)
        return dataset.spark.sql(query, args=sql_args)
