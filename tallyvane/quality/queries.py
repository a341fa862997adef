"""Data quality queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyvane.feeds.companies import get_landed_catalog
from tallyvane.feeds.formats import CATALOG, STATEMENT
from tallyvane.feeds.responses import validate_responses
from tallyvane.feeds.statements import get_landed_lines, fill_nulls_with_zero
from tallyvane.quality import changes, columns, coverage, prices, responses, statements
from tallyvane.research.views import read_relation
from tallyvane.sources.loaded import open_dataset, open_warehouse
from tallyvane.statements.roic import ROIC_METRICS

_COMPANY_TABLES = ["ticker_catalog", "companies", "statement_lines", "filings"]
_PROFILED_RELATIONS = (
    *_COMPANY_TABLES,
    "price_quotes",
    *ROIC_METRICS,
    "price_at_filing",
)


def response_rejects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write invalid responses from all feeds to the rejects table and return them."""
    dataset = open_dataset(spark, data_dir)
    rejects_table = open_warehouse(dataset, warehouse_dir).rejects
    rejects_table.overwrite(responses.response_rejects(dataset))
    return rejects_table.read().drop("body")


def payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields observed in response payloads and their frequencies."""
    return responses.payload_fields(open_dataset(spark, data_dir))


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the newly downloaded company catalog with the stored one."""
    dataset = open_dataset(spark, data_dir)
    downloaded = get_landed_catalog(
        validate_responses(dataset.landed(CATALOG.table), CATALOG)
    )
    return changes.diff_catalogs(dataset["ticker_catalog"], downloaded)


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each company's ticker, name and sector."""
    return changes.build_profile_history(open_dataset(spark, data_dir)["companies"])


def statement_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored statement values that the landed responses would change."""
    dataset = open_dataset(spark, data_dir)
    staged = fill_nulls_with_zero(
        get_landed_lines(validate_responses(dataset.landed(STATEMENT.table), STATEMENT))
    )
    return changes.find_restatements(dataset["statement_lines"], staged)


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of the price table."""
    return changes.find_price_revisions(open_dataset(spark, data_dir)["price_quotes"])


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing date ranges within each company's price history, for backfilling."""
    return prices.price_gaps(open_dataset(spark, data_dir).prices)


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return isolated outlier closes that would distort returns."""
    return prices.find_price_spikes(open_dataset(spark, data_dir).prices)


def subtotal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subtotals that do not equal the sum of their child lines."""
    return statements.find_subtotal_mismatches(
        open_dataset(spark, data_dir)["statement_lines"]
    )


def line_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute every total from its leaf lines, at any hierarchy depth."""
    return statements.roll_up_line_hierarchy(
        open_dataset(spark, data_dir)["statement_lines"]
    )


def company_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise data coverage per company, to explain exclusions from the study."""
    dataset = open_dataset(spark, data_dir)
    return coverage.compute_company_coverage(
        *[dataset[name] for name in _COMPANY_TABLES], dataset.prices
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts of the stored tables and metric views, as a post-load check."""
    dataset = open_dataset(spark, data_dir)
    names = [*_COMPANY_TABLES, "price_quotes", *ROIC_METRICS]
    return coverage.get_table_shapes(
        {name: read_relation(dataset, name) for name in names}
    )


def column_profile(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = _PROFILED_RELATIONS
) -> DataFrame:
    """Return missing, zero and distinct counts and value ranges for each table or view column."""
    dataset = open_dataset(spark, data_dir)
    return columns.profile_columns(
        {name: read_relation(dataset, name) for name in tables}
    )
