"""Data coverage metrics per table and per company."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane.operators.union import union_by_name
from tallyvane.prices.calendar import build_quote_day_bitmaps
from tallyvane.sources.schemas import COMPANY_YEAR


def get_table_shapes(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each named relation."""
    return union_by_name(
        df.agg(
            F.lit(name).alias("relation_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for name, df in relations.items()
    )


def compute_company_coverage(
    catalog: DataFrame,
    companies: DataFrame,
    lines: DataFrame,
    filings: DataFrame,
    quotes: DataFrame,
) -> DataFrame:
    """Summarise per-table coverage for every company that appears in any input table."""
    statement_years = lines.groupBy(*COMPANY_YEAR).agg(
        F.expr("any(period_type = 'fy' and statement_type = 'bs')").alias("has_bs"),
        F.expr("any(period_type = 'fy' and statement_type = 'pl')").alias("has_pl"),
    )
    filing_years = filings.groupBy(*COMPANY_YEAR).agg(
        (F.count("filing_date") > 0).alias("filed")
    )
    coverage_records = union_by_name(
        [
            catalog.selectExpr("company_id", "true as listed"),
            companies.selectExpr("company_id", "true as profiled"),
            statement_years,
            filing_years,
            build_quote_day_bitmaps(quotes),
        ]
    )
    return coverage_records.groupBy("company_id").agg(
        (F.count("listed") > 0).alias("in_catalog"),
        (F.count("profiled") > 0).alias("has_profile"),
        F.count_if("has_bs").alias("bs_years"),
        F.count_if("has_pl").alias("pl_years"),
        F.count_if("filed").alias("filing_years"),
        F.expr("coalesce(sum(bit_count(days)), 0)").alias("price_days"),
        F.min("first_day").alias("first_price_date"),
        F.max("last_day").alias("last_price_date"),
    )
