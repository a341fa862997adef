"""Select and filter companies using the stored profiles."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane.operators import skew
from tallyvane.operators.dedup import keep_latest

# Sector to study when the caller does not specify one.
DEFAULT_SECTOR = "Oil & Gas - E&P"

# A DataFrame with a company_id column, a small collection of IDs, or None for all companies.
Companies = DataFrame | Collection[int] | None


def company_ids(df: DataFrame) -> DataFrame:
    """Return the company ID of every row, including duplicates."""
    return df.select(F.col("company_id").cast("bigint"))


def distinct_companies(df: DataFrame) -> DataFrame:
    """Return the distinct company IDs."""
    return company_ids(df).distinct()


def filter_profiles_by_sector(companies: DataFrame, sector: str | None) -> DataFrame:
    """Return profiles that match the sector exactly. None matches a null sector."""
    sector_col = F.col("sector_name")
    return companies.filter(
        sector_col.isNull() if sector is None else sector_col == sector
    )


def get_sector_members(companies: DataFrame, sector: str | None) -> DataFrame:
    """Return the IDs of companies with a current or historical profile in the sector."""
    return distinct_companies(filter_profiles_by_sector(companies, sector))


def get_latest_profiles(companies: DataFrame, *columns: str) -> DataFrame:
    """Return each company's ID and the given columns from its most recently loaded profile."""
    profiles = companies.select(
        "company_id", *columns, F.col("loaded_at").alias("_order")
    )
    return keep_latest(profiles, ["company_id"], ["_order"]).drop("_order")


def filter_by_companies(df: DataFrame, companies: Companies) -> DataFrame:
    """Filter to the given companies. Duplicate IDs in ``companies`` do not duplicate rows."""
    if companies is None:
        return df
    if isinstance(companies, DataFrame):
        return skew.skew_join(
            df, distinct_companies(companies), ["company_id"], "left_semi"
        )
    return df.filter(F.col("company_id").isin(list(companies)))


class CompanyFilter:
    """Two-stage :func:`filter_by_companies` for tables too expensive to shuffle in raw form.

    Call both methods. :meth:`at_scan` filters when the company set is small enough to broadcast.
    Otherwise, :meth:`afterwards` filters once the rows have been parsed or aggregated.
    """

    def __init__(self, companies: Companies):
        is_dataframe = isinstance(companies, DataFrame)
        self._companies = distinct_companies(companies) if is_dataframe else companies
        self._are_few = not is_dataframe or skew.has_at_most(
            self._companies, skew.MAX_BROADCAST_KEYS
        )

    def at_scan(self, df: DataFrame) -> DataFrame:
        """Apply the company filter if it does not require a shuffle."""
        if not self._are_few:
            return df
        if isinstance(self._companies, DataFrame):
            filtered_df = df.join(
                F.broadcast(self._companies), "company_id", "left_semi"
            )
            return filtered_df.select(*df.columns)
        return filter_by_companies(df, self._companies)

    def afterwards(self, df: DataFrame) -> DataFrame:
        """Apply the company filter if :meth:`at_scan` skipped it."""
        return df if self._are_few else filter_by_companies(df, self._companies)
