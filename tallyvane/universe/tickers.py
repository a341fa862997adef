"""Map between tickers and companies. Matching is exact, and null tickers never match."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane.operators.components import connected_components
from tallyvane.operators.dedup import keep_earliest
from tallyvane.operators.skew import skew_join
from tallyvane.universe.companies import distinct_companies


def get_first_listings(catalog: DataFrame) -> DataFrame:
    """Return the first catalog row for each company."""
    return keep_earliest(catalog, ["company_id"], ["catalog_pos"])


def with_ticker(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the ticker from the company's first listing, or null if it has none."""
    tickers = get_first_listings(catalog).select("company_id", "ticker")
    return skew_join(df, tickers, ["company_id"], "left")


def get_distinct_listings(df: DataFrame) -> DataFrame:
    """Return distinct (ticker, company_id) pairs, excluding null tickers."""
    return df.filter("ticker is not null").select("ticker", "company_id").distinct()


def find_companies_by_tickers(
    catalog: DataFrame, tickers: DataFrame | Iterable[str]
) -> DataFrame:
    """Return the IDs of all companies listed under any of the tickers, ignoring unknown tickers."""
    if isinstance(tickers, DataFrame):
        requested = tickers.select("ticker").distinct()
        return distinct_companies(
            skew_join(
                get_distinct_listings(catalog), requested, ["ticker"], "left_semi"
            )
        )
    return distinct_companies(catalog.filter(F.col("ticker").isin(list(tickers))))


def resolve_watchlist_members(watchlists: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the companies on each watchlist with the number of matching tickers for each."""
    entries = watchlists.select("list_id", "ticker").distinct()
    return (
        entries.join(get_distinct_listings(catalog), "ticker")
        .groupBy("list_id", "company_id")
        .agg(F.count("*").alias("matched_tickers"))
    )


def build_identity_groups(catalog: DataFrame, companies: DataFrame) -> DataFrame:
    """Group companies into connected components by shared or reused tickers.

    The group ID is the smallest company ID in the component. For each ticker, companies are linked
    only to the one with the smallest ID, so n companies produce n edges rather than n squared.
    """
    all_listings = catalog.select("company_id", "ticker").union(
        companies.select("company_id", "ticker")
    )
    valid_listings = get_distinct_listings(all_listings).filter("ticker != ''")
    shared_tickers = (
        valid_listings.groupBy("ticker")
        .agg(F.min("company_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = skew_join(valid_listings, shared_tickers, ["ticker"])
    components = connected_components(edges, "company_id", "first_holder")
    company_groups = components.toDF("company_id", "group_id")
    group_sizes = company_groups.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return (
        distinct_companies(all_listings)
        .join(company_groups, "company_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "company_id"))
        .transform(skew_join, group_sizes, ["group_id"], "left")
        .fillna({"group_size": 1})
    )
