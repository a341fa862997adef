"""Change detection for the company catalog, profiles, statements and prices."""

from pyspark.sql import DataFrame

from tallyvane.operators.runs import find_value_runs
from tallyvane.prices.quotes import replace_nan_with_null
from tallyvane.sources.schemas import LINE_KEY, PRICE_KEY
from tallyvane.universe.tickers import get_first_listings


def diff_catalogs(stored: DataFrame, downloaded: DataFrame) -> DataFrame:
    """Return additions, removals and renames between the stored and downloaded catalogs."""
    old = get_first_listings(stored).selectExpr(
        "company_id", "struct(ticker, company_name) as old"
    )
    new = downloaded.selectExpr("company_id", "struct(ticker, company_name) as new")
    change_kind_expr = """
        case
            when old is null then 'added'
            when new is null then 'removed'
            when old.ticker is distinct from new.ticker then 'ticker_changed'
            else 'name_changed'
        end as change_kind"""
    return (
        old.join(new, "company_id", "full")
        .filter("old is distinct from new")
        .selectExpr(
            "company_id",
            change_kind_expr,
            "old.ticker as old_ticker",
            "new.ticker as new_ticker",
            "old.company_name as old_name",
            "new.company_name as new_name",
        )
    )


def build_profile_history(companies: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each company's ticker, name and sector."""
    tracked_cols = ["ticker", "company_name", "sector_name"]
    snapshots = companies.select("company_id", "loaded_at", *tracked_cols).distinct()
    return find_value_runs(
        snapshots, ["company_id"], "loaded_at", tracked_cols
    ).selectExpr(
        "company_id",
        "cast(run_no as int) as version_no",
        "current.*",
        "loaded_at as valid_from",
        "next_start as valid_to",
    )


def find_restatements(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the stored values that merging the staged lines would change."""
    old = stored.selectExpr(*LINE_KEY, "value_chosen as old_value")
    new = staged.selectExpr(*LINE_KEY, "value_chosen as new_value", "source_seq")
    return (
        old.join(new, LINE_KEY)
        .filter("old_value is distinct from new_value")
        .selectExpr(
            *LINE_KEY,
            "old_value",
            "new_value",
            "new_value - old_value as value_change",
            "source_seq",
        )
    )


def find_price_revisions(quotes: DataFrame) -> DataFrame:
    """Return every quote that changed a previously received close or split coefficient."""
    runs = find_value_runs(
        replace_nan_with_null(quotes), PRICE_KEY, "seq", ["close_adj", "split_coef"]
    )
    return runs.filter("run_no > 1").selectExpr(
        "seq",
        *PRICE_KEY,
        "run_no - 1 as revision_no",
        "previous.close_adj as old_close",
        "current.close_adj as new_close",
        "previous.split_coef as old_split",
        "current.split_coef as new_split",
    )
