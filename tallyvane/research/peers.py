"""ROIC comparisons across peers and time: sector summaries, leaders, persistence and watchlists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.operators.ranking import median_by_position, with_position
from tallyvane.operators.skew import skew_join
from tallyvane.research.relation import with_roic_quintile
from tallyvane.sources.schemas import COMPANY_YEAR
from tallyvane.statements.roic import company_history_window
from tallyvane.universe.companies import get_latest_profiles


def with_sector(panel: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``sector_name`` from each company's latest profile to the panel."""
    return panel.join(
        get_latest_profiles(companies, "sector_name"), "company_id", "left"
    )


def summarize_sectors(panel: DataFrame) -> DataFrame:
    """Compute pooled and median ROIC at the sector-year, sector, year and market grains."""
    group_cols = ["grain", "sector_name", "fiscal_year"]
    stack_expr = """
        stack(4,
            'sector_year', sector_name, fiscal_year,
            'sector', sector_name, null,
            'year', null, fiscal_year,
            'market', null, null
        ) as (grain, sector_name, fiscal_year)"""
    stacked = panel.selectExpr(
        stack_expr, "company_id", "avg_invested_capital", "ebit", "roic"
    )
    return (
        with_position(stacked, group_cols, ["roic"])
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("observations"),
            F.count_distinct("company_id").alias("company_count"),
            (F.sum("ebit") / F.sum("avg_invested_capital")).alias("pooled_roic"),
            median_by_position("roic").alias("median_roic"),
        )
    )


def get_sector_leaders(panel: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top companies by ROIC per sector and year, with the peer count and median."""
    group_cols = ["sector_name", "fiscal_year"]
    ranked = with_position(
        panel.select(*group_cols, "company_id", "ticker", "roic"),
        group_cols,
        [F.desc("roic"), "company_id"],
    )
    peer_medians = ranked.groupBy(*group_cols).agg(
        median_by_position("roic").alias("peer_median")
    )
    return skew_join(
        ranked.filter(F.col("position") < top_n), peer_medians, group_cols
    ).selectExpr(
        *group_cols,
        "cast(position + 1 as int) as roic_rank",
        "company_id",
        "ticker",
        "roic",
        "group_size as peer_count",
        "peer_median",
    )


def compute_quintile_transitions(
    panel: DataFrame, years_ahead: Sequence[int] = (1, 3, 5)
) -> DataFrame:
    """Compute the ROIC quintile transition matrix; quintile 0 means absent in the target year.

    Transitions that would end after the panel's last year cannot be observed and are excluded.
    """
    quintiles = scratch.checkpoint(
        with_roic_quintile(panel.select(*COMPANY_YEAR, "roic"))
    )
    last_year = quintiles.agg(F.max("fiscal_year")).scalar()
    transitions = (
        quintiles.withColumn("years_ahead", F.explode(F.lit(list(years_ahead))))
        .selectExpr(
            "company_id",
            "fiscal_year + years_ahead as fiscal_year",
            "years_ahead",
            "quintile as from_quintile",
        )
        .filter(F.col("fiscal_year") <= last_year)
        .join(quintiles, COMPANY_YEAR, "left")
        .groupBy(
            "years_ahead",
            "from_quintile",
            F.expr("coalesce(quintile, 0) as to_quintile"),
        )
        .agg(F.count("*").alias("moves"))
    )
    from_quintile_window = Window.partitionBy("years_ahead", "from_quintile")
    return transitions.withColumn(
        "share", F.col("moves") / F.sum("moves").over(from_quintile_window)
    )


def find_roic_streaks(
    panel: DataFrame, min_roic: float = 0.15, min_years: int = 3
) -> DataFrame:
    """Find streaks of consecutive years with ROIC >= ``min_roic``. A missing year ends a streak."""
    # Gaps and islands: fiscal year minus row number is constant within a streak.
    streak_id = F.col("fiscal_year") - F.row_number().over(company_history_window())
    return (
        panel.filter(F.col("roic") >= min_roic)
        .withColumn("run", streak_id)
        .groupBy("company_id", "run")
        .agg(
            F.min("fiscal_year").alias("first_year"),
            F.max("fiscal_year").alias("last_year"),
            F.count("*").cast("int").alias("streak_years"),
            F.min("roic").alias("min_roic"),
            F.avg("roic").alias("mean_roic"),
        )
        .filter(F.col("streak_years") >= min_years)
        .drop("run")
    )


def rank_study_by_watchlist(members: DataFrame, study: DataFrame) -> DataFrame:
    """Rank study rows by ROIC within each watchlist. The study is computed once for all lists."""
    joined = skew_join(
        members.select("list_id", "company_id"),
        study.select(*COMPANY_YEAR, "ticker", "roic", "pct_change_fwd"),
        ["company_id"],
    )
    ranked = with_position(joined, ["list_id"], [F.desc("roic"), *COMPANY_YEAR])
    return ranked.selectExpr(*joined.columns, "position + 1 as roic_rank")
