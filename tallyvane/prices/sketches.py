"""Single-pass, market-wide summaries built from mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5_000
# 2**14 HyperLogLog registers give a distinct count with a standard error of 0.8%.
_LOG2_REGISTERS = 14


def estimate_return_quantiles(
    returns: DataFrame, probabilities: Sequence[float] = (0.01, 0.05, 0.5, 0.95, 0.99)
) -> DataFrame:
    """Estimate quantiles of each year's daily returns, by default the median and tails."""
    probability_array = F.lit(list(probabilities))
    yearly_quantiles = returns.groupBy(F.year("price_date").alias("price_year")).agg(
        F.count("*").alias("observations"),
        probability_array.alias("probability"),
        F.percentile_approx(
            "daily_return", probability_array, _QUANTILE_ACCURACY
        ).alias("estimate"),
    )
    return yearly_quantiles.select(
        "price_year", "observations", F.inline(F.arrays_zip("probability", "estimate"))
    ).select("price_year", "probability", "observations", "estimate")


def estimate_price_coverage(quotes: DataFrame) -> DataFrame:
    """Estimate distinct companies and company-days per month, per year and overall.

    Only monthly sketches are built from the quotes; coarser grains merge those sketches.
    """
    monthly_sketches = quotes.groupBy(
        F.trunc("price_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("quotes"),
        F.hll_sketch_agg("company_id", _LOG2_REGISTERS).alias("companies"),
        F.hll_sketch_agg(F.xxhash64("company_id", "price_date"), _LOG2_REGISTERS).alias(
            "days"
        ),
    )
    period_sketches = monthly_sketches.selectExpr(
        "stack(3, 'month', month_start, 'year', trunc(month_start, 'year'), 'all', null)"
        " as (grain, period_start)",
        "quotes",
        "companies",
        "days",
    )
    return period_sketches.groupBy("grain", "period_start").agg(
        F.sum("quotes").alias("quote_count"),
        F.hll_sketch_estimate(F.hll_union_agg("companies")).alias("companies_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("days")).alias("company_days_estimate"),
    )


def get_top_companies_by_quote_count(quotes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` companies ranked by quote count.

    The counts are exact. With map-side aggregation a frequent-items sketch would save little,
    and it would return nothing when quotes are evenly distributed.
    """
    counts = quotes.groupBy("company_id").count()
    top_companies = counts.orderBy(F.desc("count"), "company_id").limit(top_n)
    sorted_counts = F.sort_array(
        F.collect_list(F.struct(-F.col("count"), "company_id", "count"))
    )
    return (
        top_companies.agg(sorted_counts.alias("leaders"))
        .select(F.posexplode("leaders").alias("place", "leader"))
        .select(
            (F.col("place") + 1).alias("busy_rank"),
            "leader.company_id",
            F.col("leader.count").alias("quotes_estimate"),
            quotes.agg(F.count("*")).scalar().alias("total_quotes"),
        )
    )
