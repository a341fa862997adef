"""Detect likely errors in line items: 1000x unit errors and missing values stored as zero.

A line's expected magnitude is the company's historical median for that item. With too few years of
history, it falls back to the statement's magnitude times the item's typical ratio in the sector.
Magnitudes are compared on a log10 scale.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.operators.ranking import with_position
from tallyvane.operators.skew import broadcast_if_small, skew_join
from tallyvane.sources.reports import Reports
from tallyvane.sources.schemas import LINE_KEY, STATEMENT_KEY
from tallyvane.universe.companies import get_latest_profiles

_PEER_GROUP_KEYS = ["sector_name", "statement_type", "tid"]
_MIN_HISTORY_YEARS = 3
_UNIT_ERROR_DIGITS = 3
_UNIT_ERROR_PRIOR = 0.002
# Lower bound on an item's spread in log10 units, since small samples can underestimate it.
_MIN_SPREAD = 0.1
# Pseudo-count for smoothing a peer group's empty-line rate towards the market-wide rate.
_PRIOR_LINES = 20
_MIN_MISSING_RATE = 0.005
# Even an item that is populated everywhere else can legitimately be zero.
_MAX_MISSING_PROBABILITY = 0.95


def rank_anomalies(
    lines: DataFrame,
    companies: DataFrame,
    reports: Reports,
    min_probability: float = 0.5,
) -> DataFrame:
    """Rank anomalies by descending probability and write peer baselines to the ``norms`` report."""
    magnitudes = scratch.checkpoint(_with_magnitudes(lines, companies))
    baselines = reports.write("norms", _compute_peer_baselines(magnitudes))
    # Most items are never truly zero, so the median empty-line rate estimates the missing rate.
    median_rate = F.expr("percentile(round(empty_lines / lines, 4), 0.5, lines)")
    missing_rate = max(baselines.agg(median_rate).first()[0] or 0, _MIN_MISSING_RATE)
    anomalies = scratch.checkpoint(
        skew_join(magnitudes, broadcast_if_small(baselines), _PEER_GROUP_KEYS)
        .withColumn(
            "expected", F.expr("coalesce(own_size, statement_size + usual_offset)")
        )
        .select(
            *LINE_KEY,
            "standardised_name",
            "value_chosen",
            F.expr("round(pow(10, expected))").alias("expected_magnitude"),
            F.expr("if(size is null, 'zero_filled_gap', 'unit_error')").alias(
                "suspicion"
            ),
            F.when(F.isnull("size"), _missing_value_probability(missing_rate))
            .otherwise(_unit_error_probability())
            .alias("probability"),
        )
        .filter(F.col("probability") >= min_probability)
    )
    order = [F.desc("probability"), F.desc("expected_magnitude"), *LINE_KEY]
    return with_position(anomalies, [], order).selectExpr(
        "position + 1 as anomaly_rank", *anomalies.columns
    )


def _with_magnitudes(lines: DataFrame, companies: DataFrame) -> DataFrame:
    """Add each line's log10 magnitude (null if empty), statement magnitude and company history."""
    magnitudes = lines.selectExpr(
        *LINE_KEY,
        "standardised_name",
        "value_chosen",
        "log10(abs(double(nullif(value_chosen, 0)))) as size",
    )
    # Trim the largest and smallest lines so that the mean is robust to a single unit error.
    trimmed_mean = """
        if(count(size) > 2, (sum(size) - max(size) - min(size)) / (count(size) - 2), min(size))"""
    statements = (
        magnitudes.groupBy(*STATEMENT_KEY)
        .agg(F.expr(trimmed_mean).alias("statement_size"))
        .transform(
            skew_join,
            get_latest_profiles(companies, "sector_name"),
            ["company_id"],
            "left",
        )
    )
    item_window = Window.partitionBy(
        "company_id", "statement_type", "period_type", "tid"
    )
    n_populated = F.count("size").over(item_window)
    return skew_join(magnitudes, statements, STATEMENT_KEY).withColumns(
        {
            "own_size": F.when(
                n_populated >= _MIN_HISTORY_YEARS, F.median("size").over(item_window)
            ),
            "usually_filled": (n_populated + 1) / F.count("*").over(item_window),
        }
    )


def _compute_peer_baselines(magnitudes: DataFrame) -> DataFrame:
    """Compute empty-line counts, typical magnitude and spread per sector and item."""
    # Round the magnitudes into a bounded number of bins and compute quantiles from the histogram.
    histogram = magnitudes.groupBy(
        *_PEER_GROUP_KEYS,
        F.expr("rint((size - statement_size) * 20) / 20 as offset"),
        F.expr("rint(abs(size - own_size) * 20) / 20 as drift"),
    ).count()
    offset_quantiles = F.percentile("offset", [0.16, 0.5, 0.84], F.col("count"))
    return histogram.groupBy(*_PEER_GROUP_KEYS).agg(
        F.sum("count").alias("lines"),
        F.expr("sum(if(offset is null, count, 0))").alias("empty_lines"),
        offset_quantiles[1].alias("usual_offset"),
        ((offset_quantiles[2] - offset_quantiles[0]) / 2).alias("spread_among_peers"),
        F.percentile("drift", 0.68, F.col("count")).alias("spread_over_years"),
    )


def _unit_error_probability() -> Column:
    """Return the posterior probability of a 1000x unit error, assuming heavy-tailed residuals."""
    observed_spread = F.expr(
        "if(own_size is null, spread_among_peers, spread_over_years)"
    )
    spread = F.greatest(observed_spread, F.lit(_MIN_SPREAD))
    error = F.abs(F.col("size") - F.col("expected"))

    def likelihood(residual: Column) -> Column:
        """Return the unnormalised Student's t density with four degrees of freedom."""
        return (1 + (residual / spread) ** 2 / 4) ** -2.5

    unit_error_weight = _UNIT_ERROR_PRIOR * likelihood(error - _UNIT_ERROR_DIGITS)
    return unit_error_weight / (
        unit_error_weight + (1 - _UNIT_ERROR_PRIOR) * likelihood(error)
    )


def _missing_value_probability(missing_rate: float) -> Column:
    """Score an empty line as likely missing, unless peers or the company often leave it empty."""
    peer_rate = (F.col("empty_lines") - 1 + _PRIOR_LINES * missing_rate) / (
        F.col("lines") - 1 + _PRIOR_LINES
    )
    # A peer group rate of up to twice the missing rate is treated as sampling noise.
    unexplained_fraction = (
        2 * missing_rate / F.greatest(peer_rate, F.lit(2 * missing_rate))
    )
    return _MAX_MISSING_PROBABILITY * unexplained_fraction * F.col("usually_filled")
