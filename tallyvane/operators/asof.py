"""As-of join: look up the record in effect for a key on a given date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    probe_day: str,
    fact_day: str,
    columns: Sequence[str],
) -> DataFrame:
    """Join each probe row to the ``columns`` of one fact dated on or before it, or nulls if none.

    The greatest eligible fact by ``columns`` is selected, so the leading columns define recency.
    Both sides are unioned into one timeline per key and scanned once, avoiding the row explosion
    of an inequality join. Deduplicate the facts by key and day first, so that the number of days
    bounds each timeline even for heavily duplicated keys.
    """
    timeline = facts.select(
        key, F.col(fact_day).alias("_day"), F.struct(*columns).alias("_fact")
    ).unionByName(probes.withColumn("_day", F.col(probe_day)), allowMissingColumns=True)
    cumulative_window = (
        Window.partitionBy(key)
        .orderBy("_day", "_is_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn("_is_probe", F.isnull("_fact"))
        .withColumn("_in_force", F.max("_fact").over(cumulative_window))
        .filter("_is_probe")
        .select(*probes.columns, "_in_force.*")
    )
