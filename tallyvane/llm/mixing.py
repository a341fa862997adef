"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its
queue's inclusive running token total divided by the source's target. Sorting by finish time
interleaves the queues so that every contiguous range of the mix has the target proportions. The mix
is truncated at the token budget. The sorts shuffle only per-document metadata, never the text.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.llm.prefix_sums import with_running_totals
from tallyvane.llm.rows import deduplicate_by_key, word_count
from tallyvane.operators.skew import skew_join


class Corpus:
    """Documents with ``doc_id`` and ``source``, whose token counts are reused across mixes.

    ``tokens`` is the document size and defaults to the word count of the full ``text``. Null sizes
    count as 0, and documents of size 0 are never sampled. A null source is treated as its own
    source. Every row is a document, including duplicates and rows with a null id. Other columns
    pass through unchanged, and empty input produces an empty mix.
    """

    def __init__(self, docs: DataFrame, tokens: Column | None = None):
        size = (
            word_count(F.col("text"))
            if tokens is None
            else F.greatest(tokens, F.lit(0))
        )
        self.rows = docs.select(
            "doc_id",
            "source",
            size.cast("long").alias("size"),
            F.struct("*").alias("row"),
        ).withColumn("content", F.xxhash64(F.col("row").cast("string")))
        # The surrogate key only distinguishes duplicate rows, so its value never affects results.
        self.sizes = scratch.materialize_to_parquet(
            self.rows.drop("row").withColumn("serial", F.monotonically_increasing_id())
        )
        self.sources = scratch.materialize_to_parquet(
            self.sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )

    def cycling_weights(self, cycle: Sequence[float]) -> DataFrame:
        """Assign weights from ``cycle`` round-robin to sources in code-point order, nulls last."""
        by_name = [F.asc_nulls_last("source")]
        numbered = with_running_totals(self.sources, [], by_name, {"number": F.lit(1)})
        weight = F.lit(list(map(float, cycle)))[(F.col("number") - 1) % len(cycle)]
        return numbered.select("source", weight.alias("weight"))

    def mix(
        self,
        weights: DataFrame,
        budget: int | None = None,
        max_epochs: int = 3,
        seed: int = 0,
    ) -> "Mix":
        """Allocate ``budget`` tokens (by default, the corpus total) across sources by weight.

        ``weights`` has ``source`` and ``weight``; sources without a positive weight are excluded.
        Each document is sampled at most ``max_epochs`` times, and a source's shortfall is
        redistributed to the others by weight. Each source ends within one document of its target,
        and the total never exceeds the budget. The mix is deterministic for a given input and seed.
        """
        if budget is None:
            budget = self.sources.agg(F.sum("source_size")).first()[0] or 0
        if budget < 0 or max_epochs < 1:
            raise ValueError("budget must not be negative, and max_epochs at least 1")
        targets = scratch.materialize_to_parquet(
            _compute_source_targets(self.sources, weights, budget, max_epochs)
        )
        doc_sizes = skew_join(self.sizes, targets, ["source"])
        by_finish = ["finish", "source", "queued"]
        totals = {"position": F.lit(1), "mixed": F.col("size")}
        schedule = with_running_totals(
            _schedule_documents(doc_sizes, seed), [], by_finish, totals
        )
        return Mix(self.rows, doc_sizes, schedule.filter(F.col("mixed") <= budget))


@dataclass(frozen=True)
class Mix:
    """A weighted mix of a corpus. ``schedule`` has one row per sampled document occurrence."""

    rows: DataFrame
    sized: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, source size, source ``target`` and tokens ``taken``."""
        occurrence_counts = self.schedule.groupBy("serial").agg(
            F.count("*").alias("times")
        )
        doc_usage = self.sized.join(occurrence_counts, "serial", "left").fillna(
            {"times": 0}
        )
        return doc_usage.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * times as taken",
            "source",
            "times",
        )

    def documents(self) -> DataFrame:
        """Return the documents with their original columns in mix order, including repeats."""
        rows = self.rows.select("doc_id", "content", "row")
        deduplicated = deduplicate_by_key(
            rows, F.struct("doc_id", "content"), F.col("content")
        )
        positions = self.schedule.select("doc_id", "content", "position")
        scheduled_docs = skew_join(positions, deduplicated, ["doc_id", "content"])
        return scheduled_docs.orderBy("position").select("row.*")


def _compute_source_targets(
    sources: DataFrame, weights: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` as its weight times a shared scale, capped at its supply."""
    valid_weights = weights.filter((F.col("weight") > 0) & (F.col("weight") < math.inf))
    valid_weights = valid_weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted_sources = scratch.materialize_to_parquet(
        skew_join(sources, valid_weights, ["source"], "left")
        .fillna({"weight": 0})
        .withColumn("supply", F.col("source_size") * max_epochs)
    )
    active_sources = weighted_sources.filter("weight > 0")
    # Water-filling: for each prefix, assume its sources are uncapped and the rest are exhausted.
    # No prefix overestimates the scale, so the correct one gives the maximum.
    cumulative = with_running_totals(
        active_sources,
        [],
        [(F.col("supply") / F.col("weight")).desc(), "source"],
        {"open_weight": F.col("weight"), "open_supply": F.col("supply")},
    )
    total_supply = active_sources.agg(F.sum("supply")).first()[0] or 0
    candidate_scale = (budget - total_supply + F.col("open_supply")) / F.col(
        "open_weight"
    )
    scale = cumulative.agg(F.max(candidate_scale)).first()[0] or 0.0
    target = F.least(F.col("supply").cast("double"), F.col("weight") * scale)
    return weighted_sources.select("source", "source_size", target.alias("target"))


def _schedule_documents(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Return the occurrences that start within their source's target, with ``finish`` times."""
    occurrences = (
        doc_sizes.filter("size > 0 and target > 0")
        .withColumn(
            "epoch", F.explode(F.expr("sequence(1, ceil(target / source_size))"))
        )
        .withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "doc_id", "size"))
    )
    sort_keys = ["epoch", "lot", "content", "serial"]
    queues = with_running_totals(
        occurrences, ["source"], sort_keys, {"queued": F.col("size")}
    )
    return queues.filter("queued - size < target").selectExpr(
        "doc_id",
        "source",
        "size",
        "content",
        "serial",
        "queued",
        "queued / target as finish",
    )
