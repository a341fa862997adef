"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Uses the filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
With shingles sorted by ascending frequency, similar sets must overlap within short prefixes.

1. Deduplicate identical sets. Shingles that occur once sort first and cannot match, so keep only
   their count and prune sets whose prefix consists entirely of them.
2. Sort the remaining sets and assign each to one block of bounded size for indexing.
3. Skip pairs within the core of a large group, since they are guaranteed to link.
4. Join prefixes to the block prefix index to find the candidate blocks each set must probe.
5. Verify pairs that pass the length, positional and suffix filters. Each pair is verified once, in
   the block of the smaller set.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.llm import arrays
from tallyvane.llm.cores import core_labels, shingle_cores, with_core
from tallyvane.llm.links import LINK_SUMMARY_SCHEMA, label_components, summarise_links
from tallyvane.llm.rows import deduplicate_by_key, use_small_batches
from tallyvane.llm.shingles import describe_sets, with_shared_shingles
from tallyvane.llm.tiles import compare_in_tiles, find_skewed_blocks, with_part
from tallyvane.operators.skew import skew_join

# Block capacity in shingles. A fixed overhead per set also bounds the number of sets.
MAX_BLOCK_LOAD = 300_000
_LOAD_PER_SET = 400
# The suffix filter splits both suffixes into this many shingle ranges.
_SUFFIX_RANGES = 4


def group_by_jaccard(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_load: int = MAX_BLOCK_LOAD,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose ``width``-word shingles have Jaccard similarity >= ``threshold``.

    Returns each document's integer id, ``n_shingles``, ``component_id`` (the minimum id in its
    connected component) and ``n_links``. Shingles are compared by hash. ``block_load`` only affects
    task size. If ``count_links`` is false, ``n_links`` is omitted and the same groups are found
    with fewer comparisons.

    Null or blank texts have no shingles or links; long texts are not truncated. Duplicate ids
    resolve to the maximum text. Rows with a null id have no links and a null component. Other
    columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1"
        )
    use_small_batches(docs.sparkSession)
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(F.col(id_column).cast("long"), text_column).toDF("id", "text")
    texts = deduplicate_by_key(texts, F.col("id"), F.col("text"))
    set_stats = scratch.materialize_to_parquet(describe_sets(texts, width))
    total_shingles = set_stats.agg(F.sum("n_shingles")).first()[0] or 0
    representatives = (
        set_stats.dropna()
        .groupBy("digest", F.col("n_shingles").alias("size"))
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    shared = with_shared_shingles(
        representatives.drop("digest"), texts, width, total_shingles
    )
    candidates = scratch.materialize_to_parquet(
        shared.filter(_prefix_length(threshold_ratio) > 0)
    )
    sets = scratch.materialize_to_parquet(
        _sort_shingles_by_frequency(candidates).filter(
            _prefix_length(threshold_ratio) > 0
        )
    )
    scratch.delete_materialized(candidates)
    summaries = scratch.materialize_to_parquet(
        _find_links(sets, threshold_ratio, block_load, count_links)
    )
    scratch.delete_materialized(sets)
    labelled = label_components(set_stats, representatives, summaries, ["n_shingles"])
    labelled = labelled.withColumnRenamed("id", id_column)
    return labelled if count_links else labelled.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each group, preserving all columns.

    Edge cases follow :func:`group_by_jaccard`: rows with a null id or no words are retained, and
    at most one row is kept per duplicate id.
    """
    groups = group_by_jaccard(
        docs, threshold, width, id_column, text_column, count_links=False
    )
    drop_ids = (
        groups.filter(F.col(id_column) != F.col("component_id"))
        .select(id_column)
        .toDF("id")
    )
    deduped = deduplicate_by_key(docs, F.col(id_column), F.col(text_column))
    keyed = deduped.select(
        F.col(id_column).cast("long").alias("id"), F.struct("*").alias("row")
    )
    return skew_join(
        keyed, scratch.materialize_to_parquet(drop_ids), ["id"], "left_anti"
    ).select("row.*")


def _prefix_length(overlap_ratio: Fraction) -> Column:
    """Return the prefix length, in shared shingles, when ``overlap_ratio`` of a set must match."""
    num, denom = overlap_ratio.as_integer_ratio()
    return F.expr(
        f"greatest(size(shingles) - ({num} * size + {denom - 1}) div {denom} + 1, 0)"
    )


def _sort_shingles_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's shingles by document frequency, dropping those unique to one set.

    The log frequency is stored in the top byte of the hash, so rare shingles sort first numerically.
    """
    postings = sets.select(
        "id", "size", "copies", F.explode("shingles").alias("shingle")
    )
    counts = postings.groupBy("shingle").count().filter("count > 1")
    sort_key = F.expr(
        "shiftleft(floor(3 * log2(count)), 56) | shiftrightunsigned(shingle, 8)"
    )
    return (
        skew_join(postings, counts, ["shingle"])
        .groupBy("id", "size", "copies")
        .agg(
            F.sort_array(F.collect_list(sort_key)).alias("shingles"),
            F.min("shingle").alias("min_hash"),
        )
    )


def _find_links(
    sets: DataFrame, share: Fraction, block_load: int, count_links: bool
) -> DataFrame:
    load = F.col("size") + _LOAD_PER_SET
    n_blocks = 1 + (sets.agg(F.sum(load)).first()[0] or 0) // block_load
    # Similar sets usually share a MinHash, so co-locating them reduces the blocks to probe.
    bucketed = sets.withColumnRenamed("min_hash", "block")
    cores = shingle_cores(
        bucketed, find_skewed_blocks(bucketed, load, block_load), share, count_links
    )
    # Partition each core separately, or its members would probe all its blocks for non-core sets.
    block_key = F.expr("if(core is null, block, xxhash64(core))")
    bucketed = with_core(bucketed, cores).withColumn("block", block_key)
    indexed_sets = (
        with_part(bucketed, find_skewed_blocks(bucketed, load, block_load))
        .withColumn("block", F.pmod(F.xxhash64("block", "part"), F.lit(n_blocks)))
        .drop("part", "parts")
    )
    probe_blocks = scratch.materialize_to_parquet(
        _find_probe_blocks(indexed_sets, share)
    )
    probe_sets = skew_join(probe_blocks.drop("size"), bucketed.drop("block"), ["id"])
    skewed_blocks = find_skewed_blocks(probe_blocks, load, block_load)
    summaries = compare_in_tiles(
        indexed_sets,
        probe_sets,
        skewed_blocks,
        partial(_join_tile, share),
        LINK_SUMMARY_SCHEMA,
    )
    return summaries.union(cores)


def _find_probe_blocks(residents: DataFrame, share: Fraction) -> DataFrame:
    """Find the blocks where each set shares a prefix shingle with a smaller candidate set."""

    def explode_prefixes(overlap_ratio: Fraction) -> DataFrame:
        prefix = F.slice("shingles", 1, _prefix_length(overlap_ratio).cast("int"))
        with_counts = residents.withColumn("shared", F.size("shingles"))
        return with_counts.select(
            "id",
            "size",
            "core",
            "block",
            "shared",
            F.posexplode(prefix).alias("place", "shingle"),
        )

    # The smaller set in a pair needs a higher overlap ratio, so its prefix is shorter.
    index = (
        explode_prefixes(2 * share / (1 + share))
        .groupBy("shingle", "core", "block")
        .agg(
            F.min("size").alias("least"),
            F.max("size").alias("most"),
            F.min("id").alias("low_id"),
        )
    )
    # Join to cores before blocks to avoid fanning out to every block of a set's own core.
    probes = explode_prefixes(share).drop("block").withColumnRenamed("core", "own_core")
    probes = skew_join(probes, index.select("shingle", "core").distinct(), ["shingle"])
    numerator, denominator = share.as_integer_ratio()
    return (
        skew_join(
            probes.filter("(core = own_core) is not true"), index, ["shingle", "core"]
        )
        .filter("least < size or (least = size and low_id < id)")
        .filter(f"{denominator} * most >= {numerator} * size")
        .filter(
            f"{numerator + denominator}L * (shared - place) >= {numerator} * (size + least)"
        )
        .select("id", "size", "block")
        .distinct()
    )


def _join_tile(share: Fraction, residents: pa.Table, visitors: pa.Table) -> pa.Table:
    sets = pa.concat_tables([residents, visitors])
    tile = _Tile(sets, len(residents), share)
    probe_rows = np.arange(len(residents), len(sets))
    matches = [tile.verified(row, tile.candidates(row)) for row in probe_rows]
    left = np.repeat(probe_rows, np.fromiter(map(len, matches), int))
    return summarise_links(sets, left, np.concatenate([np.empty(0, int), *matches]))


class _Tile:
    """Sorted shingle sets with an inverted index on the prefixes of the first ``n_indexed``."""

    def __init__(self, sets: pa.Table, n_indexed: int, share: Fraction):
        lists = sets["shingles"].combine_chunks()
        vocabulary, self.shingles = np.unique(
            lists.flatten().to_numpy(), return_inverse=True
        )
        self.shared = lists.value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.shared) - self.shared
        self.sizes = sets["size"].to_numpy()
        self.cores = core_labels(sets)
        # A set that probes its own block appears twice, and both rows get the same rank.
        id_rank = np.unique(sets["id"].to_numpy(), return_inverse=True)[1]
        self.seniority = self.sizes * len(sets) + id_rank
        self.top, self.bottom = share.as_integer_ratio()
        self.marks = np.zeros(len(vocabulary), bool)
        prefix_lengths = np.maximum(
            self.shared - self._overlap_needed(2 * self.sizes) + 1, 0
        )[:n_indexed]
        entries = arrays.concat_ranges(self.starts[:n_indexed], prefix_lengths)
        order = np.argsort(self.shingles[entries])
        self.entry_set = np.repeat(np.arange(n_indexed), prefix_lengths)[order]
        self.entry_place = entries[order] - self.starts[self.entry_set]
        self.n_entries = np.bincount(self.shingles[entries], minlength=len(vocabulary))
        self.first_entry = np.cumsum(self.n_entries) - self.n_entries

    def candidates(self, row: int) -> np.ndarray:
        """Return smaller indexed sets passing the prefix, length, positional and suffix filters."""
        probe, size = self._set(row), self.sizes[row]
        min_size = -(-self.top * size // self.bottom)
        prefix = probe[: len(probe) - min_size + 1]
        entries = arrays.concat_ranges(self.first_entry[prefix], self.n_entries[prefix])
        candidates, first_match = np.unique(self.entry_set[entries], return_index=True)
        probe_pos = np.repeat(np.arange(len(prefix)), self.n_entries[prefix])[
            first_match
        ]
        candidate_pos = self.entry_place[entries[first_match]]
        min_overlap = self._overlap_needed(size + self.sizes[candidates])
        mask = (self.seniority[candidates] < self.seniority[row]) & (
            self.sizes[candidates] >= min_size
        )
        mask &= self.cores[candidates] != self.cores[row]
        mask &= (
            np.minimum(len(probe) - probe_pos, self.shared[candidates] - candidate_pos)
            >= min_overlap
        )
        candidates = candidates[mask]
        candidate_pos = candidate_pos[mask]
        min_overlap = min_overlap[mask]
        return candidates[
            self._suffix_bound(probe, candidates, candidate_pos) >= min_overlap
        ]

    def verified(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose exact overlap with the probe set meets the threshold."""
        counts = self.shared[candidates]
        self.marks[self._set(row)] = True
        hits = self.marks[
            self.shingles[arrays.concat_ranges(self.starts[candidates], counts)]
        ]
        self.marks[self._set(row)] = False
        overlap = np.add.reduceat(hits, np.cumsum(counts) - counts, dtype=np.int64)
        return candidates[
            overlap >= self._overlap_needed(self.sizes[row] + self.sizes[candidates])
        ]

    def _set(self, row: int) -> np.ndarray:
        return self.shingles[self.starts[row] : self.starts[row] + self.shared[row]]

    def _overlap_needed(self, size_sums: np.ndarray) -> np.ndarray:
        return -(-self.top * size_sums // (self.top + self.bottom))

    def _suffix_bound(
        self, own: np.ndarray, candidates: np.ndarray, candidate_pos: np.ndarray
    ) -> np.ndarray:
        """Bound the overlap: split both sets at the same pivots and sum the smaller range sizes."""
        candidate_pos = candidate_pos[:, None]
        ends = self.shared[candidates, None]
        splits = (
            candidate_pos
            + (ends - candidate_pos) * np.arange(_SUFFIX_RANGES) // _SUFFIX_RANGES
        )
        probe_splits = np.searchsorted(
            own, self.shingles[self.starts[candidates, None] + splits]
        )
        return np.minimum(
            np.diff(splits, append=ends), np.diff(probe_splits, append=len(own))
        ).sum(1)
