"""Word shingling and detection of shingles shared by multiple documents.

Most shingles occur only once in a corpus and cannot produce a match. Filtering them out is the only
step that shuffles every shingle, so it uses packed arrays instead of one row per shingle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvane.llm import arrays

# Approximate number of shingles a task sorts at a time.
SHINGLES_PER_BUCKET = 1_000_000
# Shingle hashes are even. During the shuffle, the low bit flags those already known to be shared.
_SHARED_FLAG = np.uint64(1)
_PACKED_SCHEMA = "bucket long, shingles binary, owners binary"
_PRIME = 2**31 - 1


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text with fewer than ``width``
    words yields a single shingle of all its words; a text with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    text_idx = tokens.value_parent_indices().filter(is_word).to_numpy()
    # Zero padding stops shingles from spanning two texts and completes a short text's only shingle.
    padded = np.zeros(len(words) + width * (len(texts) + 1), np.uint64)
    word_hashes = arrays.hash_strings(words.dictionary)[words.indices.to_numpy()]
    padded[np.arange(len(words)) + width * text_idx] = word_hashes
    hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        hashes = hashes * 0x9E3779B97F4A7C15 + padded[shift : shift - width]
    hashes = arrays.splitmix64(hashes) & ~_SHARED_FLAG
    n_words = np.bincount(text_idx, minlength=len(texts))
    starts = np.cumsum(n_words + width) - n_words - width
    stops = starts + np.maximum(n_words - width + 1, n_words > 0)
    sorted_hashes = (np.sort(hashes[start:stop]) for start, stop in zip(starts, stops))
    return [shingles[arrays.find_run_starts(shingles)] for shingles in sorted_hashes]


def describe_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return ``id``, ``n_shingles`` and the set's ``digest`` (null for a null id or empty set)."""

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, sets in _iter_shingle_sets(batches, width):
            digests = [
                (
                    xxhash.xxh3_128_digest(shingles)
                    if len(shingles) and doc_id.is_valid
                    else None
                )
                for doc_id, shingles in zip(ids, sets)
            ]
            columns = [
                ids,
                pa.array(map(len, sets), pa.int64()),
                pa.array(digests, pa.binary()),
            ]
            yield pa.record_batch(columns, ["id", "n_shingles", "digest"])

    return docs.mapInArrow(summarise_batches, "id long, n_shingles long, digest binary")


def with_shared_shingles(
    targets: DataFrame, docs: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Add the ``shingles`` that each ``id`` in ``targets`` shares with another row of ``docs``."""
    n_buckets = 1 + total_shingles // SHINGLES_PER_BUCKET

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _iter_shingle_sets(batches, width):
            shingles = np.concatenate(sets)
            owners = np.repeat(ids.to_numpy(), list(map(len, sets)))
            is_duplicate, is_extra = _duplicate_masks(shingles)
            # A shingle's own bucket needs only one occurrence. Bucket the rest by document id so
            # that very common shingles do not cause skew.
            buckets = _bucket(
                np.where(is_extra, owners, shingles.view(np.int64)), n_buckets
            )
            yield from _pack_shingles(
                buckets, shingles | is_duplicate, owners
            ).to_batches()

    def filter_shared(bucket: pa.Table) -> pa.Table:
        shingles, owners = _unpack_shingles(bucket)
        shared = (shingles & _SHARED_FLAG).astype(bool)
        shingles &= ~_SHARED_FLAG
        shared |= _duplicate_masks(shingles)[0]
        return _pack_shingles(
            _bucket(owners[shared], n_buckets), shingles[shared], owners[shared]
        )

    def attach_shingles(rows: pa.Table, bucket: pa.Table) -> pa.Table:
        shingles, owners = _unpack_shingles(bucket)
        order = np.argsort(owners)
        ids = rows["id"].to_numpy()
        starts, stops = (
            np.searchsorted(owners, ids, side, order) for side in ("left", "right")
        )
        matched = shingles[order[arrays.concat_ranges(starts, stops - starts)]].view(
            np.int64
        )
        offsets = np.append(0, np.cumsum(stops - starts)).astype(np.int32)
        return rows.append_column(
            "shingles", pa.ListArray.from_arrays(offsets, matched)
        )

    shared_shingles = (
        docs.dropna()
        .mapInArrow(assign_buckets, _PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(filter_shared, _PACKED_SCHEMA)
    )
    bucketed = targets.withColumn("bucket", _bucket(F.col("id"), n_buckets))
    cogrouped = bucketed.groupBy("bucket").cogroup(shared_shingles.groupBy("bucket"))
    return cogrouped.applyInArrow(
        attach_shingles, f"{bucketed.schema.toDDL()}, shingles array<long>"
    ).drop("bucket")


def _bucket(number: Column | np.ndarray, n_buckets: int) -> Column | np.ndarray:
    """Hash to a bucket with one Lehmer RNG step, which gives the same result in Spark and NumPy."""
    return (number % _PRIME + _PRIME) * 48271 % _PRIME % n_buckets


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for rows in arrays.iter_text_slices(batch["text"]):
            yield batch["id"][rows], shingle_sets(batch["text"][rows], width)


def _duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated values, and all but one occurrence of each."""
    order = np.argsort(values)
    sorted_values = values[order]
    duplicate_idx = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    is_extra = np.zeros(len(values), bool)
    is_extra[order[duplicate_idx + 1]] = True
    is_duplicate = is_extra.copy()
    is_duplicate[order[duplicate_idx]] = True
    return is_duplicate, is_extra


def _pack_shingles(
    buckets: np.ndarray, shingles: np.ndarray, owners: np.ndarray
) -> pa.Table:
    """Pack shingles and their document ids (``owners``) into one row per bucket.

    The stable sort keeps each document's shingles contiguous, so the ids compress well.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = arrays.find_run_starts(buckets[order])
    offsets = 8 * np.append(starts, len(order))
    return pa.table(
        {
            "bucket": buckets[order[starts]],
            "shingles": arrays.from_bytes_and_offsets(shingles[order], offsets),
            "owners": arrays.from_bytes_and_offsets(owners[order], offsets),
        }
    )


def _unpack_shingles(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    def concat_bytes(name: str) -> np.ndarray:
        parts = (
            arrays.to_bytes_and_offsets(chunk)[0]
            for chunk in rows[name].chunks
            if len(chunk)
        )
        return np.concatenate([np.empty(0, np.uint8), *parts])

    return concat_bytes("shingles").view(np.uint64), concat_bytes("owners").view(
        np.int64
    )
