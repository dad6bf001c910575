"""Find which of each document's hashed keys also occur elsewhere in the corpus.

Keys are hash-partitioned into buckets and counted, then the shared keys are repartitioned by
document. Only the low 32 bits of each key are shuffled. Keys that collide after truncation are
counted as one, so a key can be falsely reported as shared, but never falsely reported as unique.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from roofmatch.llm.blocks import CACHE_BLOCK_BYTES, TextBlock, blocks, group_start_mask
from roofmatch.llm.hashing import mix64
from roofmatch.llm.packed import PackedShuffle, choose_bucket_count, rebatch_records

HOT_KEY_THRESHOLD = 100_000
# Caps the hot-key table sent to tasks (20 bytes per key). Remaining keys are shuffled unsalted.
_MAX_HOT_KEYS = 1_000_000

_OCCURRENCE_FIELDS = {"doc_id": np.int64, "key": np.uint32}
_SHARED_KEY_FIELDS = {**_OCCURRENCE_FIELDS, "n": np.uint32, "label": np.int64}


class _KeyCounts(NamedTuple):
    """Sorted distinct keys, with the occurrence count and minimum document ID of each."""

    keys: np.ndarray
    n: np.ndarray
    labels: np.ndarray


def summarize_shared_keys(
    docs_df: DataFrame,
    extract_keys: Callable[[TextBlock], tuple[np.ndarray, np.ndarray]],
    summarize: Callable[..., pa.RecordBatch],
    schema: str,
    hot_occurrences: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Call ``summarize(doc_ids, keys, n, labels)`` on all shared keys of each group of documents.

    ``extract_keys`` returns the row indices and 64-bit keys of a block. Every occurrence of a key
    has the same count ``n`` and the same label. The label is the ID of an early document containing
    the key, so the keys of a duplicated text usually share one label.

    Keys with at least ``hot_occurrences`` occurrences would skew their buckets, so they are counted
    up front and then salted by document ID.
    """

    def iter_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for rows, block in blocks(batch["text"], CACHE_BLOCK_BYTES):
                row_indices, keys = extract_keys(block)
                yield batch["doc_id"][rows].to_numpy()[row_indices], keys

    texts_df = docs_df.select("doc_id", "text")
    hot_counts, n_keys = _find_hot_keys(texts_df, iter_occurrences, hot_occurrences)
    n_buckets = choose_bucket_count(docs_df.sparkSession, n_keys)
    key_shuffle = PackedShuffle(_OCCURRENCE_FIELDS, n_buckets)
    doc_shuffle = PackedShuffle(_SHARED_KEY_FIELDS, n_buckets)

    def pack_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, keys in rebatch_records(iter_occurrences(batches)):
            truncated_keys = keys.astype(np.uint32)
            salted_indices, _ = _lookup_sorted(truncated_keys, hot_counts.keys)
            keys[salted_indices] = mix64(
                keys[salted_indices] + doc_ids[salted_indices].view(np.uint64)
            )
            yield key_shuffle.pack(keys, doc_ids, truncated_keys)

    def find_shared_keys(doc_ids: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        key_counts, key_indices = _count_keys(doc_ids, keys)
        is_shared = np.zeros(len(key_counts.keys), bool)
        is_shared[key_indices[doc_ids > key_counts.labels[key_indices]]] = True
        salted_indices, hot_indices = _lookup_sorted(key_counts.keys, hot_counts.keys)
        key_counts.n[salted_indices], key_counts.labels[salted_indices] = (
            hot_counts.n[hot_indices],
            hot_counts.labels[hot_indices],
        )
        is_shared[salted_indices] = True
        shared_indices = np.flatnonzero(is_shared[key_indices])
        doc_ids, key_indices = doc_ids[shared_indices], key_indices[shared_indices]
        return doc_shuffle.pack(
            mix64(doc_ids.view(np.uint64)),
            doc_ids,
            *(field[key_indices] for field in key_counts),
        )

    shared_keys_df = key_shuffle.reduce(
        texts_df.mapInArrow(pack_occurrences, key_shuffle.schema),
        find_shared_keys,
        doc_shuffle.schema,
    )
    return doc_shuffle.reduce(shared_keys_df, summarize, schema)


def _count_keys(doc_ids: np.ndarray, keys: np.ndarray) -> tuple[_KeyCounts, np.ndarray]:
    """Return per-key counts and the inverse index mapping each occurrence to its distinct key."""
    order = keys.argsort()
    key_indices = np.empty(len(keys), np.int32)
    is_group_start = group_start_mask(keys[order])
    key_indices[order], group_starts = is_group_start.cumsum(
        dtype=np.int32
    ) - 1, np.flatnonzero(is_group_start)
    counts = np.diff(group_starts, append=len(keys))
    labels = np.minimum.reduceat(doc_ids[order], group_starts)
    return _KeyCounts(keys[order[group_starts]], counts, labels), key_indices


def _lookup_sorted(
    values: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in ``values`` and in the ascending array ``sorted_keys``."""
    positions = sorted_keys.searchsorted(values)
    matched_indices = np.flatnonzero(np.append(sorted_keys, -1)[positions] == values)
    return matched_indices, positions[matched_indices]


def _find_hot_keys(
    texts_df: DataFrame, iter_occurrences: Callable, hot_occurrences: int
) -> tuple[_KeyCounts, int]:
    """Return the hot-key counts and the total number of key occurrences.

    A key is counted only in batches where it occurs at least three times.
    """

    def count_frequent_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, keys in rebatch_records(iter_occurrences(batches)):
            key_counts, _ = _count_keys(doc_ids, keys.view(np.int64))
            yield pa.record_batch(
                [field[key_counts.n > 2] for field in key_counts], ["key", "n", "label"]
            )
            yield pa.record_batch(
                {"key": pa.nulls(1, pa.int64()), "n": [len(keys)], "label": [0]}
            )

    counts_df = (
        texts_df.mapInArrow(count_frequent_keys, "key bigint, n bigint, label bigint")
        .groupBy(expr(f"key & {2**32 - 1} AS key"))
        .agg(expr("sum(n) AS n"), expr("min(label) AS label"))
        .filter(f"key IS NULL OR n >= {hot_occurrences}")
    )
    top_counts = counts_df.orderBy(desc("n"), "key").limit(_MAX_HOT_KEYS).toArrow()
    keys, counts, labels = (
        column.to_numpy() for column in top_counts.drop_null().sort_by("key").columns
    )
    return _KeyCounts(keys.astype(np.uint32), counts, labels), int(
        top_counts["n"].to_numpy().max(initial=0)
    )
