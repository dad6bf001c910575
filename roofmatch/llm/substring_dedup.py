"""Deduplicate substrings across documents using suffix arrays over shards of the corpus.

``passages`` partitions the corpus so that all occurrences of a substring land in the same shard.
``induced_sort`` then sorts each shard's suffixes in external memory. Adjacent suffixes with a long
enough common prefix are occurrences of the same substring, and only those in the earliest document
are kept.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, xxhash64

from roofmatch.llm.blocks import (
    TextBlock,
    blocks,
    chunk_slices,
    list_array_from_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from roofmatch.llm.columns import unique_column_name, expand_struct
from roofmatch.llm.external_memory import MEMORY_BYTES, SpillWorkspace, Workspace
from roofmatch.llm.induced_sort import PADDING, iter_suffix_array
from roofmatch.llm.passages import (
    SPAN_SCHEMA,
    exceeds_group_min,
    resplit_passages,
    find_shared_passages,
    deduplicate_passages,
)
from roofmatch.llm.shared_keys import HOT_KEY_THRESHOLD
from roofmatch.llm.spans import merge_spans
from roofmatch.llm.tables import stage_table
from roofmatch.storage.scratch import broadcast_if_small, stage_and_count

WINDOW_BYTES = 50
SHARD_BYTES = 4 << 20

# Terminates each passage in a shard. It never occurs in UTF-8, so it keeps single-byte runs short.
_END_OF_PASSAGE = 0xFF


def remove_repeats(
    docs_df: DataFrame,
    window: int = WINDOW_BYTES,
    shard_bytes: int = SHARD_BYTES,
    memory_bytes: int = MEMORY_BYTES,
    hot_occurrences: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add a ``removed`` column of duplicate spans and a ``kept`` column of the remaining bytes.

    A UTF-8 byte is removed if it lies within a substring of ``window`` bytes that also occurs in a
    document with a smaller ID. Spans are maximal, zero-based, half-open byte ranges and may split a
    multibyte character. Null texts are treated as empty, and texts are never truncated. Duplicates
    within a document or between rows with the same ID are kept, and rows with a null ID are excluded
    from matching. Empty input yields empty output. Existing ``removed`` and ``kept`` columns are
    overwritten.

    Each shard holds about ``shard_bytes``. Each of its arrays and queues spills to disk when it
    exceeds ``memory_bytes``.
    """
    if window < 1:
        raise ValueError("a window needs at least one byte")
    anchor_bytes = math.ceil(0.64 * window)
    keyed_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )
    keyed_df = keyed_df.filter(f"doc_id IS NOT NULL AND octet_length(text) >= {window}")
    passages_df = stage_table(
        find_shared_passages(keyed_df, window, anchor_bytes, hot_occurrences)
    )
    passages_df, duplicate_span_dfs = _split_skewed_routes(
        passages_df, window, anchor_bytes, shard_bytes // 4
    )

    n_bytes = passages_df.selectExpr("coalesce(sum(end - start), 1)").first()[0]
    n_cores = docs_df.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(n_bytes / shard_bytes), n_cores)
    find_duplicates = partial(
        _find_repeats_in_shard, window=window, space=Workspace(memory_bytes)
    )
    shards_df = passages_df.repartition(n_shards, "route").sortWithinPartitions(
        xxhash64("content")
    )
    spans_df = shards_df.mapInArrow(
        lambda batches: find_duplicates(batches), SPAN_SCHEMA
    )
    spans_df = stage_table(reduce(DataFrame.union, duplicate_span_dfs, spans_df))

    match_col = unique_column_name(docs_df, "found")
    spans_by_text_df = spans_df.groupBy("doc_id", "text_hash").agg(
        expr("collect_list(struct(start, end)) AS spans")
    )
    join_condition = expr(
        f"doc_id = {match_col}.doc_id AND xxhash64(text) = {match_col}.text_hash"
    )
    joined_df = docs_df.join(
        spans_by_text_df.selectExpr(f"struct(*) AS {match_col}"), join_condition, "left"
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, "removed array<struct<start: bigint, end: bigint>>, kept binary"
    )
    return expand_struct(
        joined_df, remove_spans_udf("text", f"{match_col}.spans")
    ).drop(match_col)


def _split_skewed_routes(
    passages_df: DataFrame, window: int, anchor_bytes: int, max_route_bytes: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split skewed routes so that none greatly exceeds ``max_route_bytes``.

    A skewed route is salted and its windows are rerouted by anchor. Routes that are still skewed
    are then rerouted per window. Each pass combines identical passages before the shuffle.

    Return the rebalanced passages and the duplicate spans already found, which need no sorting.
    """
    balanced_dfs, duplicate_span_dfs = [], []
    for split_anchor_bytes in (anchor_bytes, window):
        n_salts = expr(f"ceil(sum(end - start) / {max_route_bytes}) AS n_salts")
        salt_counts_df = passages_df.groupBy("route").agg(n_salts)
        skewed_routes_df, n_skewed_routes = stage_and_count(
            salt_counts_df.filter("n_salts > 1")
        )
        if not n_skewed_routes:
            break
        skewed_routes_df = broadcast_if_small(skewed_routes_df, n_skewed_routes)
        balanced_dfs.append(passages_df.join(skewed_routes_df, "route", "left_anti"))
        salt = expr("pmod(xxhash64(doc_id, start), n_salts)")
        salted_df = passages_df.join(skewed_routes_df, "route").repartition(
            "route", salt
        )
        resplit_df = stage_table(
            resplit_passages(
                salted_df.sortWithinPartitions("route"), window, split_anchor_bytes
            )
        )
        duplicate_span_dfs.append(
            resplit_df.filter("route IS NULL").drop("route", "content")
        )
        passages_df = resplit_df.filter("route IS NOT NULL")
    return reduce(DataFrame.unionByName, balanced_dfs, passages_df), duplicate_span_dfs


def _find_repeats_in_shard(
    batches: Iterator[pa.RecordBatch], window: int, space: Workspace
) -> Iterator[pa.RecordBatch]:
    writer = _ShardWriter(window)
    for batch in batches:
        deduplicated_passages, duplicate_spans = deduplicate_passages(batch)
        writer.add(deduplicated_passages)
        yield duplicate_spans
    shard = writer.finish()
    is_duplicate = shard.repeated_windows(space)
    for passage_slice in chunk_slices(shard.offsets, 8 * space.block_items):
        yield shard.spans(passage_slice, is_duplicate)


@dataclass(frozen=True)
class _Shard:
    """Passages concatenated on disk. ``passage_at`` is -1 where no complete window starts."""

    window: int
    text: np.ndarray
    passage_at: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray
    text_hashes: np.ndarray
    starts: np.ndarray

    def repeated_windows(self, space: Workspace) -> np.ndarray:
        """Return a mask of the start positions of windows that also occur in an earlier document."""
        length = len(self.passage_at)
        is_duplicate = space.zeros(length, bool)
        # Carry over the earliest document's occurrences of the previous block's last substring.
        carryover = np.empty(0, np.int64)
        for positions, lcp in iter_suffix_array(self.text, length, self.window, space):
            group_ids = np.append(
                np.zeros_like(carryover), np.cumsum(lcp < self.window)
            )
            positions = np.append(carryover, positions)
            last_group_id = group_ids[-1]
            passage_indices = self.passage_at.take(positions)
            valid_indices = np.flatnonzero(passage_indices >= 0)
            group_ids = group_ids[valid_indices]
            positions = positions[valid_indices]
            is_duplicate[positions] = in_later_doc = exceeds_group_min(
                group_ids, self.doc_ids.take(passage_indices[valid_indices])
            )
            carryover = positions[~in_later_doc & (group_ids == last_group_id)]
        return is_duplicate

    def spans(self, passage_slice: slice, is_duplicate: np.ndarray) -> pa.RecordBatch:
        """Return document-relative byte spans covered by duplicate windows in the given passages."""
        start = self.offsets[passage_slice.start]
        stop = self.offsets[passage_slice.stop]
        run_boundaries = (
            np.flatnonzero(np.diff(is_duplicate[start:stop], prepend=False)) + start
        )
        passage_indices = self.passage_at[run_boundaries[::2]]
        shift = self.starts[passage_indices] - self.offsets[passage_indices]
        return pa.record_batch(
            {
                "doc_id": self.doc_ids[passage_indices],
                "text_hash": self.text_hashes[passage_indices],
                "start": run_boundaries[::2] + shift,
                "end": run_boundaries[1::2] + shift + self.window - 1,
            }
        )


class _ShardWriter:
    """Writes a shard's passages to disk incrementally."""

    def __init__(self, window: int):
        self._window = window
        self._length = 0
        self._n_passages = 0
        self._text, self._passage_at, self._offsets = map(
            SpillWorkspace, (np.uint8, np.int32, np.int64)
        )
        self._fields = {
            name: SpillWorkspace(np.int64) for name in ("doc_id", "text_hash", "start")
        }

    def add(self, passages: pa.RecordBatch) -> None:
        """Append a batch of passages to the shard."""
        for name, buffer in self._fields.items():
            buffer.append(passages[name].to_numpy())
        for _, block in blocks(passages["content"]):
            row_indices = np.arange(len(block))
            n_windows = np.diff(block.offsets) - self._window + 1
            starts = block.offsets[:-1] + row_indices
            passage_indices = np.full(len(block.data) + len(block), -1, np.int32)
            passage_indices[concat_ranges(starts, n_windows)] = np.repeat(
                self._n_passages + row_indices, n_windows
            )
            self._text.append(np.insert(block.data, block.offsets[1:], _END_OF_PASSAGE))
            self._passage_at.append(passage_indices)
            self._offsets.append(self._length + starts)
            self._length += len(passage_indices)
            self._n_passages += len(block)

    def finish(self) -> _Shard:
        """Finalize the buffers and return a shard of all appended passages."""
        self._text.append(np.zeros(PADDING))
        self._offsets.append(np.array([self._length]))
        buffers = self._text, self._passage_at, self._offsets, *self._fields.values()
        return _Shard(self._window, *map(SpillWorkspace.finish, buffers))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text's merged spans and the bytes that remain after removing them."""
    return pa.concat_arrays(
        [_remove_spans_from_block(block, spans[rows]) for rows, block in blocks(texts)]
    )


def _remove_spans_from_block(block: TextBlock, spans: pa.Array) -> pa.Array:
    # Leave a one-byte gap after each text so that spans from different texts are never merged.
    padded_offsets = block.offsets + np.arange(len(block) + 1)
    shift = padded_offsets[spans.value_parent_indices().to_numpy()]
    starts, ends = merge_spans(
        *(bound.to_numpy() + shift for bound in spans.flatten().flatten())
    )
    span_offsets = starts.searchsorted(padded_offsets)
    row_indices = np.repeat(np.arange(len(block)), np.diff(span_offsets))
    removed_spans = pa.record_batch(
        {
            "start": starts - padded_offsets[row_indices],
            "end": ends - padded_offsets[row_indices],
        }
    )
    deduplicated_block = TextBlock(
        np.delete(block.data, concat_ranges(starts - row_indices, ends - starts)),
        block.offsets - lengths_to_offsets(ends - starts)[span_offsets],
    )
    fields = {
        "removed": list_array_from_offsets(
            span_offsets, removed_spans.to_struct_array()
        ),
        "kept": deduplicated_block.to_arrow(),
    }
    return pa.record_batch(fields).to_struct_array()
