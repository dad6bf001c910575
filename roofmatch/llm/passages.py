"""Find candidate duplicate passages and route identical windows to the same shard.

A passage is a run of overlapping windows in one document. Windows whose anchor appears in no other
document can't be duplicates and are dropped, which prunes most of a corpus. The rest are routed by
the earliest document with their anchor, so copied spans stay intact and colocated with the source.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roofmatch.llm.anchors import MAX_RUN_LENGTH, AnchorRuns, find_anchor_runs
from roofmatch.llm.blocks import (
    CACHE_BLOCK_BYTES,
    TextBlock,
    blocks,
    group_start_mask,
    list_array_from_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from roofmatch.llm.shared_keys import summarize_shared_keys

SPAN_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, end bigint"
PASSAGE_SCHEMA = f"{SPAN_SCHEMA}, route bigint, content binary"

_RESPLIT_BLOCK_BYTES = 1 << 19


def find_shared_passages(
    docs: DataFrame, window: int, anchor_bytes: int, hot_anchor_threshold: int
) -> DataFrame:
    """Extract candidate passages (``PASSAGE_SCHEMA``) from ``doc_id, text_hash, text`` rows."""

    def extract_anchors(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        runs = find_anchor_runs(block, window, anchor_bytes)
        return runs.row, runs.anchor

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in _blocks(batches, "text", CACHE_BLOCK_BYTES):
            runs = find_anchor_runs(block, window, anchor_bytes)
            yield _build_passages(batch, block, *_assign_routes(runs, batch), window)

    schema = "doc_id bigint, keys array<int>, routes array<bigint>"
    routes_df = summarize_shared_keys(
        docs, extract_anchors, _routes_by_document, schema, hot_anchor_threshold
    )
    return (
        docs.join(routes_df, "doc_id")
        .selectExpr("*", "0L AS start")
        .mapInArrow(extract_passages, PASSAGE_SCHEMA)
    )


def resplit_passages(passages: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Split passages into shorter ones covering the same windows, each routed by its own anchor.

    Identical passages are deduplicated within each block: later copies become spans with no content.
    """

    def resplit_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, block in _blocks(batches, "content", _RESPLIT_BLOCK_BYTES):
            runs = find_anchor_runs(block, window, anchor_bytes)
            subpassages = _build_passages(
                batch, block, runs, runs.anchor.view(np.int64), window
            )
            originals, duplicates = deduplicate_passages(subpassages)
            tables = map(pa.table, (originals, duplicates))
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    return passages.mapInArrow(resplit_partition, PASSAGE_SCHEMA)


def deduplicate_passages(
    passages: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return each passage from its earliest document, and duplicates as ``SPAN_SCHEMA`` rows."""
    ids = passages["doc_id"].to_numpy()
    content_ids = passages["content"].dictionary_encode().indices
    is_duplicate = exceeds_group_min(content_ids.to_numpy(), ids)
    duplicates = passages.drop_columns(["route", "content"]).filter(is_duplicate)
    ids, hashes, starts, ends = (column.to_numpy() for column in duplicates.columns)
    is_boundary = np.append(group_start_mask(ids, hashes), True)
    is_boundary[1:-1] |= (
        (starts[1:] > ends[:-1]) | (starts[1:] < starts[:-1]) | (ends[1:] < ends[:-1])
    )
    spans = duplicates.filter(is_boundary[:-1]).set_column(
        3, "end", pa.array(ends[is_boundary[1:]])
    )
    return passages.filter(~is_duplicate), spans


def exceeds_group_min(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return a mask of IDs greater than their group's minimum. Groups are numbered from 0."""
    min_ids = np.full(groups.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, groups, ids)
    return ids > min_ids[groups]


def _blocks(
    batches: Iterator[pa.RecordBatch], column: str, block_bytes: int
) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    for batch in batches:
        for row_slice, block in blocks(batch[column], block_bytes):
            yield batch[row_slice], block


def _routes_by_document(
    ids: np.ndarray, keys: np.ndarray, _: np.ndarray, routes: np.ndarray
) -> pa.RecordBatch:
    """Group sorted, distinct shared anchors and their routes into ``doc_id, keys, routes`` rows."""
    order = np.lexsort([routes, keys, ids])
    order = order[group_start_mask(ids[order], keys[order], routes[order])]
    ids = ids[order]
    keys = keys[order].view(np.int32)
    routes = routes[order]
    offsets = np.append(np.flatnonzero(group_start_mask(ids)), len(ids))
    columns = [
        ids[offsets[:-1]],
        list_array_from_offsets(offsets, keys),
        list_array_from_offsets(offsets, routes),
    ]
    return pa.record_batch(columns, ["doc_id", "keys", "routes"])


def _assign_routes(
    runs: AnchorRuns, batch: pa.RecordBatch
) -> tuple[AnchorRuns, np.ndarray]:
    """Inner join runs to routes on (row, anchor), returning one run and route per match."""
    row_indices = batch["keys"].value_parent_indices().to_numpy().astype(np.int64)
    route_keys = row_indices << 32 | batch["keys"].flatten().to_numpy().view(np.uint32)
    run_keys = runs.row << 32 | runs.anchor.astype(np.uint32)
    match_starts = route_keys.searchsorted(run_keys)
    n_routes = route_keys.searchsorted(run_keys, "right") - match_starts
    run_indices = np.repeat(np.arange(len(run_keys)), n_routes)
    routes = batch["routes"].flatten().to_numpy()[concat_ranges(match_starts, n_routes)]
    return AnchorRuns(*(field[run_indices] for field in runs)), routes


def _build_passages(
    batch: pa.RecordBatch,
    block: TextBlock,
    runs: AnchorRuns,
    routes: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    """Merge adjacent same-route runs into passages. ``start`` is each text's document offset."""
    is_boundary = np.append(
        group_start_mask(runs.row, routes, runs.first // MAX_RUN_LENGTH), True
    )
    is_boundary[1:-1] |= runs.first[1:] != runs.end[:-1]
    row = runs.row[is_boundary[:-1]]
    first = runs.first[is_boundary[:-1]]
    end = runs.end[is_boundary[1:]]
    lengths = end - first + window - 1
    content = TextBlock(
        block.data[concat_ranges(block.offsets[row] + first, lengths)],
        lengths_to_offsets(lengths),
    )
    starts = batch["start"].to_numpy()[row] + first
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row),
            "text_hash": batch["text_hash"].take(row),
            "start": starts,
            "end": starts + lengths,
            "route": routes[is_boundary[:-1]],
            "content": content.to_arrow(),
        }
    )
