"""Compute each text's set of word shingles as 64-bit hashes."""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from roofmatch.llm.blocks import (
    TextBlock,
    blocks,
    group_start_mask,
    make_normalization_table,
    list_array_from_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from roofmatch.llm.hashing import GOLDEN_GAMMA, hash_spans, mix64

_NORMALIZATION_TABLE = make_normalization_table(b" \t\n\v\f\r")


def shingle_sets(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle set, sorted ascending, as offsets and flattened values.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``width`` words yields a single shingle of all its words; a text with no words yields none.
    """
    normalized = block.translated(_NORMALIZATION_TABLE).data
    starts, ends = block.runs(normalized != ord(" "))
    n_words = np.diff(starts.searchsorted(block.offsets))
    # Zero-pad each text to separate it from the next and to complete the shingle of a short text.
    padded_offsets = lengths_to_offsets(n_words + width - 1)
    word_hashes = np.zeros(padded_offsets[-1] + width - 1, np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], n_words)] = hash_spans(
        normalized, starts, ends
    )
    shingles = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        shingles *= GOLDEN_GAMMA
        shingles += word_hashes[shift : shift + padded_offsets[-1]]

    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    return distinct_per_row(
        lengths_to_offsets(n_shingles),
        mix64(shingles[concat_ranges(padded_offsets[:-1], n_shingles)]),
    )


def distinct_per_row(
    offsets: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row's values in place and return the deduplicated rows as offsets and values."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.append(group_start_mask(values), True)
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return distinct_indices.searchsorted(offsets), values[distinct_indices]


def describe_shingles(text_col: str, width: int) -> Column:
    """Return a struct of each shingle set's ``size`` and ``digest``. Equal sets share a digest."""

    def describe_block(block: TextBlock) -> pa.Array:
        offsets, shingles = shingle_sets(block, width)
        digests = [
            hashlib.sha256(shingles[start:end]).digest()
            for start, end in pairwise(offsets.tolist())
        ]
        return pa.record_batch(
            {"size": np.diff(offsets), "digest": digests}
        ).to_struct_array()

    @arrow_udf("size bigint, digest binary")
    def describe_shingles_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([describe_block(block) for _, block in blocks(texts)])

    return describe_shingles_udf(text_col)


def list_shingles(text_col: str, width: int) -> Column:
    """Return each text's shingle set as an array, sorted ascending by unsigned hash."""

    @arrow_udf("array<bigint>")
    def list_shingles_udf(texts: pa.Array) -> pa.Array:
        block_sets = (shingle_sets(block, width) for _, block in blocks(texts))
        return pa.concat_arrays(
            [
                list_array_from_offsets(offsets, shingles.view(np.int64))
                for offsets, shingles in block_sets
            ]
        )

    return list_shingles_udf(text_col)
