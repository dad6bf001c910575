"""Character n-gram extraction for text blocks."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from roofmatch.llm.blocks import TextBlock, lengths_to_offsets, concat_ranges
from roofmatch.llm.hashing import GOLDEN_GAMMA, mix64

_SPACE = ord(" ")
# Sentinel prepended to each text during decoding. A lone surrogate cannot occur in decoded text.
_START_OF_TEXT = 0xD800


class CharNgrams(NamedTuple):
    """Dictionary-encoded n-grams, one per character. Text ``i`` has ``numbers[offsets[i]:offsets[i+1]]``.

    ``numbers`` holds row indices into ``distinct``, which stores the code points of each n-gram.
    """

    offsets: np.ndarray
    numbers: np.ndarray
    distinct: np.ndarray


def extract_char_ngrams(block: TextBlock, order: int) -> CharNgrams:
    """Extract the n-gram ending at each character of the normalized texts.

    Normalization lowercases letters, keeps combining marks, collapses each run of other characters
    to one space, and pads the text with spaces. Texts without letters produce no n-grams.
    """
    texts = (text.decode(errors="replace") for text in block.to_arrow().to_pylist())
    terminated_texts = (
        text + " " if any(map(str.isalpha, text)) else "" for text in texts
    )
    joined = "".join(chr(_START_OF_TEXT) + text for text in terminated_texts)
    code_points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.int32)
    is_start = code_points == _START_OF_TEXT
    code_points = _normalize_code_points(code_points)
    is_letter = code_points != _SPACE
    keep_indices = np.flatnonzero(is_letter | np.roll(is_letter, 1) | is_start)
    starts = keep_indices.searchsorted(np.flatnonzero(is_start))
    lengths = np.diff(starts, append=len(keep_indices)) - 1

    padded = np.insert(code_points[keep_indices], np.repeat(starts, order - 1), _SPACE)
    windows = np.lib.stride_tricks.sliding_window_view(padded, order)
    positions = concat_ranges(
        starts + 1 + (order - 1) * np.arange(len(starts)), lengths
    )
    encoded = pa.array(hash_ngrams(windows)[positions]).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy()
    position_by_id = np.empty(len(encoded.dictionary), np.int64)
    position_by_id[ngram_ids] = positions
    return CharNgrams(lengths_to_offsets(lengths), ngram_ids, windows[position_by_id])


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of code points."""
    hashes = np.full(len(ngrams), GOLDEN_GAMMA)
    for column in ngrams.T:
        hashes += column.view(np.uint32)
        hashes *= GOLDEN_GAMMA
    return mix64(hashes)


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    counts = np.bincount(code_points)
    table = np.full(len(counts), _SPACE, np.int32)
    for code_point in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table[code_points]
