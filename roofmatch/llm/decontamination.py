"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Benchmark items and documents are normalized the same way: A-Z are lowercased, and words are split
on non-alphanumeric ASCII characters. The automaton holds every word n-gram of every item, with a
space around each word so that only whole words match. Each document is scanned once, map-side,
and matches are mapped back to character offsets in the original text. No shuffle is needed.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr, inline, lit, sha2

from roofmatch.llm.blocks import (
    TextBlock,
    blocks,
    make_normalization_table,
    lengths_to_offsets,
)
from roofmatch.llm.columns import unique_column_name, expand_struct
from roofmatch.llm.spans import merge_spans
from roofmatch.storage.scratch import broadcast_if_small, stage, stage_and_count

WINDOW_WORDS = 10
# The automaton uses about 400 bytes of worker memory per byte of benchmark text.
AUTOMATON_TEXT_BYTES = 600_000

_SPACE = ord(" ")
_NORMALIZATION_TABLE = make_normalization_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"
_CONTAMINATION_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Add the contamination columns ``n_words``, ``n_hit``, ``item_ids`` and ``spans``.

    ``benchmark`` must have an ``item_id`` and the ``text_columns``, such as a question and answer.
    Each text contributes its n-grams of ``window`` words, or a single n-gram if it is shorter.
    ``n_hit`` counts the document words covered by a matching n-gram. ``spans`` are the maximal
    runs of matched words, as zero-based, end-exclusive word and character offsets into the
    original text. ``item_ids`` lists the distinct matched item IDs as sorted strings.

    Null texts and texts without words never match. Items with a null ID match but are not listed.
    Texts are never truncated, and duplicate rows each get a result. An empty benchmark matches
    nothing, and an empty ``docs`` returns no rows. Existing columns with the four output names are
    replaced.

    A benchmark larger than ``automaton_text_bytes`` is split into shards, with one scan per shard.
    """
    text_expr = f"explode(array({', '.join(text_columns)})) AS text"
    items = benchmark.selectExpr("string(item_id) AS item_id", text_expr).dropna(
        subset="text"
    )
    items = items.distinct()
    n_bytes = items.selectExpr("coalesce(sum(octet_length(text) + 1), 1)").first()[0]
    n_shards = math.ceil(n_bytes / automaton_text_bytes)
    shards = (
        items.filter(f"pmod(xxhash64(item_id, text), {n_shards}) = {i}")
        for i in range(n_shards)
    )
    scanners = (
        _build_scanner(list(map(tuple, shard.collect())), window) for shard in shards
    )
    scan = next(scanners)
    if n_shards == 1:
        return expand_struct(docs, scan("text", *_null_match_columns()))
    temp_column = unique_column_name(docs, "earlier")
    matches = _find_matches(docs, scanners).selectExpr(f"struct(*) AS {temp_column}")
    prior = col(temp_column)
    joined = docs.join(matches, sha2("text", 256) == prior["digest"], "left")
    return expand_struct(joined, scan("text", prior["item_ids"], prior["spans"])).drop(
        temp_column
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows that match the benchmark. ``options`` are passed to ``find_contamination``."""
    annotated = find_contamination(
        docs.selectExpr("text", "struct(*) AS row"), benchmark, **options
    )
    return annotated.filter("n_hit = 0").selectExpr("inline(array(row))")


def _null_match_columns() -> tuple[Column, Column]:
    return lit(None).cast("array<string>"), lit(None).cast(_SPANS_TYPE)


def _find_matches(
    docs: DataFrame, scanners: Iterator[Callable[..., Column]]
) -> DataFrame:
    """Return ``digest, item_ids, spans`` for each distinct text matched by any scanner."""
    hashed_docs = docs.select("text", sha2("text", 256).alias("digest"))
    scans = (
        hashed_docs.select(
            "digest", inline(array(scan("text", *_null_match_columns())))
        )
        for scan in scanners
    )
    matches = reduce(DataFrame.union, (stage(df.filter("n_hit > 0")) for df in scans))
    merged = matches.groupBy("digest").agg(
        *(
            expr(f"flatten(collect_set({name})) AS {name}")
            for name in ("item_ids", "spans")
        )
    )
    return broadcast_if_small(
        *stage_and_count(merged, each="size(item_ids) + size(spans)")
    )


def _build_scanner(
    items: list[tuple[str | None, str]], window: int
) -> Callable[..., Column]:
    """Build a UDF that scans a text for ``items`` and merges in any prior item IDs and spans."""

    @arrow_udf(_CONTAMINATION_SCHEMA)
    def scan(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        automaton = _build_automaton(items, window)
        for texts, prior_ids, prior_spans in batches:
            item_ids = [ids or [] for ids in prior_ids.to_pylist()]
            spans = [doc_spans or [] for doc_spans in prior_spans.to_pylist()]
            n_words = np.zeros(len(texts), np.int64)
            for row_slice, block in blocks(texts):
                tokenized = _TokenizedBlock(block)
                n_words[row_slice] = np.diff(tokenized.first)
                for block_row, batch_row in enumerate(
                    range(row_slice.start, row_slice.stop)
                ):
                    if len(automaton) and (
                        matches := list(automaton.iter(tokenized.normalized(block_row)))
                    ):
                        matched_id_sets = {ids for _, (_, ids) in matches}
                        item_ids[batch_row] = sorted(
                            set(item_ids[batch_row]).union(*matched_id_sets)
                        )
                        spans[batch_row] = tokenized.spans(
                            block_row, matches, spans[batch_row]
                        )
            n_hit = [
                sum(span["end_word"] - span["first_word"] for span in doc_spans)
                for doc_spans in spans
            ]
            result_columns = {
                "n_words": n_words,
                "n_hit": pa.array(n_hit, pa.int64()),
                "item_ids": pa.array(item_ids, prior_ids.type),
                "spans": pa.array(spans, prior_spans.type),
            }
            yield pa.record_batch(result_columns).to_struct_array()

    return scan


def _build_automaton(
    items: list[tuple[str | None, str]], window: int
) -> ahocorasick.Automaton:
    """Build a byte-level automaton that maps each n-gram to its word count and item IDs."""
    ids_by_pattern = defaultdict(set)
    for item_id, text in items:
        if words := text.encode().translate(_NORMALIZATION_TABLE).split():
            for start in range(max(len(words) - window, 0) + 1):
                ids_by_pattern[
                    b" ".join(words[start : start + window]).decode("latin-1")
                ].add(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in ids_by_pattern.items():
        automaton.add_word(
            f" {pattern} ", (pattern.count(" ") + 1, frozenset(item_ids - {None}))
        )
    automaton.make_automaton()
    return automaton


class _TokenizedBlock:
    """A block split into words, with offsets into both the original and the normalized text."""

    def __init__(self, block: TextBlock):
        self._block = block
        translated = block.translated(_NORMALIZATION_TABLE).data
        in_word = translated != _SPACE
        self._starts, self._ends = block.runs(in_word)
        self.first = self._starts.searchsorted(block.offsets)
        # Offset of the space preceding each word in the normalized text.
        self._spaces = lengths_to_offsets(self._ends - self._starts + 1)
        normalized = np.zeros(self._spaces[-1] + 1, np.uint8)
        normalized[self._spaces] = _SPACE
        normalized[normalized == 0] = translated[in_word]
        self._normalized = normalized.tobytes().decode("latin-1")
        self._bounds = self._spaces[self.first].tolist()

    def normalized(self, row: int) -> str:
        """Return a row's normalized text, with a space before and after each word."""
        return self._normalized[self._bounds[row] : self._bounds[row + 1] + 1]

    def spans(
        self, row: int, matches: list[tuple], prior_spans: list[dict]
    ) -> list[dict]:
        """Merge automaton matches with prior spans and map them to offsets in the original text."""
        word_offset = self.first[row]
        match_ends, lengths = np.array(
            [(end, length) for end, (length, _) in matches]
        ).T
        ends = self._spaces.searchsorted(self._bounds[row] + match_ends) - word_offset
        prior_bounds = np.array(
            [(s["first_word"], s["end_word"]) for s in prior_spans], int
        ).reshape(-1, 2)
        starts, ends = merge_spans(
            np.r_[ends - lengths, prior_bounds[:, 0]], np.r_[ends, prior_bounds[:, 1]]
        )

        byte_start, byte_end = self._block.offsets[row : row + 2]
        byte_to_char = lengths_to_offsets(
            self._block.data[byte_start:byte_end] & 0xC0 != 0x80
        )
        start_chars = byte_to_char[self._starts[word_offset + starts] - byte_start]
        end_chars = byte_to_char[self._ends[word_offset + ends - 1] - byte_start]
        bounds = np.column_stack([starts, ends, start_chars, end_chars]).tolist()
        return [dict(zip(_SPAN_FIELDS, span)) for span in bounds]
