"""SentencePiece segmentation sampling and decoding. Neither requires a shuffle."""

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64
from pyspark.sql.types import StructType

from roofmatch.llm.blocks import (
    BLOCK_BYTES,
    TextBlock,
    blocks,
    chunk_slices,
    lengths_to_offsets,
)
from roofmatch.llm.columns import unique_column_name
from roofmatch.llm.gumbel_search import GumbelSearch, Sample
from roofmatch.llm.hashing import mix64
from roofmatch.llm.piece_lattice import Lattice, Path
from roofmatch.llm.piece_vocabulary import PieceVocabulary

N_SAMPLES = 2

_SAMPLE_SCHEMA = """sample_no int, ids array<int>, log_prob double, perturbed double,
    log_inclusion double, round_trip boolean"""


def sample_segmentations(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    n_samples: int = N_SAMPLES,
    alpha: float = 1.0,
    seed: int = 0,
    key_col: str = "doc_id",
) -> DataFrame:
    """Replace each row's ``text`` with ``n_samples`` distinct segmentations, one per output row.

    Segmentations of the whole text are sampled without replacement, with probability proportional
    to the product of their piece probabilities raised to ``alpha``. The new columns are a
    zero-based ``sample_no``, the piece ``ids``, their ``log_prob``, the ``perturbed`` ranking
    score, and ``log_inclusion``. Weighting samples by ``exp(log_prob - log_inclusion)`` gives
    unbiased estimates over all segmentations. Samples depend only on the text, the ``key_col``
    value and ``seed``, so duplicate rows get the same samples. Null is treated as an ordinary key.

    Each sample is decoded immediately, and ``round_trip`` indicates whether it matches the input.
    Texts are not normalized, so this always holds for models with byte fallback. A text with fewer
    than ``n_samples`` segmentations yields all of them: an empty text yields one row with empty
    ``ids``, and a null text one row with null ``ids``. Other columns are preserved unless their
    names collide with the new ones. Empty input produces empty output.
    """
    if n_samples < 1:
        raise ValueError("at least one sample must be asked for")
    sample_schema = StructType.fromDDL(_SAMPLE_SCHEMA)
    seed_col = unique_column_name(docs, "row_seed")
    seeded_df = docs.withColumn(seed_col, xxhash64(key_col, lit(seed))).drop(
        *sample_schema.names
    )
    output_schema = StructType(
        [*seeded_df.drop("text", seed_col).schema, *sample_schema]
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = vocabulary.trie()
        for batch in batches:
            for row_slice, block in blocks(batch["text"]):
                seeds = batch[seed_col][row_slice].to_numpy().view(np.uint64)
                samples_by_row = list(
                    _sample_lattice(
                        Lattice(block, vocabulary, trie, alpha), seeds, n_samples
                    )
                )
                passthrough = batch[row_slice].drop_columns(["text", seed_col])
                columns = _build_sample_columns(
                    passthrough, batch["text"][row_slice], samples_by_row, vocabulary
                )
                yield pa.record_batch(columns, output_schema.names)

    return seeded_df.mapInArrow(encode_partition, output_schema)


def decode(ids: Column | str, vocabulary: PieceVocabulary) -> Column:
    """Decode an array of piece IDs to text, returning null for null input.

    Control pieces are skipped, null or out-of-vocabulary IDs decode to the unknown piece, and byte
    pieces that form invalid UTF-8 decode to the replacement character.
    """

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        row_slices = chunk_slices(id_lists.offsets.to_numpy(), BLOCK_BYTES)
        texts = (
            text
            for row_slice in row_slices
            for text in _decode_ids(id_lists[row_slice], vocabulary)
        )
        return pa.array(
            (text and text.decode(errors="replace") for text in texts), pa.string()
        )

    return decode_ids(ids)


def _sample_lattice(
    lattice: Lattice, seeds: np.ndarray, n_samples: int
) -> Iterator[list[Sample]]:
    """Yield the samples for each text. The long random walks are vectorized across all texts."""
    paths = [lattice.dive(mix64(seeds + sample_no)) for sample_no in range(n_samples)]
    path_offsets = [
        path.positions.searchsorted(lattice.texts.offsets).tolist() for path in paths
    ]
    for row, seed in enumerate(seeds.tolist()):
        spans = (slice(*offsets[row : row + 2]) for offsets in path_offsets)
        row_paths = [
            Path(path.positions[span], path.edges[span])
            for path, span in zip(paths, spans)
        ]
        yield GumbelSearch(lattice, row_paths, seed).samples()


def _build_sample_columns(
    batch: pa.RecordBatch,
    texts: pa.Array,
    samples_by_row: list[list[Sample]],
    vocabulary: PieceVocabulary,
) -> list:
    """Return the input columns repeated per sample, followed by the ``_SAMPLE_SCHEMA`` columns."""
    row_indices = np.repeat(
        np.arange(len(samples_by_row)), [len(samples) for samples in samples_by_row]
    )
    sample_numbers = pa.array(
        [sample_no for samples in samples_by_row for sample_no in range(len(samples))],
        pa.int32(),
    )
    pieces, *scores = zip(*(sample for samples in samples_by_row for sample in samples))
    offsets = pa.array(
        lengths_to_offsets([len(piece_ids) for piece_ids in pieces]), pa.int32()
    )
    is_null = texts.is_null().take(row_indices)
    ids = pa.ListArray.from_arrays(offsets, np.concatenate(pieces), mask=is_null)
    originals = texts.cast(pa.binary()).take(row_indices).to_pylist()
    round_trip = list(map(eq, _decode_ids(ids, vocabulary), originals))
    return [
        *batch.take(row_indices).columns,
        sample_numbers,
        ids,
        *np.array(scores, float),
        round_trip,
    ]


def _decode_ids(id_lists: pa.Array, vocabulary: PieceVocabulary) -> list[bytes | None]:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(vocabulary.surfaces)), ids, vocabulary.unknown_id
    )
    surfaces = TextBlock.of(vocabulary.surfaces.take(ids))
    text_offsets = surfaces.offsets[
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    dummy_prefix = b" " * vocabulary.adds_space
    texts = zip(
        TextBlock(surfaces.data, text_offsets).to_arrow().to_pylist(),
        id_lists.is_null().to_pylist(),
    )
    return [
        None if is_null else text.removeprefix(dummy_prefix) for text, is_null in texts
    ]
