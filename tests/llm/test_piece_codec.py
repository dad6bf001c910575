import struct
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
import sentencepiece

from roofmatch.llm import queries
from roofmatch.llm.piece_codec import decode, sample_segmentations
from roofmatch.llm.piece_vocabulary import PieceVocabulary
from roofmatch.llm.tokenizer_files import TokenizerFile
from tests.llm.bruteforce import segmentations
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(
        model_proto=TokenizerFile.read(queries.PIECE_MODEL).content
    )


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary(TokenizerFile.read(queries.PIECE_MODEL))


def segmentation_distribution(text, model, vocabulary, alpha):
    id_by_piece = {model.id_to_piece(n).replace("▁", " "): n for n in range(len(model))}
    all_segmentations = segmentations(f" {text}", id_by_piece)
    weights = np.exp(
        [alpha * vocabulary.log_weights[list(ids)].sum() for ids in all_segmentations]
    )
    return dict(zip(all_segmentations, weights / weights.sum()))


def group_by_document(samples):
    grouped = defaultdict(list)
    for row in samples.orderBy("sample_no").collect():
        grouped[row.doc_id].append(row)
    return grouped


def test_query_returns_distinct_samples_decodable_by_sentencepiece(
    spark, sample_dir, model
):
    samples = group_by_document(queries.sentencepiece_samples(spark, sample_dir))
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        doc_samples = samples[doc_id]
        assert (
            len({tuple(row.ids) for row in doc_samples})
            == len(doc_samples)
            >= 1 + (len(text) > 20)
        )
        assert all(
            row.round_trip and model.decode(row.ids) == text for row in doc_samples
        )


def test_exhaustive_sampling_returns_all_segmentations_with_probabilities(
    spark, model, vocabulary
):
    expected = segmentation_distribution("an  apple", model, vocabulary, alpha=0.5)
    docs = create_docs_df(spark, [(1, "an  apple")])
    samples = group_by_document(
        sample_segmentations(docs, vocabulary, 1000, alpha=0.5)
    )[1]
    assert len(samples) == len(expected) > 50
    assert {tuple(row.ids): np.exp(row.log_prob) for row in samples} == pytest.approx(
        expected
    )
    assert all(row.log_inclusion == 0 for row in samples)
    assert (np.diff([row.perturbed for row in samples]) < 0).all()


def test_distribution_matches_sampling_without_replacement(spark, model, vocabulary):
    probs = segmentation_distribution("a to", model, vocabulary, alpha=0.1)
    n_docs = 12_000
    docs = spark.range(n_docs).selectExpr("id AS doc_id", "'a to' AS text")
    samples = group_by_document(
        sample_segmentations(docs, vocabulary, 2, alpha=0.1)
    ).values()
    observed = Counter(
        tuple(tuple(row.ids) for row in doc_samples) for doc_samples in samples
    )
    expected = {
        (a, b): n_docs * probs[a] * probs[b] / (1 - probs[a])
        for a, b in permutations(probs, 2)
    }
    assert observed.keys() <= expected.keys()
    assert sum(
        (observed[pair] - n) ** 2 / n for pair, n in expected.items()
    ) < 1.7 * len(expected)
    estimates = [
        len(r.ids) * np.exp(r.log_prob - r.log_inclusion)
        for doc_samples in samples
        for r in doc_samples
    ]
    mean_length = sum(len(ids) * prob for ids, prob in probs.items())
    assert sum(estimates) / n_docs == pytest.approx(mean_length, rel=0.03)


def test_samples_depend_only_on_key_text_and_seed(spark, vocabulary):
    docs = create_docs_df(spark, [(n, generate_text(n % 20, 60)) for n in range(40)])
    samples = collect_rows(sample_segmentations(docs, vocabulary, 3))
    assert_same_rows(sample_segmentations(docs.repartition(7), vocabulary, 3), samples)
    reseeded = collect_rows(sample_segmentations(docs, vocabulary, 3, seed=1))
    assert len({tuple(ids) for _, _, ids, *_ in samples + reseeded}) == 240


def test_edge_cases_round_trip(spark, vocabulary):
    rows = [*EDGE_CASE_ROWS, (1, "  two  spaces  "), (2, "7")]
    docs = create_docs_df(spark, rows, "ids", "row_seed").selectExpr(
        "*", "text AS original"
    )
    samples = sample_segmentations(docs, vocabulary, 3)
    samples = samples.withColumn("text", decode("ids", vocabulary))
    counts = (
        samples.filter("text <=> original AND row_seed = 'clash'")
        .groupBy("doc_id")
        .count()
    )
    expected = dict.fromkeys(dict(rows), 3) | {
        -7: 1,
        -6: 1,
        -4: 1,
        2: 1,
        2**40: 6,
        None: 4,
    }
    assert dict(counts.collect()) == expected | {-5: 2}


def test_unigram_model_preserves_scores_and_marks_unknown_characters(spark):
    def serialize_piece(piece, prob, piece_type=1):
        piece_bytes = piece.encode()
        score = struct.pack("<f", np.log(prob))
        fields = b"\x0a%c%s\x15%s\x18%c" % (
            len(piece_bytes),
            piece_bytes,
            score,
            piece_type,
        )
        return b"\x0a%c%s" % (len(fields), fields)

    # A synthetic model without byte fallback, in which one piece spans two words.
    pieces = {"▁": 0.4, "a": 0.3, "▁a": 0.2, "a▁a": 0.1}
    model_proto = serialize_piece("<unk>", 1, piece_type=2) + b"".join(
        serialize_piece(*piece) for piece in pieces.items()
    )
    vocabulary = PieceVocabulary(TokenizerFile("tiny.model", model_proto))
    samples = sample_segmentations(
        create_docs_df(spark, [(1, "a a😀é")]), vocabulary, 9
    ).collect()
    weights = {
        (3, 3): 0.04,
        (1, 4): 0.04,
        (3, 1, 2): 0.024,
        (1, 2, 3): 0.024,
        (1, 2, 1, 2): 0.0144,
    }
    expected = {
        (*ids, 0, 0): weight / sum(weights.values()) for ids, weight in weights.items()
    }
    assert {tuple(row.ids): np.exp(row.log_prob) for row in samples} == pytest.approx(
        expected
    )
    assert not any(row.round_trip for row in samples)


def test_decode_handles_special_null_and_invalid_ids(spark, model, vocabulary):
    hello_ids = model.encode("hello")
    lead_byte_id = model.piece_to_id("<0xE2>")
    id_lists = [
        [1, *hello_ids, 2],
        [],
        None,
        [lead_byte_id],
        [*hello_ids, None, -1, 10**6],
    ]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>").coalesce(
        1
    )
    texts = [text for (text,) in df.select(decode("ids", vocabulary)).collect()]
    assert texts == ["hello", "", None, "�", model.decode([*hello_ids, 0, 0, 0])]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "")]])
def test_handles_input_without_text(spark, vocabulary, rows):
    samples = sample_segmentations(create_docs_df(spark, rows), vocabulary)
    assert_same_rows(samples.select("doc_id", decode("ids", vocabulary)), rows)
