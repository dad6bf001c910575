import math
import re
from collections import Counter

import numpy as np
import pytest

from roofmatch.llm import queries
from roofmatch.llm.kneser_ney import ALPHABET_SIZE, count_ngrams, fit_character_models
from roofmatch.llm.language_id import fit_language_identifier
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    read_sample_rows,
)

SYLLABLES = {
    "aa": "ka lo mi nu pe ra si tu ve zo",
    "bb": "sch ung ei ßt ör ka",
    "cc": "да но ру",
}
TRAINING_ROWS = [
    (lang, generate_text(n, 5 + n % 60, SYLLABLES[lang]))
    for lang in SYLLABLES
    for n in range(900)
]


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").coalesce(2)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [*TRAINING_ROWS, (None, "unlabelled"), ("aa", None), ("dd", "123")]
    return fit_language_identifier(
        create_labelled_df(spark, rows), order=3, rejection_rate=0.1
    )


def trigrams(text):
    padded = "  " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [padded[start : start + 3] for start in range(len(padded) - 2)]


def kneser_ney(counts, ngram):
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = kneser_ney(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 3
    )
    discounted_count = max(counts[ngram] - discount, 0)
    return (
        (discounted_count + discount * len(context_counts) * lower_order_prob)
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    lang_by_doc_id = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.language_id(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(lang_by_doc_id)
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [
                row.lang_pred == lang_by_doc_id[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        > 0.94
    )


def test_cross_entropy_matches_reference_kneser_ney(spark, identifier):
    text = "Kalo, MINU 42 pexé!"
    counts = Counter(
        ngram
        for lang, train_text in TRAINING_ROWS
        if lang == "aa"
        for ngram in trigrams(train_text)
    )
    expected = -np.mean(
        [math.log2(kneser_ney(counts, ngram)) for ngram in trigrams(text)]
    )
    row = identifier.identify(create_docs_df(spark, [(1, text)])).first()
    assert (row.closest, row.cross_entropy) == ("aa", pytest.approx(expected))


def test_probabilities_sum_to_one_for_full_and_sharded_models(spark):
    train_df = create_labelled_df(spark, TRAINING_ROWS[:50]).selectExpr(
        "*", "0L AS fold"
    )
    full_model = fit_character_models(count_ngrams(train_df, 3), 3, max_grams=10_000)
    shards = list(
        fit_character_models(count_ngrams(train_df, 3), 3, max_grams=40).parts()
    )
    shard_sizes = [len(shard.gram_bits[0].hashes) for shard in shards]
    assert (max(shard_sizes), sum(shard_sizes)) == (
        40,
        len(full_model.shares[0].hashes),
    )
    for context in ("ka", "a ", "qq"):
        ngrams = np.array(
            [[*map(ord, context), code] for code in range(ALPHABET_SIZE)], np.int32
        )
        probs = 2 ** -sum(shard.bits(ngrams) for shard in shards) / ALPHABET_SIZE
        assert probs.sum() == pytest.approx(1)
        np.testing.assert_allclose(probs, full_model.probabilities(ngrams))


def test_results_do_not_depend_on_max_grams(spark, identifier):
    labelled_df = create_labelled_df(spark, TRAINING_ROWS)
    sharded_identifier = fit_language_identifier(
        labelled_df, order=3, max_grams=200, rejection_rate=0.1
    )
    texts = [
        generate_text(n, 9, syllables)
        for syllables in (*SYLLABLES.values(), "th qu ka")
        for n in range(40)
    ]
    docs = create_docs_df(
        spark, [*EDGE_CASE_ROWS, *enumerate(texts)], "score", "digest", "found"
    )
    actual, expected = (
        model.identify(docs).sort("doc_id", "text")
        for model in (sharded_identifier, identifier)
    )
    assert actual.columns == expected.columns
    for actual_row, expected_row in zip(
        actual.collect(), expected.collect(), strict=True
    ):
        assert actual_row.asDict() == pytest.approx(expected_row.asDict())
    assert sharded_identifier.identify(create_docs_df(spark, [])).collect() == []


def test_rejection_is_calibrated_and_detects_unknown_language(spark, identifier):
    known_texts = [
        generate_text(n, 5 + n % 60, syllables)
        for syllables in SYLLABLES.values()
        for n in range(1000, 1300)
    ]
    unknown_texts = [generate_text(n, 20, "th qu wh ay oo") for n in range(50)]
    rows = (
        identifier.identify(
            create_docs_df(spark, enumerate(known_texts + unknown_texts))
        )
        .sort("doc_id")
        .collect()
    )
    assert [row.closest for row in rows[:900]] == [
        lang for lang in SYLLABLES for _ in range(300)
    ]
    assert 0.04 < np.mean([row.rejected for row in rows[:900]]) < 0.18
    assert {row.language for row in rows[900:]} == {"und"}


def test_closest_language_is_undetermined_only_for_text_without_letters(
    spark, identifier
):
    docs = create_docs_df(
        spark, [*EDGE_CASE_ROWS, (1, "12 ́ 😀"), (2, "日")], "score", "fields"
    )
    rows = identifier.identify(docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 2
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.closest in (SYLLABLES if has_letter else ["und"])
        assert 0.3 < row.score <= 1 if has_letter else row.score == 0


@pytest.mark.parametrize(
    ("rows", "closest"), [([], "und"), ([("bb", "x"), ("aa", "x")], "aa")]
)
def test_fit_handles_empty_or_tied_training_data(spark, rows, closest):
    identifier = fit_language_identifier(create_labelled_df(spark, rows))
    assert (
        identifier.identify(create_docs_df(spark, [(1, "text")])).first().closest
        == closest
    )
    assert identifier.identify(create_docs_df(spark, [])).collect() == []
