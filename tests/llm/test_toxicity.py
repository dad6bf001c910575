"""Tests for the toxicity classifier. The insults and group names are made-up words."""

import random
from unittest.mock import patch

import numpy as np
import pytest

from roofmatch.llm import queries, toxicity
from roofmatch.llm.blocks import lengths_to_offsets
from roofmatch.llm.factorization_machine import FactorizationMachine
from roofmatch.llm.feature_pairs import select_interacting_features
from roofmatch.llm.toxicity import fit_toxicity
from tests.fixtures import get_sample_folder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    read_sample_rows,
)

# Each word insults only one of the two groups, an XOR pattern that a linear model cannot learn.
LABEL_BY_PHRASE = {
    "blarg zibs": 1,
    "snorf wugs": 1,
    "blarg wugs": 0,
    "snorf zibs": 0,
    "": 0,
    "nice": 0,
}


def generate_corpus(first_id, n_docs):
    for doc_id in range(first_id, first_id + n_docs):
        phrase = random.Random(doc_id).choice(list(LABEL_BY_PHRASE))
        yield doc_id, phrase.replace(
            " ", f" {generate_text(doc_id, 20)} "
        ) + f" {doc_id}", LABEL_BY_PHRASE[phrase]


def fit(spark, rows, **options):
    labelled_df = spark.createDataFrame(
        rows, "doc_id long, text string, toxic int"
    ).coalesce(2)
    return fit_toxicity(labelled_df, labelled_df, **options)


@pytest.fixture(scope="module")
def model(spark):
    return fit(
        spark,
        [
            *generate_corpus(0, 600),
            (600, None, 0),
            (601, "blarg", None),
            (None, "nice", 1),
        ],
    )


def held_out_accuracy(spark, model):
    rows = list(generate_corpus(1000, 300))
    scored = (
        model.classify(create_docs_df(spark, [row[:2] for row in rows]))
        .sort("doc_id")
        .collect()
    )
    return np.mean(
        [scored_row.predicted == label for scored_row, (*_, label) in zip(scored, rows)]
    )


def test_query_is_accurate_on_held_out_documents(spark):
    folder = get_sample_folder("sf0.1")
    labels = dict(read_sample_rows(folder, "labels", "doc_id", "toxic"))
    rows = queries.toxicity(spark, folder).collect()
    assert len(rows) == len(read_sample_rows(folder, "documents", "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert (
        np.mean([row.predicted for row in held_out if labels.get(row.doc_id) == 1])
        > 0.75
    )
    assert (
        np.mean([row.predicted for row in held_out if labels.get(row.doc_id) == 0])
        < 0.01
    )


def test_pairwise_interactions_outperform_linear_model(spark, model):
    assert held_out_accuracy(spark, model) > 0.99
    assert (
        held_out_accuracy(spark, fit(spark, list(generate_corpus(0, 600)), n_factors=0))
        < 0.87
    )


def test_learns_terms_with_only_interaction_effects(spark):
    phrases = [
        (phrase, label) for phrase, label in LABEL_BY_PHRASE.items() if " " in phrase
    ]
    rows = [
        (n, f"{phrase} {generate_text(n, 20)}", label)
        for n, (phrase, label) in enumerate(phrases * 200)
    ]
    held_out = create_docs_df(spark, [row[:2] for row in rows[600:]])
    scored = fit(spark, rows[:600]).classify(held_out).sort("doc_id").collect()
    assert [row.predicted for row in scored] == [label for *_, label in rows[600:]]


def test_feature_selection_ignores_noise_paired_with_predictive_feature(spark):
    features = np.random.default_rng(0).random((800, 12)) < 0.4
    labels = (features[:, 0] | features[:, 3] & features[:, 11]).astype(int)
    selected = select_interacting_features(
        spark,
        lengths_to_offsets(features.sum(axis=1)),
        features.nonzero()[1],
        labels,
        20,
    )
    assert sorted(selected) == [3, 11]


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(
        np.array(0.3), rng.normal(size=5), rng.normal(size=(2, 5))
    )
    feature_ids = np.array([0, 2, 3])
    interaction_sum = np.triu(
        fm.factors[:, feature_ids].T @ fm.factors[:, feature_ids], 1
    ).sum()
    logits = np.array([0.3, 0.3 + fm.weights[feature_ids].sum() + interaction_sum])
    expected = 1 / (1 + np.exp(-logits))
    assert fm.probabilities(np.array([0, 0, 3]), feature_ids) == pytest.approx(expected)


def test_scores_edge_cases_without_truncating_text(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, f"BLARG! {'filler ' * 300_000} Zibs.")]
    scored = model.classify(create_docs_df(spark, rows, "score", "predicted")).collect()
    assert len(scored) == len(rows)
    assert all(0 <= row.score <= 1 for row in scored)
    assert [row.doc_id for row in scored if row.predicted] == [1]
    assert model.drop_toxic(create_docs_df(spark, rows, "score")).count() == len(
        EDGE_CASE_ROWS
    )
    assert model.classify(create_docs_df(spark, [])).collect() == []


def test_fit_does_not_depend_on_row_order(spark):
    rows = list(generate_corpus(0, 600))
    first_model, second_model = (
        fit(spark, train_rows, max_labelled_rows=300)
        for train_rows in (rows, rows[::-1] * 2)
    )
    assert (first_model.machine.factors == second_model.machine.factors).all()


def test_max_occurrences_downsamples_rows_but_keeps_rare_toxic_term(spark):
    texts = (
        [("aa bb cc", 1)] * 300
        + [("dd ee ff", 0)] * 300
        + [("", 0)] * 200
        + [("grr", 1)] * 40
    )
    rows = [(n, f"{text} {n}", label) for n, (text, label) in enumerate(texts)]
    with patch.object(toxicity, "fit_machine", wraps=toxicity.fit_machine) as fit_spy:
        capped_model = fit(spark, rows, max_occurrences=900)
    assert (
        capped_model.classify(create_docs_df(spark, [(1, "grr")])).first().predicted
        == 1
    )
    assert len(capped_model.terms) == 7
    assert 900 - 3 < len(fit_spy.call_args.args[1]) <= 900


@pytest.mark.parametrize(
    "rows", [[], [(1, "a", 0)], [(1, "a", 1), (2, "b", 1), (3, "c", 1)]]
)
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, rows):
    assert (
        fit(spark, rows).classify(create_docs_df(spark, [(1, "a")])).first().score
        <= 0.5
    )
