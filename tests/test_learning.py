"""Test the models for correct labels, quality on held-out data, and data leakage."""

import json
from collections import Counter

import numpy as np
import pytest

from roofmatch.learning.classifier import fit_predict_multiclass, fit_predict_binary
from roofmatch.plans import learned
from tests.fixtures import get_sample_folder
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def large_sample():
    return get_sample_folder("sf0.1")


def area_under_roc(rows):
    positive_scores, negative_scores = (
        np.array([row.score for row in rows if row.label == label])
        for label in (True, False)
    )
    assert min(len(positive_scores), len(negative_scores)) >= 50
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


@pytest.mark.parametrize(
    ("query", "at_least"),
    [(learned.learn_pair_matcher, 0.8), (learned.learn_false_detections, 0.85)],
)
def test_held_out_auc_meets_threshold_and_matches_report(
    spark, large_sample, tmp_path, query, at_least
):
    test_rows = (
        query(spark, large_sample, str(tmp_path)).filter("fold = 'test'").collect()
    )
    assert area_under_roc(test_rows) >= at_least
    (report_path,) = tmp_path.glob("quality/part-*")
    metrics = json.loads(report_path.read_text())
    assert metrics["n_test"] == len(test_rows)
    assert metrics["area_under_roc"] == pytest.approx(
        area_under_roc(test_rows), abs=0.01
    )


def test_building_type_model_beats_majority_class_baseline(spark, large_sample):
    rows = learned.learn_building_type(spark, large_sample).collect()
    ((majority_class, _),) = Counter(
        row.label for row in rows if row.fold == "train"
    ).most_common(1)
    accuracy_gains = [
        (row.label == row.predicted) - (row.label == majority_class)
        for row in rows
        if row.fold == "test"
    ]
    assert np.mean(accuracy_gains) >= 0.15


def test_multiclass_model_supports_high_cardinality_labels(spark, tmp_path):
    features_df = spark.range(3000).selectExpr("id AS line_id", "id DIV 20 AS p_size")
    labelled_df = features_df.selectExpr("*", "'type ' || p_size AS label")
    correct_df = fit_predict_multiclass(labelled_df, ["line_id"], str(tmp_path)).filter(
        "predicted = label"
    )
    assert correct_df.filter("fold = 'test'").select("label").distinct().count() == 150


def test_every_pair_is_scored_and_labelled_by_latest_review(spark, land):
    labels = land.verdicts("pair_reviews", ("line_id", "way_id"), "same_building")
    expected = []
    for key in ((pair.footprint.id, pair.building.id) for pair in land.diff.pairs):
        fold = "unlabelled" if key not in labels else "train" if key[0] % 5 else "test"
        expected.append((*key, labels.get(key), fold, True))
    scored_df = learned.learn_pair_matcher(spark, land.folder)
    is_valid_prediction = "score BETWEEN 0 AND 1 AND predicted = (score >= 0.5)"
    assert_same_rows(
        scored_df.selectExpr("line_id", "way_id", "label", "fold", is_valid_prediction),
        expected,
    )


def test_model_is_independent_of_held_out_labels_and_partitioning(spark, tmp_path):
    def compute_scores(label_expr, partitions):
        df = spark.range(300, numPartitions=partitions)
        df = df.selectExpr("id AS line_id", "id % 17 AS p_size", "id % 7 AS p_noise")
        scored_df = fit_predict_binary(
            df.selectExpr("*", f"{label_expr} AS label"), ["line_id"], str(tmp_path)
        )
        return sorted(collect_rows(scored_df.select("line_id", "score")))

    label_expr = "(p_size + line_id % 3 > 9)"
    assert compute_scores(label_expr, partitions=1) == compute_scores(
        f"{label_expr} != (line_id % 5 = 0)", partitions=5
    )


def test_fewer_than_two_training_classes_yields_default_predictions(spark, tmp_path):
    features_df = spark.range(20).selectExpr("id AS line_id", "id AS p_size")
    single_class_df = features_df.selectExpr("*", "line_id % 5 = 0 AS label")
    scored_df = fit_predict_binary(single_class_df, ["line_id"], str(tmp_path))
    assert {row.score for row in scored_df.collect()} == {0.5}
    unlabelled_df = features_df.selectExpr(
        "*", "IF(line_id % 5 = 0, 'house', NULL) AS label"
    )
    predictions_df = fit_predict_multiclass(unlabelled_df, ["line_id"], str(tmp_path))
    assert {row.predicted for row in predictions_df.collect()} == {None}
