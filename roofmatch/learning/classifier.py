"""Train a random forest on a DataFrame's labelled rows and apply the saved model to all rows.

The input has predictor columns and a ``label``, which is null if unknown. Labelled rows whose
``line_id`` is divisible by five are held out, so all rows of a footprint are in the same fold.
"""

import json
import logging
import math
from collections.abc import Sequence

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, desc, lit

from roofmatch.learning.predictors import PREDICTOR_PREFIX
from roofmatch.storage.scratch import stage

log = logging.getLogger(__name__)

RANDOM_FOREST_PARAMS = {
    "numTrees": 24,
    "impurity": "entropy",
    "minInstancesPerNode": 3,
    "featureSubsetStrategy": "0.5",
    "seed": 7,
}
MIN_DEPTH, MIN_BINS = 8, 32

_ROWS_PER_TASK = 200_000
_MIN_TASKS = 4
_FOLD_SQL = "IF(label IS NULL, 'unlabelled', IF(line_id % 5 = 0, 'test', 'train'))"


def fit_predict_binary(
    df: DataFrame, key_cols: Sequence[str], model_path: str
) -> DataFrame:
    """Fit a binary classifier and return ``key_cols`` with ``label, fold, score, predicted``.

    ``score`` is the probability that the boolean label is true. It is 0.5 for every row unless
    both classes occur in the training set.
    """
    examples = _prepare_examples(df, key_cols)
    score = lit(0.5)
    label_counts = _label_counts(examples)
    if len(label_counts) > 1:
        examples = _fit_predict(examples, key_cols, label_counts, model_path)
        score = vector_to_array("probability")[list(label_counts).index(True)]
    predictions = examples.select(*key_cols, "label", "fold", score.alias("score"))
    predictions = stage(predictions.selectExpr("*", "score >= 0.5D AS predicted"))

    test_df = predictions.filter("fold = 'test'").selectExpr(
        "score", "double(label) AS label"
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    _report_metrics(predictions, model_path, area_under_roc=evaluator.evaluate(test_df))
    return predictions


def fit_predict_multiclass(
    df: DataFrame, key_cols: Sequence[str], model_path: str
) -> DataFrame:
    """Fit a multiclass classifier and return ``key_cols`` with ``label, fold, predicted``.

    ``predicted`` is a string label, or null if there are no training labels.
    """
    examples = _prepare_examples(df, key_cols)
    label_counts = _label_counts(examples)
    predicted = lit(next(iter(label_counts), None)).cast("string")
    if len(label_counts) > 1:
        examples = _fit_predict(examples, key_cols, label_counts, model_path)
        predicted = lit(list(label_counts))[col("prediction").cast("int")]
    predictions = stage(
        examples.select(*key_cols, "label", "fold", predicted.alias("predicted"))
    )
    _report_metrics(predictions, model_path)
    return predictions


def _prepare_examples(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    # Single precision masks rounding differences from summation order, so reruns are reproducible.
    predictor_exprs = (
        f"float(coalesce({name}, 0))"
        for name in df.columns
        if name.startswith(PREDICTOR_PREFIX)
    )
    predictors = f"array({', '.join(predictor_exprs)}) AS predictors"
    return stage(df.selectExpr(*key_cols, "label", f"{_FOLD_SQL} AS fold", predictors))


def _label_counts(examples: DataFrame) -> dict:
    """Return the row count for each training label, most frequent first."""
    counts = examples.filter("fold = 'train'").groupBy("label").count()
    return dict(counts.orderBy(desc("count"), "label").collect())


def _fit_predict(
    examples: DataFrame, key_cols: Sequence[str], label_counts: dict, model_path: str
) -> DataFrame:
    features_df = examples.withColumn("features", array_to_vector("predictors"))
    target = array_position(lit(list(label_counts)), col("label")) - 1
    # Spark rejects more than 100 classes unless the class count is set in the column metadata.
    target_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(label_counts)}}
    # Random forest sampling depends on partitioning and row order, so both must be deterministic.
    train_df = (
        features_df.filter("fold = 'train'")
        .withColumn("target", target.cast("double"))
        .withMetadata("target", target_metadata)
        .repartition(
            max(sum(label_counts.values()) // _ROWS_PER_TASK, _MIN_TASKS), *key_cols
        )
        .sortWithinPartitions(*key_cols)
    )
    classifier = RandomForestClassifier(
        labelCol="target", **RANDOM_FOREST_PARAMS, **_choose_tree_params(label_counts)
    )
    model = classifier.fit(stage(train_df))
    model.write().overwrite().save(f"{model_path}/forest")
    return RandomForestClassificationModel.load(f"{model_path}/forest").transform(
        features_df
    )


def _choose_tree_params(label_counts: dict) -> dict[str, int]:
    """Scale tree depth and bin count with label entropy so the trees can separate the classes."""
    total = sum(label_counts.values())
    entropy_bits = math.ceil(
        sum(n / total * math.log2(total / n) for n in label_counts.values())
    )
    return {
        "maxDepth": max(MIN_DEPTH, min(2 * entropy_bits, 30)),
        "maxBins": max(MIN_BINS, 4 << entropy_bits),
    }


def _report_metrics(
    predictions: DataFrame, model_path: str, **extra_metrics: float
) -> None:
    """Log the test set metrics and write them alongside the model."""
    metric_exprs = "count(*) AS n_test", "avg(int(predicted <=> label)) AS accuracy"
    metrics = predictions.filter("fold = 'test'").selectExpr(*metric_exprs).first()
    metrics_json = json.dumps({**metrics.asDict(), **extra_metrics})
    log.info("quality on held-out rows: %s", metrics_json)
    report_df = predictions.sparkSession.range(1, numPartitions=1).select(
        lit(metrics_json)
    )
    report_df.write.mode("overwrite").text(f"{model_path}/quality")
