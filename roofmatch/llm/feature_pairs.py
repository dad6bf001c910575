"""Detect feature pairs that are more predictive of a label than either feature alone."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def select_interacting_features(
    spark: SparkSession,
    offsets: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    min_g_statistic: float,
) -> np.ndarray:
    """Return features with a significant interaction. Each row's features must be sorted ascending.

    Every co-occurring pair is tested. A pair is significant if each feature is associated with the
    label, with a G statistic of at least ``min_g_statistic``, among rows containing the other.
    """
    if not len(features):
        return features
    n_tasks = spark.sparkContext.defaultParallelism

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task_id in batch["id"].to_pylist():
                positions = np.flatnonzero(features % n_tasks == task_id)
                selected = _find_interacting_features(
                    positions, offsets, features, labels, min_g_statistic
                )
                yield pa.record_batch({"feature": selected})

    selected = spark.range(n_tasks, numPartitions=n_tasks).mapInArrow(
        search_partition, "feature bigint"
    )
    return selected.distinct().toArrow()["feature"].to_numpy()


def _find_interacting_features(
    positions: np.ndarray,
    offsets: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    min_g_statistic: float,
) -> np.ndarray:
    """Return the features in significant pairs whose first feature occurs at ``positions``."""
    n_features = int(features.max()) + 1
    n = np.arange(len(labels) + 1)
    n_log_n = n * np.log(np.maximum(n, 1))

    def count_by_label(codes: np.ndarray) -> np.ndarray:
        return np.bincount(codes, minlength=2 * n_features).reshape(2, n_features)

    def entropy(counts: np.ndarray) -> np.ndarray:
        return n_log_n[counts[0] + counts[1]] - n_log_n[counts[0]] - n_log_n[counts[1]]

    def is_significant(subset: np.ndarray, total: np.ndarray) -> np.ndarray:
        return (
            2 * (entropy(total) - entropy(subset) - entropy(total - subset))
            >= min_g_statistic
        )

    codes = features + np.repeat(n_features * labels, np.diff(offsets))
    marginal_counts = count_by_label(codes)
    is_selected = np.zeros(n_features, bool)
    positions = positions[features[positions].argsort(kind="stable")]
    first_features, starts = np.unique(features[positions], return_index=True)
    for feature, occurrences in zip(first_features, np.split(positions, starts[1:])):
        spans = zip(
            (occurrences + 1).tolist(),
            offsets[offsets.searchsorted(occurrences, "right")].tolist(),
        )
        joint_counts = count_by_label(
            np.concatenate([codes[start:end] for start, end in spans])
        )
        candidates = np.flatnonzero(joint_counts[0] + joint_counts[1] > 0)
        candidates = candidates[
            is_significant(
                joint_counts.take(candidates, axis=1), marginal_counts[:, [feature]]
            )
        ]
        candidates = candidates[
            is_significant(joint_counts[:, candidates], marginal_counts[:, candidates])
        ]
        if len(candidates):
            is_selected[feature] = is_selected[candidates] = True
    return np.flatnonzero(is_selected)
