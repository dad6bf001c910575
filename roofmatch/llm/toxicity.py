"""Toxicity classification using a factorization machine over hashed terms.

The model learns pairwise interactions as well as per-term weights, so it can distinguish an insult
that co-occurs with a group mention from either term alone. Feature selection runs in Spark and
keeps terms that predict the label, individually or in pairs. The model is trained on the labelled
rows using only those terms, and scoring takes a single scan.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, size, sort_array, xxhash64

from roofmatch.llm.blocks import blocks, list_array_from_offsets, lengths_to_offsets
from roofmatch.llm.factorization_machine import FactorizationMachine, fit_machine
from roofmatch.llm.feature_pairs import select_interacting_features
from roofmatch.llm.tables import stage_table
from roofmatch.llm.terms import term_sets
from roofmatch.storage.scratch import broadcast_if_small

THRESHOLD = 0.7
MAX_LABELLED_ROWS = 30_000
MAX_OCCURRENCES = 5_000_000
N_FACTORS = 4

_N_TRAINING_STEPS = 1000
# G-test critical value at a significance level of 0.001.
_MIN_G_STATISTIC = 10.83
_REG_PARAM = 0.0015


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of ascending term hashes and a factorization machine with one feature per term."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text_col: Column | str) -> Column:
        """Return the probability that each text is toxic, without truncating it.

        Null and empty texts get the same score as any text with no in-vocabulary terms.
        """

        @arrow_udf("double")
        def score_udf(texts: pa.Array) -> pa.Array:
            feature_blocks = (
                _to_feature_indices(*term_sets(block), self.terms)
                for _, block in blocks(texts)
            )
            return pa.array(
                np.concatenate(
                    [
                        self.machine.probabilities(*features)
                        for features in feature_blocks
                    ]
                )
            )

        return score_udf(text_col)

    def classify(self, docs_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score`` and ``predicted`` columns; ``predicted`` is 1 when ``score >= threshold``.

        Duplicate rows get the same score, empty input yields empty output, and existing columns
        with these names are overwritten. Only ``text`` is used, so other columns may be null.
        """
        scored_df = docs_df.withColumn("score", self.score("text"))
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def drop_toxic(self, docs_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold."""
        return docs_df.filter(self.score("text") < threshold)


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    max_occurrences: int = MAX_OCCURRENCES,
    n_factors: int = N_FACTORS,
) -> ToxicityModel:
    """Train on the full text of documents with a ``toxic`` label (1 or 0) in ``labels_df``.

    At most ``max_labelled_rows`` labels are sampled, ordered by a hash of ``doc_id``. If the sample
    contains more than ``max_occurrences`` occurrences of the selected terms, trailing rows are
    dropped; terms never are. Null labels are ignored, an ID with conflicting labels is treated as
    toxic, and examples are deduplicated. Unless both classes are present, no terms are learned and
    every text gets the same score, at most 0.5.
    """
    doc_labels = labels_df.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(expr("int(max(int(toxic)) > 0) AS toxic"))
    sample_df = doc_labels.orderBy(xxhash64("doc_id")).limit(max_labelled_rows)
    sample_df = broadcast_if_small(sample_df, max_labelled_rows)
    texts_df = docs_df.select("doc_id", "text").join(sample_df, "doc_id")
    examples_df = texts_df.select("doc_id", "toxic", _hash_terms("text").alias("terms"))
    sample_order = expr("min(xxhash64(doc_id)) AS turn")
    examples_df = stage_table(examples_df.groupBy("toxic", "terms").agg(sample_order))

    counts_df = _count_terms(examples_df)
    terms = _select_significant_terms(examples_df, counts_df)
    if n_factors:
        terms = np.union1d(
            terms, _select_interaction_terms(examples_df, counts_df, max_occurrences)
        )
    offsets, features, labels = _collect_training_examples(
        examples_df, terms, max_occurrences
    )
    if labels.all():
        offsets = offsets[:1]
        features = features[:0]
        labels = labels[:0]
    # Scale regularization with sampling noise and the number of clean texts a weight could affect.
    n_clean = np.bincount(
        features[np.repeat(labels == 0, np.diff(offsets))], minlength=len(terms)
    )
    penalties = _REG_PARAM * np.sqrt(len(labels) * (1 + n_clean))
    machine = fit_machine(
        offsets, features, labels, penalties, n_factors, _N_TRAINING_STEPS
    )
    return ToxicityModel(terms, machine)


def _collect_training_examples(
    examples_df: DataFrame, terms: np.ndarray, max_occurrences: int
) -> tuple[np.ndarray, ...]:
    """Collect examples to the driver as offsets, ascending feature indices and labels.

    Examples are selected in ``turn`` order, up to a total of ``max_occurrences`` term occurrences.
    """
    features = sort_array(_filter_known_terms("terms", terms)).alias("features")
    training_data = stage_table(examples_df.select("turn", "toxic", features))
    feature_counts = (
        training_data.select("turn", size("features").alias("n"))
        .toArrow()
        .sort_by("turn")
    )
    over_limit_keys = feature_counts["turn"].to_numpy()[
        feature_counts["n"].to_numpy().cumsum() > max_occurrences
    ]
    if len(over_limit_keys):
        training_data = training_data.filter(col("turn") < int(over_limit_keys[0]))
    training_data = (
        training_data.withColumn("rank", xxhash64("toxic", "features"))
        .toArrow()
        .sort_by("rank")
    )
    features = training_data["features"].combine_chunks()
    offsets = lengths_to_offsets(features.value_lengths().to_numpy())
    return offsets, features.flatten().to_numpy(), training_data["toxic"].to_numpy()


def _count_terms(examples_df: DataFrame) -> DataFrame:
    """Return ``term, n, n_clean`` for terms that occur in more than one example."""
    counts = examples_df.selectExpr("toxic", "explode(terms) AS term").groupBy("term")
    counts = counts.agg(expr("count(*) AS n"), expr("count_if(toxic = 0) AS n_clean"))
    return stage_table(counts.filter("n > 1"))


def _entropy_sql(a: str | int, b: str | int) -> str:
    """Build SQL for the label entropy summed over all rows, given class counts ``a`` and ``b``."""
    total_expr, a_expr, b_expr = (
        f"({n}) * ln(greatest({n}, 1))" for n in (f"{a} + {b}", a, b)
    )
    return f"({total_expr} - {a_expr} - {b_expr})"


def _select_significant_terms(
    examples_df: DataFrame, counts_df: DataFrame
) -> np.ndarray:
    """Return the terms associated with the label according to a G-test, sorted ascending."""
    n_toxic, n_clean = examples_df.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    total_entropy = _entropy_sql(n_toxic, n_clean)
    entropy_with_term = _entropy_sql("n - n_clean", "n_clean")
    entropy_without_term = _entropy_sql(
        f"{n_toxic} - n + n_clean", f"{n_clean} - n_clean"
    )
    return _collect_sorted_terms(
        counts_df.filter(
            f"2 * ({total_entropy} - {entropy_with_term} - {entropy_without_term}) >= {_MIN_G_STATISTIC}"
        )
    )


def _select_interaction_terms(
    examples_df: DataFrame, counts_df: DataFrame, max_occurrences: int
) -> np.ndarray:
    """Return the terms with a significant pairwise interaction, regardless of their main effect."""
    # Each term is tested with every other, so raise the threshold to correct for multiple testing.
    min_g_statistic = _MIN_G_STATISTIC + 2 * np.log(max(counts_df.count(), 1))
    # A second term can explain at most the entropy of a term's rows, so this pruning loses no pairs.
    terms = _collect_sorted_terms(
        counts_df.filter(
            f"2 * {_entropy_sql('n - n_clean', 'n_clean')} >= {min_g_statistic}"
        )
    )
    training_data = _collect_training_examples(examples_df, terms, max_occurrences)
    return terms[
        select_interacting_features(
            examples_df.sparkSession, *training_data, min_g_statistic
        )
    ]


def _collect_sorted_terms(terms_df: DataFrame) -> np.ndarray:
    return np.sort(terms_df.select("term").toArrow()["term"].to_numpy().view(np.uint64))


def _to_feature_indices(
    offsets: np.ndarray, terms: np.ndarray, known: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Map term sets to indices into the ``known`` vocabulary, dropping out-of-vocabulary terms."""
    positions = known.searchsorted(terms)
    matched_indices = np.flatnonzero(
        (positions < len(known)) & (np.append(known, np.uint64())[positions] == terms)
    )
    return matched_indices.searchsorted(offsets), positions[matched_indices].astype(
        np.int32
    )


def _hash_terms(text_col: str) -> Column:
    @arrow_udf("array<bigint>")
    def hash_terms_udf(texts: pa.Array) -> pa.Array:
        block_sets = (term_sets(block) for _, block in blocks(texts))
        return pa.concat_arrays(
            [
                list_array_from_offsets(offsets, terms.view(np.int64))
                for offsets, terms in block_sets
            ]
        )

    return hash_terms_udf(text_col)


def _filter_known_terms(terms_col: str, known: np.ndarray) -> Column:
    @arrow_udf("array<int>")
    def filter_known_terms_udf(term_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(term_lists.value_lengths().to_numpy())
        return list_array_from_offsets(
            *_to_feature_indices(
                offsets, term_lists.flatten().to_numpy().view(np.uint64), known
            )
        )

    return filter_known_terms_udf(terms_col)
