"""Language identification by the character model with the lowest cross-entropy per character.

Confidence and rejection are calibrated on a held-out 10% of the training texts, using models fitted
on the rest. The final models are then fitted on all training texts.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr

from roofmatch.llm.blocks import TextBlock, blocks, list_array_from_offsets
from roofmatch.llm.char_grams import extract_char_ngrams
from roofmatch.llm.columns import unique_column_name, expand_struct
from roofmatch.llm.kneser_ney import (
    ALPHABET_SIZE,
    CharacterModels,
    ModelPart,
    StoredModels,
    count_ngrams,
    fit_character_models,
)
from roofmatch.llm.tables import stage_table
from roofmatch.operators.skew import skew_join
from roofmatch.storage.scratch import stage

UNDETERMINED = "und"
ORDER = 4
# Maximum number of n-grams a task holds in memory at once, at about 20 bytes each.
MAX_NGRAMS = 1_000_000
REJECTION_RATE = 0.005

_N_FOLDS = 10
_INVERSE_TEMPERATURES = 2.0 ** np.arange(-6, 4)
# Beyond this many characters, cross-entropy variance is driven by topic rather than sampling noise.
_SATURATION_LENGTH = 200
_DIGEST_SQL = "unhex(sha2(coalesce(text, ''), 256))"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character models with their calibration parameters.

    ``sharpness`` is the inverse softmax temperature. ``typical`` is each language's median
    cross-entropy on its own texts; a text is rejected if its scaled excess is above ``limits``.
    """

    models: CharacterModels | StoredModels
    sharpness: float
    typical: np.ndarray
    limits: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``closest``, ``cross_entropy``, ``score``, ``rejected`` and ``language`` to each row.

        ``closest`` is the language with the lowest ``cross_entropy`` (bits per character) over the
        whole text, with ties broken by name. ``score`` is its probability among the trained languages.
        A text that fits it worse than nearly all of that language's texts is ``rejected``, and its
        ``language`` is ``und``. Null texts, texts without letters, and all texts if no languages were
        trained, get ``und`` in both columns with score 0. Duplicate rows are preserved, an empty
        input stays empty, and existing columns with these five names are replaced.
        """
        schema = "closest string, cross_entropy double, score double, rejected boolean"
        predict = partial(
            _predict_languages,
            self.models.languages,
            self.sharpness,
            self.typical,
            self.limits,
        )
        return _score_documents(
            docs, self.models, predict, f"{schema}, language string"
        )


def fit_language_identifier(
    labelled: DataFrame,
    order: int = ORDER,
    max_grams: int = MAX_NGRAMS,
    rejection_rate: float = REJECTION_RATE,
) -> LanguageIdentifier:
    """Fit and calibrate an identifier on the full ``text`` of every row with a non-null ``lang``.

    About ``rejection_rate`` of a language's own texts will be rejected. A language with no held-out
    calibration texts rejects nothing. ``max_grams`` bounds memory without affecting results: scoring
    scans the texts once per shard of ``max_grams`` n-grams.
    """
    fold_sql = f"pmod(xxhash64(text), {_N_FOLDS}) AS fold"
    texts = labelled.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", fold_sql, "text"
    )
    texts = texts.withColumn("fold", expr("least(fold, 1)"))
    counts = stage(count_ngrams(texts, order))
    calibration_models = fit_character_models(
        counts.filter("fold > 0"), order, max_grams
    )
    scores = stage(
        _compute_calibration_scores(texts.filter("fold = 0"), calibration_models)
    ).filter("entropy IS NOT NULL")

    models = fit_character_models(counts, order, max_grams)
    thresholds = _compute_rejection_thresholds(scores, rejection_rate)
    medians, limits = np.reshape(
        [thresholds.get(lang, (0, np.inf)) for lang in models.languages], (-1, 2)
    ).T
    return LanguageIdentifier(
        models, _select_inverse_temperature(scores), medians, limits
    )


def _predict_languages(
    languages: list[str],
    sharpness: float,
    typical: np.ndarray,
    limits: np.ndarray,
    entropies: np.ndarray,
    lengths: np.ndarray,
) -> pa.Array:
    n_texts, n_languages = entropies.shape
    closest = np.full(n_texts, n_languages)
    min_entropy = np.zeros(n_texts)
    score = np.zeros(n_texts)
    rejected = closest >= 0
    if n_languages:
        is_nonempty = lengths > 0
        entropies = entropies[is_nonempty]
        lengths = lengths[is_nonempty]
        best_lang_ids = closest[is_nonempty] = entropies.argmin(axis=1)
        min_entropy[is_nonempty] = entropies.min(axis=1)
        score[is_nonempty] = np.exp(
            _log_posteriors(entropies, lengths, sharpness).max(axis=1)
        )
        excess = (min_entropy[is_nonempty] - typical[best_lang_ids]) / _entropy_scale(
            lengths
        )
        rejected[is_nonempty] = excess > limits[best_lang_ids]
    labels = pa.array([*languages, UNDETERMINED])
    predictions = {
        "closest": labels.take(closest),
        "cross_entropy": pa.array(min_entropy, mask=closest == n_languages),
        "score": score,
        "rejected": rejected,
        "language": labels.take(np.where(rejected, n_languages, closest)),
    }
    return pa.record_batch(predictions).to_struct_array()


def _score_documents(
    docs: DataFrame,
    models: CharacterModels | StoredModels,
    score_fn: Callable[..., pa.Array],
    schema: str,
    *columns: str,
) -> DataFrame:
    """Score each text and add the output of ``score_fn`` as the columns defined by ``schema``.

    ``score_fn`` receives the cross-entropies by text and language, character counts, and ``columns``.
    """

    @arrow_udf(schema)
    def score_from_texts(texts: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        results = []
        for rows, block in blocks(texts):
            bits, lengths = _score_text_block(models, block)
            entropies = bits / np.maximum(lengths, 1)[:, None]
            results.append(
                score_fn(
                    entropies, lengths, *(column[rows] for column in extra_columns)
                )
            )
        return pa.concat_arrays(results)

    if isinstance(models, CharacterModels):
        return expand_struct(docs, score_from_texts("text", *columns))
    n_languages = len(models.languages)

    @arrow_udf(schema)
    def score_from_sums(
        sums: pa.Array, n_chars: pa.Array, *extra_columns: pa.Array
    ) -> pa.Array:
        lengths = n_chars.to_numpy()
        bits = np.zeros((len(sums), n_languages))
        rows = np.repeat(np.arange(len(sums)), sums.value_lengths().to_numpy())
        lang_ids, values = (field.to_numpy() for field in sums.flatten().flatten())
        np.add.at(bits, (rows, lang_ids), values)
        entropies = np.log2(ALPHABET_SIZE) + bits / np.maximum(lengths, 1)[:, None]
        # Round so that ties do not depend on floating-point summation order.
        return score_fn(entropies.round(10), lengths, *extra_columns)

    join_key = unique_column_name(docs, "digest")
    totals_col = unique_column_name(docs, "found")
    keyed_docs = docs.withColumn(join_key, expr(_DIGEST_SQL))
    shard_scores = (
        _score_model_part(docs, shard, models.languages) for shard in models.parts()
    )
    totals_sql = "struct(sort_array(flatten(collect_list(sums))) AS sums, max(n_chars) AS n_chars)"
    by_digest = reduce(DataFrame.union, shard_scores).groupBy(
        col("digest").alias(join_key)
    )
    joined = skew_join(
        keyed_docs,
        stage_table(by_digest.agg(expr(totals_sql).alias(totals_col))),
        [join_key],
    )
    scored = expand_struct(
        joined, score_from_sums(f"{totals_col}.sums", f"{totals_col}.n_chars", *columns)
    )
    return scored.drop(join_key, totals_col)


def _score_model_part(
    docs: DataFrame, shard: ModelPart, languages: list[str]
) -> DataFrame:
    """Return ``digest, n_chars, sums`` per distinct text, with the shard's bits by language index."""
    lang_ids = np.array([languages.index(lang) for lang in shard.languages])

    def score_block(block: TextBlock) -> pa.Array:
        bits, lengths = _score_text_block(shard, block)
        sums = pa.record_batch(
            {"language": np.tile(lang_ids, len(block)), "bits": bits.ravel()}
        )
        sums = list_array_from_offsets(
            len(lang_ids) * np.arange(len(block) + 1), sums.to_struct_array()
        )
        return pa.record_batch({"n_chars": lengths, "sums": sums}).to_struct_array()

    @arrow_udf("n_chars bigint, sums array<struct<language: bigint, bits: double>>")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([score_block(block) for _, block in blocks(texts)])

    scored = docs.select(
        expr(_DIGEST_SQL).alias("digest"), score_texts("text").alias("bits")
    )
    return stage_table(scored.select("digest", "bits.*").dropDuplicates(["digest"]))


def _score_text_block(
    models: CharacterModels | ModelPart, block: TextBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total bits by text and language, and each text's character count."""
    offsets, gram_ids, unique_grams = extract_char_ngrams(block, models.order)
    lengths = np.diff(offsets)
    sums = np.zeros((len(block), len(models.languages)))
    nonempty_rows = np.flatnonzero(lengths)
    for lang_id, bits in enumerate(models.bits(unique_grams)):
        sums[nonempty_rows, lang_id] = np.add.reduceat(
            bits.take(gram_ids), offsets[nonempty_rows]
        )
    return sums, lengths


def _entropy_scale(lengths: np.ndarray) -> np.ndarray:
    """Estimate the standard deviation of cross-entropy by text length, up to a constant factor."""
    return np.sqrt(1 / np.maximum(lengths, 1) + 1 / _SATURATION_LENGTH)


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    logits = -sharpness * entropies / _entropy_scale(lengths)[:, None]
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _compute_calibration_scores(
    texts: DataFrame, models: CharacterModels | StoredModels
) -> DataFrame:
    """Compute each text's ``entropy`` under its ``lang``, ``spread``, and loss per inverse temperature."""
    languages = np.array(models.languages, object)

    def evaluate(
        entropies: np.ndarray, lengths: np.ndarray, labels: pa.Array
    ) -> pa.Array:
        label_mask = np.array(labels.to_pylist(), object)[:, None] == languages
        losses = [
            -(_log_posteriors(entropies, lengths, beta) * label_mask).sum(1)
            for beta in _INVERSE_TEMPERATURES
        ]
        is_invalid = (lengths == 0) | ~label_mask.any(axis=1)
        metrics = {
            "entropy": pa.array((entropies * label_mask).sum(axis=1), mask=is_invalid),
            "spread": _entropy_scale(lengths),
            "losses": list_array_from_offsets(
                len(losses) * np.arange(len(labels) + 1), np.ravel(losses, order="F")
            ),
        }
        return pa.record_batch(metrics).to_struct_array()

    schema = "entropy double, spread double, losses array<double>"
    scored = _score_documents(texts, models, evaluate, schema, "lang")
    return scored.select("lang", "entropy", "spread", "losses")


def _select_inverse_temperature(scores: DataFrame) -> float:
    losses = scores.selectExpr(
        *(f"sum(losses[{i}])" for i in range(len(_INVERSE_TEMPERATURES)))
    ).first()
    return (
        1.0
        if losses[0] is None
        else float(_INVERSE_TEMPERATURES[np.argmin(np.round(losses, 6))])
    )


def _compute_rejection_thresholds(
    scores: DataFrame, rejection_rate: float
) -> dict[str, tuple[float, float]]:
    """Return each language's median cross-entropy and ``1 - rejection_rate`` quantile of scaled excess."""
    # An exact percentile keeps one counter per distinct value, so round to limit the cardinality.
    medians = scores.groupBy("lang").agg(
        expr("percentile(round(entropy, 3), 0.5) AS typical")
    )
    threshold_expr = expr(
        f"percentile(ceil(100 * (entropy - typical) / spread), {1 - rejection_rate}) / 100"
    )
    # Safe to broadcast: there is at most one row per model language, and their number is bounded.
    thresholds = (
        scores.join(broadcast(medians), "lang")
        .groupBy("lang", "typical")
        .agg(threshold_expr)
    )
    return {
        lang: (median, threshold) for lang, median, threshold in thresholds.collect()
    }
