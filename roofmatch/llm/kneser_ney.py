"""Interpolated Kneser-Ney character models, fitted with Spark and stored in sorted hash arrays."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from roofmatch.llm.blocks import blocks
from roofmatch.llm.char_grams import extract_char_ngrams, hash_ngrams
from roofmatch.llm.tables import stage_table
from roofmatch.operators.skew import skew_join, with_group_rank
from roofmatch.storage.scratch import stage

# Unigrams back off to a uniform distribution over roughly the number of Unicode letters.
ALPHABET_SIZE = 1 << 17


class HashArray(NamedTuple):
    """A lookup table of values keyed by hashes in ascending order."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of_sums(cls, hashes: np.ndarray, values: np.ndarray) -> Self:
        """Build a lookup table by summing the values for each distinct hash."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        return cls(unique_hashes, np.bincount(inverse, values))

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or 0 if it is missing."""
        indices = self.hashes.searchsorted(hashes) % len(self.hashes)
        return self.values[indices] * (self.hashes[indices] == hashes)


@dataclass(frozen=True)
class CharacterModels:
    """In-memory models: each language's discounted n-gram probabilities and their sums by context.

    A context's remaining probability mass is the backoff weight for the next lower-order model.
    """

    order: int
    languages: list[str]
    shares: list[HashArray]
    given_out: list[HashArray]

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return ``P(last character | context)`` for each language and n-gram."""
        probs = np.full((len(self.languages), len(grams)), 1 / ALPHABET_SIZE)
        for length in range(1, self.order + 1):
            suffix_hashes, first_indices, inverse = np.unique(
                hash_ngrams(grams[:, -length:]), True, True
            )
            context_hashes = hash_ngrams(grams[first_indices, -length:-1])
            for lang_probs, discounted_probs, context_mass in zip(
                probs, self.shares, self.given_out
            ):
                lang_probs *= 1 - context_mass.get(context_hashes)[inverse]
                lang_probs += discounted_probs.get(suffix_hashes)[inverse]
        return probs

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the surprisal of the last character, in bits, for each language and n-gram."""
        return -np.log2(self.probabilities(grams))


@dataclass(frozen=True)
class ModelPart:
    """A shard of ``StoredModels``, holding each language's n-gram and context surprisal terms."""

    order: int
    languages: list[str]
    gram_bits: list[HashArray]
    context_bits: list[HashArray]

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return this shard's contribution to the last character's surprisal, by language and n-gram."""
        bits = np.zeros((len(self.languages), len(grams)))
        for length in range(1, self.order + 1):
            suffix_hashes, first_indices, inverse = np.unique(
                hash_ngrams(grams[:, -length:]), True, True
            )
            context_hashes = hash_ngrams(grams[first_indices, -length:-1])
            for lang_bits, gram_bits, context_bits in zip(
                bits, self.gram_bits, self.context_bits
            ):
                lang_bits += (
                    gram_bits.get(suffix_hashes) + context_bits.get(context_hashes)
                )[inverse]
        return bits


@dataclass(frozen=True)
class StoredModels:
    """Models too large for a task, stored as a table and read in shards of ``max_grams`` n-grams.

    A character's surprisal is ``log2(ALPHABET_SIZE)`` bits, plus a term for each known n-gram ending
    in it and each known context before it. Shard scores are therefore additive for any split.
    """

    order: int
    languages: list[str]
    max_grams: int
    terms: DataFrame

    def parts(self) -> Iterator[ModelPart]:
        """Lazily load shards that cover every n-gram exactly once, ordered by language."""
        for start in range(1, self.terms.count() + 1, self.max_grams):
            in_shard = col("place").between(start, start + self.max_grams - 1)
            arrays = _collect_by_language(
                self.terms.filter(in_shard), "gram_bits", "context_bits"
            )
            yield ModelPart(self.order, *arrays)


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Aggregate ``lang, fold, text`` into ``lang, fold, gram, n``; ``lang`` must not be null."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.table(batch).append_column("row", pa.array(np.arange(len(batch))))
            for group in (
                rows.group_by(["lang", "fold"]).aggregate([("row", "list")]).to_pylist()
            ):
                for _, block in blocks(batch["text"].take(group["row_list"])):
                    _, gram_ids, unique_grams = extract_char_ngrams(block, order)
                    labels = {
                        key: pa.repeat(group[key], len(unique_grams))
                        for key in ("lang", "fold")
                    }
                    grams = pa.array(
                        unique_grams.view(f"<U{order}").ravel(), pa.string()
                    )
                    yield pa.record_batch(
                        {**labels, "gram": grams, "n": np.bincount(gram_ids)}
                    )

    counts = texts.mapInArrow(
        count_partition, "lang string, fold bigint, gram string, n bigint"
    )
    return counts.groupBy("lang", "fold", "gram").agg(expr("sum(n) AS n"))


def fit_character_models(
    counts: DataFrame, order: int, max_grams: int
) -> CharacterModels | StoredModels:
    """Fit one model per language from ``lang, gram, n`` counts, without pruning.

    The models are held in memory if they total at most ``max_grams`` n-grams, otherwise in a table.
    """
    grams = _add_lower_order_counts(counts, order)
    if grams.count() <= max_grams:
        return CharacterModels(
            order,
            *_collect_by_language(
                _add_discounted_probabilities(grams), "share", "share"
            ),
        )
    languages = sorted(row.lang for row in grams.select("lang").distinct().collect())
    terms = _compute_log_prob_terms(
        stage_table(_add_discounted_probabilities(grams)), order
    )
    terms = stage_table(with_group_rank(terms, [], ["lang", "gram"]))
    return StoredModels(order, languages, max_grams, terms)


def _add_lower_order_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return ``lang, gram, n, length, context`` for n-grams of every length up to ``order``."""
    levels = [counts.groupBy("lang", "gram").agg(expr("sum(n) AS n"))]
    while len(levels) < order:
        # Lower orders use continuation counts: the number of distinct preceding characters.
        by_suffix = levels[-1].groupBy("lang", expr("substring(gram, 2) AS gram"))
        levels.append(by_suffix.agg(expr("count(*) AS n")))
    derived_columns = (
        "length(gram) AS length",
        "left(gram, length(gram) - 1) AS context",
    )
    return stage(reduce(DataFrame.union, levels).selectExpr("*", *derived_columns))


def _add_discounted_probabilities(grams: DataFrame) -> DataFrame:
    """Add the discounted probability ``share``, backoff weight ``rest`` and context's ``n_followers``."""
    # The standard discount n1 / (n1 + 2 n2), with add-one smoothing so that it is never 0 or 1.
    discount_sql = "(count_if(n = 1) + 1) / (count_if(n = 1) + 2 * count_if(n = 2) + 3) AS discount"
    discounts = grams.groupBy("lang", "length").agg(expr(discount_sql))
    context_aggs = expr("sum(n) AS n_in_context"), expr("count(*) AS n_followers")
    context_stats = grams.groupBy("lang", "context").agg(*context_aggs)
    joined = skew_join(
        skew_join(grams, context_stats, ["lang", "context"]),
        discounts,
        ["lang", "length"],
    )
    backoff_sql = "discount * n_followers / n_in_context AS rest"
    return joined.selectExpr("*", "(n - discount) / n_in_context AS share", backoff_sql)


def _compute_log_prob_terms(discounted_probs: DataFrame, order: int) -> DataFrame:
    """Return ``lang, length, gram, gram_bits, context_bits``; a context's n-grams split its bits evenly.

    The probability ``share + rest * shorter`` is the lower-order ``shorter`` times two factors: the
    backoff weight ``rest``, and one that is 1 for an unseen n-gram. The terms are their negative logs.
    """
    levels = [
        discounted_probs.filter("length = 1").withColumn(
            "shorter", lit(1 / ALPHABET_SIZE)
        )
    ]
    for length in range(2, order + 1):
        lower_order = levels[-1].selectExpr(
            "lang", "gram AS ending", "share + rest * shorter AS shorter"
        )
        current_order = discounted_probs.filter(f"length = {length}").selectExpr(
            "*", "substring(gram, 2) AS ending"
        )
        levels.append(
            stage_table(
                skew_join(current_order, lower_order, ["lang", "ending"]).drop("ending")
            )
        )
    return reduce(DataFrame.unionByName, levels).selectExpr(
        "lang",
        "length",
        "gram",
        "-log2(1 + share / (rest * shorter)) AS gram_bits",
        "-log2(rest) / n_followers AS context_bits",
    )


def _collect_by_language(
    grams: DataFrame, gram_value_col: str, context_value_col: str
) -> tuple[list[str], list[HashArray], list[HashArray]]:
    """Collect the languages and, for each, lookup tables of n-gram values and summed context values."""
    value_columns = (
        f"{gram_value_col} AS for_gram",
        f"{context_value_col} AS for_context",
    )
    table = grams.selectExpr("lang", "length", "gram", *value_columns).toArrow()
    languages = sorted(table["lang"].unique().to_pylist())
    lang_tables = (
        table.filter(pc.field("lang") == lang).sort_by("gram") for lang in languages
    )
    arrays = list(map(_build_hash_arrays, lang_tables))
    return (
        languages,
        [by_gram for by_gram, _ in arrays],
        [by_context for _, by_context in arrays],
    )


def _build_hash_arrays(grams: pa.Table) -> tuple[HashArray, HashArray]:
    chunks = []
    for length in grams["length"].unique().to_pylist():
        rows = grams.filter(pc.field("length") == length)
        code_points = (
            np.array(rows["gram"].to_pylist(), f"<U{length}")
            .view(np.int32)
            .reshape(-1, length)
        )
        values = rows["for_gram"].to_numpy(), rows["for_context"].to_numpy()
        chunks.append(
            (hash_ngrams(code_points), hash_ngrams(code_points[:, :-1]), *values)
        )
    gram_hashes, context_hashes, gram_values, context_values = map(
        np.concatenate, zip(*chunks)
    )
    return HashArray.of_sums(gram_hashes, gram_values), HashArray.of_sums(
        context_hashes, context_values
    )
