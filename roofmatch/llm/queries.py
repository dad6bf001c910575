"""Queries that run each operator on a data directory's full corpus with production parameters."""

from pyspark.sql import DataFrame, SparkSession

from roofmatch.llm.decontamination import find_contamination
from roofmatch.llm.exact_dedup import find_exact_duplicates
from roofmatch.llm.jaccard_join import JaccardJoin
from roofmatch.llm.language_id import fit_language_identifier
from roofmatch.llm.licenses import scan_licenses
from roofmatch.llm.piece_codec import sample_segmentations
from roofmatch.llm.piece_vocabulary import PieceVocabulary
from roofmatch.llm.sharding import shuffle_into_shards
from roofmatch.llm.substring_dedup import remove_repeats
from roofmatch.llm.tables import read_table
from roofmatch.llm.tokenizer_files import TokenizerFile
from roofmatch.llm.toxicity import ToxicityModel, fit_toxicity

N_SHARDS = 16
PIECE_MODEL = "piece_bpe_32k.model"

# Holdout predicates: these documents are excluded from training and used to measure accuracy.
_LANGUAGE_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
_TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a random shuffle into shards of equal row count.

    The size and checksum let readers verify a shard. Sizes include one separator byte.
    ``grown_shard`` is null because changing the shard count requires a new shuffle.
    """
    return shuffle_into_shards(
        read_table(spark, data_dir, "documents"), N_SHARDS
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate cluster."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).classes()


def sentencepiece_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct segmentations of each document and check that each decodes to its text."""
    return sample_with_token_counts(read_table(spark, data_dir, "documents"))


def sample_with_token_counts(
    docs: DataFrame, model_path: str = PIECE_MODEL
) -> DataFrame:
    """Run ``sample_segmentations`` keyed by ``doc_id`` and add an ``n_tokens`` column."""
    vocabulary = PieceVocabulary(TokenizerFile.read(model_path))
    samples_df = sample_segmentations(docs.select("doc_id", "text"), vocabulary)
    return samples_df.selectExpr("*", "array_size(ids) AS n_tokens")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's closest trained language and whether that prediction is rejected."""
    docs = read_table(spark, data_dir, "documents")
    identifier = fit_language_identifier(docs.filter(f"NOT {_LANGUAGE_HELD_OUT}"))
    return identifier.identify(docs).selectExpr(
        "doc_id",
        f"{_LANGUAGE_HELD_OUT} AS held_out",
        "closest AS lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap: word counts, matched items and spans."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "spans",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    scored_df = train_toxicity_model(spark, data_dir).classify(
        read_table(spark, data_dir, "documents")
    )
    return scored_df.selectExpr(
        "doc_id", f"{_TOXICITY_HELD_OUT} AS held_out", "score", "predicted"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding held-out documents."""
    labels_df = read_table(spark, data_dir, "labels").filter(
        f"NOT {_TOXICITY_HELD_OUT}"
    )
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels_df)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and matched sentence IDs."""
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned_df.select(
        "doc_id", "license", "category", "licenses", "sentence_ids"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier ones, and a hash of the remaining text."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0L) AS n_bytes",
        "coalesce(octet_length(text), 0L) - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
