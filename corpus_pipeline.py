"""Prepare raw documents for training: filter, deduplicate, decontaminate and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the corpus tables, and
processes the full output of the previous stage. All but the last preserve the input columns,
whatever their names, and empty input produces empty output. Texts are never truncated. Null text
is treated as an empty string, and duplicate rows are reduced to one by the second stage.
"""

from pyspark.sql import DataFrame, SparkSession

from roofmatch.llm.decontamination import drop_contaminated
from roofmatch.llm.exact_dedup import drop_exact_duplicates
from roofmatch.llm.jaccard_join import drop_near_duplicates
from roofmatch.llm.queries import sample_with_token_counts, train_toxicity_model
from roofmatch.llm.tables import with_small_arrow_batches, read_table, stage_table


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(
        with_small_arrow_batches(docs)
    )


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def deduplicate_fuzzy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by shingle similarity and keep the first document per cluster."""
    return drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from an item of the benchmark table in ``sf_dir``."""
    return drop_contaminated(
        with_small_arrow_batches(docs), read_table(spark, sf_dir, "benchmark")
    )


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample several tokenizations per document and check that each decodes to the original."""
    return sample_with_token_counts(with_small_arrow_batches(docs))


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("exact_dedup", deduplicate_exact),
    ("jaccard_join", deduplicate_fuzzy),
    ("decontamination", decontaminate_documents),
    ("sentencepiece", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage_table(apply_stage(spark, docs, sf_dir))
    return docs
