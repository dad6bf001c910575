"""Exact deduplication by merging sorted runs of digests up a binomial tree.

Each input partition is a leaf whose run lists its distinct digests. Each round integer-divides
the run IDs by ``fan_in``, merging that many sibling runs into one, until a single run remains.
Runs are partitioned by digest across all tasks, so the root is not a bottleneck, and a merge sees
at most ``fan_in`` entries per digest regardless of the number of duplicates. Only built-in
functions are used, and no text is shuffled.
"""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from roofmatch.operators.skew import skew_join
from roofmatch.storage.scratch import broadcast_if_small, stage, stage_and_count

FAN_IN = 8

# Space, tab, line feed, vertical tab, form feed and carriage return.
_WHITE_SPACE = (32, 9, 10, 11, 12, 13)
_NORMALIZED_TEXT_SQL = reduce(
    lambda expr, code: f"replace({expr}, chr({code}), '')",
    _WHITE_SPACE,
    "coalesce(text, '')",
)
_N_CHARS_SQL = "coalesce(length(text), 0)"
# Guard against digest collisions by also matching on byte length and a second hash.
_DEDUP_KEY_COLUMNS = ("digest", "n_bytes", "witness")

DUPLICATE_GROUPS_SQL = r"""
    WITH normalized AS (
        SELECT doc_id, coalesce(length(text), 0) AS n_chars,
               regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
        FROM documents)
    SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
           count(*) OVER (PARTITION BY content) AS group_size,
           row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
    FROM normalized
    WINDOW ranked AS (PARTITION BY content ORDER BY n_chars DESC, doc_id)
"""


def find_exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every input row.

    Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty.
    Each group keeps the text with the most characters, breaking ties by smallest ID (nulls last).
    Identical rows are ordinary duplicates: each is counted and returned, and only one is ``kept``.
    Texts are hashed in full regardless of length. Other columns are ignored, and empty input
    returns no rows.
    """
    normalized = docs.selectExpr(
        "doc_id", f"{_N_CHARS_SQL} AS n_chars", f"{_NORMALIZED_TEXT_SQL} AS content"
    )
    digests = normalized.selectExpr(
        "doc_id",
        "n_chars",
        "unhex(sha2(content, 256)) AS digest",
        "octet_length(content) AS n_bytes",
        "xxhash64(content) AS witness",
    )
    return group_digests(digests, fan_in)


def group_digests(digests: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Compute ``find_exact_duplicates`` output from ``doc_id, n_chars, digest, n_bytes, witness``."""
    if fan_in < 2:
        raise ValueError("a merge needs at least two runs")
    observation = Observation()
    indexed = digests.selectExpr(
        "*", "spark_partition_id() AS run", "monotonically_increasing_id() AS row_no"
    )
    leaves = stage(
        indexed.observe(observation, F.expr("coalesce(max(run), 0) AS last_run"))
    )
    entries = leaves.selectExpr(
        "run",
        *_DEDUP_KEY_COLUMNS,
        "struct(-n_chars AS brevity, doc_id IS NULL AS unnamed, doc_id, row_no) AS best",
        "1L AS group_size",
    )
    entries = _merge_siblings(entries, fan_in)
    last_run = observation.get["last_run"] // fan_in
    while last_run:
        entries = _merge_siblings(entries, fan_in)
        last_run = last_run // fan_in
    duplicate_groups = entries.filter("group_size > 1").drop("run")
    return skew_join(leaves, duplicate_groups, _DEDUP_KEY_COLUMNS, "left").selectExpr(
        "doc_id",
        "coalesce(best.doc_id, doc_id) AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        "coalesce(best.row_no = row_no, true) AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    dedup_results = stage(find_exact_duplicates(docs, fan_in))
    dropped_ids, n_dropped = stage_and_count(
        dedup_results.filter("NOT kept").select("doc_id").distinct()
    )
    dropped_ids = broadcast_if_small(dropped_ids, n_dropped).alias("dropped")
    join_condition = F.expr("row.doc_id <=> dropped.doc_id")
    unaffected_docs = docs.alias("row").join(dropped_ids, join_condition, "left_anti")
    # A non-unique ID can be both dropped and kept, so disambiguate its rows by text.
    ambiguous_results, n_ambiguous = stage_and_count(
        dedup_results.filter("kept")
        .alias("row")
        .join(dropped_ids, join_condition, "left_semi")
    )
    if not n_ambiguous:
        return unaffected_docs
    return unaffected_docs.union(
        _select_longest_rows(docs, broadcast_if_small(ambiguous_results, n_ambiguous))
    )


def _merge_siblings(entries: DataFrame, fan_in: int) -> DataFrame:
    """Run one merge round. ``min`` on a struct forces sort-based rather than hash aggregation."""
    parents = entries.withColumn("run", F.expr(f"run DIV {fan_in}"))
    return parents.groupBy("run", *_DEDUP_KEY_COLUMNS).agg(
        F.expr("min(best) AS best"), F.expr("sum(group_size) AS group_size")
    )


def _select_longest_rows(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the longest document matching each ID and digest in ``dedup_results``."""
    candidates = docs.selectExpr("doc_id AS id", "text", "struct(*) AS row")
    join_condition = F.expr(
        f"id <=> doc_id AND sha2({_NORMALIZED_TEXT_SQL}, 256) = text_sha256"
    )
    longest_row = F.expr(f"max_by(row, {_N_CHARS_SQL}) AS row")
    deduplicated = (
        candidates.join(dedup_results, join_condition)
        .groupBy("text_sha256")
        .agg(longest_row)
    )
    return deduplicated.selectExpr("inline(array(row))")
