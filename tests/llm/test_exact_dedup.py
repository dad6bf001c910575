import hashlib
import re
from collections import defaultdict

import pytest

from roofmatch.llm import queries
from roofmatch.llm.exact_dedup import (
    DUPLICATE_GROUPS_SQL,
    drop_exact_duplicates,
    find_exact_duplicates,
    group_digests,
)
from tests.llm.support import EDGE_CASE_ROWS, create_docs_df
from tests.support import assert_same_rows, run_duckdb_query, get_executed_plan

ROWS = [
    *EDGE_CASE_ROWS,
    (1, "a b"),
    (2, "a  b"),
    (3, "ab\n\n"),
    (4, "A b"),
    (5, "a b"),
    (1, "own"),
]


def verdicts(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((doc_id, text))
    for normalized_text, group in groups.items():
        group.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        for rank, (doc_id, text) in enumerate(group):
            yield doc_id, group[0][0], len(group), rank == 0, digest, text


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(DUPLICATE_GROUPS_SQL, sample_dir)
    assert_same_rows(queries.exact_dedup(spark, sample_dir), expected)


@pytest.mark.parametrize(("fan_in", "n_partitions"), [(2, 11), (3, 9), (8, 1)])
def test_edge_case_results_are_independent_of_fan_in_and_partitioning(
    spark, fan_in, n_partitions
):
    docs_df = create_docs_df(
        spark, ROWS, "run", "kept", "digest", "n_chars"
    ).repartition(n_partitions)
    assert_same_rows(
        find_exact_duplicates(docs_df, fan_in), [row[:-1] for row in verdicts(ROWS)]
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    deduped_df = drop_exact_duplicates(
        create_docs_df(spark, ROWS, "row", "dropped", "id")
    )
    expected = [(row[0], row[-1], *["clash"] * 3) for row in verdicts(ROWS) if row[3]]
    assert_same_rows(deduped_df, expected)


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    rows = [
        (1, 3, b"x", 3, 10),
        (2, 3, b"x", 3, 10),
        (3, 3, b"x", 3, 11),
        (4, 3, b"x", 4, 10),
    ]
    schema = "doc_id long, n_chars int, digest binary, n_bytes int, witness long"
    grouped_df = group_digests(spark.createDataFrame(rows, schema))
    assert_same_rows(
        grouped_df.select("doc_id", "keep_id"), [(1, 1), (2, 1), (3, 3), (4, 4)]
    )


def test_merge_rounds_use_sort_aggregate_without_python_udfs(spark, capsys):
    duplicates_df = spark.range(3000, numPartitions=8).selectExpr(
        "id AS doc_id", "'same' AS text"
    )
    result_df = find_exact_duplicates(duplicates_df, fan_in=2)
    plan = get_executed_plan(result_df, capsys)
    assert plan.count("functions=[min(best") == plan.count("SortAggregate") / 2 == 3
    assert "Python" not in plan
    assert_same_rows(result_df.select("keep_id", "group_size").distinct(), [(0, 3000)])


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_docs_df(spark, [])).count() == 0
    assert drop_exact_duplicates(create_docs_df(spark, [])).count() == 0
