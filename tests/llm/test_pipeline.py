import re

import corpus_pipeline
from roofmatch.llm import queries
from roofmatch.llm.tables import read_table, stage_table
from tests.llm import bruteforce
from tests.llm.support import EDGE_CASE_ROWS, create_docs_df, read_sample_rows


def test_each_stage_consumes_previous_stage_output(spark, sample_dir):
    non_toxic_ids = {
        row.doc_id
        for row in queries.toxicity(spark, sample_dir).collect()
        if row.score < 0.7
    }
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    non_toxic_rows = sorted(
        (row for row in rows if row[0] in non_toxic_ids),
        key=lambda r: (len(r[1]), -r[0]),
    )
    exact_deduped = list(
        {re.sub("[\x20\x09-\x0d]", "", row[1]): row for row in non_toxic_rows}.values()
    )
    canonical_ids = {
        canonical_id
        for *_, canonical_id in bruteforce.cluster_by_similarity(exact_deduped)
    }
    near_deduped = [row for row in exact_deduped if row[0] in canonical_ids]
    benchmark_rows = read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    uncontaminated_ids = {
        doc_id
        for doc_id, _, n_hit, *_ in bruteforce.contamination(
            near_deduped, benchmark_rows
        )
        if not n_hit
    }
    assert (
        len(rows)
        > len(non_toxic_rows)
        > len(exact_deduped)
        > len(near_deduped)
        > len(uncontaminated_ids)
    )

    encoded = corpus_pipeline.run(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in encoded if row.sample_no == 0) == sorted(
        uncontaminated_ids
    )
    assert all(row.round_trip for row in encoded)


def test_stages_preserve_columns_for_edge_cases_and_empty_input(spark, sample_dir):
    extra_columns = read_table(spark, sample_dir, "documents").columns[2:]
    for rows, expected_ids in (
        (EDGE_CASE_ROWS[:5] + EDGE_CASE_ROWS[6:], {-5, -4, -3, -1, 2**40}),
        ([], set()),
    ):
        docs = create_docs_df(
            spark, rows, *extra_columns, "score", "kept", "component_id", "n_hit", "ids"
        )
        for _, apply_stage in corpus_pipeline.STAGES:
            input_columns, docs = docs.columns, stage_table(
                apply_stage(spark, docs, sample_dir)
            )
            assert (
                docs.columns == input_columns
                or apply_stage is corpus_pipeline.tokenize_documents
            )
        assert {row.doc_id for row in docs.collect()} == expected_ids
