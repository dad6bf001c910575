import hashlib

import pytest

from roofmatch.llm import queries
from roofmatch.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.bruteforce import contamination
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows

QUESTION = generate_text(1, 30).split()
ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[15:]) + " more"),
    (8, "Ça va?"),
    (8, "Ça va?"),
    (7, None),
    (6, "?!"),
    (None, "nameless item"),
    (5, " ".join(generate_text(-2, 150_000).split()[-12:])),
]
TEXTS = [
    "😀 é " + ", ".join(QUESTION[3:13]).upper() + "!",
    " ".join(QUESTION[:9]),
    "x" + " ".join(QUESTION[:10]),
    " ".join(QUESTION) + " more",
    "Ça_va, Ça va; then ça va, Ça valse and Ça\nVA",
    "a nameless item",
    "Ça",
    "va",
]
ROWS = [*EDGE_CASE_ROWS, *enumerate(TEXTS)]


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def test_query_matches_brute_force(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    items = read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n, n_hit, ids, _ in contamination(docs, items)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.decontamination(spark, sample_dir).drop("spans"), expected)


@pytest.mark.parametrize(
    ("rows", "items", "part_bytes"),
    [(ROWS, ITEMS, 10**6), (ROWS, ITEMS, 120), (ROWS, [], 120), ([], ITEMS, 10**6)],
)
def test_match_spans_use_original_text_offsets(spark, rows, items, part_bytes):
    docs_df = create_docs_df(spark, rows, "spans", "item_ids", "n_hit", "fields")
    result_df = find_contamination(
        docs_df, create_benchmark_df(spark, items), automaton_text_bytes=part_bytes
    )
    result_df = result_df.select("doc_id", "n_words", "n_hit", "item_ids", "spans")
    assert_same_rows(result_df, contamination(rows, items))


def test_questions_and_answers_are_matched_separately(spark):
    benchmark_df = spark.createDataFrame(
        [("q1", "who is it", "the cat")], ["item_id", "q", "a"]
    )
    docs_df = create_docs_df(
        spark, enumerate(["Who is it?", "It the", "The cat."]), "n_hit", "row"
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, text_columns=["q", "a"])
    assert_same_rows(clean_df, [(1, "It the", "clash", "clash")])
