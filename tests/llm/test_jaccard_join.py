import random

import numpy as np
import pyarrow as pa
import pytest

from roofmatch.llm import prefix_filters, queries
from roofmatch.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm import bruteforce
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows


def generate_near_duplicates(seed, n_words, n_variants, most_edits):
    rng = random.Random(seed)
    for _ in range(n_variants):
        words = generate_text(seed, n_words).split()
        for _ in range(rng.randint(0, most_edits)):
            words[rng.randrange(n_words)] = rng.choice("wxyz")
        yield " ".join(words)


WORDS = generate_text(1, 200).split()
NEAR_DUPLICATE_ROWS = list(
    enumerate(
        [
            *generate_near_duplicates(2, 90, 120, most_edits=3),
            *generate_near_duplicates(3, 40, 30, most_edits=1),
            # A transitive chain of near-duplicates whose first and last documents do not overlap.
            *(" ".join(WORDS[start : start + 60]) for start in range(0, 140, 5)),
            *(
                f"{generate_text(4, 50)} {generate_text(100 + n, 3 + n % 9)}"
                for n in range(40)
            ),
        ]
    )
)


def test_query_matches_brute_force(spark, sample_dir):
    expected = bruteforce.cluster_by_similarity(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(queries.jaccard_join(spark, sample_dir), expected)


def test_handles_edge_cases_and_exact_threshold(spark):
    texts = [
        "A b",
        "a\tB",
        "b a",
        "É",
        "é",
        "a b c d e",
        "a b c d",
        generate_text(-2, 140_000),
    ]
    # Sets of 8, 10 and 13 shingles: the first two have a Jaccard similarity of exactly 80%.
    texts += [" ".join(WORDS[:n_words]) for n_words in (12, 14, 17)]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts), (8, "a lesser text")]
    docs = create_docs_df(spark, rows, "size", "set", "component_id")
    expected = bruteforce.cluster_by_similarity(rows)
    assert {(1, 1, 0), (9, 10, 8), (10, 13, 10)} < set(expected)
    assert_same_rows(JaccardJoin(docs).classes(), expected)
    canonical_ids = {canonical_id for *_, canonical_id in expected}
    deduplicated_rows = [
        (*row, *["clash"] * 3) for row in rows if row[0] in canonical_ids
    ]
    assert_same_rows(drop_near_duplicates(docs), deduplicated_rows)


@pytest.mark.parametrize(
    ("width", "percent", "limits"),
    [(5, 80, {"block_weight": 9000}), (2, 93, {"hot_occurrences": 50})],
)
def test_finds_all_pairs_with_multi_block_groups_and_hot_shingles(
    spark, width, percent, limits
):
    join = JaccardJoin(
        create_docs_df(spark, NEAR_DUPLICATE_ROWS), width, percent, **limits
    )
    assert_same_rows(
        join.classes(),
        bruteforce.cluster_by_similarity(NEAR_DUPLICATE_ROWS, width, percent),
    )
    min_id_by_shingles = {
        bruteforce.shingles(text, width): doc_id
        for doc_id, text in reversed(NEAR_DUPLICATE_ROWS)
    }
    id_pairs = [
        (doc_id, min_id_by_shingles[bruteforce.shingles(text, width)])
        for doc_id, text in NEAR_DUPLICATE_ROWS
    ]
    assert_same_rows(join.copies(), [row for row in id_pairs if row[0] != row[1]])
    distinct_rows = [
        row for row in NEAR_DUPLICATE_ROWS if row[0] in min_id_by_shingles.values()
    ]
    assert_same_rows(
        join.pairs(), bruteforce.similar_pairs(distinct_rows, width, percent)
    )


def test_each_additional_ordering_reduces_verifications(monkeypatch):
    rng, verifications = np.random.default_rng(0), []
    shingle_sets = [np.sort(rng.choice(1000, 50, replace=False)) for _ in range(60)]
    constant_columns = {"prefix": [0], "size": 50, "n_shared": 50}
    index_columns = dict.fromkeys(["doc_id", "side"], range(60))
    tile = pa.table(
        {
            "shingles": shingle_sets,
            **index_columns,
            **{k: [v] * 60 for k, v in constant_columns.items()},
        }
    )
    monkeypatch.setattr(
        prefix_filters,
        "_overlap",
        lambda *_: verifications.append(n_orderings) or (0, 1),
    )
    for n_orderings in (1, 2, 3):
        prefix_filters.find_similar_pairs(tile, 80, n_orderings)
    assert (
        verifications.count(1)
        == 60 * 59 / 2
        > 2 * verifications.count(2)
        > 4 * verifications.count(3)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_words(spark, rows):
    clusters = JaccardJoin(create_docs_df(spark, rows)).classes()
    assert_same_rows(clusters, bruteforce.cluster_by_similarity(rows))
