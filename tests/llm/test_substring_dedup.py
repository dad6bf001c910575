import hashlib
import tracemalloc
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roofmatch.llm import queries
from roofmatch.llm.external_memory import ArraySpool, Workspace
from roofmatch.llm.induced_sort import PADDING, iter_suffix_array
from roofmatch.llm.substring_dedup import remove_repeats
from tests.llm.bruteforce import without_repeats
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows

REPETITIVE_BYTES = st.lists(
    st.tuples(st.lists(st.sampled_from(b"\0ab\xff"), max_size=7), st.integers(1, 9)),
    max_size=9,
).map(lambda parts: b"".join(bytes(part) * n_repeats for part, n_repeats in parts))


def build_suffix_blocks(text, max_lcp, memory_bytes):
    padded = np.frombuffer(text + bytes(PADDING), np.uint8)
    return iter_suffix_array(padded, len(text), max_lcp, Workspace(memory_bytes))


def assert_dedup_matches_brute_force(docs, rows, window=50, **options):
    result = remove_repeats(docs, window, **options).select("doc_id", "removed", "kept")
    assert_same_rows(result, without_repeats(rows, window))


@settings(deadline=None, max_examples=150, derandomize=True)
@given(
    REPETITIVE_BYTES | st.binary(),
    st.sampled_from([1, 9, 50]),
    st.sampled_from([256, 2048, 1 << 20]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(text, max_lcp, memory_bytes):
    actual = [
        pair
        for block in build_suffix_blocks(text, max_lcp, memory_bytes)
        for pair in zip(*block)
    ]
    suffixes = sorted((text[start:] for start in range(len(text))), reverse=True)
    assert actual == [
        (
            len(text) - len(suffix),
            min(len(commonprefix([prev_suffix, suffix])), max_lcp),
        )
        for prev_suffix, suffix in zip([b"", *suffixes], suffixes)
    ]


def test_builds_suffix_array_larger_than_memory_budget():
    text = (generate_text(0, 40_000) * 2).encode()
    n_sorted = 0
    last_suffix = b"\xff"
    tracemalloc.start()
    for positions, _ in build_suffix_blocks(text, 50, memory_bytes=1 << 19):
        assert (
            last_suffix > text[positions[0] :] >= (last_suffix := text[positions[-1] :])
        )
        n_sorted += len(positions)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_sorted == len(text)
    assert peak_bytes < 8 * len(text)


def test_queue_preserves_priority_order_when_spilling_to_disk():
    queue = ArraySpool(Workspace(4096), 5000)
    rng = np.random.default_rng(0)
    pushed = rng.integers(0, 40, (50, 100)) ** 2 // 300
    popped = []
    for priorities in np.sort(pushed):
        queue.push(priorities, -priorities)
    while queue:
        popped.append(queue.pop(64))
    assert max(block.shape[1] for block in popped) <= 3 * 64
    assert (
        np.concatenate(popped, axis=1) == np.sort(pushed.ravel()) * [[1], [-1]]
    ).all()


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(removed_spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for n_bytes, (doc_id, removed_spans, deduped_bytes) in zip(
            (len(text.encode()) for _, text in rows), without_repeats(rows)
        )
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, sample_dir), expected)


def test_handles_edge_cases_and_exact_window_length(spark):
    text = generate_text(7, 100)
    texts = [
        text,
        text[:49],
        f"#{text[100:150]}#",
        "z" * 60,
        generate_text(8, 30) * 2,
        generate_text(-2, 3000),
    ]
    # Cover a false repeat across a document boundary and a repeat that splits a UTF-8 character.
    texts += [
        "1" * 50 + text[200:230],
        text[230:260] + "2" * 50,
        "é" * 30 + "è",
        "é" * 30 + "ê",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts),
        (2, f"another text of this id {text[300:400]}"),
    ]
    assert_dedup_matches_brute_force(
        create_docs_df(spark, rows, "found", "kept", "start"), rows
    )


@pytest.mark.parametrize(
    ("window", "hot_occurrences"), [(50, 20), (50, 10**6), (6, 30)]
)
def test_splitting_hot_keys_does_not_change_result(spark, window, hot_occurrences):
    shared_text = generate_text(9, 25)
    rows = [
        (
            97 * n % 211,
            f"{generate_text(n, n % 7)} {shared_text} {generate_text(n, n % 5)}",
        )
        for n in range(211)
    ]
    options = {
        "shard_bytes": 4000,
        "memory_bytes": 1 << 17,
        "hot_occurrences": hot_occurrences,
    }
    assert_dedup_matches_brute_force(
        create_docs_df(spark, rows), rows, window, **options
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, generate_text(1, 50)), (2, generate_text(2, 50))]]
)
def test_handles_input_without_repeats(spark, rows):
    assert_dedup_matches_brute_force(create_docs_df(spark, rows), rows)
