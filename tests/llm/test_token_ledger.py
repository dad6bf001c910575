from collections import defaultdict

import numpy as np
import pytest
import sentencepiece

from roofmatch.llm.queries import PIECE_MODEL
from roofmatch.llm.token_ledger import TokenCountStore, count_tokens
from roofmatch.llm.tokenizer_files import TokenizerFile
from roofmatch.storage.store import Store
from tests.llm.support import EDGE_CASE_ROWS, create_docs_df, generate_text
from tests.support import Crash, CrashingStore, assert_same_rows, collect_rows

ROWS = [
    (n, generate_text(n, n), "hot" if n % 3 else f"s{n % 2}", ["en", None][n % 2])
    for n in range(30)
]


@pytest.fixture(scope="module")
def pieces():
    return TokenizerFile.read(PIECE_MODEL)


def create_ledger_input_df(spark, rows):
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string"
    )
    return docs.coalesce(2).selectExpr(
        "*", "'clash' AS tokenizer", "'clash' AS n_tokens"
    )


def compute_expected_ledger(rows, tokenizer):
    model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content)
    totals = defaultdict(lambda: np.zeros(3, int))
    for _, text, *group_key in rows:
        totals[*group_key] += (
            1,
            len((text or "").encode()),
            len(model.encode(text or "")),
        )
    return [
        (*group_key, tokenizer.version, *sums.tolist())
        for group_key, sums in totals.items()
    ]


def test_totals_match_full_recount_after_inserts_updates_and_deletes(
    spark, tmp_path, pieces
):
    ledger = TokenCountStore(Store(spark, str(tmp_path)))
    edge_rows = [(*r, None, "xx") for r in EDGE_CASE_ROWS]
    ledger.apply("empty", pieces)
    assert ledger.totals().collect() == []
    ledger.apply("load", pieces, create_ledger_input_df(spark, ROWS + edge_rows))
    assert_same_rows(ledger.totals(), compute_expected_ledger(ROWS + edge_rows, pieces))

    upserts = [
        (1, "moved", "new", "de"),
        (2**40, "once", None, "xx"),
        (None, "", "new", "de"),
    ]
    deletes = [row for row in ROWS if row[2] == "s0"] + [
        (999, None, None, None),
        upserts[0],
    ]
    ledger.apply(
        "edit",
        pieces,
        create_ledger_input_df(spark, upserts),
        create_ledger_input_df(spark, deletes * 2),
    )
    changed_ids = {row[0] for row in upserts + deletes}
    expected = compute_expected_ledger(
        [row for row in ROWS + edge_rows if row[0] not in changed_ids] + upserts, pieces
    )
    assert_same_rows(ledger.totals(), expected)
    deltas = ledger.journal().groupBy("source", "lang", "tokenizer").sum()
    assert_same_rows([row for row in collect_rows(deltas) if any(row[3:])], expected)


@pytest.mark.parametrize("publishes", [False, True])
def test_batch_is_applied_exactly_once_after_writer_crash(
    spark, tmp_path, pieces, publishes
):
    crashing_ledger = TokenCountStore(
        CrashingStore(spark, str(tmp_path), in_commit=2, publishes=publishes)
    )
    crashing_ledger.apply("load", pieces, create_ledger_input_df(spark, ROWS))
    with pytest.raises(Crash):
        crashing_ledger.apply(
            "purge", pieces, deletes=create_ledger_input_df(spark, ROWS[:9])
        )
    ledger = TokenCountStore(Store(spark, str(tmp_path)))
    assert (
        ledger.apply("purge", pieces, deletes=create_ledger_input_df(spark, ROWS[:9]))
        != publishes
    )
    assert not ledger.apply("load", pieces, create_ledger_input_df(spark, ROWS))
    assert_same_rows(ledger.totals(), compute_expected_ledger(ROWS[9:], pieces))


def test_tracks_totals_and_rollups_per_tokenizer_version(spark, tmp_path, pieces):
    ledger = TokenCountStore(Store(spark, str(tmp_path)))
    new_tokenizer = TokenizerFile("2.model", pieces.content)
    ledger.apply("old", pieces, create_ledger_input_df(spark, ROWS))
    ledger.apply("new", new_tokenizer, create_ledger_input_df(spark, ROWS[:5]))
    assert_same_rows(
        ledger.totals(),
        compute_expected_ledger(ROWS, pieces)
        + compute_expected_ledger(ROWS[:5], new_tokenizer),
    )
    grand_totals = (
        ledger.rollup()
        .filter("all_sources AND all_langs")
        .select("tokenizer", "n_docs")
    )
    assert_same_rows(grand_totals, [(pieces.version, 30), (new_tokenizer.version, 5)])


def test_tiktoken_and_json_formats_give_same_token_counts(spark):
    texts = ["<|endoftext|> it's", "a" + "\n" * 1_100_001 + "b" + " " * 100_001]
    files = (
        TokenizerFile.read(f"byte_bpe_50k.{extension}")
        for extension in ("tiktoken", "json")
    )
    docs = create_docs_df(spark, [*EDGE_CASE_ROWS, *enumerate(texts)])
    counts = docs.select(*(count_tokens("text", file) for file in files)).collect()
    assert all(tiktoken_count == json_count for tiktoken_count, json_count in counts)
    with pytest.raises(ValueError, match="must end in"):
        count_tokens("text", TokenizerFile("words.txt", b""))
