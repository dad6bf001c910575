"""Token totals by source, language and tokenizer version, updated incrementally with signed deltas.

Each batch tokenizes only its own documents. It adds their counts, subtracts the stored counts of
updated or deleted documents, and commits the new totals atomically with its batch ID.
"""

import base64
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import cycle
from pathlib import PurePath

import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit

from roofmatch.llm.blocks import blocks
from roofmatch.llm.tokenizer_files import TokenizerFile
from roofmatch.storage.key_ranges import KeyRanges
from roofmatch.storage.scratch import stage
from roofmatch.storage.store import Change, Store

# Pre-tokenization pattern used to split text before applying a rank file's BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The pattern overflows tiktoken's stack on very long whitespace runs, so split those out first.
_LONG_WHITESPACE_THRESHOLD = 100_000
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_RE = re.compile(
    rf"(?<!{_WHITESPACE_PATTERN})({_WHITESPACE_PATTERN}{{{_LONG_WHITESPACE_THRESHOLD},}})(?={_WHITESPACE_PATTERN}|\Z)"
)

_GROUP_COLUMNS = ("source", "lang", "tokenizer")
_MEASURE_COLUMNS = ("n_docs", "n_bytes", "n_tokens")


def count_tokens(text_col: Column | str, tokenizer: TokenizerFile) -> Column:
    """Count the tokens in each text without truncation, returning 0 for null.

    Special-token strings are encoded as ordinary text. The tokenizer must be a SentencePiece
    ``.model``, a ``.tiktoken`` rank file or a Hugging Face tokenizer ``.json``.
    """
    loaders = {
        ".model": _load_sentencepiece_encoder,
        ".tiktoken": _load_bpe_ranks_encoder,
        ".json": _load_huggingface_encoder,
    }
    if not (load_encoder := loaders.get(PurePath(tokenizer.name).suffix)):
        raise ValueError(f"{tokenizer.name} must end in one of {', '.join(loaders)}")

    @arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = load_encoder(tokenizer.content)
        for texts in batches:
            chunks = (texts[rows].to_pylist() for rows, _ in blocks(texts))
            yield pa.array(
                [len(encode(text or "")) for chunk in chunks for text in chunk],
                pa.int64(),
            )

    return count_tokens_udf(text_col)


class TokenCountStore:
    """Persists per-document token counts and their aggregated totals.

    Each tokenizer version is tracked separately, so a batch affects only its own tokenizer's counts.
    """

    def __init__(self, store: Store):
        self._store = store

    def totals(self) -> DataFrame:
        """Return ``source, lang, tokenizer, n_docs, n_bytes, n_tokens`` for each non-empty group."""
        return self._store.read("totals")

    def rollup(self) -> DataFrame:
        """Return the totals plus per-tokenizer subtotals across sources, languages and both.

        ``all_sources`` and ``all_langs`` distinguish subtotals from null source or language groups.
        """
        tokenizer_cols = ["tokenizer"]
        grouping_sets = [
            _GROUP_COLUMNS,
            ["source", *tokenizer_cols],
            ["lang", *tokenizer_cols],
            tokenizer_cols,
        ]
        subtotal_flags = (
            expr(f"grouping({name}) = 1 AS all_{name}s") for name in ("source", "lang")
        )
        return (
            self.totals()
            .groupingSets(grouping_sets, *_GROUP_COLUMNS)
            .agg(*subtotal_flags, *_sum_measures())
        )

    def journal(self) -> DataFrame:
        """Return the signed delta that each ``batch_id`` applied to each group."""
        return self._store.read("journal")

    def apply(
        self,
        batch_id: str,
        tokenizer: TokenizerFile,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Commit a batch atomically. Return False if ``batch_id`` was already committed.

        ``upserts`` contains ``doc_id, text, source, lang`` for new or updated documents, and
        ``deletes`` contains the ``doc_id`` of documents to delete. Deletes of unknown IDs are
        ignored, and an ID present in both is upserted. Null texts have zero tokens, and a null
        source or language forms its own group. Rows sharing an ID, including null, are all counted
        and are later replaced together. An empty batch leaves the totals unchanged. Texts are never
        truncated, and extra columns are ignored.
        """
        if self._has_committed(batch_id):
            return False
        spark = self._store.spark
        empty_df = spark.createDataFrame(
            [], "doc_id long, text string, source string, lang string"
        )
        upserts, deletes = (empty_df if df is None else df for df in (upserts, deletes))
        new_entries_df = stage(_build_ledger_entries(upserts, tokenizer))
        key_cols = ["doc_key", "tokenizer"]
        affected_keys = KeyRanges.of(
            new_entries_df.select(key_cols).union(
                _select_with_ledger_key(deletes, tokenizer)
            ),
            "doc_key",
        )
        matches_tokenizer = col("tokenizer") == tokenizer.version

        signed_entries_df = new_entries_df
        if self._store.has("entries"):
            stale_entries_df = affected_keys.pick(
                self._store.read("entries").filter(matches_tokenizer)
            )
            signed_entries_df = new_entries_df.unionByName(
                stale_entries_df.withColumns(
                    {name: -col(name) for name in _MEASURE_COLUMNS}
                )
            )
        delta_df = stage(
            signed_entries_df.groupBy(*_GROUP_COLUMNS).agg(*_sum_measures())
        )
        totals_df = (
            delta_df.unionByName(self.totals())
            if self._store.has("totals")
            else delta_df
        )
        totals_df = (
            totals_df.filter(matches_tokenizer)
            .groupBy(*_GROUP_COLUMNS)
            .agg(*_sum_measures())
            .filter("n_docs > 0")
        )

        batch_df = spark.range(1).select(
            lit(batch_id).alias("batch_id"), _tokenizer_version_column(tokenizer)
        )
        replaced_keys_df = affected_keys.values.select(
            "doc_key", _tokenizer_version_column(tokenizer)
        )
        self._store.commit(
            {
                "entries": Change(
                    new_entries_df,
                    key_cols,
                    replaces=replaced_keys_df,
                    order=["doc_key"],
                ),
                "totals": Change(totals_df, ["tokenizer"], replaces=batch_df),
                "journal": Change(delta_df.withColumn("batch_id", lit(batch_id))),
                "batches": Change(batch_df),
            }
        )
        return True

    def _has_committed(self, batch_id: str) -> bool:
        if not self._store.has("batches"):
            return False
        return (
            not self._store.read("batches")
            .filter(col("batch_id") == batch_id)
            .isEmpty()
        )


def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in _MEASURE_COLUMNS]


def _tokenizer_version_column(tokenizer: TokenizerFile) -> Column:
    return lit(tokenizer.version).alias("tokenizer")


def _select_with_ledger_key(
    docs_df: DataFrame, tokenizer: TokenizerFile, *extra_cols: Column | str
) -> DataFrame:
    """Select the ledger key and ``extra_cols``. A null ID maps to the minimum 64-bit integer."""
    doc_key = coalesce(col("doc_id").cast("bigint"), lit(-(2**63))).alias("doc_key")
    return docs_df.select(doc_key, _tokenizer_version_column(tokenizer), *extra_cols)


def _build_ledger_entries(docs_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    size_cols = expr("1L AS n_docs"), expr(
        "coalesce(octet_length(text), 0L) AS n_bytes"
    )
    n_tokens = count_tokens("text", tokenizer).alias("n_tokens")
    return _select_with_ledger_key(
        docs_df, tokenizer, "source", "lang", *size_cols, n_tokens
    )


def _load_sentencepiece_encoder(content: bytes) -> Callable[[str], list[int]]:
    return sentencepiece.SentencePieceProcessor(model_proto=content).encode


def _load_bpe_ranks_encoder(content: bytes) -> Callable[[str], list[int]]:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

    @cache
    def get_encoder(pattern: str) -> Callable[[str], list[int]]:
        encoding = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return encoding.encode_ordinary

    def encode(text: str) -> list[int]:
        if len(text) < _LONG_WHITESPACE_THRESHOLD:
            return get_encoder(SPLIT_PATTERN)(text)
        parts = zip(_LONG_WHITESPACE_RE.split(text), cycle([SPLIT_PATTERN, r"\s+"]))
        return [
            token for part, pattern in parts for token in get_encoder(pattern)(part)
        ]

    return encode


def _load_huggingface_encoder(content: bytes) -> Callable[[str], tokenizers.Encoding]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(text, add_special_tokens=False)
