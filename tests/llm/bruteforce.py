"""Pure-Python reference implementations of the corpus operators."""

import re
from itertools import combinations, groupby


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def sliding_windows(items, size):
    """Return all windows of ``size`` items. A shorter, non-empty input gives a single window."""
    return [
        tuple(items[i : i + size])
        for i in range(max(len(items) - size + 1, bool(items)))
    ]


def find_true_runs(flags) -> list[tuple[int, int]]:
    """Return the maximal runs of true flags as half-open (start, end) ranges."""
    groups = (
        list(run) for flag, run in groupby(range(len(flags)), flags.__getitem__) if flag
    )
    return [(run[0], run[-1] + 1) for run in groups]


def shingles(text, shingle_size=5) -> frozenset:
    return frozenset(
        sliding_windows(
            re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)), shingle_size
        )
    )


def similar_pairs(rows, shingle_size=5, threshold_pct=80):
    shingle_sets = [
        (doc_id, shingles(text, shingle_size))
        for doc_id, text in rows
        if doc_id is not None
    ]
    for (u, a), (v, b) in combinations(shingle_sets, 2):
        n_common = len(a & b)
        if n_common and 100 * n_common >= threshold_pct * (len(a) + len(b) - n_common):
            yield min(u, v), max(u, v), n_common, len(a) + len(b) - n_common


def cluster_by_similarity(rows, shingle_size=5, threshold_pct=80):
    texts = dict(
        sorted(
            (row for row in rows if row[0] is not None), key=lambda row: row[1] or ""
        )
    )
    rows = [*texts.items(), *(row for row in rows if row[0] is None)]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    edges = list(similar_pairs(rows, shingle_size, threshold_pct))
    while unmerged_edges := [(u, v) for u, v, *_ in edges if labels[u] != labels[v]]:
        for u, v in unmerged_edges:
            labels[u] = labels[v] = min(labels[u], labels[v])
    return [
        (doc_id, len(shingles(text, shingle_size)), labels[doc_id])
        for doc_id, text in rows
    ]


def contamination(rows, items, ngram_size=10):
    def tokenize(text):
        return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = {}
    for item_id, text in items:
        for ngram in sliding_windows([word[0] for word in tokenize(text)], ngram_size):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    for doc_id, text in rows:
        tokens = tokenize(text)
        words, hit_mask, matched_ids = (
            [token[0] for token in tokens],
            [False] * len(tokens),
            set(),
        )
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                    hit_mask[start : start + length] = [True] * length
                    matched_ids |= ids
        spans = [
            {
                "first_word": a,
                "end_word": b,
                "start": tokens[a].start(),
                "end": tokens[b - 1].end(),
            }
            for a, b in find_true_runs(hit_mask)
        ]
        yield doc_id, len(words), sum(hit_mask), sorted(
            map(str, matched_ids - {None})
        ), spans


def without_repeats(rows, window_size=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - window_size + 1):
            first_doc_ids.setdefault(text[start : start + window_size], doc_id)
    for doc_id, text in texts:
        duplicate_mask = [False] * len(text)
        for start in range(len(text) - window_size + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + window_size]] < doc_id
            ):
                duplicate_mask[start : start + window_size] = [True] * window_size
        spans = [
            {"start": start, "end": end}
            for start, end in find_true_runs(duplicate_mask)
        ]
        yield doc_id, spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def segmentations(text: str, vocab: dict[str, int]) -> list[tuple[int, ...]]:
    if not text:
        return [()]
    prefixes = (text[:end] for end in range(1, len(text) + 1) if text[:end] in vocab)
    return [
        (vocab[p], *rest)
        for p in prefixes
        for rest in segmentations(text[len(p) :], vocab)
    ]
