"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections.abc import Sequence
from itertools import combinations, groupby

from tests.llm.corpora import Rows


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def encode_documents(rows: Rows) -> list[tuple[int, bytes]]:
    return [
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ]


def spans(mask: Sequence[bool]) -> list[tuple[int, int]]:
    runs = [
        list(run)
        for is_masked, run in groupby(range(len(mask)), mask.__getitem__)
        if is_masked
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def remove_duplicate_spans(
    docs: list[tuple[int, Sequence]], window: int
) -> list[tuple]:
    """Remove windows that occur in earlier documents; return (id, length, removed spans, remaining symbols) tuples."""
    first_doc_by_window = {}
    for doc_id, symbols in sorted(docs, reverse=True):
        first_doc_by_window.update(
            (symbols[pos : pos + window], doc_id)
            for pos in range(len(symbols) - window + 1)
        )
    results = []
    for doc_id, symbols in docs:
        mask = [False] * len(symbols)
        for pos in range(len(symbols) - window + 1):
            if first_doc_by_window[symbols[pos : pos + window]] < doc_id:
                mask[pos : pos + window] = [True] * window
        results.append(
            (
                doc_id,
                len(symbols),
                spans(mask),
                [x for x, is_masked in zip(symbols, mask) if not is_masked],
            )
        )
    return results


def remove_duplicate_byte_spans(rows: Rows, length: int = 50) -> list[tuple]:
    return sorted(
        (*fields, bytes(remaining))
        for *fields, remaining in remove_duplicate_spans(encode_documents(rows), length)
    )


def remove_duplicate_passages(rows: Rows, window: int = 50) -> list[tuple]:
    docs = [(doc_id, tuple(data.split())) for doc_id, data in encode_documents(rows)]
    return sorted(
        (*fields, b" ".join(remaining).decode())
        for *fields, remaining in remove_duplicate_spans(docs, window)
    )


def shingles(words: Sequence, width: int) -> set[tuple]:
    return {
        tuple(words[pos : pos + width]) for pos in range(max(len(words) - width + 1, 1))
    } - {()}


def find_jaccard_components(
    rows: Rows, threshold_pct: int = 80, width: int = 5
) -> list[tuple[int, int, int]]:
    shingle_sets = [
        (doc_id, shingles(data.lower().split(), width))
        for doc_id, data in encode_documents(rows)
    ]
    components = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (a, set_a), (b, set_b) in combinations(shingle_sets, 2):
        overlap = len(set_a & set_b)
        if (
            overlap
            and 100 * overlap >= threshold_pct * (len(set_a) + len(set_b) - overlap)
            and components[a] is not components[b]
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingle_set), min(components[doc_id]))
        for doc_id, shingle_set in shingle_sets
    )


def contamination(rows: Rows, items: Rows, window: int = 10) -> list[tuple]:
    def tokenize(text: bytes) -> tuple:
        return tuple(re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()))

    item_ids_by_ngram = {}
    for item_id, text in items:
        for ngram in shingles(tokenize((text or "").encode()), window):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    results = []
    for doc_id, data in encode_documents(rows):
        text = tokenize(data)
        mask, matched_ids = [False] * len(text), set()
        for size in set(map(len, item_ids_by_ngram)):
            for pos in range(len(text) - size + 1):
                if text[pos : pos + size] in item_ids_by_ngram:
                    mask[pos : pos + size] = [True] * size
                    matched_ids |= item_ids_by_ngram[text[pos : pos + size]]
        results.append(
            (doc_id, len(text), spans(mask), sorted(map(str, matched_ids - {None})))
        )
    return sorted(results)
