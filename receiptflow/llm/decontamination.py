"""Detect benchmark contamination in documents using approximate string matching.

An item allowed up to k edits is split into k + 1 pieces, so by the pigeonhole principle at least
one piece must match exactly. Exact piece matches give candidate windows, which are verified with
Myers' bit-parallel algorithm. Edit distance is word-level and ignores case, punctuation and
whitespace.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptflow.llm.chunks import Batches, iter_chunks
from receiptflow.llm.documents import (
    document_key,
    select_id_and_text,
    join_findings,
    sanitize_text,
)
from receiptflow.llm.words import WordHashes, WordSplitter
from receiptflow.workspace import materialize

ERROR_PERCENT = 20
MIN_ITEM_WORDS = 5
BLOCK_CHARS = 8_000_000
# Longer pieces are indexed by a prefix of this many words. This may add candidates to verify but
# never misses a match.
_LOOKUP_WORDS = 8
_FILTER_BITS = 22
_ROLLING_HASH_BASE = np.uint64(0xD6E8FEB86659FD93)
_METRIC_COLUMNS = ("item_words", "distance", "end_word")

BenchmarkItems = Sequence[tuple[int | None, str]]


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = ERROR_PERCENT,
    min_item_words: int = MIN_ITEM_WORDS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per (document, item) pair that matches within the item's edit budget.

    The budget is ``error_percent`` of the item's word count, rounded down and capped so that at
    least ``min_item_words`` words must match. Shorter items, including null and empty ones, are
    skipped to avoid chance matches. Each row has the document's ``key`` and ``doc_id``, the
    ``item_id``, its word count ``item_words``, the minimum edit ``distance``, and ``end_word``,
    the exclusive end offset in words of the first match at that distance.

    Texts are searched in full; null and empty texts never match. Duplicate documents and items
    produce a single row, null ids are preserved, and other columns are ignored. Items are broadcast
    in blocks of about ``block_chars`` characters, with one pass over the documents per block.
    """
    if not 0 <= error_percent < 100 or min_item_words < 1:
        raise ValueError(
            "error_percent must be from 0 to 99 and min_item_words at least 1"
        )
    keyed_docs = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    null_cols = [
        F.lit(None).cast("bigint").alias(name) for name in ("item_id", *_METRIC_COLUMNS)
    ]
    match_dfs = [keyed_docs.select("key", *null_cols).limit(0)]
    for block in _iter_item_blocks(items, block_chars):
        broadcast_block = docs.sparkSession.sparkContext.broadcast(block)
        search = partial(
            _search_batches, broadcast_block, error_percent, min_item_words
        )
        match_dfs.append(
            materialize(keyed_docs.mapInArrow(search, match_dfs[0].schema), "leaks")
        )
        broadcast_block.destroy()
    matches = reduce(DataFrame.union, match_dfs).distinct()
    return matches.select("key", "key.doc_id", "item_id", *_METRIC_COLUMNS)


def contamination_report(
    docs: DataFrame, items: DataFrame, **match_options
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and match statistics for each input row.

    ``n_items`` is the number of matched items and ``item_ids`` their sorted, comma-separated ids.
    ``similarity`` is 1 minus the normalized edit distance of the best match, or 0 if there is none.
    """
    matches = find_contamination(docs, items, **match_options)
    doc_stats = matches.groupBy("key").agg(
        F.count("*").alias("n_items"),
        F.sort_array(F.collect_list("item_id")).cast("array<string>").alias("item_ids"),
        F.max(1 - F.col("distance") / F.col("item_words")).alias("similarity"),
    )
    keys = select_id_and_text(docs).select(document_key().alias("key"))
    return keys.join(doc_stats, "key", "left").select(
        "key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.concat_ws(",", "item_ids").alias("item_ids"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
    )


def decontaminate(docs: DataFrame, items: DataFrame, **match_options) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    contaminated_keys = (
        find_contamination(docs, items, **match_options).select("key").distinct()
    )
    return join_findings(
        docs, contaminated_keys, "left_anti", contaminated_keys.count()
    )


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return (edit distance, end offset) of the earliest best match of ``pattern`` in ``text``.

    See Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching" (1999). Each column of
    the distance matrix is encoded as bit vectors of its positive and negative vertical deltas
    (``vp``, ``vn``). ``hp`` and ``hn`` are the horizontal deltas, and ``d0`` marks zero diagonal
    deltas.
    """
    match_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vp, vn, distance = full_mask, 0, len(pattern)
    best = distance, 0
    for end, word in enumerate(text, 1):
        eq = match_masks.get(word, 0)
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & last_row_mask) - bool(hn & last_row_mask)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
        best = min(best, (distance, end))
    return best


def _iter_item_blocks(items: DataFrame, block_chars: int) -> Iterator[BenchmarkItems]:
    block, n_chars = [], 0
    item_texts = items.select(F.col("item_id").cast("bigint"), sanitize_text())
    for item_id, text in item_texts.toLocalIterator():
        block.append((item_id, text))
        n_chars += len(text) + 1
        if n_chars >= block_chars:
            yield block
            block, n_chars = [], 0
    if block:
        yield block


def _search_batches(
    block: Broadcast, error_percent: int, min_words: int, batches: Batches
) -> Batches:
    split_words = WordSplitter()
    item_ids, item_texts = zip(*block.value)
    item_ids = pa.array(item_ids, pa.int64())
    index = _PieceIndex(split_words(item_texts), error_percent, min_words)
    for chunk in iter_chunks(batches):
        if matches := list(index.matches(split_words(chunk["text"].to_pylist()))):
            text_indices, item_indices, *metrics = map(list, zip(*matches))
            ids = {
                "key": chunk["key"].take(text_indices),
                "item_id": item_ids.take(item_indices),
            }
            yield pa.record_batch(ids | dict(zip(_METRIC_COLUMNS, metrics)))


def _ngram_hashes(
    hashes: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length up to ``max_length`` with the rolling hash at every position."""
    rolling_hashes = np.zeros(len(hashes) + 1, np.uint64)
    for length in range(1, max_length + 1):
        rolling_hashes = (
            rolling_hashes[:-1] + hashes[length - 1 :]
        ) * _ROLLING_HASH_BASE
        yield length, rolling_hashes


class _PieceIndex:
    """Inverted index from piece hashes to the benchmark items in one block."""

    def __init__(self, items: WordHashes, error_percent: int, min_words: int):
        self._items = items
        self._budgets = {}
        self._pieces = defaultdict(list)
        self._lengths = set()
        ngrams = dict(_ngram_hashes(items.hashes, _LOOKUP_WORDS))
        for item_idx, (item_start, item_end) in enumerate(
            pairwise(items.bounds.tolist())
        ):
            if (size := item_end - item_start) < min_words:
                continue
            budget = self._budgets[item_idx] = min(
                size * error_percent // 100, size - min_words
            )
            for start, end in pairwise(
                size * i // (budget + 1) for i in range(budget + 2)
            ):
                length = min(end - start, _LOOKUP_WORDS)
                self._lengths.add(length)
                offsets = start + budget, size - start + budget
                self._pieces[int(ngrams[length][item_start + start])].append(
                    (item_idx, *offsets)
                )
        self._filter = np.zeros(2**_FILTER_BITS, bool)
        self._filter[
            [piece_hash >> (64 - _FILTER_BITS) for piece_hash in self._pieces]
        ] = True

    def matches(self, texts: WordHashes) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text index, item index, item word count, edit distance, end offset) per match."""
        for (text_idx, item_idx), windows in self._windows(texts).items():
            item_start, item_end = self._items.bounds[item_idx : item_idx + 2]
            pattern = self._items.hashes[item_start:item_end].tolist()
            words = texts.hashes[texts.bounds[text_idx] : texts.bounds[text_idx + 1]]
            best = len(pattern), 0
            for start, end in _merge_windows(windows):
                distance, match_end = find_best_match(
                    pattern, words[start:end].tolist()
                )
                best = min(best, (distance, start + match_end))
            if best[0] <= self._budgets[item_idx]:
                yield text_idx, item_idx, len(pattern), *best

    def _windows(
        self, texts: WordHashes
    ) -> dict[tuple[int, int], set[tuple[int, int]]]:
        """Return candidate windows around piece matches, keyed by (text index, item index)."""
        windows = defaultdict(set)
        for length, ngrams in _ngram_hashes(
            texts.hashes, max(self._lengths, default=0)
        ):
            if length not in self._lengths:
                continue
            slots = (ngrams >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
            hits = np.flatnonzero(self._filter.take(slots))
            text_indices = texts.bounds.searchsorted(hits, "right") - 1
            positions = hits - texts.bounds[text_indices]
            for ngram, text_idx, pos in zip(
                ngrams[hits].tolist(), text_indices.tolist(), positions.tolist()
            ):
                for item_idx, lookback, lookahead in self._pieces.get(ngram, ()):
                    windows[text_idx, item_idx].add(
                        (max(pos - lookback, 0), pos + lookahead)
                    )
        return windows


def _merge_windows(windows: set[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(windows):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
