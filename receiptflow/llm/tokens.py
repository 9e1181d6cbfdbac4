"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from receiptflow.llm.chunks import Batches, iter_chunks
from receiptflow.llm.documents import select_id_and_text

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
REMEMBERED_WORDS = 2_000_000
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 500
_TRAILING_PUNCTUATION_PATTERN = r"([A-Za-z])([.,;:!?]+)$"
_PROBE_TEXT = "Two  words,\n\tand 42 more: it's naïve; so? Yes! No. "


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int,
    tokenizer_path: str | None = None,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of at most ``capacity`` ids.

    Each row has ``doc_id``, a zero-based ``piece`` index, its token offset ``start``, ``length``
    and ``ids`` packed as little-endian uint32. Only a document's last piece can be shorter than
    ``capacity``. Null or empty text yields just ``end_id``. Duplicate rows and rows with null ids
    are processed normally, and other columns are ignored.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file and defaults to ``TOKENIZER_FILE`` in
    ``$TOKENIZER_DIR``. The file is read on the driver and broadcast to the executors.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    definition = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    return select_id_and_text(docs).mapInArrow(
        partial(_tokenize_and_split, definition, capacity, end_id),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class Encoder:
    """Tokenizer wrapper that caches token ids per word when that gives identical output.

    Caching is several times faster, but requires a tokenizer that uses an end-of-word suffix,
    splits words from punctuation and drops whitespace. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        probe_words = " ".join(
            _separate_trailing_punctuation(pa.array(_PROBE_TEXT.split())).to_pylist()
        ).split()
        per_word_ids = [token for word in probe_words for token in self._ids_of(word)]
        self.by_word = bool(suffix) and per_word_ids == list(self._ids_of(_PROBE_TEXT))
        if self.by_word:
            # Words never contain a newline, so a newline token can delimit them in a batched call.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [n for token, n in vocabulary.items() if token.endswith(suffix)]
            ] = 1
            self._words = pa.array([], pa.string())
            self._ids = pa.array([], _TOKEN_IDS_TYPE)
        # Disable the library's cache: it outlives its tokenizer and would grow with every task.
        if resize_cache := getattr(self._tokenizer.model, "_resize_cache", None):
            resize_cache(0)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self.by_word:
            return _encode_by_word(
                texts,
                lambda words: _encode_by_word(
                    _separate_trailing_punctuation(words), self._recalled
                ),
            )
        return pa.array([self._ids_of(text.as_py()) for text in texts], _TOKEN_IDS_TYPE)

    def _ids_of(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _ids_of_each(self, words: list[str]) -> pa.ListArray:
        """Encode a batch of words, splitting on end-of-word tokens if all words are alphabetic."""
        if all(map(str.isalpha, words)):
            ids = self._ids_of(" ".join(words))
            if len(ends := np.flatnonzero(self._ends_word[ids])) == len(words):
                return pa.ListArray.from_arrays(np.append(0, ends + 1), ids)
        ids = self._ids_of("\n".join(words) + "\n")
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
        offsets = np.append(0, ends - np.arange(len(ends)))
        return pa.ListArray.from_arrays(offsets, np.delete(ids, ends))

    def _recalled(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, caching the first ``REMEMBERED_WORDS`` per task."""
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        missing = np.flatnonzero(indices < 0)
        missing = missing[pc.sort_indices(pc.utf8_is_alpha(words.take(missing)))]
        indices[missing], uncached = len(self._words) + np.arange(
            len(missing)
        ), words.take(missing)
        batches = (
            uncached[i : i + _WORDS_PER_CALL]
            for i in range(0, len(uncached), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays(
            [self._ids, *(self._ids_of_each(batch.to_pylist()) for batch in batches)]
        )
        self._words = pa.concat_arrays([self._words, uncached])[:REMEMBERED_WORDS]
        self._ids = ids[:REMEMBERED_WORDS]
        return ids.take(indices)


def _separate_trailing_punctuation(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(words, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2")


def _encode_by_word(
    texts: pa.Array, encode_distinct: Callable[[pa.Array], pa.Array]
) -> pa.ListArray:
    words = pc.ascii_split_whitespace(texts.cast(pa.string()))
    distinct = words.flatten().dictionary_encode()
    per_word_ids = encode_distinct(distinct.dictionary).take(distinct.indices)
    return pa.ListArray.from_arrays(
        per_word_ids.offsets.take(words.offsets), per_word_ids.values
    )


def _tokenize_and_split(
    definition: Broadcast, capacity: int, end_id: int, batches: Batches
) -> Batches:
    encode = Encoder(definition.value)
    for chunk in iter_chunks(batches, size=2**22):
        doc_indices, starts, pieces = [], [], []
        for doc_index, encoded in enumerate(encode(chunk["text"])):
            ids = np.append(encoded.values.to_numpy(), end_id).astype("<u4")
            for start in range(0, len(ids), capacity):
                doc_indices.append(doc_index)
                starts.append(start)
                pieces.append(ids[start : start + capacity])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": np.int32(starts) // capacity,
                "start": starts,
                "length": [len(piece) for piece in pieces],
                "ids": [piece.tobytes() for piece in pieces],
            }
        )
        # Arrow would otherwise retain its peak memory allocation, which the executor JVM may need.
        pa.default_memory_pool().release_unused()
