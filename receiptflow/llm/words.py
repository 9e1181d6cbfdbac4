"""Split batches of texts into words, each represented by a 64-bit hash."""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from receiptflow.llm.chunks import iter_text_segments

SPACE, WORD, IDEOGRAPH, SYMBOL = range(4)
# Kana and CJK ideographs are written without spaces, so each character counts as a word.
UNSPACED_RANGES = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x323AF))
_HASH_BASE = 0x9E3779B97F4A7C15
# Sized so that each chunk's arrays fit in the CPU cache.
_CHARS_PER_CHUNK = 2**15


def all_unicode_chars() -> np.ndarray:
    return np.arange(0x110000, dtype=np.uint32).view("U1")


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def normalize_text(text: str) -> str:
    """Apply Unicode NFKC normalisation and case folding to ``text``."""
    return unicodedata.normalize("NFKC", text).casefold()


class WordHashes(NamedTuple):
    """Concatenated word hashes of a batch; text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


class WordSplitter:
    """Split normalised text into alphanumeric runs and, with ``symbols``, other non-space runs."""

    def __init__(self, symbols: bool = False):
        characters = all_unicode_chars()
        self._kinds = np.full(len(characters), SYMBOL if symbols else SPACE, np.uint8)
        self._kinds[np.char.isspace(characters)] = SPACE
        self._kinds[np.char.isalnum(characters)] = WORD
        for first, last in UNSPACED_RANGES:
            self._kinds[first : last + 1] = IDEOGRAPH
        self._powers = _powers(2 * _CHARS_PER_CHUNK)

    def __call__(self, texts: Sequence[str]) -> WordHashes:
        texts = [normalize_text(text) for text in texts]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        hashes = []
        bounds = np.empty(len(text_starts), np.intp)
        start = word_count = 0
        for segment in iter_text_segments(" ".join(texts), _CHARS_PER_CHUNK):
            segment_hashes, word_starts = self._split(segment)
            hashes.append(segment_hashes)
            text_range = slice(*text_starts.searchsorted([start, start + len(segment)]))
            bounds[text_range] = word_count + word_starts.searchsorted(
                text_starts[text_range] - start
            )
            start = start + len(segment)
            word_count = word_count + len(segment_hashes)
        bounds[text_starts >= start] = word_count
        return WordHashes(np.concatenate(hashes), bounds)

    def _split(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and start offset of each word."""
        codes = code_points(f" {text} ")
        char_types = self._kinds.take(codes)
        run_ends = np.flatnonzero(
            (char_types[1:] != char_types[:-1]) | (char_types[1:] == IDEOGRAPH)
        )
        word_runs = np.flatnonzero(char_types.take(run_ends) != SPACE)
        starts = run_ends.take(word_runs - 1)
        ends = run_ends.take(word_runs)
        # Polynomial hash: the difference of two prefix sums, shifted back to position zero.
        fits_cached_powers = len(codes) <= len(self._powers[0])
        powers, inverse_powers = (
            self._powers if fits_cached_powers else _powers(len(codes))
        )
        prefix_sums = np.cumsum(codes * powers[: len(codes)])
        return (
            prefix_sums.take(ends) - prefix_sums.take(starts)
        ) * inverse_powers.take(starts), starts


def _powers(count: int) -> list[np.ndarray]:
    """Return the first ``count`` powers of the hash base and of its inverse, modulo 2**64."""
    return [
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    ]
