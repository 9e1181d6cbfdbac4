"""Test that processing long texts in segments preserves results and bounds memory usage."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from receiptflow.llm import chunks
from receiptflow.llm.language import _NgramCounter
from receiptflow.llm.simhash import fingerprint
from receiptflow.llm.words import WordSplitter
from tests.llm.made_up import LONG_TEXT

COUNT = _NgramCounter()
SPLIT = WordSplitter(symbols=True)
TEXTS = st.lists(st.text("aBΣß日́.  \n\xa0", max_size=40), max_size=4)


def results(texts):
    arrays = [*SPLIT(texts), *(array for text in texts for array in COUNT(text))]
    fingerprints = [
        fingerprint(text.encode(), shingle_size)
        for text in texts
        for shingle_size in (1, 2, 4)
    ]
    return [array.tolist() for array in arrays], fingerprints


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS, st.integers(1, 12))
def test_results_are_independent_of_segment_size(texts, segment_size):
    expected = results(texts)
    with patch.object(chunks, "STRETCH", segment_size):
        assert ["".join(chunks.iter_text_segments(text)) for text in texts] == texts
        assert results(texts) == expected


@pytest.mark.parametrize(
    "work", [COUNT, lambda text: SPLIT([text]), lambda text: fingerprint(text.encode())]
)
def test_peak_memory_is_small_multiple_of_text_size(work, monkeypatch):
    monkeypatch.setattr(chunks, "STRETCH", len(LONG_TEXT) // 100)
    tracemalloc.start()
    try:
        work(LONG_TEXT)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 6 * len(LONG_TEXT)


def test_word_hash_powers_are_not_recomputed_per_text():
    with patch.object(np, "cumprod", wraps=np.cumprod) as cumprod:
        words = SPLIT(["one two " * 20_000, "", "two"] * 3)
    assert np.diff(words.bounds).tolist() == [40_000, 0, 1] * 3
    assert len(set(words.hashes)) == 2 and not cumprod.called


def test_word_hashes_are_consistent_in_long_text_without_whitespace():
    assert (
        SPLIT(["one,two," * 20_000]).hashes.tolist()
        == [*SPLIT(["one,two,"]).hashes] * 20_000
    )
