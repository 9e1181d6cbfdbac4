"""Limit task memory by chunking on data size, since Arrow batches only limit the row count."""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]
# Processing a text can use up to 100x its size in memory, so longer texts are split into segments.
STRETCH = 2**20
_WHITESPACE_PATTERNS = {str: re.compile(r"[ \t-\r]"), bytes: re.compile(rb"[ \t-\r]")}


def iter_chunks(
    batches: Batches, column: str = "text", size: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``size`` bytes or list elements, keeping rows intact."""
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        cumulative_sizes = np.cumsum(
            length_func(values).fill_null(0).to_numpy() + 1, dtype=np.int64
        )
        chunk_starts = np.flatnonzero(np.diff(cumulative_sizes // size, prepend=-1))
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def iter_text_segments[Text: (str, bytes)](
    text: Text, size: int = STRETCH
) -> Iterator[Text]:
    """Yield all of ``text`` in segments of about ``min(size, STRETCH)``, split before whitespace."""
    start = 0
    while whitespace_match := _WHITESPACE_PATTERNS[type(text)].search(
        text, start + min(size, STRETCH)
    ):
        yield text[start : whitespace_match.start()]
        start = whitespace_match.start()
    yield text[start:]
