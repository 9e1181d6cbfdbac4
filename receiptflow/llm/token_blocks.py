"""Tokenize a corpus once and cache the result for jobs that make multiple passes over it.

Each block dictionary-encodes about a megabyte of text: one hash per distinct token and a compact
code per occurrence. This is usually smaller than the text and needs one lookup per token per block.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptflow.llm.chunks import Batches, iter_chunks
from receiptflow.llm.documents import select_id_and_text
from receiptflow.llm.words import WordSplitter
from receiptflow.workspace import cached

_STORAGE_SCHEMA = "doc_id bigint, row bigint, codes binary, hashes binary"
_EXPECTED_DISTINCT_TOKENS = 2**15


class TokenBlock(NamedTuple):
    """Dictionary-encoded tokens for a batch of documents.

    ``hashes[codes]`` gives the concatenated tokens of ``docs``; ``lengths`` has the count per document.
    """

    docs: pa.RecordBatch
    hashes: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class TokenizedCorpus:
    """Serialized token blocks, with one row per document.

    Never filter or sort the rows: a block's hashes are stored only in its last row.
    """

    rows: DataFrame


@contextmanager
def tokenized(docs: DataFrame) -> Iterator[TokenizedCorpus]:
    """Tokenize all documents and persist them on executor disks, with one partition per core.

    Tokens are case-folded words and runs of punctuation. Lost partitions are recomputed.
    """
    texts = select_texts_with_row_id(docs).coalesce(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    with cached(
        texts.mapInArrow(_serialize_blocks, _STORAGE_SCHEMA), StorageLevel.DISK_ONLY
    ) as cached_df:
        yield TokenizedCorpus(cached_df)


def select_texts_with_row_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and add a unique, monotonically increasing ``row`` id."""
    return select_id_and_text(docs).withColumn("row", F.monotonically_increasing_id())


def blocks(batches: Batches) -> Iterator[TokenBlock]:
    """Yield the token blocks of one partition, from either raw text or already tokenized rows."""
    for has_text, batch_group in groupby(
        batches, lambda batch: "text" in batch.column_names
    ):
        yield from _split(batch_group) if has_text else _load(batch_group)


def _split(batches: Batches) -> Iterator[TokenBlock]:
    tokenizer = WordSplitter(symbols=True)
    for chunk in iter_chunks(batches):
        tokens = tokenizer(chunk["text"].to_pylist())
        codes, hashes = pd.factorize(
            tokens.hashes.view(np.int64), size_hint=_EXPECTED_DISTINCT_TOKENS
        )
        yield TokenBlock(
            chunk, hashes, codes.astype(_code_dtype(hashes)), np.diff(tokens.bounds)
        )


def _serialize_blocks(batches: Batches) -> Batches:
    for docs, hashes, codes, lengths in _split(batches):
        spans = pairwise([0, *np.cumsum(lengths).tolist()])
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "row": docs["row"],
                "codes": [codes[start:end].tobytes() for start, end in spans],
                "hashes": [None] * (len(docs) - 1) + [hashes.tobytes()],
            }
        )


def _load(batches: Batches) -> Iterator[TokenBlock]:
    pending_batches = []
    for batch in batches:
        block_offsets = [0, *np.flatnonzero(batch["hashes"].is_valid()) + 1]
        for start, end in pairwise(block_offsets):
            docs = pa.concat_batches([*pending_batches, batch[start:end]])
            pending_batches = []
            hashes = np.frombuffer(docs["hashes"][-1].as_py(), np.int64)
            code_buffers = docs["codes"].to_pylist()
            codes = np.frombuffer(b"".join(code_buffers), _code_dtype(hashes))
            yield TokenBlock(
                docs,
                hashes,
                codes,
                np.array([*map(len, code_buffers)]) // codes.itemsize,
            )
        if block_offsets[-1] < len(batch):
            pending_batches.append(batch[block_offsets[-1] :])


def _code_dtype(hashes: np.ndarray) -> np.dtype:
    return np.min_scalar_type(len(hashes))
