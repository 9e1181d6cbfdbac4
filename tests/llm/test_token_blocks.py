"""Test that tokens cached between passes match fresh tokenization and are computed only once."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import StorageLevel

from receiptflow.llm import lm_scoring, queries, token_blocks
from receiptflow.llm.lm_scoring import score_documents, train_masked_model
from receiptflow.llm.token_blocks import blocks, tokenized
from receiptflow.llm.words import WordSplitter
from receiptflow.session import temporary_settings
from tests.llm.made_up import make_documents_df

# Synthetic data. Each line forms one block, with zero, few, many and very many distinct tokens.
TEXTS = [
    *("", " "),
    *("a " * 2**19, "", "One, two!"),
    *(" ".join(f"w{i % 300:03}" for i in range(210_000)), "東京 Straße"),
    *(" ".join(f"w{i}" for i in range(150_000)), "last", ""),
]


def stored(batch_size):
    row_ids = np.arange(len(TEXTS))
    text_batch = pa.record_batch({"doc_id": row_ids, "row": row_ids, "text": TEXTS})
    block_table = pa.Table.from_batches(token_blocks._serialize_blocks([text_batch]))
    return block_table.combine_chunks().to_batches(batch_size)


@pytest.fixture
def watched(spark):
    """Return a DataFrame of 30 documents and an accumulator that counts the rows read."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = make_documents_df(spark, ["a b c"] * 30)
    return docs.mapInArrow(count_rows, docs.schema), rows_read


def test_training_and_scoring_together_read_each_text_once(spark, watched, monkeypatch):
    docs, rows_read = watched
    monkeypatch.setattr(queries, "_documents", lambda spark, corpus_dir: docs)
    assert [
        row.n_tokens for row in queries.pseudo_likelihoods(spark, "").collect()
    ] == [3] * 30
    assert rows_read.value == 30


def test_training_reads_each_text_once_and_does_not_require_ids(watched):
    docs, rows_read = watched
    assert len(train_masked_model(docs.select("text")).tokens) == 3
    assert rows_read.value == 30


@pytest.mark.parametrize("rows_in_a_batch", [1, 2, 100])
def test_blocks_round_trip_tokens_regardless_of_batch_size(rows_in_a_batch):
    decoded_blocks = list(blocks(stored(rows_in_a_batch)))
    words = WordSplitter(symbols=True)(TEXTS)
    assert [block.codes.itemsize for block in decoded_blocks] == [1, 1, 2, 4]
    tokens = np.concatenate([block.hashes[block.codes] for block in decoded_blocks])
    assert np.array_equal(tokens, words.hashes.view(np.int64))
    assert [length for block in decoded_blocks for length in block.lengths] == np.diff(
        words.bounds
    ).tolist()


@pytest.mark.parametrize("at_once", [1, 100, 10**6])
def test_block_token_counts_match_source_texts(monkeypatch, at_once):
    monkeypatch.setattr(lm_scoring, "_COUNTS_ADDED_AT_ONCE", at_once)
    partial_counts = pa.Table.from_batches(lm_scoring._count_tokens(stored(100) * 2))
    actual = (
        partial_counts.group_by("token").aggregate([("count", "sum")]).sort_by("token")
    )
    hashes = WordSplitter(symbols=True)(TEXTS * 2).hashes.view(np.int64)
    tokens, counts = np.unique(hashes, return_counts=True)
    assert np.array_equal(actual["token"], tokens) and np.array_equal(
        actual["count_sum"], counts
    )


def test_cached_tokens_match_uncached_scores_and_are_unpersisted(spark, odd_docs):
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    docs = odd_docs.union(odd_docs)
    with temporary_settings(spark, small_batch_conf), tokenized(docs) as corpus:
        model = train_masked_model(corpus)
        scores_df = score_documents(corpus, model)
    assert corpus.rows.storageLevel == StorageLevel.NONE
    actual = scores_df.collect()
    expected = score_documents(docs, model).collect()
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=1e-6
    )
