"""Test packing against naive best-fit decreasing, and token IDs against full-text tokenization."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from receiptflow.llm import queries, tokens
from receiptflow.llm.packing import assemble_sequences, pack, plan_slots
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    write_corpus,
)


def read_tokenizer_definition(name=tokens.TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_token_ids(texts, name=tokens.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_best_fit(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def get_contiguous_bin_loads(placements):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_packing_plan_matches_best_fit_decreasing(histogram):
    placements, ranks = [], defaultdict(list)
    for slots in plan_slots(histogram, 24):
        for rank in range(slots.first_rank, slots.end_rank):
            sequence_index, slot_index = divmod(
                rank - slots.first_rank, slots.per_sequence
            )
            offset = slots.first_offset + slot_index * slots.length
            placements.append(
                (slots.first_sequence + sequence_index, offset, slots.length)
            )
            ranks[slots.length].append(rank)
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert get_contiguous_bin_loads(placements) == reference_best_fit(
        Counter(histogram).elements(), 24
    )


def test_packing_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randint(1, 10**10) for length in range(1, 4097)}
    assert sum(1 for _ in plan_slots(histogram, 4096)) < 3 * 4096 * 14


@pytest.mark.parametrize("name", [tokens.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_ids_match_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 500)
    monkeypatch.setattr(tokens, "_WORDS_PER_CALL", 20)
    rng = random.Random(3)
    encoder = tokens.Encoder(read_tokenizer_definition(name))
    fragments = [
        *" \t\n\x0b\x1c\x85\u00a0\u0301\0'sSeΣİß7.,!日😀",
        "'ll",
        "<|endoftext|>",
        "word",
    ]
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(700)
        ]
        assert encoder(
            pa.array(["skipped", *texts])[1:]
        ).to_pylist() == reference_token_ids(texts, name)
    assert encoder.by_word == (name == tokens.TOKENIZER_FILE)


def test_edge_case_documents_are_split_only_above_max_length(spark, tmp_path):
    rows = queries.packed_pieces(
        spark, write_corpus(tmp_path, documents=EDGE_CASE_DOCUMENTS)
    ).collect()

    expected = []
    for (doc_id, *_), ids in zip(
        EDGE_CASE_DOCUMENTS, reference_token_ids(row[1] for row in EDGE_CASE_DOCUMENTS)
    ):
        for piece_index, start in enumerate(range(0, len(ids) + 1, 4096)):
            piece_tokens = np.array([*ids, 1][start : start + 4096], "<u4")
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    crc32(piece_tokens.tobytes()),
                )
            )
    assert Counter(row[:5] for row in rows) == Counter(expected)
    loads = get_contiguous_bin_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert loads == reference_best_fit([row.length for row in rows], 4096)


def test_packing_preserves_all_documents_regardless_of_partitioning(spark):
    texts = [generate_text(n, n % 23) for n in range(150)]
    packed_df = pack(
        tokens.tokenize_into_pieces(make_documents_df(spark, texts), 32), 32
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    unpacked = [[] for _ in texts]
    for piece in sorted(packed_df.collect()):
        sequence = sequences[piece.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
        ids = np.frombuffer(sequence.ids, "<u4")[
            piece.offset : piece.offset + piece.length
        ]
        unpacked[piece.doc_id] += ids.tolist()
    assert unpacked == [[*ids, 1] for ids in reference_token_ids(texts)]
    assert_same_rows(pack(packed_df.repartition(5), 32), packed_df)


def test_ignores_extra_columns_and_rejects_oversized_pieces(odd_docs):
    pieces_df = tokens.tokenize_into_pieces(odd_docs, 64)
    assert pieces_df.columns == ["doc_id", "piece", "start", "length", "ids"]
    with pytest.raises(ValueError, match="from 1 to 63"):
        pack(pieces_df, 63)
