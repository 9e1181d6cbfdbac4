"""Test SimHash fingerprints against a reference, and groups against an all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from receiptflow.llm import queries
from receiptflow.llm.pivots import link_fingerprints, compute_pivot_distances
from receiptflow.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.compare import assert_same_rows
from tests.llm.made_up import document, generate_text, write_corpus


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1)) if words else ()
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_groups_match_all_pairs_comparison(spark, tmp_path):
    texts = [
        None,
        "",
        "\x0b",
        "One",
        "ONE",
        "É",
        "é",
        "a b",
        "a b c",
        "a  b\nc d",
        "a b c d e",
    ]
    for seed in range(6):
        words = generate_text(seed, 400).split()
        for step in range(12):
            words[step * 30] = f"edit{step}"
            texts += [" ".join(words)] * (1 + step % 2)
    random.Random(2).shuffle(texts)
    corpus_dir = write_corpus(
        tmp_path, documents=[document(*pair) for pair in enumerate(texts)]
    )

    fingerprints = [reference_fingerprint(text) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a in ids
        for b in ids
        if distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    representatives = reference_connected_components(ids, edges)
    assert any(
        distance(fingerprints[n], fingerprints[representatives[n]]) > 4 for n in ids
    )
    expected = [(n, f"{fingerprints[n]:016x}", representatives[n]) for n in ids]
    assert_same_rows(queries.near_duplicates(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("limit", "cell_size"), [(4, 1024), (4, 60), (1, 30), (7, 1024), (0, 1)]
)
def test_splitting_oversized_cells_preserves_connected_components(
    spark, limit, cell_size
):
    rng = random.Random(limit)
    centres = [rng.getrandbits(64) for _ in range(2)]
    neighbours = [
        centre
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, limit + 4)))
        for centre in centres * 300
    ]
    values = np.unique(np.array(neighbours, np.uint64)).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": values}))

    edges_df = link_fingerprints(fingerprints_df, limit, cell_size)
    rows = edges_df.withColumn("task", F.spark_partition_id()).collect()

    expected_edges = [
        (a, b) for a in values for b in values if a < b and distance(a, b) <= limit
    ]
    actual_edges = [(row.one, row.other) for row in rows]
    assert reference_connected_components(
        values, actual_edges
    ) == reference_connected_components(values, expected_edges)
    assert len({(row.task, row.one) for row in rows}) == len(rows)


def test_pivots_lower_bound_hamming_distance_and_prune_unrelated_pairs():
    left, right = np.random.default_rng(1).integers(0, 2**64, (2, 5000), np.uint64)
    lower_bounds = np.abs(
        compute_pivot_distances(left) - compute_pivot_distances(right)
    ).max(axis=0)
    assert (lower_bounds <= np.bitwise_count(left ^ right)).all()
    assert (lower_bounds > 4).all()


def test_assigns_representative_to_every_edge_case_row(odd_docs):
    assert_same_rows(
        find_near_duplicate_groups(odd_docs).select("key.doc_id", "leader.doc_id"),
        [(None, 1), (1, 1), (2, 1), (3, 1), (5, 5), (5, 5), (6, 5)]
        + [(doc_id, doc_id) for doc_id in (None, 4, 7, 7, -8)],
    )


def test_deduplication_keeps_one_unchanged_row_per_group(odd_docs, either_join):
    representatives_df = odd_docs.filter(
        "doc_id IN (1, 4, 5, 7, -8) OR doc_id IS NULL AND text IS NOT NULL"
    )
    assert_same_rows(drop_near_duplicates(odd_docs), representatives_df.distinct())
