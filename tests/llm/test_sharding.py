"""Test that shard sizes are proportional to weights and rows move only where weights change."""

from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from receiptflow.llm import queries
from receiptflow.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    write_shards,
)
from tests.compare import assert_same_rows
from tests.llm.made_up import document, make_documents_df, write_corpus

EIGHT_SHARD_LAYOUT = build_uniform_layout(8)


def collect_shard_assignments(spark, *layouts):
    return (
        spark.range(24_000)
        .select(*(shard_for_key(F.col("id"), layout) for layout in layouts))
        .collect()
    )


def make_weighted_layout(weights):
    return [
        replace(shard, weight=weights.get(shard.number, 1))
        for shard in EIGHT_SHARD_LAYOUT
    ]


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights_in_unbalanced_tree(spark):
    layout = [Shard(0, "a", "x", 3), Shard(1, "a", "x"), Shard(2, "a", "y", 2)]
    layout += [Shard(7, "b", "x", 6)]
    counts = Counter(
        shard
        for (shard,) in collect_shard_assignments(
            spark, [*layout, Shard(3, "c", "z", 0)]
        )
    )
    assert counts == {
        shard.number: pytest.approx(2000 * shard.weight, rel=0.06) for shard in layout
    }


def test_rebalancing_is_limited_to_reweighted_subtrees(spark):
    within_rack = make_weighted_layout({0: 0.5, 1: 1.5})
    within_region = make_weighted_layout({0: 2, 1: 2, 2: 0, 3: 0})
    rows = collect_shard_assignments(
        spark,
        EIGHT_SHARD_LAYOUT,
        within_rack,
        within_region,
        build_uniform_layout(9),
        EIGHT_SHARD_LAYOUT[::-1],
    )

    moves = [
        {(row[0], row[n]) for row in rows if row[0] != row[n]} for n in range(1, 5)
    ]
    assert moves[0] == {(0, 1)}
    assert moves[1] == {(2, 0), (2, 1), (3, 0), (3, 1)}
    assert moves[2] == {(shard, 8) for shard in range(8)}
    assert moves[3] == set()


def test_duplicate_texts_distribute_evenly_and_rebalance_to_new_shard(spark, tmp_path):
    texts = [None, "", "é"] + ["copy"] * 3000
    corpus_dir = write_corpus(
        tmp_path, documents=[document(*pair) for pair in enumerate(texts)]
    )
    rows = sorted(queries.document_shards(spark, corpus_dir).collect())

    assert [row[:3] for row in rows[:3]] == [(0, 1, 0), (1, 1, 0), (2, 3, 235179326)]
    assert {row.law for row in rows} == {"key"}
    assert Counter(row.shard for row in rows) == dict.fromkeys(
        range(8), pytest.approx(375, abs=60)
    )
    destination_shards = [
        row.grown_shard for row in rows if row.grown_shard != row.shard
    ]
    assert Counter(destination_shards) == {8: pytest.approx(334, abs=60)}
    assert_contiguous_slots(rows)


def test_edge_case_rows_keep_columns_and_get_unique_slots(odd_docs):
    sharded_df = assign_shards(
        odd_docs.withColumn("shard", F.lit("stale")), EIGHT_SHARD_LAYOUT
    )
    assert_same_rows(sharded_df.drop("shard", "slot"), odd_docs)
    assert_contiguous_slots(sharded_df.collect())
    assert sharded_df.select("doc_id", "shard").distinct().count() == 9


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    docs = make_documents_df(spark, map(str, range(200)))
    write_shards(
        docs.repartition(5),
        f"{tmp_path}/shards",
        build_uniform_layout(3),
        rows_per_file=40,
    )

    written_df = spark.read.parquet(f"{tmp_path}/shards").select(
        *docs.columns, "shard", "slot"
    )
    assert_same_rows(written_df, assign_shards(docs, build_uniform_layout(3)))
    for file in tmp_path.glob("shards/*/*.parquet"):
        slots = pq.read_table(file, columns=["slot"])["slot"].to_pylist()
        assert (
            slots == list(range(slots[0], slots[0] + len(slots))) and len(slots) <= 40
        )


@pytest.mark.parametrize(
    "layout",
    [
        [],
        EIGHT_SHARD_LAYOUT * 2,
        make_weighted_layout({0: -1}),
        [Shard(0, "a", "x", 0)],
    ],
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(F.lit(1), layout)
