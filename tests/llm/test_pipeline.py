"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import pytest

from corpus_pipeline import STAGES, main, run
from receiptflow.workspace import materialize
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    document,
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)

BENCHMARK_ITEM = generate_text("item", 30)
INJECTED_DOCUMENTS = [
    document(10, generate_text("original", 900)),
    document(11, generate_text("original", 900).upper() + " ka"),
    document(12, "ничего такого здесь нет", None),
    document(13, f"{generate_text(13, 50)} {BENCHMARK_ITEM} {generate_text(-13, 50)}"),
    document(14, f"{generate_text(14, 50)} nobody@made-up.example"),
]


@pytest.fixture
def corpus(tmp_path):
    return write_corpus(
        tmp_path,
        documents=EDGE_CASE_DOCUMENTS + INJECTED_DOCUMENTS,
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_each_stage_processes_previous_stage_output(spark, corpus):
    docs = input_df = with_conflicting_columns(
        table(spark, "documents", EDGE_CASE_DOCUMENTS + INJECTED_DOCUMENTS)
    )
    results = []
    for name, stage in STAGES:
        results.append(docs := materialize(stage(spark, docs, corpus), name))

    clean_ids = [None, 4, 5, 7, 7, 10, 14]
    for result_df, expected_ids in zip(
        results, [[*clean_ids, 5, 6, 11, 13], [*clean_ids, 13], clean_ids, clean_ids]
    ):
        assert result_df.dtypes == input_df.dtypes
        assert_same_rows(
            result_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
        )
    changed_df = results[3].exceptAll(input_df).select(input_df.columns[:5])
    assert_same_rows(changed_df, [document(14, f"{generate_text(14, 50)} [EMAIL]")])
    assert_same_rows(
        docs.filter("piece = 0").select("doc_id"), [(doc_id,) for doc_id in clean_ids]
    )
    assert_same_rows(run(spark, corpus), docs)


def test_cli_writes_complete_sequences(spark, tmp_path, capsys):
    corpus_dir = write_corpus(
        tmp_path, documents=INJECTED_DOCUMENTS[3:], benchmark=[(1, BENCHMARK_ITEM)]
    )
    main([corpus_dir, f"{tmp_path}/sequences", "--work", f"{tmp_path}/work"])
    assert (
        "simhash_near_dedup: 2 rows\ndecontamination: 1 rows" in capsys.readouterr().out
    )
    (sequence,) = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert (sequence.doc_ids, sequence.offsets, sequence.ids[-4:]) == (
        [14],
        [0],
        b"\1\0\0\0",
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path)).isEmpty()
