"""Test restarting a multi-stage pipeline."""

import pytest

from receiptflow.llm.stages import run_stages
from tests.llm.made_up import document, write_corpus


def test_restart_reruns_only_incomplete_or_stale_stages(spark, tmp_path):
    executed_stages = []

    def make_filter_stage(name, condition):
        def stage(spark, docs, corpus_dir):
            executed_stages.append(name)
            return docs.filter(condition)

        return name, stage

    def run_and_collect_ids(last_condition):
        executed_stages.clear()
        stages = [
            make_filter_stage("even", "doc_id % 2 = 0"),
            make_filter_stage("last", last_condition),
        ]
        results = dict(run_stages(spark, stages, str(tmp_path), tmp_path / "work"))
        return sorted(row.doc_id for row in results["last"].collect())

    write_corpus(tmp_path, documents=[document(n, "text") for n in range(6)])
    with pytest.raises(Exception, match="made-up failure"):
        run_and_collect_ids("assert_true(doc_id < 4, 'made-up failure') IS NULL")
    assert (run_and_collect_ids("doc_id > 0"), executed_stages) == ([2, 4], ["last"])
    assert (run_and_collect_ids("doc_id > 0"), executed_stages) == ([2, 4], [])

    write_corpus(tmp_path, documents=[document(n, "text") for n in range(8)])
    assert (run_and_collect_ids("doc_id > 0"), executed_stages) == (
        [2, 4, 6],
        ["even", "last"],
    )
