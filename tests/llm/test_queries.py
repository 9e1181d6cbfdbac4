"""Test invariants shared by the predefined queries."""

import inspect
import re

import pytest

from receiptflow.llm import queries
from tests.compare import physical_plan
from tests.llm.made_up import write_corpus

QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query", [queries.personal_data, queries.document_shards, queries.document_quality]
)
def test_native_queries_avoid_python_udfs_and_text_shuffles(
    spark, sample_tables, query
):
    plan = physical_plan(query(spark, sample_tables))
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan)
    assert not re.search(r"\) Exchange\nInput.*text#", plan)
