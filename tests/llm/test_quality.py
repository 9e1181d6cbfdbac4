"""Test quality metrics against a pure-Python reference, and classification on held-out documents."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from receiptflow.llm.quality import find_best_threshold, fit_weights, classify_quality
from receiptflow.llm.tables import read_corpus_table
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    table,
    with_conflicting_columns,
)


def reference_quality_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols, n_duplicate_lines = sum(char in "#*$%&|<>" for char in text), len(
        lines
    ) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
        not failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(4)
    words, separators = ["a", "😀#", "< >"], [
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\n \n",
        "\x0b\x0c",
    ]
    texts = [
        "".join(
            rng.choice(words[: 2 + n % 2]) + rng.choice(separators)
            for _ in range(n % 70)
        )
        for n in range(600)
    ]
    repeated_phrase = "1 2 3 4 5 6 7 8 9"
    filler = [f"w{n}" for n in range(42)]
    texts += [
        " ".join([repeated_phrase, *filler[start:], repeated_phrase])
        for start in (0, 1)
    ]
    texts += [" ".join(filler[:count]) for count in (19, 20)]

    expected = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert [row[-1] for row in expected[-4:]] == [True, False, False, True]
    result_df = classify_quality(
        make_documents_df(spark, texts), table(spark, "labels", [])
    )
    assert_same_rows(result_df.drop("score"), expected)


def test_scores_are_mean_log_ratios_against_the_whole_corpus(spark, monkeypatch):
    monkeypatch.setattr("receiptflow.llm.quality.SMOOTHING", 1e-12)
    docs = make_documents_df(spark, ["a b"] * 20 + ["c d"] * 60)
    labels = table(spark, "labels", [(n, 1, 0) for n in range(20)])
    scores = dict(classify_quality(docs, labels).select("doc_id", "score").collect())
    assert scores[0] == pytest.approx(math.log(4), abs=1e-5)
    assert scores[20] < -10


@pytest.mark.parametrize("max_trusted", [90, 10_000])
def test_classifies_held_out_documents_accurately(spark, sample_tables, max_trusted):
    docs, labels = (
        read_corpus_table(spark, sample_tables, name)
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    predictions_df = classify_quality(
        docs, labels.filter(~is_held_out), max_trusted=max_trusted
    )
    rows = predictions_df.join(labels.filter(is_held_out), "doc_id").collect()
    for quality in (0, 1):
        class_rows = [
            row for row in rows if row.quality == quality and not row.base_failed
        ]
        correct = [row.kept == quality for row in class_rows]
        assert sum(correct) >= 0.9 * len(correct) > 0


def test_threshold_minimizes_errors_and_keeps_documents_on_ties():
    assert find_best_threshold([(-3, 0, 2), (-2, 1, 0), (-1, 0, 2), (1, 5, 0)]) == 0
    assert find_best_threshold([(-3, 0, 2), (-2, 1, 0), (-1, 0, 1), (1, 5, 0)]) == -2.5
    assert (
        find_best_threshold([(0, 1, 1), (1, 5, 0)])
        == find_best_threshold([])
        == -math.inf
    )


@pytest.mark.parametrize(
    "labels", [[], [(None, 1, 0), (4, None, 1), (5, 1, 0), (5, 0, 0)]]
)
def test_only_heuristics_reject_edge_case_rows_without_trusted_documents(
    spark, odd_docs, labels
):
    labels = with_conflicting_columns(table(spark, "labels", labels))
    assert not any(fit_weights(odd_docs, labels))
    expected = [
        (doc_id, *reference_quality_metrics(text or ""))
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(classify_quality(odd_docs, labels).drop("score"), expected)
