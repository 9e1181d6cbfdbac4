"""Test benchmark matching against a brute-force edit distance over all document-item pairs."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from receiptflow.llm.decontamination import (
    find_best_match,
    contamination_report,
    decontaminate,
    find_contamination,
)
from receiptflow.llm.words import WordSplitter
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    LONG_TEXT,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)


def reference_match(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, word in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_word in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (word != pattern_word),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match(pattern, text) == reference_match(pattern, text)


def test_word_hashes_match_iff_normalized_words_match():
    words = WordSplitter()(["", "Straße, ＡＢ-ba 日本", "...", "STRASSE ab\n本"])
    assert words.bounds.tolist() == [0, 0, 5, 5, 8]
    assert [words.hashes.tolist().index(word_hash) for word_hash in words.hashes] == [
        0,
        1,
        2,
        3,
        4,
        0,
        1,
        4,
    ]
    assert WordSplitter(symbols=True)(["a!?b ."]).bounds.tolist() == [0, 4]


@pytest.mark.parametrize(
    ("error_percent", "block_chars"), [(20, 10**6), (35, 120), (0, 10**6)]
)
def test_finds_all_matches_within_edit_distance_threshold(
    spark, error_percent, block_chars
):
    rng = random.Random(error_percent)
    items = [rng.choices("abcd", k=rng.randint(3, 30)) for _ in range(12)]
    texts = []
    for _ in range(120):
        mutated_item = list(rng.choice(items))
        for _ in range(rng.randint(0, 7)):
            pos = rng.randint(0, len(mutated_item))
            mutated_item[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abcx", k=rng.randint(0, 1)
            )
        prefix, suffix = (rng.choices("abcd", k=rng.randint(0, 15)) for _ in range(2))
        texts.append(prefix + mutated_item + suffix)

    matches_df = find_contamination(
        make_documents_df(spark, map(" ".join, texts)),
        table(spark, "benchmark", list(enumerate(map(" ".join, items)))),
        error_percent,
        block_chars=block_chars,
    )

    expected = [
        (doc_id, item_id, len(item), *match)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (match := reference_match(item, text))[0]
        <= min(len(item) * error_percent // 100, len(item) - 5)
    ]
    assert len(expected) > 20
    assert_same_rows(matches_df.drop("key"), expected)


def test_report_ignores_formatting_and_does_not_match_across_documents(spark):
    item = "one two three four five six seven eight nine ten"
    texts = [
        f"Q: {item.upper().replace(' ', ',\n')}?",
        item.replace("three ", "").replace("nine", "9"),
        "one two three four five",
        "six seven eight nine ten",
    ]
    benchmark_df = table(spark, "benchmark", [(3, item), (4, "five")])
    assert_same_rows(
        contamination_report(make_documents_df(spark, texts, 1), benchmark_df),
        [
            (0, True, 1, "3", 1.0),
            (1, True, 1, "3", 0.8),
            *((n, False, 0, "", 0.0) for n in (2, 3)),
        ],
    )


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs, either_join):
    rows = [
        (1, None),
        (2, ""),
        (3, LONG_TEXT[-300:]),
        (None, generate_text("unnamed", 20)),
    ]
    rows += [(4, generate_text("repeated", 30))] * 2 + [
        (5, generate_text("tie", 30, "south"))
    ]
    benchmark_df = with_conflicting_columns(table(spark, "benchmark", rows))

    report_df = contamination_report(odd_docs, benchmark_df)
    assert report_df.count() == odd_docs.count()
    assert_same_rows(
        report_df.filter("contaminated").select("doc_id", "n_items", "item_ids"),
        [
            (None, 1, ""),
            (4, 1, "3"),
            (5, 1, "4"),
            (5, 1, "4"),
            (6, 1, "4"),
            (7, 1, "5"),
        ],
    )
    clean_df = odd_docs.filter(
        "text IS NULL OR length(text) < 9 OR doc_id = 7 AND lang = 'north'"
    )
    assert_same_rows(decontaminate(odd_docs, benchmark_df), clean_df)


def test_empty_benchmark_or_corpus_has_no_contamination(spark, odd_docs, no_docs):
    assert_same_rows(decontaminate(odd_docs, table(spark, "benchmark", [])), odd_docs)
    assert decontaminate(
        no_docs, table(spark, "benchmark", [(1, generate_text(1, 9))])
    ).isEmpty()
