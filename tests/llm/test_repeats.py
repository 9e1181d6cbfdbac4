"""Test repeated-span removal against a sequential, single-pass reference implementation."""

import random
from itertools import groupby

import pytest

from receiptflow.llm.repeats import remove_repeated_spans
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    document,
    make_documents_df,
    generate_text,
    table,
)


def reference_remove_repeats(texts, min_words):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines = []
        for line in text.splitlines(keepends=True):
            lines.append((line, (words := tuple(line.lower().split())) in seen))
            seen.add(words)
        deduplicated_text, spans, start = "", [], 0
        for is_repeat, run in groupby(lines, lambda line: line[1]):
            run = "".join(line for line, _ in run)
            if is_repeat and len(run.split()) >= min_words:
                spans.append({"start": start, "end": start + len(run)})
            else:
                deduplicated_text += run
            start += len(run)
        yield doc_id, deduplicated_text, spans, len(spans), len(text) - len(
            deduplicated_text
        )


@pytest.mark.parametrize("min_words", [1, 7])
def test_keeps_first_occurrence_of_duplicate_lines(spark, min_words, either_join):
    rng = random.Random(min_words)

    def generate_line():
        words = rng.choices(["é", "É", "😀", "b", "c", "d"], k=rng.randint(1, 5))
        return rng.choice([" ", " \t"]).join(words)

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(0, 9))) for _ in range(200)
    ]
    rows = rng.sample([document(*pair) for pair in enumerate(texts)], len(texts))
    result_df = remove_repeated_spans(
        table(spark, "documents", rows), "line", min_words
    )
    assert_same_rows(
        result_df.drop("n_removed_words"),
        list(reference_remove_repeats(texts, min_words)),
    )


def test_sentence_mode_removes_inline_passages_and_keeps_short_phrases(spark):
    passage = generate_text("shared", 56).replace("\n", " ")
    texts = [f"Thank you. {passage}", f"Seen before? {passage.upper()} New! Thank you."]
    docs = make_documents_df(spark, texts)
    assert_same_rows(
        remove_repeated_spans(docs, "line").select("text"), [(text,) for text in texts]
    )
    assert_same_rows(
        remove_repeated_spans(docs, "sentence").select("text", "n_removed_words"),
        [(texts[0], 0), ("Seen before? New! Thank you.", 56)],
    )


def test_paragraph_matching_ignores_line_breaks(spark):
    docs = make_documents_df(spark, ["a b\nc\n\nd", "\n\nx\n \nA\nb c\n\na b"])
    result_df = remove_repeated_spans(docs, "paragraph", 1).select("doc_id", "text")
    assert_same_rows(result_df, [(0, "a b\nc\n\nd"), (1, "\n\nx\n \na b")])


@pytest.mark.parametrize("partitions", [1, 12])
def test_removes_text_only_from_later_duplicate_in_edge_case_rows(odd_docs, partitions):
    expected = [
        (doc_id, "" if doc_id == 6 else text or "")
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    result_df = remove_repeated_spans(odd_docs.repartition(partitions), "sentence")
    assert_same_rows(result_df.select("doc_id", "text"), expected)


def test_null_ids_rank_last(spark):
    docs = table(
        spark, "documents", [document(doc_id, "a b") for doc_id in (None, None, 9)]
    )
    result_df = remove_repeated_spans(docs, "line", 1).select(
        "doc_id", "text", "n_removed_words"
    )
    assert_same_rows(result_df, [(9, "a b", 0), (None, "", 2), (None, "", 2)])


def numbered_words(prefix, count):
    return " ".join(f"{prefix}{i}" for i in range(count))


@pytest.mark.parametrize("partitions", [1, 5])
def test_removes_entire_passage_that_starts_and_ends_mid_sentence(
    spark, partitions, either_join
):
    head, seed, tail = (
        numbered_words(*part) for part in [("é", 22), ("s", 9), ("😀", 21)]
    )
    passage = f"{head}. {seed}. {tail}"
    rewrapped = passage.upper().replace("É5 ", "É5\n").replace("😀7 ", "😀7\n")
    texts = [
        f"First {passage} one.",
        f"Then {rewrapped} two.",
        f"Only é21. {seed}. 😀0 agree.",
    ]
    texts += [f"a{i} {passage} z{i}" for i in range(70)]
    expected = [(texts[0], 0), ("Then two.", 52), (texts[2], 0)]
    expected += [(f"a{i} z{i}", 52) for i in range(70)]
    result_df = remove_repeated_spans(
        make_documents_df(spark, texts, partitions), "sentence"
    )
    assert_same_rows(result_df.select("text", "n_removed_words"), expected)


def test_overlapping_extended_spans_count_each_word_once(spark):
    passage = ". ".join(numbered_words(prefix, 9) for prefix in "abc") + "."
    rewrapped = passage.replace("b4 ", "b4\n")
    docs = make_documents_df(spark, [f"{passage} Again! {rewrapped}"])
    result_df = remove_repeated_spans(docs, "sentence").select(
        "text", "n_removed_spans", "n_removed_words"
    )
    assert_same_rows(result_df, [(f"{passage} Again! ", 1, 27)])


def test_duplicate_document_is_emptied_regardless_of_length(spark):
    texts = [
        "Thank you. See you soon.",
        "THANK YOU.  See you soon.",
        "Thank you. Goodbye.",
    ]
    result_df = remove_repeated_spans(make_documents_df(spark, texts), "sentence")
    assert_same_rows(
        result_df.select("text", "n_removed_words"),
        [(texts[0], 0), ("", 5), (texts[2], 0)],
    )
