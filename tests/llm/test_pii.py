"""Test PII detection against reference regexes. All addresses, numbers and secrets are synthetic."""

import hashlib
import random
import re

from receiptflow.llm import queries
from receiptflow.llm.pii import (
    HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer,
    find_pii,
    redact,
)
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    document,
    make_documents_df,
    write_corpus,
)

TEST_CARD_NUMBER = "4000 0000 0000 0002"
IBAN = "DE36 0000 0000 0000 0000 00"


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = [
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, validator) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if validator(match.group())
    ]


def collect_pii_spans(spark, texts, **options):
    rows = sorted(find_pii(make_documents_df(spark, texts), **options).collect())
    return [
        [(span.kind, text[span.start : span.end], span.score) for span in row.spans]
        for text, row in zip(texts, rows)
    ]


def test_spans_match_reference_regexes_on_random_texts(spark, tmp_path):
    rng = random.Random(1)
    fragments = [*"019.-+@ ()\né😀a", "a@b.c", "10.0.255.1", "0000255", "256"]
    fragments += ["+1 (555) 010-0000", TEST_CARD_NUMBER]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(4000)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4", f"7 {TEST_CARD_NUMBER}"]
    corpus_dir = write_corpus(
        tmp_path, documents=[document(*pair) for pair in enumerate(texts)]
    )

    rows = queries.personal_data(spark, corpus_dir).collect()

    assert len(rows) == len(texts)
    for row in rows:
        expected = reference_spans(texts[row.doc_id])
        assert row.spans.startswith(",".join(expected)), texts[row.doc_id]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_DETECTORS
        )
    assert all(
        sum(row[f"n_{kind}"] for row in rows) > 100 for kind in REFERENCE_DETECTORS
    )


def test_checksums_validate_matches_and_context_words_adjust_scores(spark):
    cases = {
        f"pay {TEST_CARD_NUMBER}": [("card", TEST_CARD_NUMBER, 75)],
        f"Credit card: {TEST_CARD_NUMBER}": [("card", TEST_CARD_NUMBER, 100)],
        f"{TEST_CARD_NUMBER} is your tracking code": [("card", TEST_CARD_NUMBER, 55)],
        f"card{' ' * 41}{TEST_CARD_NUMBER}": [("card", TEST_CARD_NUMBER, 75)],
        f"card {TEST_CARD_NUMBER[:-1]}3": [],
        f"to {IBAN}.": [("iban", IBAN, 75)],
        f"IBAN {IBAN.replace('36', '37')}.": [],
        "SSN 123-45-6789": [("ssn", "123-45-6789", 70)],
        "part 123-45-6789": [],
        "SSN 666-45-6789": [],
        "call (555) 010-0000": [("local_phone", "(555) 010-0000", 60)],
        "call +1 (555) 010-0000": [("phone", "+1 (555) 010-0000", 100)],
        "password=made0up1for2a3test": [("credential", "made0up1for2a3test", 60)],
        "commit made0up1for2a3test": [],
    }
    assert dict(zip(cases, collect_pii_spans(spark, list(cases)))) == cases


def test_custom_recognizer_matches_text_without_digits(spark):
    name_recognizer = Recognizer(
        "name", r"Dr\. [A-Z][a-z]+", lambda value: value != "Dr. No", 60, ()
    )
    actual = collect_pii_spans(
        spark, ["Dr. No met Dr. Madeup"], recognizers=[name_recognizer]
    )
    assert actual == [[("name", "Dr. Madeup", 60)]]


def test_texts_with_long_runs_or_many_spans_are_fully_scanned(spark):
    email_suffix = " a@b.example"
    texts = [
        "7" * 300_000 + email_suffix,
        "x" * 300_000 + email_suffix,
        "c@d" + ".e" * 100_000,
    ]
    texts += ["é" + email_suffix * 30_000]
    assert [len(spans) for spans in collect_pii_spans(spark, texts)] == [
        1,
        1,
        1,
        30_000,
    ]
    redacted = (
        redact(make_documents_df(spark, texts[3:]), HIGH_CONFIDENCE_RECOGNIZERS)
        .first()
        .text
    )
    assert redacted == "é" + " [EMAIL]" * 30_000


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    cases = {
        "\ufeff😀 a@b.example\ufeff, 10.0.0.1": "\ufeff😀 [EMAIL]\ufeff, [IP]",
        "me@10.0.0.1.example and on": "[EMAIL] and on",
        f"{TEST_CARD_NUMBER}+1 555 010 0000!": "[CARD][PHONE]!",
        "nothing in 2024": "nothing in 2024",
    }
    expected = [document(*pair) for pair in enumerate(cases.values())]
    assert_same_rows(redact(make_documents_df(spark, cases)), expected)


def test_edge_case_rows_have_no_spans_and_are_unchanged(odd_docs, no_docs):
    assert_same_rows(find_pii(odd_docs), [(row[0], []) for row in EDGE_CASE_DOCUMENTS])
    assert_same_rows(redact(odd_docs), odd_docs)
    assert redact(no_docs).dtypes == no_docs.dtypes
