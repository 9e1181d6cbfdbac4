"""Detect and redact personally identifiable information (PII) using only column expressions.

A regex finds candidate spans, a checksum or range check validates them, and context words raise or
lower their score. Documents are processed independently, so no shuffle is needed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptflow.functions.binding import bind
from receiptflow.llm.documents import select_id_and_text, sanitize_text
from receiptflow.llm.spans import find_pattern_matches, replace_spans

# Scores are percentages.
MIN_SCORE = 50
CONTEXT_BONUS = 30
NEGATIVE_CONTEXT_PENALTY = 20
CONTEXT_WINDOW_CHARS = 40
# Words that suggest a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "tracking",
    "version",
    "isbn",
    "sku",
    "checksum",
)


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of PII. ``score`` is the base score of a validated match."""

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: int
    context_words: tuple[str, ...]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index_from_right: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index_from_right % 2 == 1, doubled).otherwise(digit).cast("int")

    values = F.transform(F.split(F.reverse(digits), ""), to_luhn_value)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate an IBAN's ISO 7064 checksum, mapping letters to the values 10 to 35."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(iban, "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(13, 19) & passes_luhn(
        _extract_digits(value)
    )


def _is_iban(value: Column) -> Column:
    compact = F.replace(value, F.lit(" "))
    return F.length(compact).between(15, 34) & passes_mod_97(compact)


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|0000$")


def _mixes_letters_and_digits(value: Column) -> Column:
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]")


_PHONE_CONTEXT_WORDS = ("phone", "telephone", "tel", "call", "mobile", "cell", "fax")

# The lookbehinds and possessive quantifiers do not change what matches. They prevent the regex
# engine from backtracking over long runs of letters or digits, and from recursing once per digit.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        85,
        ("email", "e-mail", "contact", "write"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        70,
        ("ip", "host", "address", "client"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        75,
        ("card", "credit", "visa", "mastercard"),
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 70, _PHONE_CONTEXT_WORDS
    ),
)
# Except for IBAN, which has a checksum, these need a nearby context word to reach MIN_SCORE.
ADDITIONAL_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _is_iban,
        75,
        ("iban", "account", "bank", "transfer"),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_social_security_number,
        40,
        ("ssn", "social security", "taxpayer"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+])(?<![0-9)][ .-])(?<![()])\(?[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        30,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "credential",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{16,}+",
        _mixes_letters_and_digits,
        30,
        ("password", "passwd", "token", "secret", "api key", "api_key"),
    ),
)
RECOGNIZERS = HIGH_CONFIDENCE_RECOGNIZERS + ADDITIONAL_RECOGNIZERS


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> Column:
    """Return the ``start``, ``end``, ``kind`` and ``score`` of each PII span.

    Spans are ordered by recognizer, then by start. Spans of the same kind never overlap; spans of
    different kinds may. A match that fails validation is dropped without retrying its substrings.
    """

    def apply_recognizers(bound_text: Column) -> Column:
        spans = F.concat(
            *(_find_scored_spans(bound_text, recognizer) for recognizer in recognizers)
        )
        accepted_spans = F.filter(spans, lambda span: span["score"] >= min_score)
        if set(recognizers) <= set(RECOGNIZERS):
            # Fast path: every built-in recognizer needs a digit or "@", and many texts have neither.
            return F.when(bound_text.rlike("[0-9@]"), accepted_spans).otherwise(
                F.array()
            )
        return accepted_spans

    return bind(text, apply_recognizers)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for every row, including duplicate rows and null ids.

    A null or empty text has no spans, and texts are never truncated. Extra columns are ignored.
    Empty input yields an empty result.
    """
    spans = find_pii_spans(F.col("text"), recognizers, min_score)
    return select_id_and_text(docs).select("doc_id", spans.alias("spans"))


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, merging overlapping spans.

    All rows and columns are preserved. Null texts and texts without PII are unchanged. If present,
    ``n_chars`` is adjusted by the change in text length.
    """
    spans = F.sort_array(find_pii_spans(sanitize_text(), recognizers, min_score))
    redacted = replace_spans(
        F.make_valid_utf8(F.col("text").cast("string")),
        spans,
        lambda span: F.format_string("[%s]", F.upper(span["kind"])),
    )
    with_redacted = docs.select(F.struct("*").alias("row"), redacted.alias("redacted"))
    row = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        length_delta = F.coalesce(F.length("redacted") - F.length("row.text"), F.lit(0))
        row = row.withField("n_chars", F.col("row.n_chars") + length_delta)
    return with_redacted.select(row.alias("row")).select("row.*")


def _find_scored_spans(text: Column, recognizer: Recognizer) -> Column:
    def score_context(match: Column, words: Sequence[str], weight: int) -> Column:
        has_context_word = match["context"].rlike(
            rf"(?iU)\b(?:{'|'.join(words) or '(?!)'})\b"
        )
        return F.when(has_context_word, weight).otherwise(0)

    def to_scored_span(match: Column) -> Column:
        bonus = score_context(match, recognizer.context_words, CONTEXT_BONUS)
        penalty = score_context(match, NEGATIVE_CONTEXT_WORDS, NEGATIVE_CONTEXT_PENALTY)
        return F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.lit(recognizer.kind).alias("kind"),
            F.least(recognizer.score + bonus - penalty, F.lit(100)).alias("score"),
        )

    candidates = find_pattern_matches(text, recognizer.pattern, CONTEXT_WINDOW_CHARS)
    valid_matches = F.filter(
        candidates, lambda match: recognizer.confirms(match["value"])
    )
    return F.transform(valid_matches, to_scored_span)
