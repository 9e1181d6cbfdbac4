"""Deduplicate text across the corpus by hashing its lines, paragraphs or sentences.

Each unit is normalized and hashed, and the digests are grouped over the whole corpus. The first
occurrence of each is kept; the others are removed by their offsets in the original text.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from receiptflow.llm.chunks import Batches, iter_chunks
from receiptflow.llm.documents import (
    select_id_and_text,
    join_findings,
    build_document_key,
)
from receiptflow.llm.passages import DOCUMENT_KEY_COLUMNS, find_adjacent_repeated_words
from receiptflow.llm.spans import replace_spans
from receiptflow.llm.words import normalize_text
from receiptflow.workspace import materialize

# Delimiter for each unit type. A unit includes its delimiter, and therefore its trailing whitespace.
UNIT_DELIMITER_PATTERNS = {
    "paragraph": r"\n[^\S\n]*+\n\s*+",
    "line": r"\n\s*+",
    # Split on both line and sentence boundaries to catch passages pasted into the middle of a line.
    "sentence": r"[\n.?!。？！](?:(?<=[\n。？！])|[^\w\s]{0,3}+\s)\s*+",
}
# Shorter spans are assumed to be common phrases and are kept.
MIN_WORDS = 25
_UNIT_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "text_hash", "chunk", "digest")),
        *((name, pa.int32()) for name in ("start", "end", "words")),
        *((name, pa.int16()) for name in ("word_before", "word_after")),
        *(
            (name, pa.bool_())
            for name in ("is_whole", "seen_in_chunk", "recurs_in_chunk")
        ),
    ]
)


def find_repeated_spans(
    docs: DataFrame, unit: str = "line", min_words: int = MIN_WORDS
) -> DataFrame:
    """Return the document ``key``, ``start``, ``end`` and ``words`` of each span to remove.

    A unit is a duplicate if an equal unit ranks before it, ordered by ``doc_id`` (nulls last), text
    hash and position, so duplicates within a document count too. Comparison ignores case,
    whitespace and Unicode form. Consecutive duplicates are merged into one span, which is reported
    only if it has at least ``min_words`` words, so that short common phrases are kept.

    Lines and paragraphs are never partially removed. Sentence spans are first extended by adjacent
    words that also appear next to the kept occurrence, and these count towards the span's length.
    In sentence mode, a full copy of an earlier text is removed regardless of its length.
    """
    texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    is_sentence_mode = unit == "sentence"
    units = texts.mapInArrow(
        partial(
            _hash_units,
            UNIT_DELIMITER_PATTERNS[unit],
            min_words if is_sentence_mode else 0,
        ),
        from_arrow_schema(_UNIT_SCHEMA),
    )
    # Only a digest's first occurrence in a chunk can be its first in the corpus. The rest are known
    # duplicates and are salted by document, so a very common line does not become a hot key.
    is_known_duplicate = F.col("seen_in_chunk")
    digest_window = Window.partitionBy(
        "digest", F.when(is_known_duplicate, F.hash("doc_id", "text_hash"))
    ).orderBy(F.asc_nulls_last("doc_id"), "text_hash", "start")
    units = units.withColumn(
        "is_repeat", is_known_duplicate | (F.rank().over(digest_window) > 1)
    )
    if not is_sentence_mode:
        return _merge_adjacent_spans(units.where("is_repeat")).where(
            F.col("words") >= min_words
        )

    first_unit = F.first(
        F.struct(*DOCUMENT_KEY_COLUMNS, "start", "end", "word_before", "word_after")
    ).over(digest_window)
    repeated_units = units.withColumn("kept", first_unit).where(
        "is_repeat OR recurs_in_chunk"
    )
    units = materialize(repeated_units, "units")
    sentences = units.where("NOT is_whole")
    adjacent_words = find_adjacent_repeated_words(texts, sentences).withColumn(
        "words", F.lit(1)
    )
    passages = _merge_adjacent_spans(
        sentences.where("is_repeat")
        .select(adjacent_words.columns)
        .union(adjacent_words)
    )
    short_duplicates = _merge_adjacent_spans(units.where("is_whole AND is_repeat"))
    return passages.where(F.col("words") >= min_words).union(short_duplicates)


def remove_repeated_spans(
    docs: DataFrame, unit: str = "line", min_words: int = MIN_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text`` with the spans from ``find_repeated_spans`` removed.

    ``removed_spans`` holds their ``start`` and ``end`` as code point offsets into the original text;
    ``n_removed_spans``, ``n_removed_words`` and ``n_removed_chars`` give the totals. Null text is
    treated as empty, a full duplicate becomes empty, and long texts are not truncated. Rows with
    the same id and text count as one document and get the same result. Other columns are ignored,
    and empty input returns no rows.
    """
    spans_by_doc = (
        find_repeated_spans(docs, unit, min_words)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias(
                "removed_spans"
            ),
            F.count("*").alias("n_removed_spans"),
            F.sum("words").alias("n_removed_words"),
            F.sum(F.col("end") - F.col("start")).alias("n_removed_chars"),
        )
    )
    removals = materialize(spans_by_doc, "repeats")
    num_spans = removals.agg(F.sum("n_removed_spans")).first()[0] or 0
    spans = F.coalesce("removed_spans", F.array())
    return join_findings(select_id_and_text(docs), removals, "left", num_spans).select(
        "doc_id",
        replace_spans(F.col("text"), spans, lambda span: F.lit("")).alias("text"),
        spans.alias("removed_spans"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in removals.columns[2:]),
    )


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Merge contiguous unit and word spans within each document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("start")
    kept_chars_before = F.col("end") - F.sum(F.col("end") - F.col("start")).over(
        doc_window
    )
    key = build_document_key(F.col("doc_id"), F.col("text_hash")).alias("key")
    return (
        spans.select(*DOCUMENT_KEY_COLUMNS, "start", "end", "words")
        .repartition(*DOCUMENT_KEY_COLUMNS)
        .distinct()
        .withColumn("kept_before", kept_chars_before)
        .groupBy(*DOCUMENT_KEY_COLUMNS, "kept_before")
        .agg(F.min("start"), F.max("end"), F.sum("words"))
        .toDF(*DOCUMENT_KEY_COLUMNS, "kept_before", "start", "end", "words")
        .select(key, "start", "end", "words")
    )


def _hash_words(words: list[str], seed: int = 0) -> int:
    return xxh3_64_intdigest(" ".join(words).encode(), seed) - 2**63


def _iter_units(text: str, unit_end: re.Pattern, whole_below: int) -> Iterator[tuple]:
    """Yield the ``_UNIT_SCHEMA`` fields from ``digest`` to ``is_whole`` for each non-blank unit.

    The preceding and following words are stored as short hashes. A text with fewer than
    ``whole_below`` words also yields a whole-text unit, which can only match another whole text.
    """
    units = []
    first_word_hashes = []
    last_word_hashes = [None]
    start = 0
    num_words = 0
    for end in [*(match.end() for match in unit_end.finditer(text)), len(text)]:
        if words := normalize_text(text[start:end]).split():
            units.append((_hash_words(words), start, end, len(words)))
            first_word_hashes.append(xxh3_64_intdigest(words[0].encode()) >> 49)
            last_word_hashes.append(xxh3_64_intdigest(words[-1].encode()) >> 49)
            start, num_words = end, num_words + len(words)
    for unit, word_before, word_after in zip(
        units, last_word_hashes, [*first_word_hashes[1:], None]
    ):
        yield *unit, word_before, word_after, False
    if 0 < num_words < whole_below:
        yield _hash_words(normalize_text(text).split(), seed=1), 0, len(
            text
        ), num_words, None, None, True


def _hash_units(unit_end: str, whole_below: int, batches: Batches) -> Batches:
    pattern = re.compile(unit_end)
    for chunk in iter_chunks(batches, size=2**23):
        sorted_chunk = chunk.sort_by(
            [("doc_id", "ascending"), ("text_hash", "ascending")]
        ).to_pydict()
        documents = dict(
            zip(
                zip(sorted_chunk["doc_id"], sorted_chunk["text_hash"]),
                sorted_chunk["text"],
            )
        )
        chunk_id = _hash_words([str(next(iter(documents)))])
        units_by_doc = {
            key: list(_iter_units(text, pattern, whole_below))
            for key, text in documents.items()
        }
        digest_counts = Counter(
            unit[0] for doc_units in units_by_doc.values() for unit in doc_units
        )
        rows, seen_digests = [], set()
        for doc_key, doc_units in units_by_doc.items():
            for unit in doc_units:
                rows.append(
                    (
                        *doc_key,
                        chunk_id,
                        *unit,
                        unit[0] in seen_digests,
                        digest_counts[unit[0]] > 1,
                    )
                )
                seen_digests.add(unit[0])
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_UNIT_SCHEMA)))
