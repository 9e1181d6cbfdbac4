"""Extend runs of duplicate units word by word to the boundaries of the duplicated passage.

A gap is the text adjacent to a run, up to the next run. It is compared with the text adjacent to
the retained occurrence of the run's outermost unit, until the first mismatched word. Only gaps
whose nearest word matches are shuffled, along with the texts they are compared against.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from receiptflow.llm.chunks import Batches, iter_chunks
from receiptflow.llm.documents import join_findings, build_document_key
from receiptflow.llm.words import normalize_text
from receiptflow.operators.skew import join_lookup
from receiptflow.workspace import materialize

DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
# To avoid hot keys, a widely duplicated text is replicated to one salt bucket (the "lane" column)
# per this many documents.
DOCUMENTS_PER_SALT_BUCKET = 32
_SALTED_KEY_COLUMNS = ["kept_id", "kept_hash", "lane"]
_WORD_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in DOCUMENT_KEY_COLUMNS),
        ("start", pa.int32()),
        ("end", pa.int32()),
    ]
)
_GAP_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in (
                *DOCUMENT_KEY_COLUMNS,
                *_SALTED_KEY_COLUMNS,
                "start",
                "kept_at",
            )
        ),
        ("forward", pa.bool_()),
        ("text", pa.string()),
    ]
)
# Like a unit, a word includes its trailing whitespace.
_WORD = re.compile(r"\S++\s*+")
_REVERSED_WORD = re.compile(r"\s*+\S++")


def find_adjacent_repeated_words(texts: DataFrame, units: DataFrame) -> DataFrame:
    """Return the document key, ``start`` and ``end`` of each word that extends a duplicate run.

    In ``units``, the first row for a ``digest`` in each ``chunk`` identifies the ``kept``
    occurrence. A word matched from both directions is returned twice.
    """
    gaps = materialize(_find_candidate_gaps(units), "gaps")
    num_salt_buckets = F.ceil(
        F.count_distinct(F.xxhash64(*DOCUMENT_KEY_COLUMNS)) / DOCUMENTS_PER_SALT_BUCKET
    ).alias("lanes")
    salt_counts = materialize(gaps.groupBy("key").agg(num_salt_buckets), "gap-sources")
    retained_texts = join_findings(
        texts, salt_counts, "inner", salt_counts.count()
    ).select(
        F.col("doc_id").alias("kept_id"),
        F.col("text_hash").alias("kept_hash"),
        F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane"),
        "text",
    )
    salted_gap = F.struct(
        F.col("key.doc_id").alias("kept_id"),
        F.col("key.text_hash").alias("kept_hash"),
        F.pmod(F.xxhash64(*DOCUMENT_KEY_COLUMNS), F.coalesce("lanes", F.lit(1))).alias(
            "lane"
        ),
        *("start", "end", "kept_at", "forward"),
    )
    gaps_by_document = (
        join_lookup(gaps, salt_counts.where("lanes > 1"), ["key"], "left")
        .groupBy(build_document_key(*map(F.col, DOCUMENT_KEY_COLUMNS)).alias("key"))
        .agg(F.collect_list(salted_gap).alias("gaps"))
    )
    return (
        join_findings(texts, gaps_by_document, "inner", gaps.count())
        .select(*DOCUMENT_KEY_COLUMNS, "text", "gaps")
        .mapInArrow(_extract_gap_texts, from_arrow_schema(_GAP_SCHEMA))
        .unionByName(retained_texts, allowMissingColumns=True)
        .repartition(*_SALTED_KEY_COLUMNS)
        .sortWithinPartitions(*_SALTED_KEY_COLUMNS, F.asc_nulls_first("forward"))
        .mapInArrow(_match_gaps, from_arrow_schema(_WORD_SCHEMA))
    )


def _find_candidate_gaps(units: DataFrame) -> DataFrame:
    """Return gaps whose nearest word matches, with the retained occurrence's document ``key``.

    A gap with a null ``end`` extends to the end of its text.
    """
    retained = F.col("kept")
    doc_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("start")
    retained_key = build_document_key(retained["doc_id"], retained["text_hash"])
    # Prevent a run from extending backward into its own retained occurrence.
    min_start = F.when(
        retained_key == build_document_key(*map(F.col, DOCUMENT_KEY_COLUMNS)),
        retained["end"],
    )

    def build_gap(
        word_column: str, start: Column, end: Column, retained_offset: Column
    ) -> Column:
        bounds = (
            start.alias("start"),
            end.alias("end"),
            retained_offset.alias("kept_at"),
        )
        is_candidate = (F.col(word_column) == retained[word_column]) & (
            end.isNull() | (start < end)
        )
        return F.when(
            is_candidate,
            F.struct(*bounds, F.lit(word_column == "word_after").alias("forward")),
        )

    adjacent_gaps = F.array(
        build_gap(
            "word_before",
            F.greatest("last_end", min_start),
            F.col("start"),
            retained["start"],
        ),
        build_gap("word_after", F.col("end"), F.col("next_start"), retained["end"]),
    )
    first_occurrences = units.where("NOT seen_in_chunk").select(
        "digest", "chunk", "kept"
    )
    return (
        units.where("is_repeat")
        .drop("kept")
        .repartition(*DOCUMENT_KEY_COLUMNS)
        .dropDuplicates([*DOCUMENT_KEY_COLUMNS, "start"])
        .withColumn("last_end", F.lag("end", default=0).over(doc_window))
        .withColumn("next_start", F.lead("start").over(doc_window))
        .where("last_end < start OR NOT next_start <=> end")
        .join(first_occurrences.hint("merge"), ["digest", "chunk"])
        .select(
            *DOCUMENT_KEY_COLUMNS,
            retained_key.alias("key"),
            F.inline(F.array_compact(adjacent_gaps)),
        )
    )


def _extract_gap_texts(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        rows = [
            {**row, **gap, "text": row["text"][gap["start"] : gap["end"]]}
            for row in chunk.to_pylist()
            for gap in row["gaps"]
        ]
        yield pa.RecordBatch.from_pylist(rows, _GAP_SCHEMA)


def _match_gaps(batches: Batches) -> Batches:
    """Yield matching word spans. Each retained text must directly precede its gaps in the input."""
    for chunk in iter_chunks(batches):
        rows = []
        for row in chunk.to_pylist():
            text, start, retained_offset = row["text"], row["start"], row["kept_at"]
            doc_key = row["doc_id"], row["text_hash"]
            if row["forward"] is None:
                retained_text = text
                retained_reversed = text[::-1]
            elif row["forward"]:
                spans = _iter_matching_word_spans(
                    text, retained_text, retained_offset, 1
                )
                rows += [
                    (*doc_key, start + span_start, start + span_end)
                    for span_start, span_end in spans
                ]
            else:
                end, spans = start + len(text), _iter_matching_word_spans(
                    text[::-1],
                    retained_reversed,
                    len(retained_text) - retained_offset,
                    -1,
                )
                rows += [
                    (*doc_key, end - span_end, end - span_start)
                    for span_start, span_end in spans
                ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_WORD_SCHEMA)))


def _iter_matching_word_spans(
    gap_text: str, retained_text: str, retained_offset: int, step: int
) -> Iterator[tuple[int, int]]:
    """Yield spans of the gap's leading words that match ``retained_text`` at ``retained_offset``.

    When ``step`` is -1, both texts must be passed in reversed.
    """
    word_pattern = _WORD if step == 1 else _REVERSED_WORD
    gap_offset = 0
    while (gap_match := word_pattern.match(gap_text, gap_offset)) and (
        retained_match := word_pattern.match(retained_text, retained_offset)
    ):
        if (
            normalize_text(gap_match[0][::step]).split()
            != normalize_text(retained_match[0][::step]).split()
        ):
            return
        yield gap_match.span()
        gap_offset = gap_match.end()
        retained_offset = retained_match.end()
