"""Column expressions that find and replace text spans, using end-exclusive code point offsets.

They require no shuffle and avoid quadratic runtime on long texts with many spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from receiptflow.functions.binding import bind

_UTF32_BOM = b"\x00\x00\xfe\xff"


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of a non-negative integer array with a Hillis-Steele scan."""

    def scan_step(acc: Column, stride: Column) -> Column:
        shifted = F.concat(
            F.array_repeat(F.lit(0), stride), F.slice(acc, 1, F.size(acc) - stride)
        )
        return F.zip_with(
            acc, shifted, lambda current, previous: combine(current, previous)
        )

    def scan(numbers: Column) -> Column:
        strides = F.expr(f"array{tuple(2**power for power in range(31))}")
        return F.aggregate(
            F.filter(strides, lambda stride: stride < F.size(numbers)),
            numbers,
            scan_step,
        )

    return bind(values, scan)


def find_pattern_matches(text: Column, pattern: str, context_chars: int) -> Column:
    """Return the leftmost non-overlapping matches, each with its ``value``, ``start`` and ``end``.

    ``context`` holds up to ``context_chars`` characters from each side, stopping at adjacent matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end_offsets: Column, value: Column, i: Column) -> Column:
            context_parts = F.right(gaps[i], F.lit(context_chars)), F.left(
                gaps[i + 1], F.lit(context_chars)
            )
            return F.struct(
                value.alias("value"),
                (end_offsets[i] - F.length(value)).alias("start"),
                end_offsets[i].alias("end"),
                F.concat_ws(" ", *context_parts).alias("context"),
            )

        offset_deltas = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return bind(
            prefix_scan(offset_deltas, operator.add),
            lambda end_offsets: F.transform(
                matches, lambda value, i: build_span(end_offsets, value, i)
            ),
        )

    def locate_matches(matches: Column) -> Column:
        spans = bind(F.split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text``. ``spans`` must be sorted by ``start``.

    Overlapping spans are merged and use the first span's replacement.
    """

    def rebuild_text(
        utf32_bytes: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a BOM so the decoder does not strip a leading U+FEFF that is part of the text.
            byte_slice = F.substring(
                utf32_bytes, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(_UTF32_BOM), byte_slice), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            segment = F.concat(
                slice_text(previous_end, span["start"]), replacement(span)
            )
            return F.when(span["start"] >= previous_end, segment)

        trailing_text = slice_text(
            F.element_at(max_ends, -1), F.shiftright(F.octet_length(utf32_bytes), 2)
        )
        return F.concat_ws("", F.transform(sorted_spans, build_segment), trailing_text)

    def apply_replacements(sorted_spans: Column) -> Column:
        # UTF-32 is fixed-width, so slicing by code point does not need to scan from the start.
        rebuilt_text = bind(
            F.encode(text, "UTF-32"),
            lambda utf32_bytes: bind(
                prefix_scan(sorted_spans["end"], F.greatest),
                lambda max_ends: rebuild_text(utf32_bytes, sorted_spans, max_ends),
            ),
        )
        return F.when(F.size(sorted_spans) > 0, rebuilt_text).otherwise(text)

    return bind(spans, apply_replacements)
