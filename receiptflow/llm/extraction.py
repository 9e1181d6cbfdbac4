"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

See Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009). Each word is scored by its content probability, and each tag is penalized in
proportion to its non-content probability. A linear scan finds the span with the highest total.

The probabilities are learned from labelled pages: those with ground-truth text, and those that mark
their content with an article or main element. Marked pages are counted twice, with and without the
marked region, so that weights are also learned for pages that lack semantic markup.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptflow.llm.chunks import Batches, iter_chunks
from receiptflow.llm.documents import sanitize_text
from receiptflow.llm.html_tokens import (
    FURNITURE,
    INLINE_TAGS,
    NON_CONTENT_ZONES,
    PROSE_TAGS,
    TABLE_TAGS,
    Token,
    tokenize_page,
)
from receiptflow.llm.page_regions import (
    ContentRegion,
    find_core_blocks,
    find_marked_content,
)

# Penalty for a tag with content probability 0. A word with content probability 1 scores 1.
TAG_COST = 10.0
# Strength of each feature's prior, as a pseudocount of labelled tokens.
PRIOR_TOKENS = 20
# Token location relative to the marked content (INSIDE, OUTSIDE) or, on unmarked pages, to the
# main body of prose (CORE, MARGIN).
INSIDE = "inside"
OUTSIDE = "outside"
CORE = "core"
MARGIN = "margin"
AMONG_LINKS = "among links"
AT_BREAK = "at a break"
IN_PROSE = "in prose"
# Prior content probabilities by location:
# (word, tag within prose, prose/inline/table tag at a break, any other tag at a break).
_PRIOR_CONTENT_PROBS = {
    INSIDE: (0.999, 0.999, 0.999, 0.999),
    CORE: (0.98, 0.98, 0.97, 0.96),
    MARGIN: (0.1, 0.9, 0.5, 0.1),
    OUTSIDE: (0.001, 0.001, 0.001, 0.001),
    FURNITURE: (0.001, 0.001, 0.001, 0.001),
}
_LINK_BLOCK_PRIOR = 0.1
_TEXT_FLOW_TAGS = PROSE_TAGS | INLINE_TAGS


class Feature(NamedTuple):
    """The attributes that determine a token's weight. Each has low cardinality for any input."""

    is_word: bool
    element: str
    place: str
    setting: str


Weights = Mapping[tuple, float]


def fit_weights(pages: DataFrame, label_column: str | None = None) -> Weights:
    """Fit a weight for every feature observed in the labelled subset of ``pages``.

    ``label_column`` names a column of ground-truth text, null where unknown, which takes precedence
    over the page's markup. Duplicate pages are counted each time. The result is empty if no page
    is labelled.
    """
    label = F.col(label_column) if label_column else F.lit(None)
    feature_schema = "is_word boolean, element string, place string, setting string"
    counts = (
        pages.select(
            sanitize_text("html").alias("html"), label.cast("string").alias("known")
        )
        .mapInArrow(_count_features, f"{feature_schema}, content bigint, total bigint")
        .groupBy(*Feature._fields)
        .agg(F.sum("content"), F.sum("total"))
    )
    return {
        row[:-2]: _feature_weight(Feature(*row[:-2]), *row[-2:])
        for row in counts.collect()
    }


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from ``html`` for each row.

    Null, empty and boilerplate-only pages produce empty text, and pages are never truncated.
    Duplicate rows and null ids or URLs are preserved, other columns are ignored, and empty input
    produces empty output. No shuffle is required.
    """
    id_cols = F.col("page_id").cast("bigint"), F.col("url").cast("string")
    return pages.select(*id_cols, sanitize_text("html").alias("html")).mapInArrow(
        partial(_extract_batches, weights), "page_id bigint, url string, text string"
    )


def html_to_main_text(html: str, weights: Weights) -> str:
    """Return the highest-scoring span as whitespace-normalized blocks separated by blank lines.

    Boilerplate within the span, such as an ad between two paragraphs, is dropped. Features missing
    from ``weights`` fall back to their prior weight.
    """
    tokens = tokenize_page(html)
    start, end = find_max_subarray(
        (weights.get(feature) or _feature_weight(Feature(*feature)))
        * _token_size(token)
        for token, feature in zip(
            tokens, _extract_features(tokens, find_marked_content(tokens))
        )
    )
    return "\n\n".join(text for _, text in _iter_text_blocks(tokens[start:end]))


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the half-open bounds of the maximum-sum subarray using Kadane's algorithm.

    Ties go to the first occurrence. The range is empty if no score is positive.
    """
    max_sum, bounds = 0.0, (0, 0)
    running_sum, start = 0.0, 0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            running_sum, start = 0.0, end
        elif running_sum > max_sum:
            max_sum, bounds = running_sum, (start, end)
    return bounds


def _iter_text_blocks(tokens: Sequence[Token]) -> Iterator[tuple[int, str]]:
    text_tokens = (
        token for token in tokens if token.text and token.zone not in NON_CONTENT_ZONES
    )
    for block_id, block_tokens in groupby(text_tokens, lambda token: token.block):
        if text := " ".join("".join(token.text for token in block_tokens).split()):
            yield block_id, text


def _token_size(token: Token) -> int:
    return 1 if token.text is None else token.words


def _extract_features(
    tokens: Sequence[Token], region: ContentRegion | None
) -> list[tuple]:
    """Return a tuple of ``Feature`` fields for each token.

    A block is ``AMONG_LINKS`` if most of its words are link text. The tags between two words are
    ``AT_BREAK`` if any of them is neither a prose tag nor an inline tag.
    """
    net_link_words = Counter()
    for token in tokens:
        if token.words:
            net_link_words[token.block] += (
                token.words if token.in_link else -token.words
            )
    core_blocks = range(0) if region else find_core_blocks(tokens)
    features = []

    def get_location(token: Token) -> str:
        if token.zone in NON_CONTENT_ZONES:
            return FURNITURE
        if region:
            return INSIDE if region.holds(token) else OUTSIDE
        return CORE if token.block in core_blocks else MARGIN

    for _, run in groupby(tokens, lambda token: token.words > 0):
        run = list(run)
        is_prose = all(token.text or token.element in _TEXT_FLOW_TAGS for token in run)
        default_setting = IN_PROSE if is_prose else AT_BREAK
        for token in run:
            setting = (
                AMONG_LINKS
                if net_link_words.get(token.block, 0) > 0
                else default_setting
            )
            features.append(
                (token.text is not None, token.element, get_location(token), setting)
            )
    return features


def _prior_content_prob(feature: Feature) -> float:
    p_word, p_prose, p_break, p_other = _PRIOR_CONTENT_PROBS[feature.place]
    if feature.setting == AMONG_LINKS and feature.place in (CORE, MARGIN):
        return _LINK_BLOCK_PRIOR
    if feature.setting != AT_BREAK:
        return p_word if feature.is_word else p_prose
    return (
        p_break
        if feature.element in _TEXT_FLOW_TAGS or feature.element in TABLE_TAGS
        else p_other
    )


def _feature_weight(feature: Feature, n_content: int = 0, n_total: int = 0) -> float:
    p_content = (n_content + PRIOR_TOKENS * _prior_content_prob(feature)) / (
        n_total + PRIOR_TOKENS
    )
    return p_content if feature.is_word else -TAG_COST * (1 - p_content)


def _label_tokens(
    tokens: Sequence[Token], region: ContentRegion | None, true_text: str | None
) -> list[bool]:
    """Label tokens as content from the first through the last block found in ``true_text``.

    Falls back to the marked ``region`` when there is no ground truth.
    """
    if true_text is None:
        return [region.holds(token) for token in tokens]
    true_blocks = set(true_text.split("\n\n"))
    block_ids = [
        block_id for block_id, text in _iter_text_blocks(tokens) if text in true_blocks
    ]
    return [
        bool(block_ids) and block_ids[0] <= token.block <= block_ids[-1]
        for token in tokens
    ]


def _count_features(batches: Batches) -> Batches:
    content_counts = Counter()
    total_counts = Counter()
    for chunk in iter_chunks(batches, "html"):
        for html, true_text in zip(*chunk.to_pydict().values()):
            tokens = tokenize_page(html)
            if not (marked_region := find_marked_content(tokens)) and true_text is None:
                continue
            labels = _label_tokens(tokens, marked_region, true_text)
            for region in {marked_region, None}:
                for token, feature, is_content in zip(
                    tokens, _extract_features(tokens, region), labels
                ):
                    total_counts[feature] += (size := _token_size(token))
                    content_counts[feature] += size * is_content
    if total_counts:
        rows = [
            (*feature, content_counts[feature], n)
            for feature, n in total_counts.items()
        ]
        yield pa.record_batch(
            list(map(list, zip(*rows))), [*Feature._fields, "content", "total"]
        )


def _extract_batches(weights: Weights, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, "html", 2**23):
        texts = [html_to_main_text(html, weights) for html in chunk["html"].to_pylist()]
        yield chunk.drop_columns("html").append_column(
            "text", pa.array(texts, chunk["html"].type)
        )
