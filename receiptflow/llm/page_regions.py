"""Heuristics for locating a page's main content from its markup and structure.

Regions are ranges of block numbers. They are used as token features and training labels.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from receiptflow.llm.html_tokens import (
    ARTICLE,
    HEADING_TAGS,
    MAIN,
    NON_CONTENT_ZONES,
    Container,
    Token,
)


class ContentRegion(NamedTuple):
    """The content identified by a page's markup: the ``blocks`` that fall within ``zone``."""

    zone: str
    blocks: range

    def holds(self, token: Token) -> bool:
        return token.zone == self.zone and token.block in self.blocks


def find_marked_content(tokens: Sequence[Token]) -> ContentRegion | None:
    """Return the ``<article>`` region with the body text, falling back to ``<main>``, or None.

    The tags alone are unreliable: comments often use ``<article>`` too, and ``<main>`` often
    includes menus or comments around the container that holds the body text.
    """
    zones, prose = {
        token.zone for token in tokens if token.words
    }, _filter_prose_tokens(tokens)
    all_blocks = range(tokens[-1].block + 1 if tokens else 0)
    if ARTICLE in zones and not _is_body_outside_articles(prose):
        return ContentRegion(ARTICLE, all_blocks)
    if MAIN not in zones:
        return None
    prose = [token for token in prose if token.zone == MAIN]
    if (
        (body := _find_body_tokens(prose))
        and body[0].is_headline
        and body[0].container.name != MAIN
    ):
        last_container = body[-1].container
        if body[0].container.number in (last_container.number, last_container.parent):
            return ContentRegion(MAIN, _block_range(body))
    return ContentRegion(MAIN, _block_range(prose) or all_blocks)


def find_core_blocks(tokens: Sequence[Token]) -> range:
    """Return the blocks of the headline and body text, whether or not marked as content."""
    return _block_range(_find_body_tokens(_filter_prose_tokens(tokens)))


def _filter_prose_tokens(tokens: Sequence[Token]) -> list[Token]:
    text_tokens = (token for token in tokens if token.words and not token.in_link)
    return [token for token in text_tokens if token.zone not in NON_CONTENT_ZONES]


def _block_range(tokens: Sequence[Token]) -> range:
    return range(tokens[0].block, tokens[-1].block + 1) if tokens else range(0)


def _is_body_outside_articles(prose: Sequence[Token]) -> bool:
    if any(token.zone == ARTICLE and token.element in ("h1", "h2") for token in prose):
        return False
    body = _find_body_tokens(prose)
    return (
        bool(body)
        and body[0].is_headline
        and all(token.zone != ARTICLE for token in body)
    )


def _find_body_tokens(prose: Sequence[Token]) -> Sequence[Token]:
    """Return the tokens from the headline through the next container with substantial prose.

    The body extends through that container's child sections and, if the headline is in its parent,
    through similar siblings. With no headline, the body is the container with the most words.
    """
    word_counts = Counter()
    for token in prose:
        word_counts[token.container] += token.words
    if not word_counts:
        return []
    ((largest, max_words),) = word_counts.most_common(1)
    largest_indices = [i for i, token in enumerate(prose) if token.container == largest]
    start = next(
        (
            i
            for i in (*range(largest_indices[0], -1, -1), *largest_indices)
            if prose[i].is_headline
        ),
        largest_indices[0],
    )
    first_token = prose[start]
    candidates = prose[start:]
    body_container = next(
        token.container
        for token in candidates
        if 4 * word_counts[token.container] >= max_words
    )
    include_siblings = (
        first_token.is_headline
        and first_token.container.number == body_container.parent
    )

    def belongs_to_body(container: Container) -> bool:
        if container.parent == body_container.number:
            return container.name == "section" or container == largest
        return (
            container == body_container
            or include_siblings
            and container.is_like(body_container)
        )

    included_containers = set(filter(belongs_to_body, word_counts))
    body_indices = [
        i
        for i, token in enumerate(candidates)
        if token.container in included_containers
    ]
    end = next(
        (
            i
            for i in reversed(body_indices)
            if candidates[i].element not in HEADING_TAGS
        ),
        body_indices[-1],
    )
    return candidates[: end + 1]
