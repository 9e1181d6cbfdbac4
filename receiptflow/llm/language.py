"""Language identification using rank-order n-gram profiles.

See Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile ranks the most frequent
character n-grams, here of length one to three. Each text is assigned the language whose profile has
the smallest out-of-place distance to its own.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receiptflow.llm.chunks import Batches, iter_chunks, iter_text_segments
from receiptflow.llm.documents import sanitize_text
from receiptflow.llm.words import code_points, all_unicode_chars

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
TEXT_PROFILE_SIZE = 300
MAX_LANGUAGES = 1000
# Random letters and unknown languages in a known script both score about 0.3.
MIN_SCORE = 0.4
# N-grams are packed into one integer at 21 bits per code point. A space marks a word boundary.
_CODE_POINT_BITS = 21
_WORD_BOUNDARY = ord(" ")

Profiles = Mapping[str, Sequence[int]]
_Counts = tuple[np.ndarray, np.ndarray]


def fit_profiles(docs: DataFrame) -> Profiles:
    """Return the top n-grams for each ``lang``, most frequent first, counted over the full texts.

    Rows with a null ``lang`` or no letters are ignored, duplicate rows are counted each time, and
    ties are broken by code point order. Counts are pre-aggregated before the shuffle, so a
    dominant language does not cause skew.
    """
    labelled_docs = docs.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    counts = (
        labelled_docs.mapInArrow(
            _count_ngrams, "lang string, ngram bigint, count bigint"
        )
        .groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "ngram")
    )
    profiles = (
        counts.withColumn("rank", rank)
        .where(F.col("rank") <= LANGUAGE_PROFILE_SIZE)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "ngram")))["ngram"])
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it does not name languages"
        )
    return dict(profiles)


def predict_language(profiles: Profiles) -> Column:
    """Return a struct of ``lang_pred`` and ``score``, computed from the ``text`` column only.

    The score is 1 if every n-gram's rank matches the language profile and 0 if the profile contains
    none of them. Ties are broken alphabetically. The result is ``und`` with score 0 if the text is
    null or has no letters, or if there are no profiles. Texts are never truncated.
    """

    def predict(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _ProfileMatcher(profiles)
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        for texts in arrays:
            yield pa.array(
                [matcher.nearest(text.as_py()) for text in texts], result_type
            )

    return F.arrow_udf(predict, "lang_pred string, score double")(sanitize_text())


def filter_by_language_score(
    docs: DataFrame, profiles: Profiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text scores above ``min_score`` in any language, leaving them unchanged.

    Drops texts that have no letters or match no profile well, such as those in an unseen script.
    If there are no profiles to score against, every text that contains a letter is kept.
    """
    if not profiles:
        return docs.where(sanitize_text().rlike(r"\p{L}"))
    return docs.where(predict_language(profiles)["score"] > min_score)


class _NgramCounter:
    def __init__(self):
        characters = all_unicode_chars()
        self._letter_or_edge = np.where(
            np.char.isalpha(characters), characters.view("u4"), _WORD_BOUNDARY
        )

    def __call__(self, text: str) -> _Counts:
        """Return the sorted distinct n-grams of the lowercased words in ``text``, with counts."""
        return reduce(_merge_counts, map(self._count, iter_text_segments(text)))

    def _count(self, text: str) -> _Counts:
        codes = self._letter_or_edge.take(code_points(f" {text.lower()} ")).astype(
            np.int64
        )
        is_letter = codes != _WORD_BOUNDARY
        bigrams = codes[:-1] << _CODE_POINT_BITS | codes[1:]
        trigrams = bigrams[:-1] << _CODE_POINT_BITS | codes[2:]
        ngrams = (
            codes[is_letter],
            bigrams[is_letter[:-1] | is_letter[1:]],
            trigrams[is_letter[1:-1]],
        )
        return np.unique(np.concatenate(ngrams), return_counts=True)


def _merge_counts(one: _Counts, other: _Counts) -> _Counts:
    ngrams = np.union1d(one[0], other[0])
    counts = np.zeros(len(ngrams), np.int64)
    for partial_ngrams, partial_counts in (one, other):
        counts[ngrams.searchsorted(partial_ngrams)] += partial_counts
    return ngrams, counts


def _count_ngrams(batches: Batches) -> Batches:
    counter = _NgramCounter()
    for chunk in iter_chunks(batches):
        for lang, texts in chunk.to_pandas().groupby("lang")["text"]:
            ngrams, counts = counter(" ".join(texts))
            langs = pa.repeat(lang, len(ngrams))
            yield pa.record_batch({"lang": langs, "ngram": ngrams, "count": counts})


class _ProfileMatcher:
    def __init__(self, profiles: Profiles):
        self._count = _NgramCounter()
        self._languages = sorted(profiles)
        entries = sorted(
            (ngram, lang_idx, rank)
            for lang_idx, lang in enumerate(self._languages)
            for rank, ngram in enumerate(profiles[lang])
        )
        table = np.array(entries, np.int64).reshape(-1, 3)
        self._ngrams, self._language_numbers, self._ranks = table.T.copy()

    def nearest(self, text: str) -> tuple[str, float]:
        ngrams, counts = self._count(text)
        if not len(ngrams) or not self._languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[:TEXT_PROFILE_SIZE]]
        distances = self._out_of_place(profile)
        best = distances.argmin()
        return self._languages[best], 1 - distances[best] / (
            len(profile) * LANGUAGE_PROFILE_SIZE
        )

    def _out_of_place(self, profile: np.ndarray) -> np.ndarray:
        """Return the out-of-place distance (sum of absolute rank differences) to each language.

        A missing n-gram incurs the maximum penalty, ``LANGUAGE_PROFILE_SIZE``.
        """
        ends = self._ngrams.searchsorted(profile, "right")
        n_matches = ends - self._ngrams.searchsorted(profile)
        text_ranks = np.repeat(np.arange(len(profile)), n_matches)
        indices = np.arange(len(text_ranks)) + np.repeat(
            ends - n_matches.cumsum(), n_matches
        )
        scores = LANGUAGE_PROFILE_SIZE - np.abs(self._ranks[indices] - text_ranks)
        lang_scores = np.bincount(
            self._language_numbers[indices], scores, len(self._languages)
        )
        return len(profile) * LANGUAGE_PROFILE_SIZE - lang_scores
