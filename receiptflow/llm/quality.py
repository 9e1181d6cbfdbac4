"""Classify document quality with heuristics and a hashed n-gram likelihood ratio.

Unigrams, bigrams and two-character word suffixes are hashed into buckets; the suffixes provide a
signal for out-of-vocabulary words. One multinomial over the buckets is fitted on trusted documents
and one on the whole raw corpus; a document's score is the mean log-ratio of its n-grams.
See Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). A global
threshold replaces resampling. Scoring uses only column expressions and never shuffles text.
"""

import json
import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptflow.functions.binding import bind
from receiptflow.llm.documents import select_id_and_text
from receiptflow.workspace import materialize

NUM_BUCKETS = 2**15
MAX_TRUSTED_DOCS = 100_000
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
# Average pseudo-count per bucket for the trusted multinomial, distributed like the raw corpus.
SMOOTHING = 0.5
# Weights are fixed-point integers (millionths), so sums do not depend on evaluation order.
_WEIGHT_SCALE = 1_000_000
_THRESHOLD_STEP = 1e-4
_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    num_buckets: int = NUM_BUCKETS,
    max_trusted: int = MAX_TRUSTED_DOCS,
) -> DataFrame:
    """Return the output of ``compute_quality_metrics`` with an added ``kept`` flag.

    A document is kept if it passes the heuristic rules and its score meets the threshold.

    ``labels`` has ``doc_id`` and ``quality`` (1 for trusted, 0 for low quality). Three quarters of
    the trusted documents form the target set. The rest are held out and used, with all low-quality
    documents, to fit the threshold. Null labels are ignored, and an id with both labels counts as
    low quality. If either class is missing, only the rules reject documents.
    """
    weights = fit_weights(docs, labels, num_buckets, max_trusted)
    metrics_df = materialize(compute_quality_metrics(docs, weights), "quality")
    meets_threshold = F.col("score") >= fit_threshold(metrics_df, labels)
    return metrics_df.withColumn("kept", ~F.col("base_failed") & meets_threshold)


def fit_weights(
    docs: DataFrame,
    labels: DataFrame,
    num_buckets: int = NUM_BUCKETS,
    max_trusted: int = MAX_TRUSTED_DOCS,
) -> list[int]:
    """Return each bucket's log-ratio of target to corpus probability, in millionths.

    To bound the broadcast size, the target set is limited to the ``max_trusted`` documents with the
    lowest id hashes.
    """
    target_df = (
        _split_labels(labels)
        .filter("target")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_trusted)
    )
    bucket_counts = (
        _with_ngrams(
            select_id_and_text(docs).join(F.broadcast(target_df), "doc_id", "left")
        )
        # A plain explode would make Spark infer a filter that recomputes all the n-grams.
        .select("target", F.explode_outer("ngrams").alias("ngram"))
        .dropna(subset="ngram")
        .groupBy(F.pmod("ngram", num_buckets))
        .agg(F.count_if("target"), F.count("*"))
    )
    return _log_ratios(bucket_counts.collect(), num_buckets)


def compute_quality_metrics(docs: DataFrame, weights: Sequence[int]) -> DataFrame:
    """Return ``doc_id``, the quality metrics, ``score`` and ``base_failed`` for each row.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (occurrences
    of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in a repeated window of ``REPEAT_WINDOW`` words). ``base_failed``
    flags documents that are too short or too repetitive.

    Null or empty text has no words, scores 0 and fails. Long texts are not truncated. Duplicate
    rows and null ids are scored normally, other columns are ignored, and empty input returns no rows.
    """
    text, words = F.col("text"), F.col("words")
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    without_symbols = F.regexp_replace(text, "[#*$%&|<>]", "")
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.octet_length(text) - F.octet_length(without_symbols),
        "n_dup_lines": bind(lines, _count_duplicates),
        "n_repeat_words": bind(F.col("pairs"), _count_repeated_words),
    }
    metrics_df = _with_ngrams(select_id_and_text(docs)).select(
        "doc_id",
        *(metric.cast("bigint").alias(name) for name, metric in metrics.items()),
        _mean_weight(F.col("ngrams"), weights).alias("score"),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def fit_threshold(metrics_df: DataFrame, labels: DataFrame) -> float:
    """Fit the score threshold on labelled documents outside the target set that pass the rules.

    Scores are binned into a fine-grained histogram whose size is bounded by the weight range.
    """
    histogram = (
        metrics_df.filter("NOT base_failed")
        .join(_split_labels(labels).filter("NOT target"), "doc_id")
        .groupBy(F.round(F.col("score") / _THRESHOLD_STEP) * _THRESHOLD_STEP)
        .agg(F.count_if("trusted"), F.count_if(~F.col("trusted")))
    )
    return find_best_threshold(sorted(histogram.collect()))


def find_best_threshold(histogram: Sequence[tuple[float, int, int]]) -> float:
    """Return the lowest midpoint between adjacent scores that minimizes misclassifications.

    ``histogram`` holds (score, trusted count, low-quality count) tuples in ascending score order.
    Returns negative infinity if no threshold does better than keeping every document.
    """
    best, extra_errors = (0, -math.inf), 0
    for (score, num_trusted, num_low_quality), (next_score, _, _) in pairwise(
        histogram
    ):
        extra_errors += num_trusted - num_low_quality
        best = min(best, (extra_errors, (score + next_score) / 2))
    return best[1]


def _log_ratios(counts: Sequence[tuple[int, int, int]], num_buckets: int) -> list[int]:
    target_total, raw_total = (sum(row[column] for row in counts) for column in (1, 2))
    prior = SMOOTHING * num_buckets
    weights = [0] * num_buckets
    for bucket, target_count, raw_count in counts:
        raw_prob = raw_count / raw_total
        target_prob = (target_count + prior * raw_prob) / (target_total + prior)
        weights[bucket] = round(_WEIGHT_SCALE * math.log(target_prob / raw_prob))
    return weights


def _split_labels(labels: DataFrame) -> DataFrame:
    is_trusted = (F.min("quality") == 1).alias("trusted")
    doc_labels = (
        labels.select("doc_id", "quality").dropna().groupBy("doc_id").agg(is_trusted)
    )
    return doc_labels.withColumn(
        "target", F.col("trusted") & (F.pmod(F.hash("doc_id"), 4) > 0)
    )


def _with_ngrams(texts: DataFrame) -> DataFrame:
    """Add ``words``, their ``hashes``, bigram hashes (``pairs``) and all feature hashes (``ngrams``)."""
    hashes = F.col("hashes")
    bigrams = F.transform(
        _drop_last(hashes, 1), lambda word_hash, i: F.xxhash64(word_hash, hashes[i + 1])
    )
    suffixes = F.transform(
        "words", lambda word: F.hash(F.substring(word, -2, 2)).cast("bigint")
    )
    return (
        texts.withColumn(
            "words", F.array_remove(F.split("text", f"[{_WHITESPACE_CHARS}]"), "")
        )
        .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("pairs", bigrams)
        .withColumn("ngrams", F.concat(hashes, "pairs", suffixes))
    )


def _drop_last(values: Column, count: int) -> Column:
    return F.slice(values, 1, F.greatest(F.size(values) - count, F.lit(0)))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _mean_weight(ngrams: Column, weights: Sequence[int]) -> Column:
    weight_lookup = F.from_json(F.lit(json.dumps(list(weights))), "array<bigint>")

    def add_weight(acc: Column, ngram: Column) -> Column:
        return acc + weight_lookup[F.pmod(ngram, len(weights)).cast("int")]

    total = F.aggregate(ngrams, F.lit(0).cast("bigint"), add_weight)
    return total / _WEIGHT_SCALE / F.greatest(F.size(ngrams), F.lit(1))


def _count_repeated_words(pairs: Column) -> Column:
    """Count the words covered by windows that occur more than once, given the bigram hashes."""

    def hash_window(first_bigram: Column, i: Column) -> Column:
        return F.xxhash64(
            first_bigram, *(pairs[i + offset] for offset in range(2, REPEAT_WINDOW, 2))
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                *(F.get(sorted_windows, i + offset)["hash"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def clipped_length(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, clipped_length), F.lit(0), lambda acc, n: acc + n
        )

    def count_from_windows(windows: Column) -> Column:
        indexed_windows = F.transform(
            windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        starts = bind(F.sort_array(indexed_windows), find_duplicate_starts)
        return F.when(
            _count_duplicates(windows) > 0, bind(starts, count_covered_words)
        ).otherwise(0)

    return bind(
        F.transform(_drop_last(pairs, REPEAT_WINDOW - 2), hash_window),
        count_from_windows,
    )
