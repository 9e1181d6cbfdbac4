"""Near-duplicate detection by SimHash: similar texts get fingerprints that differ in few bits.

Texts are scanned once to compute fingerprints. Fingerprints are deduplicated before comparison, so
exact duplicates add no comparisons, and only ids and fingerprints are shuffled.
"""

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from receiptflow.llm.chunks import Batches, iter_text_segments
from receiptflow.llm.documents import document_key, join_findings, sanitize_text
from receiptflow.llm.pivots import CELL_SIZE, link_fingerprints
from receiptflow.operators.components import connected_components
from receiptflow.operators.skew import join_isolating_hot_keys
from receiptflow.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words, bit_counts, num_shingles = [], 0, 0
    for segment in iter_text_segments(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + segment.lower().split()
        )
        bit_counts += _bit_counts(
            zip(*(words[offset:] for offset in range(shingle_words)))
        )
        num_shingles += max(len(words) - shingle_words + 1, 0)
    if words and not num_shingles:
        bit_counts = _bit_counts([words])
    return int(np.packbits(bit_counts > num_shingles // 2).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each row's document ``key``, ``fingerprint`` and its group's canonical key (``leader``).

    Groups are connected components of fingerprints within Hamming distance ``max_distance``. The
    canonical key has the smallest ``doc_id`` (nulls last), with ties broken by text hash. Null and
    empty texts have fingerprint zero and are matched normally. Long texts are not truncated.
    Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        document_key().alias("key"), sanitize_text().cast("binary").alias("text")
    )
    schema = texts.select("key", F.lit(0).cast("bigint").alias("fingerprint")).schema
    fingerprints = materialize(
        texts.mapInArrow(partial(_fingerprint_batches, shingle_words), schema),
        "simhash",
    )
    row_count = F.count("*").alias("facts")
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("key").alias("key"), row_count
    )
    distinct_fingerprints = materialize(distinct_fingerprints, "simhash-classes")
    num_distinct = distinct_fingerprints.count()

    edges = link_fingerprints(
        distinct_fingerprints.select("fingerprint"), max_distance, cell_size
    )
    components = connected_components(edges, "one", "other").toDF("fingerprint", "root")
    vertices = distinct_fingerprints.join(components, "fingerprint", "left")
    vertices = vertices.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = vertices.groupBy("root").agg(F.min("key").alias("leader"), row_count)
    canonical_keys = join_isolating_hot_keys(
        vertices.drop("key"), groups, "root", num_distinct
    ).drop("root")
    result_df = join_isolating_hot_keys(
        fingerprints, canonical_keys, "fingerprint", num_distinct
    )
    return result_df.select("key", "fingerprint", "leader")


def drop_near_duplicates(docs: DataFrame, **grouping_options) -> DataFrame:
    """Keep only the canonical row of each group from ``find_near_duplicate_groups``.

    All columns are preserved. Rows that share the canonical id and text are also deduplicated.
    """
    doc_counts = (
        find_near_duplicate_groups(docs, **grouping_options)
        .groupBy("key", "leader")
        .count()
    )
    is_canonical = F.col("key") == F.col("leader")
    duplicate_keys = doc_counts.filter(~is_canonical | (F.col("count") > 1)).select(
        "key", is_canonical.alias("leads")
    )
    duplicate_keys = materialize(duplicate_keys, "near-duplicates")
    num_keys, num_canonical = duplicate_keys.agg(
        F.count("*"), F.count_if("leads")
    ).first()
    unique_docs = join_findings(docs, duplicate_keys, "left_anti", num_keys)
    if not num_canonical:
        return unique_docs
    canonical_duplicates = join_findings(
        docs, duplicate_keys.filter("leads"), "left_semi", num_canonical
    )
    keyed_df = canonical_duplicates.select(
        document_key().alias("key"), F.struct("*").alias("row")
    )
    return unique_docs.union(keyed_df.dropDuplicates(["key"]).select("row.*"))


def _bit_counts(shingles: Iterable[Sequence[bytes]]) -> np.ndarray:
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(42)), np.uint64
    )
    return (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in batches:
        fingerprints = [
            fingerprint(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": pa.array(fingerprints, pa.int64())}
        )
