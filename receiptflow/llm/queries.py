"""Queries that run each operator with its production settings. All take ``(spark, folder)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptflow.llm import (
    decontamination,
    extraction,
    language,
    lm_scoring,
    packing,
    pii,
    quality,
    repeats,
    sharding,
    simhash,
    tokens,
)
from receiptflow.llm.tables import read_corpus_table
from receiptflow.llm.token_blocks import tokenized

NUM_SHARDS = 8


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's emails, IP addresses, cards and phones, and list all its PII spans.

    ``base_sha256`` is a checksum of the spans of those four kinds, so runs are easy to compare.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return F.concat_ws(":", span["kind"], span["start"], span["end"])

        return F.array_join(F.transform(spans, format_span), ",")

    high_confidence_kinds = [
        recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS
    ]
    return pii.find_pii(_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max("spans.score") / 100, F.lit(0.0)).alias("top_score"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding out a quarter from training for evaluation."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = _documents(spark, folder).withColumn("held_out", fold.eqNullSafe(2))
    profiles = language.fit_profiles(docs.filter("NOT held_out"))
    predictions = docs.withColumn("prediction", language.predict_language(profiles))
    return predictions.select("doc_id", "held_out", "prediction.*")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains an exact or near match of a benchmark item."""
    benchmark_items = read_corpus_table(spark, folder, "benchmark")
    return decontamination.contamination_report(
        _documents(spark, folder), benchmark_items
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages across the corpus and return each cleaned text and its removed spans.

    Lines are hashed sentence by sentence, since shared passages often begin and end within a line.
    """
    return repeats.remove_repeated_spans(_documents(spark, folder), unit="sentence")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(_documents(spark, folder)).select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def pseudo_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Train a masked language model on all documents and score each of them with it."""
    with tokenized(_documents(spark, folder)) as corpus:
        return lm_scoring.score_documents(corpus, lm_scoring.train_masked_model(corpus))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into training sequences and return each piece's position and checksum."""
    pieces = tokens.tokenize_into_pieces(_documents(spark, folder), packing.CAPACITY)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard after scaling out by one shard.

    ``law`` is always ``key``: assignment depends only on the id and the shard count. The eight
    shards fill two regions, so the ninth starts a third region and rows move only to the new shard.
    ``size`` includes a separator byte.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata_df = _documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    rebalanced_shard = sharding.shard_for_key(
        F.col("doc_id"), sharding.build_uniform_layout(NUM_SHARDS + 1)
    )
    return sharding.assign_shards(
        metadata_df, sharding.build_uniform_layout(NUM_SHARDS)
    ).select(
        *metadata_df.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard.alias("grown_shard"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages that mark up their main content."""
    pages = read_corpus_table(spark, folder, "pages")
    texts = extraction.extract_main_text(pages, extraction.fit_weights(pages))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality metrics and flag the documents similar enough to the trusted set to keep."""
    labels = read_corpus_table(spark, folder, "labels")
    classified_df = quality.classify_quality(_documents(spark, folder), labels)
    return classified_df.select(
        *(name for name in classified_df.columns if name != "score"), "score"
    )


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")
