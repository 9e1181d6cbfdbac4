"""Shared document schema, join keys and helpers for joining operator results to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptflow.operators import skew


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text`` to prune other columns and avoid name collisions."""
    return docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def document_key() -> Column:
    """Return a composite key that identifies documents even when ids are null or duplicated.

    Rows with the same id and text share a key and are treated as duplicates. Keys sort by id,
    nulls last, then by text hash.
    """
    doc_id = F.col("doc_id").cast("bigint")
    return build_document_key(doc_id, F.xxhash64(sanitize_text()))


def build_document_key(doc_id: Column, text_hash: Column) -> Column:
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, how: str, findings_size: int
) -> DataFrame:
    """Join documents to ``findings``, which must have at most one row per ``key``.

    ``findings_size`` counts its rows and array elements. Small results are broadcast to avoid
    shuffling the document text; larger ones use a regular join on the key, which is nearly unique.
    """
    right_df = (
        F.broadcast(findings) if findings_size <= skew.BROADCAST_ROWS else findings
    )
    return docs.join(right_df, document_key() == findings["key"], how)
