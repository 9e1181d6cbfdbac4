"""Synthetic test documents. All words, names, numbers and credentials in them are fictitious."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from receiptflow.llm.tables import CORPUS_TABLES

SYLLABLES = {
    "north": "ka kor stu vik bry hal ned gro sk".split(),
    "south": "la mio zé pa qui fé lu ça ño".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """key row group order number slice _value spans redacted score lang_pred leader leads
    fingerprint count length piece offset sequence_id words hashes target trusted item_id""".split()


def generate_text(seed, num_words, lang="north"):
    """Generate eight-word sentences in a synthetic language, three sentences per line."""
    rng, parts = random.Random(f"{seed} {lang}"), []
    for position in range(1, num_words + 1):
        parts.append("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))))
        parts.append(
            ".\n" if position % 24 == 0 else ". " if position % 8 == 0 else " "
        )
    return "".join(parts).strip()


def document(doc_id, text, lang="north"):
    return (doc_id, text, lang, "made-up", None if text is None else len(text))


LONG_TEXT = generate_text("long", 60_000)
# Covers nulls in every column, empty and very long texts, and duplicate rows, texts and IDs.
EDGE_CASE_DOCUMENTS = [
    (None, None, None, None, None),
    document(None, generate_text("unnamed", 40)),
    document(1, None),
    document(2, ""),
    document(3, " \t\r\n"),
    document(4, LONG_TEXT),
    *[document(5, generate_text("repeated", 40))] * 2,
    document(6, generate_text("repeated", 40), None),
    document(7, generate_text("tie", 40)),
    document(7, generate_text("tie", 40, "south"), "south"),
    document(-8, "😀 42 …"),
]


def make_arrow_table(name, rows):
    schema = to_arrow_schema(StructType.fromDDL(CORPUS_TABLES[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, name, rows, num_partitions=3):
    return spark.createDataFrame(make_arrow_table(name, rows)).coalesce(num_partitions)


def make_documents_df(spark, texts, num_partitions=3):
    return table(
        spark,
        "documents",
        [document(*pair) for pair in enumerate(texts)],
        num_partitions,
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def write_corpus(folder, **rows_by_table):
    """Write every corpus table to Parquet; tables not in ``rows_by_table`` are written empty."""
    for name in CORPUS_TABLES:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            f"{folder}/{name}.parquet",
        )
    return str(folder)
