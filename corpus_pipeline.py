"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All stages but the last preserve their input
columns, regardless of name, and every stage accepts an empty DataFrame.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptflow.llm import decontamination, language, packing, pii, simhash, tokens
from receiptflow.llm.stages import run_stages
from receiptflow.llm.tables import read_corpus_table
from receiptflow.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text is null, has no letters or matches no labelled corpus language."""
    return language.filter_by_language_score(docs, language.fit_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table. Rows with null text are kept."""
    return decontamination.decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null."""
    return pii.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into pieces of token ``ids`` and pack them into training sequences."""
    pieces = tokens.tokenize_into_pieces(docs, packing.CAPACITY)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    *_, (_, packed_df) = run_stages(spark, STAGES, sf_dir)
    return packed_df


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    parser.add_argument(
        "--work", help="shared folder for each stage's result; reuse it to resume"
    )
    options = parser.parse_args(argv)
    for name, stage_df in run_stages(
        build_session(), STAGES, options.tables, options.work
    ):
        print(f"{name}: {stage_df.count():,} rows", flush=True)
    packing.assemble_sequences(stage_df).write.parquet(options.output)


if __name__ == "__main__":
    main()
