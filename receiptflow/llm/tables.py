"""The corpus tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from receiptflow.sources.tables import table_path

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(
    spark: SparkSession, tables_dir: str, table_name: str
) -> DataFrame:
    return spark.read.schema(CORPUS_TABLES[table_name]).parquet(
        table_path(tables_dir, table_name)
    )
