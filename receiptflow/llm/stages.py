"""Run pipeline stages with checkpoints so that a restart resumes after the last completed stage.

Spark already retries the tasks of a lost executor. Checkpoints cover failure of the whole
application, which would otherwise require rerunning every earlier pass over the corpus.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptflow.filesystem import FileSystem
from receiptflow.llm.tables import read_corpus_table
from receiptflow.sources.tables import table_path
from receiptflow.workspace import new_scratch_path

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    tables_dir: str,
    checkpoint_dir: str | None = None,
    input_tables: Sequence[str] = ("documents", "benchmark"),
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each stage's name and output, checkpointed and read back as the next stage's input.

    The first stage receives the ``documents`` table from ``tables_dir``. An existing checkpoint is
    reused if the files of all ``input_tables`` and the stage names up to that point are unchanged;
    code changes do not invalidate it. Nothing is overwritten or deleted, and output from failed
    attempts is never read. ``checkpoint_dir`` defaults to a new shared scratch directory.
    """
    checkpoint_dir = str(checkpoint_dir or new_scratch_path(spark, "stages")).rstrip(
        "/"
    )
    fs = FileSystem(spark, checkpoint_dir)
    docs = read_corpus_table(spark, tables_dir, "documents")
    lineage_hash = _hash_file_metadata(
        spark, [table_path(tables_dir, name) for name in input_tables]
    )
    for name, stage in stages:
        lineage_hash = sha256(f"{lineage_hash} {name}".encode()).hexdigest()[:16]
        stage_dir = f"{checkpoint_dir}/{name}-{lineage_hash}"
        if not fs.exists(commit_marker := f"{stage_dir}/finished"):
            attempt_id = uuid.uuid4().hex
            stage(spark, docs, tables_dir).write.parquet(f"{stage_dir}/{attempt_id}")
            fs.publish_text(commit_marker, attempt_id)
        docs = spark.read.parquet(f"{stage_dir}/{fs.read_text(commit_marker)}")
        yield name, docs


def _hash_file_metadata(spark: SparkSession, paths: list[str]) -> str:
    """Hash the files' paths, sizes and modification times without reading their contents."""
    files = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    return str(
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
    )
