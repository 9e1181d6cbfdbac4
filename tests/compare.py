"""Compare result tables regardless of row order, with a tolerance for floating-point sums."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from receiptflow.schemas import TABLE_SCHEMAS
from receiptflow.sources.tables import table_path


def run_sql(folder, sql):
    """Run DuckDB SQL over the tables in ``folder``."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(folder, name)}'")
        return conn.sql(sql).to_arrow_table()


def physical_plan(df, mode="formatted"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def executed_plan(df):
    """Execute ``df`` and return its final plan, in which a reused shuffle appears only once."""
    df.collect()
    return physical_plan(df, "simple").partition("== Initial Plan ==")[0]


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator incremented for every row Spark reads."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def collect_rows(table):
    """Collect a DataFrame or Arrow table as a list of tuples, with timestamps in UTC."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(found, expected):
    """Assert that DataFrame ``found`` matches a DataFrame, Arrow table or list of tuples."""
    found = sorted(collect_rows(found), key=_sort_key)
    expected = sorted(
        expected if isinstance(expected, list) else collect_rows(expected),
        key=_sort_key,
    )
    for found_row, expected_row in zip(found, expected):
        rows_match = len(found_row) == len(expected_row) and all(
            map(_is_close, found_row, expected_row)
        )
        assert rows_match, f"{found_row} != {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows, expected {len(expected)}"


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-10, abs_tol=1e-7)
    return found == expected


def count_last_commit_rows(tables):
    """Return the number of rows the latest commit wrote to each table."""
    pattern = f"commit={tables.manifest().version}_*/**/*.parquet"
    return {
        name: sum(
            pq.read_metadata(file).num_rows
            for file in Path(tables.path, name).glob(pattern)
        )
        for name in tables.tables
    }


@contextmanager
def unreadable_except(folder, dates):
    """Temporarily corrupt Parquet files outside the ``dates`` partitions so reading them fails."""
    files = Path(folder).rglob("*.parquet")
    partition_suffixes = tuple(f"={day}" for day in dates)
    backups = {
        file: file.read_bytes()
        for file in files
        if not file.parent.name.endswith(partition_suffixes)
    }
    assert backups
    for file in backups:
        file.write_bytes(b"not Parquet")
    yield
    for file, content in backups.items():
        file.write_bytes(content)
