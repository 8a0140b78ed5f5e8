"""Helpers for collecting job results and comparing them with the reference SQL."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa

from supplyplan import definitions


def rows(df, columns: str | None = None) -> list[tuple]:
    """Collect a DataFrame as tuples sorted with nulls first, optionally selecting space-separated columns."""
    collected = (df.select(*columns.split()) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def published(report) -> Path:
    """Resolve a report's latest published version from its marker files, as an external reader would."""
    return Path(
        report, max(marker.name for marker in Path(report, "_published").glob("[!.]*"))
    )


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_reference_sql(job_name: str, data_dir) -> pa.Table:
    """Run a job's reference SQL on the data directory and return the expected output."""
    return pa.table(connect_duckdb(data_dir).sql(definitions.sql(job_name)))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles are compared to seven decimal places."""
    connection = duckdb.connect(config={"threads": 1})
    connection.register("actual", actual)
    connection.register("expected", expected)
    columns = [column[:2] for column in connection.sql("DESCRIBE actual").fetchall()]
    assert columns == [
        column[:2] for column in connection.sql("DESCRIBE expected").fetchall()
    ]
    # Add an epsilon so floating-point error does not round halfway values in opposite directions.
    select_list = ", ".join(
        f"round({name} + 3e-10, 7)" if dtype == "DOUBLE" else name
        for name, dtype in columns
    )
    for left, right in (("actual", "expected"), ("expected", "actual")):
        diff_query = f"SELECT {select_list} FROM {left} EXCEPT ALL SELECT {select_list} FROM {right} ORDER BY ALL"
        extra_rows = connection.sql(diff_query).fetchall()
        assert (
            not extra_rows
        ), f"{len(extra_rows)} rows only in {left}, such as {extra_rows[:3]}"


def assert_matches_reference_sql(df, job_name: str, data_dir) -> None:
    assert_tables_equal(df.toArrow(), run_reference_sql(job_name, data_dir))


def run_concurrently(job: Callable, names: Iterable) -> dict[object, Future]:
    """Run small jobs in a thread pool for speed, returning a future with the result or exception for each name."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(job, name) for name in names}
