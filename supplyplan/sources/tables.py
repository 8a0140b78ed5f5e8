"""Readers for the planning tables, each stored as a file or folder at ``<data_dir>/<name>.parquet``.

A data folder published by a job resolves to its latest edition.
"""

from pyspark.sql import DataFrame, SparkSession

from supplyplan.editions import Editions
from supplyplan.schemas import TABLE_SCHEMAS, InputError, to_ddl
from supplyplan.sources.files import compute_revision
from supplyplan.storage import Folder


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast columns to match a table's schema, or raise ``InputError`` listing the missing ones."""
    actual_schema = dict(df.dtypes)
    expected_schema = TABLE_SCHEMAS[table]
    missing_columns = [name for name in expected_schema if name not in actual_schema]
    if missing_columns:
        raise InputError(
            f"{table} lacks required columns: {', '.join(missing_columns)}"
        )
    if list(actual_schema.items()) == list(expected_schema.items()):
        return df
    return df.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in expected_schema.items()
        )
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table, validating its columns before any processing starts."""
    return conform_to_schema(
        spark.read.parquet(_locate_table(spark, data_dir, table).path), table
    )


def get_table_revision(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return a fingerprint that changes whenever one of the table's files changes."""
    return compute_revision(_locate_table(spark, data_dir, table))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int
) -> DataFrame:
    """Stream a table's files as they arrive, using its declared schema.

    The columns of existing files are validated first, since an explicit schema would silently
    fill a missing column with nulls.
    """
    location = _locate_table(spark, data_dir, table)
    if location.children():
        read_table(spark, data_dir, table)
    # A file stream requires a folder or a glob, so pass a single file as a glob that matches it.
    path = (
        f"{location.parent}/{{{table}}}.parquet"
        if location.is_file()
        else location.path
    )
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table])).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default Spark would skip a file that is a week older than the newest one it has seen.
    return (
        reader.option("maxFileAge", "36500d")
        .parquet(path)
        .select(*TABLE_SCHEMAS[table])
    )


def _locate_table(spark: SparkSession, data_dir: str, table: str) -> Folder:
    folder = Folder(spark, data_dir)
    location = (Editions(folder).last() or folder) / f"{table}.parquet"
    if not location.exists():
        raise InputError(f"{location} does not exist")
    return location
