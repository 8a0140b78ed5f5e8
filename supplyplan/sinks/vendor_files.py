"""Writes and reads upload files: one CSV per vendor, with a header and every field double-quoted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, count, expr, lit

from supplyplan.operators.joins import equi_join
from supplyplan.operators.ordering import number_rows
from supplyplan.operators.orders import UPLOAD_COLUMNS
from supplyplan.sinks.text_files import write_text_files
from supplyplan.storage import Folder

CSV_HEADER = ",".join(f'"{column.upper()}"' for column in UPLOAD_COLUMNS)


def file_name(stamp: str) -> Column:
    """Return a column with the file name ``PO_<vendor>_<stamp>.csv``.

    A vendor name that is not portable across file systems is sanitized and suffixed with a hash
    of the original name, so that two vendors never share a file.
    """
    sanitized_sql = "left(regexp_replace(vendor_name, '[^A-Za-z0-9 .,&_-]', '_'), 120)"
    vendor_sql = f"IF({sanitized_sql} = vendor_name, vendor_name, {sanitized_sql} || '~' || left(sha2(vendor_name, 256), 16))"
    return concat(lit("PO_"), expr(vendor_sql), lit(f"_{stamp}.csv"))


def build_file_index(
    lines_df: DataFrame, stamp: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the output file name and upload line count for each vendor."""
    counts_df = lines_df.groupBy(*scope, "vendor_name").agg(count("*").alias("lines"))
    return counts_df.withColumn("file_name", file_name(stamp))


def write_vendor_files(
    lines_df: DataFrame, folder: Folder, stamp: str, scope: Sequence[str] = ()
) -> None:
    """Write upload lines in ``row_id`` order to a new folder, partitioned by the numeric ``scope`` columns."""
    escaped_fields = (
        f"""replace(coalesce(string({name}), ''), '"', '""')"""
        for name in UPLOAD_COLUMNS
    )
    partition_dirs = (expr(f"'{key}=' || bigint({key})") for key in scope)
    records_df = lines_df.select(
        concat_ws("/", *partition_dirs, file_name(stamp)).alias("file"),
        col("row_id").alias("place"),
        expr(
            f"""'"' || concat_ws('","', {", ".join(escaped_fields)}) || '"' AS text"""
        ),
    )
    write_text_files(records_df, folder, CSV_HEADER)


def read_vendor_files(folder: Folder, index_df: DataFrame) -> DataFrame:
    """Read the raw text of every record in the files listed by ``build_file_index``. The header is line 1.

    Fields may contain line breaks, but embedded quotes are doubled, so the sequence of a space, an
    unescaped quote and a line feed only occurs at a record's final single-space field. Using it as
    the line separator lets multiple tasks read one file.
    """
    chunks_df = folder.spark.read.text(
        folder.path, lineSep=' "\n', recursiveFileLookup=True
    ).selectExpr(
        "replace(_metadata.file_name, '%20', ' ') AS file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        """value || ' "' AS text""",
    )
    split_header_sql = (
        rf"IF(startswith(text, '{CSV_HEADER}\n'), split(text, '\n', 2), array(text))"
    )
    records_df = chunks_df.selectExpr(
        "* EXCEPT (text)", f"posexplode({split_header_sql}) AS (piece, line_text)"
    )
    numbered_df = number_rows(
        records_df, ["file_name"], ["split", "place", "piece"], "line_no"
    )
    return equi_join(numbered_df, index_df, ["file_name"]).select(
        "vendor_name", "line_no", "line_text"
    )
