"""Recursive file discovery using Spark's own listing, so it works on any folder that Spark can read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regexp_replace, xxhash64

from supplyplan.storage import Folder


def read_non_empty_files(root: Folder, pattern: str = "*") -> DataFrame:
    """Read the ``path``, ``modificationTime``, ``length`` and ``content`` of non-empty, non-hidden files.

    Folders are searched recursively, and a file is opened only if its content is used.
    """
    return root.spark.read.load(
        root.path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )


def read_all_files(root: Folder, pattern: str = "*") -> DataFrame:
    """Return ``read_non_empty_files`` plus zero-byte files, which Spark lists but returns no rows for.

    Empty files are found by anti-joining the listing with the scanned rows. Only their paths are
    collected to the driver, to look up their modification times in the file system.
    """
    spark = root.spark
    non_empty_df = read_non_empty_files(root, pattern)
    normalized_path = regexp_replace("path", "/+", "/").alias("place")
    empty_files_df = (
        _list_input_files(non_empty_df)
        .select("path", normalized_path)
        .join(non_empty_df.select(normalized_path), "place", "left_anti")
    )
    mtimes = [
        (row.path, Folder(spark, row.path).changed_at())
        for row in empty_files_df.collect()
    ]
    if not mtimes:
        return non_empty_df
    mtimes_df = spark.createDataFrame(mtimes, "path string, changed_at long")
    return non_empty_df.union(
        mtimes_df.selectExpr("path", "timestamp_millis(changed_at)", "0L", "binary('')")
    )


def digest(files_df: DataFrame) -> str:
    """Return a fingerprint of all paths, sizes and modification times, computed on executors without opening files."""
    file_hash = xxhash64("path", "length", "modificationTime").cast("decimal(20)")
    file_count, total_bytes, hash_sum = files_df.agg(
        count("*"), F.sum("length"), F.sum(file_hash)
    ).first()
    return f"{file_count} files of {total_bytes or 0} bytes with digest {hash_sum or 0}"


def compute_revision(table: Folder) -> str:
    """Return a fingerprint that changes when a table file, at any depth, is added, removed, moved or replaced."""
    if table.is_file():
        return f"{table.uri}: {table.size()} bytes, changed at {table.changed_at()}"
    return f"{table.uri}: {digest(read_non_empty_files(table))}"


def _list_input_files(files_df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of a scan. The list stays in the JVM, which already holds it."""
    spark = files_df.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    jvm_dataset = spark._jsparkSession.createDataset(
        uris, getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(jvm_dataset.toDF(), spark).selectExpr(
        "url_decode(replace(value, '+', '%2B')) AS path"
    )
