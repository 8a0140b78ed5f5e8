"""Write text files with caller-specified names from the executors.

Spark's built-in writers generate their own file names. If ``pyarrow.fs`` can access the folder, tasks
write and name the files directly. Otherwise, the files are staged with Spark's text writer and then
renamed, which costs one request per file. Both approaches produce identical names and bytes.
"""

import posixpath
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    lit,
    regexp_extract,
    row_number,
    sha2,
    when,
)

from supplyplan.operators.joins import repartition_fixed
from supplyplan.sinks.reports import cluster_by_range
from supplyplan.sources.files import read_non_empty_files
from supplyplan.storage import Folder

BUFFER_BYTES = 8 * 2**20

# Limits on concurrent renames and on the number of file names held in memory per batch.
RENAME_THREADS = 16
RENAME_BATCH_SIZE = 10_000


def write_text_files(lines_df: DataFrame, folder: Folder, header: str) -> None:
    """Write each row's ``text`` to its ``file`` in a new folder, ordered by ``place`` after a header line.

    Each output is a single regular file regardless of size, and gets its final name only when complete.
    Spark sorts and renders the lines in balanced range partitions, so the last step only concatenates bytes.
    """
    if folder.exists():
        raise FileExistsError(f"{folder} exists already")
    records_df = cluster_by_range(lines_df, "file", "place").selectExpr(
        "file", "bigint(place) AS place", "text"
    )
    with folder.scratch() as spool_folder:
        spool_folder.create()
        if spool_uri := spool_folder.task_uri():
            manifest_df = (
                _spool_chunks(
                    records_df.withColumn("text", concat("text", lit("\n"))), spool_uri
                )
                .repartition(folder.spark.sparkContext.defaultParallelism, "file")
                .groupBy("file")
                .agg(
                    expr(
                        "sort_array(collect_list(struct(place, spooled, start, length))) AS pieces"
                    )
                )
            )
            _concat_chunks(
                manifest_df, folder.task_uri(), spool_uri, f"{header}\n".encode()
            )
        else:
            _write_staged_files(records_df, spool_folder / "files", header)
            _rename_staged_files(
                lines_df.select("file").distinct(), spool_folder / "files", folder
            )


def _write_staged_files(
    records_df: DataFrame, staging_folder: Folder, header: str
) -> None:
    """Stage each file in its own partition directory, using the SHA-256 hash of its name as ``key``."""

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_runs = pc.run_end_encode(batch["file"])
            offsets = np.pad(file_runs.run_ends.to_numpy(), (1, 0))
            chunks = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["text"]), "\n"
            )
            yield pa.record_batch(
                {
                    "file": file_runs.values,
                    "place": batch["place"].take(offsets[:-1]),
                    "text": chunks,
                }
            )

    chunks_df = records_df.mapInArrow(
        concat_lines, "file string, place long, text string"
    )
    is_first_chunk = row_number().over(Window.partitionBy("key").orderBy("place")) == 1
    text = concat_ws("\n", when(is_first_chunk, header), "text")
    with_header_df = repartition_fixed(
        chunks_df.withColumn("key", sha2("file", 256)), "key"
    ).withColumn("text", text)
    # With concurrent output writers, Spark may re-sort a task's rows and break the order within a file.
    records_df.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", 0)
    sorted_df = with_header_df.sortWithinPartitions("key", "place").select(
        "key", "text"
    )
    sorted_df.write.option("maxRecordsPerFile", 0).partitionBy("key").text(
        staging_folder.path, compression="none"
    )


def _rename_staged_files(
    file_names_df: DataFrame, staging_folder: Folder, folder: Folder
) -> None:
    """Move each staged part file to its target ``file`` path under ``folder``."""
    staged_df = read_non_empty_files(staging_folder).select(
        "path", regexp_extract("path", r"key=(\w+)/[^/]+$", 1).alias("key")
    )
    renames = staged_df.join(
        file_names_df.withColumn("key", sha2("file", 256)), "key"
    ).toLocalIterator()
    with ThreadPoolExecutor(RENAME_THREADS) as pool:
        for batch in batched(renames, RENAME_BATCH_SIZE):
            list(
                pool.map(
                    lambda row: Folder(folder.spark, row.path).move_to(
                        folder / row.file
                    ),
                    batch,
                )
            )


def _spool_chunks(records_df: DataFrame, spool_uri: str) -> DataFrame:
    """Write each task's text buffers to one spool file and return the location of each output file's chunks.

    Each task attempt writes its own spool file, and only successful attempts appear in the result.
    """

    def spool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, spool_dir = FileSystem.from_uri(spool_uri)
        spool_name = uuid.uuid4().hex
        with file_system.open_output_stream(
            f"{spool_dir}/{spool_name}"
        ) as output_stream:
            for batch in batches:
                file_runs = pc.run_end_encode(batch["file"])
                run_starts = np.append(0, file_runs.run_ends.to_numpy()[:-1])
                lengths = np.add.reduceat(
                    pc.binary_length(batch["text"]).to_numpy(),
                    run_starts,
                    dtype=np.int64,
                )
                byte_offsets = output_stream.tell() + np.cumsum(lengths) - lengths
                output_stream.write(
                    pa.concat_arrays([batch["text"]]).buffers()[2][: lengths.sum()]
                )
                columns = [
                    file_runs.values,
                    batch["place"].take(run_starts),
                    pa.repeat(spool_name, len(run_starts)),
                    byte_offsets,
                    lengths,
                ]
                yield pa.record_batch(
                    columns, ["file", "place", "spooled", "start", "length"]
                )

    return records_df.mapInArrow(
        spool_partition,
        "file string, place long, spooled string, start long, length long",
    )


def _concat_chunks(
    manifest_df: DataFrame, folder_uri: str, spool_uri: str, header: bytes
) -> None:
    """Concatenate each file's chunks into a temp file, then rename it so task retries can skip completed files."""

    def write_partition(rows: Iterator[Row]) -> None:
        file_system, output_dir = FileSystem.from_uri(folder_uri)
        _, spool_dir = FileSystem.from_uri(spool_uri)
        for file_name, chunks in rows:
            file_info = file_system.get_file_info(f"{output_dir}/{file_name}")
            if file_info.is_file:
                if file_info.size != len(header) + sum(
                    chunk.length for chunk in chunks
                ):
                    raise FileExistsError(
                        f"this file system cannot tell {file_name} from another file's name"
                    )
                continue
            temp_path = f"{spool_dir}/{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as output_stream:
                output_stream.write(header)
                for _, spool_name, start, length in chunks:
                    with file_system.open_input_file(
                        f"{spool_dir}/{spool_name}"
                    ) as source:
                        for offset in range(0, length, BUFFER_BYTES):
                            output_stream.write(
                                source.read_at(
                                    min(BUFFER_BYTES, length - offset), start + offset
                                )
                            )
            file_system.create_dir(posixpath.dirname(f"{output_dir}/{file_name}"))
            file_system.move(temp_path, f"{output_dir}/{file_name}")

    manifest_df.foreachPartition(write_partition)
