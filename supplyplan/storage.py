"""Shared file system access, and reliable checkpoints that truncate lineage and survive executor loss."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyarrow import ArrowException
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A path on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, self.path.rpartition("/")[0])

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, using the session's default file system if the path has no scheme."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def task_uri(self) -> str | None:
        """Return this existing folder's mount-resolved ``pyarrow.fs`` URI, or None if only Hadoop can access it."""
        scheme, rest = (
            self._file_system.resolvePath(self._hadoop_path)
            .toUri()
            .toASCIIString()
            .split(":", 1)
        )
        uri = f"{'s3' if scheme == 's3a' else scheme}:{rest}"
        try:
            file_system, path = FileSystem.from_uri(uri)
            return (
                None
                if file_system.get_file_info(path).type == FileType.NotFound
                else uri
            )
        except (ArrowException, OSError):
            return None

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.getFileStatus(self._hadoop_path).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder, or 0 if it does not exist."""
        return (
            self._file_system.getContentSummary(self._hadoop_path).getLength()
            if self.exists()
            else 0
        )

    def changed_at(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._file_system.getFileStatus(self._hadoop_path).getModificationTime()

    def children(self, pattern: str = "*") -> list[str]:
        """Return the sorted non-hidden names matching a glob pattern, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path, glob_filter)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_table(self, *names: str) -> DataFrame:
        """Read one or more Parquet tables with the same schema from this folder."""
        return self.spark.read.parquet(*((self / name).path for name in names))

    def write_table(self, name: str, rows: DataFrame, **options: object) -> DataFrame:
        """Write a new Parquet table and return a DataFrame backed by the written files."""
        rows.write.options(**options).parquet((self / name).path)
        return self.spark.read.schema(rows.schema).parquet((self / name).path)

    def write_split(self, names: Sequence[str], rows: DataFrame) -> None:
        """Write several new Parquet tables in one pass by partitioning on the ``table`` column."""
        with self.scratch() as staging_dir:
            rows.write.partitionBy("table").parquet(staging_dir.path)
            for name in names:
                if (staging_dir / f"table={name}").exists():
                    (staging_dir / f"table={name}").move_to(self / name)
                else:
                    self.write_table(name, rows.drop("table").limit(0))

    def read_text(self, name: str) -> str:
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._file_system.create((self / name)._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def scratch(self) -> Iterator["Folder"]:
        """Yield a hidden temporary subfolder and delete it recursively on exit."""
        temp_dir = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield temp_dir
        finally:
            self._file_system.delete(temp_dir._hadoop_path, True)

    @contextmanager
    def attempt(self, prefix: str) -> Iterator["Folder"]:
        """Yield a new subfolder named ``prefix`` plus a random suffix, and delete it if the block raises."""
        attempt_dir = self / f"{prefix}-{uuid.uuid4().hex[:12]}"
        try:
            yield attempt_dir
        except BaseException:
            self._file_system.delete(attempt_dir._hadoop_path, True)
            raise

    def move_to(self, target: "Folder") -> None:
        """Rename a file or folder without overwriting. This may not be atomic, so use it only on unpublished data."""
        if target.exists():
            raise FileExistsError(f"{target} exists already")
        target.parent.create()
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot rename {self} to {target}")


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session that runs on a single machine may leave it unset, and then uses its warehouse.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    path = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    if path is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
    if current_checkpoint_dir is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def get_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return a job's output folder: ``output_dir`` if given, otherwise a unique path under the shared folder."""
    if output_dir is not None:
        return Folder(spark, output_dir)
    return get_shared_folder(spark) / f"supplyplan-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materialises a DataFrame as a temporary table in the shared folder, for use in loops.

    Unlike checkpoints, tables have accurate size statistics, so estimation errors do not compound across
    iterations. The tables are deleted on exit, so checkpoint any result that is needed afterwards.
    """
    with get_shared_folder(spark).scratch() as temp_dir:
        yield lambda rows: temp_dir.write_table(uuid.uuid4().hex, rows)


def checkpoint_with_stats(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame with accurate size statistics, so Spark can correctly decide whether to broadcast it."""
    with scratch_tables(rows.sparkSession) as materialise:
        return checkpoint(materialise(rows))
