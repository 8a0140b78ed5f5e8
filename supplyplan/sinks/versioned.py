"""Versioned Parquet tables.

Each version is an immutable, numbered folder published by a marker file. A failed write therefore
leaves the table unchanged, and rewriting a version is a no-op, which makes streaming batch replays
idempotent. A table supports one writer at a time. Old versions are never removed.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from supplyplan.editions import Editions
from supplyplan.operators.joins import equi_join, union_all
from supplyplan.operators.ordering import get_latest_per_key
from supplyplan.schemas import to_ddl
from supplyplan.session import run_concurrently, setting
from supplyplan.storage import Folder, checkpoint

METADATA_FILE = "_note.json"

# Rows are sorted by a hash bucket of their first key, in small row groups, so lookups can skip unrelated row groups.
NUM_BUCKETS = 4096
BUCKETED_WRITE_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.row.count.limit": 2000,
}

# A task holds an open file and a buffered row group for each export it writes, which can be over a year's worth.
MAX_OPEN_EXPORTS = 64
EXPORT_WRITE_OPTIONS = {"parquet.block.size": 8 * 2**20, "compression": "zstd"}


class KeyedTable:
    """A table with one row per key, stored as a full snapshot followed by delta versions.

    An upsert writes only its own rows, and a lookup reads only the buckets of its keys. Once
    ``max_changes`` deltas have accumulated, the next upsert compacts them, which bounds the read
    cost. The whole table is rewritten only when the deltas reach a quarter of the snapshot's size.
    An instance sees the versions that existed when it was created, plus those it writes.
    """

    def __init__(
        self,
        folder: Folder,
        columns: Mapping[str, str],
        keys: Sequence[str],
        max_changes: int = 16,
    ):
        self.folder = folder
        self.columns = columns
        self.keys = keys
        self.max_changes = max_changes
        self._versions = Editions(folder).published()

    def next_version(self) -> int:
        """Return the next version number, or 0 for a new table."""
        return _next_version_number(self._versions)

    def note(self) -> dict:
        """Return the metadata stored with the latest version."""
        latest = next(reversed(self._versions.values()), None)
        return (
            json.loads(latest.read_text(METADATA_FILE))
            if latest and (latest / METADATA_FILE).exists()
            else {}
        )

    def bucket(self) -> Column:
        """Return the hash bucket that each file is sorted by. It depends only on the first key."""
        first_key = self.keys[0]
        return pmod(
            xxhash64(col(first_key).cast(self.columns[first_key])), lit(NUM_BUCKETS)
        ).cast("int")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as they were prior to version ``before``."""
        return self._rows(self._in_effect(before), "true")

    def matching(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the stored rows that match ``lookup_df`` on its key columns, which must include the first key."""
        join_keys = [key for key in self.keys if key in lookup_df.columns]
        buckets = lookup_df.agg(collect_set(self.bucket())).first()[0]
        bucket_filter = (
            "true"
            if len(buckets) > NUM_BUCKETS / 2
            else f"_bucket IN ({', '.join(map(str, buckets or [-1]))})"
        )
        stored_df = self._rows(self._in_effect(before), bucket_filter)
        return equi_join(
            stored_df,
            lookup_df.select(*join_keys),
            join_keys,
            "left_semi",
            match_nulls=True,
        )

    def replace(
        self, df: DataFrame, version: int, metadata: Mapping | None = None
    ) -> None:
        """Overwrite the whole table with ``df``."""
        if version >= self.next_version():
            self._write(df, version, "full", metadata)

    def upsert(
        self,
        df: DataFrame,
        version: int,
        metadata: Mapping | None = None,
        in_order: bool = False,
    ) -> None:
        """Insert or replace rows by key. ``df`` must have one row per key.

        Set ``in_order`` to skip the sort when each partition is already sorted by ``bucket``.
        """
        if version < self.next_version():
            return
        version_names = self._in_effect()
        if len(version_names) <= self.max_changes:
            self._write(df, version, "changes", metadata, in_order)
            return
        base_size, *delta_sizes = (
            self._versions[name].size() for name in version_names
        )
        kind, to_compact = (
            ("full", version_names)
            if 4 * sum(delta_sizes) >= base_size
            else ("merged", version_names[1:])
        )
        self._write(
            self._overlay(self._rows(to_compact, "true"), checkpoint(df)),
            version,
            kind,
            metadata,
        )

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        version: int,
        metadata: Mapping | None = None,
    ) -> None:
        """Apply ``combine`` to ``df`` (one row per key) and its matching stored rows, then upsert the result."""
        if 0 < self.next_version() <= version:
            df = checkpoint(df)
            df = combine(df.unionByName(self.matching(df)))
        self.upsert(df, version, metadata)

    def add(self, amounts_df: DataFrame, version: int) -> None:
        """Add amounts, any number of rows per key, to the running totals in the non-key columns."""
        total_columns = [name for name in self.columns if name not in self.keys]
        sum_exprs = [
            expr(f"coalesce(sum({name}), 0) AS {name}") for name in total_columns
        ]

        def sum_by_key(df: DataFrame) -> DataFrame:
            return df.groupBy(*self.keys).agg(*sum_exprs)

        self.merge(sum_by_key(amounts_df), sum_by_key, version)

    def _in_effect(self, before: int | None = None) -> list[str]:
        version_names = [
            name for name in self._versions if before is None or _number(name) < before
        ]
        base_index = max(
            (i for i, name in enumerate(version_names) if name.endswith("full")),
            default=0,
        )
        merged_index = max(
            (i for i, name in enumerate(version_names) if name.endswith("merged")),
            default=0,
        )
        return (
            version_names[base_index : base_index + 1]
            + version_names[max(base_index + 1, merged_index) :]
        )

    def _rows(self, version_names: Sequence[str], bucket_filter: str) -> DataFrame:
        """Return the latest row per key across consecutive versions, reading only buckets that pass the filter."""

        def scan(names: Sequence[str]) -> DataFrame:
            reader = self.folder.spark.read.schema(
                f"{to_ddl(self.columns)}, _version bigint, _bucket int"
            )
            return (
                reader.parquet(*(self._versions[name].path for name in names))
                .where(bucket_filter)
                .drop("_bucket")
            )

        if len(version_names) < 2:
            return scan(version_names).drop("_version")
        delta_df = (
            scan(version_names[1:])
            if len(version_names) == 2
            else get_latest_per_key(scan(version_names[1:]), self.keys, ["_version"])
        )
        return self._overlay(scan(version_names[:1]), delta_df).drop("_version")

    def _overlay(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        unchanged_df = equi_join(
            base_df,
            delta_df.select(*self.keys),
            self.keys,
            "left_anti",
            match_nulls=True,
        )
        return unchanged_df.unionByName(delta_df)

    def _write(
        self,
        df: DataFrame,
        version: int,
        kind: str,
        metadata: Mapping | None,
        in_order: bool = False,
    ) -> None:
        version_name = f"{_format_version(version)}-{kind}"
        bucketed_df = df.selectExpr(
            *self.columns, f"{version}L AS _version"
        ).withColumn("_bucket", self.bucket())
        sorted_df = (
            bucketed_df if in_order else bucketed_df.sortWithinPartitions("_bucket")
        )
        with Editions(self.folder).add(version_name) as version_dir:
            sorted_df.write.options(**BUCKETED_WRITE_OPTIONS).parquet(version_dir.path)
            if metadata is not None:
                version_dir.write_text(METADATA_FILE, json.dumps(metadata))
        self._versions[version_name] = version_dir


class ExportTables:
    """Tables partitioned by ``export_date``, where each load overwrites the partitions it covers.

    All tables in a load are updated atomically. A covered export with no rows in the load becomes empty.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def load(
        self, export_dates: Sequence[date], tables: Mapping[str, DataFrame]
    ) -> None:
        """Overwrite the ``export_dates`` partitions with the rows in ``tables``.

        Concurrent writers send rows directly to their export's file. By default Spark would first sort
        them by date and spill many times the output size. A task only falls back to sorting its
        remaining rows once it reaches ``MAX_OPEN_EXPORTS``.
        """
        store = Editions(self.folder)
        with store.add(
            _format_version(_next_version_number(store.published()))
        ) as load_dir:

            def write_table(name: str) -> None:
                tables[name].write.options(**EXPORT_WRITE_OPTIONS).partitionBy(
                    "export_date"
                ).parquet((load_dir / name).path)

            with setting(
                self.folder.spark,
                "spark.sql.maxConcurrentOutputFileWriters",
                MAX_OPEN_EXPORTS,
            ):
                run_concurrently(self.folder.spark, write_table, tables)
            schemas = {name: to_ddl(dict(df.dtypes)) for name, df in tables.items()}
            load_dir.write_text(
                METADATA_FILE,
                json.dumps(
                    {"exports": list(map(str, export_dates)), "tables": schemas}
                ),
            )

    def read(self, name: str) -> DataFrame:
        """Read a table, taking each export from the latest load that covers it."""
        seen_dates: set[str] = set()
        dfs = []
        for load_dir in reversed(Editions(self.folder).published().values()):
            metadata = json.loads(load_dir.read_text(METADATA_FILE))
            unseen_dates = sorted(set(metadata["exports"]) - seen_dates)
            seen_dates.update(unseen_dates)
            if unseen_dates or not dfs:
                schema = StructType.fromDDL(metadata["tables"][name])
                df = self.folder.spark.read.schema(schema).parquet(
                    (load_dir / name).path
                )
                export_dates = map(date.fromisoformat, unseen_dates)
                dfs.append(
                    df.where(col("export_date").isin(*export_dates)).select(
                        *schema.names
                    )
                )
        if not dfs:
            raise FileNotFoundError(f"nothing has been loaded into {self.folder}")
        return union_all(*dfs)


class BatchTables:
    """Streaming output tables, published per micro-batch. Replaying a published batch is a no-op."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def add(self, batch_no: int, write_batch: Callable[[Folder, str], object]) -> None:
        """Call ``write_batch`` with the batch's folder and name, unless the batch is already published."""
        store = Editions(self.folder)
        batch_name = f"batch{batch_no:08d}"
        if not store.has(batch_name):
            with store.add(batch_name) as batch_dir:
                write_batch(batch_dir, batch_name)

    def append(self, df: DataFrame, batch_no: int) -> None:
        """Publish a batch with a single table, ``Rows``, containing ``df`` plus a ``batch_no`` column."""
        self.add(
            batch_no,
            lambda batch_dir, _: batch_dir.write_table(
                "Rows", df.withColumn("batch_no", lit(batch_no))
            ),
        )

    def read(self, name: str = "Rows", schema: str | None = None) -> DataFrame:
        """Read a table across all published batches. ``schema`` is required if there are none yet."""
        paths = [
            (batch_dir / name).path
            for batch_dir in Editions(self.folder).published().values()
        ]
        return self.folder.spark.read.load(paths, "parquet", schema)


def _format_version(version: int) -> str:
    return f"v{version:010d}"


def _number(name: str) -> int:
    return int(name[1:].split("-")[0])


def _next_version_number(version_names: Iterable[str]) -> int:
    return max(map(_number, version_names), default=-1) + 1
