"""Versioned report output: timestamped folders with one edition of named Parquet tables per build."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from supplyplan.editions import Editions
from supplyplan.schemas import InputError
from supplyplan.session import run_concurrently
from supplyplan.settings import Settings
from supplyplan.storage import Folder

log = logging.getLogger(__name__)

FINGERPRINT_FILE = "_origin.txt"

Tables = Mapping[str | tuple[str, ...], DataFrame]


def build_fingerprint(settings: Settings, *revisions: str) -> str:
    """Build a report fingerprint from the settings (including the run time) and input file revisions."""
    return "\n".join([repr(settings), *revisions])


def publish(
    report_folder: Folder, write: Callable[[Folder], object], fingerprint: str
) -> Folder:
    """Return the current edition if its fingerprint matches, or publish and return a new one using ``write``.

    A retry after an interruption skips completed reports, while a later run time or corrected input
    rebuilds the report and logs what changed. Publishing is atomic: readers see either the old
    edition or the new one, even if the run is interrupted.
    """
    store = Editions(report_folder)
    # List editions only once, so that one added by a concurrent run is never mistaken for this run's.
    editions = store.published()
    if editions:
        current_edition = editions[max(editions)]
        stored_fingerprint = current_edition.read_text(FINGERPRINT_FILE)
        if stored_fingerprint == fingerprint:
            log.info("%s is up to date", report_folder)
            return current_edition
        changes = (
            line
            for line in fingerprint.splitlines()
            if line not in stored_fingerprint.splitlines()
        )
        log.info("remaking %s for %s", report_folder, "; ".join(changes))
    edition_number = max(map(int, editions), default=0) + 1
    with store.add(f"{edition_number:06d}") as edition:
        write(edition)
        edition.write_text(FINGERPRINT_FILE, fingerprint)
    log.info("published %s", edition)
    return edition


def is_up_to_date(report_folder: Folder, fingerprint: str) -> bool:
    edition = Editions(report_folder).last()
    return edition is not None and edition.read_text(FINGERPRINT_FILE) == fingerprint


def open_report(spark: SparkSession, location: str) -> Folder:
    """Return a published report's latest edition folder, or ``location`` itself if it points to an edition."""
    report_folder = Folder(spark, location)
    edition = Editions(report_folder).last() or report_folder
    if not (edition / FINGERPRINT_FILE).exists():
        raise InputError(f"no report is published at {report_folder}")
    return edition


def get_previous_edition(edition: Folder) -> Folder | None:
    """Return the edition that precedes ``edition``, or ``None`` if it is the first."""
    earlier_editions = [
        other
        for other in Editions(edition.parent).published().values()
        if other.name < edition.name
    ]
    return earlier_editions[-1] if earlier_editions else None


def write_tables(
    folder: Folder, tables: Tables, scope: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Write tables concurrently and return those keyed by a single name, read back from storage.

    A DataFrame keyed by a tuple of names is split into those tables by ``Folder.write_split``. Rows are
    clustered by the ``scope`` columns so that filters on them can skip unrelated Parquet pages. Each key
    goes to a single file, unless AQE splits it because it is too large for one task.
    """
    written_tables = {}

    def cluster_by_scope(df: DataFrame, *leading_columns: str) -> DataFrame:
        return (
            df.hint("rebalance", *scope).sortWithinPartitions(*leading_columns, *scope)
            if scope
            else df
        )

    def write(name: str | tuple[str, ...]) -> None:
        if isinstance(name, tuple):
            folder.write_split(name, cluster_by_scope(tables[name], "table"))
        else:
            written_tables[name] = folder.write_table(
                name, cluster_by_scope(tables[name])
            )

    run_concurrently(folder.spark, write, tables)
    return written_tables


def publish_tables(
    report_folder: Folder, tables: Callable[[], Tables], fingerprint: str
) -> Folder:
    """Publish independent tables, building them only if the report is missing or stale."""
    return publish(
        report_folder, lambda edition: write_tables(edition, tables()), fingerprint
    )


def cluster_by_range(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Range-partition and sort rows for selective, ordered reads on the leading column.

    Each file holds one sorted range, so a filter on the key can skip other files using Parquet
    statistics. Unlike directory partitioning by key, this avoids both small and oversized files.
    """
    return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
