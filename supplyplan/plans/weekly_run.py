"""Entry points for publishing the weekly reports and rebuilding the supply and allocation reports."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from supplyplan.operators.joins import union_all
from supplyplan.operators.reshape import find_changed_rows
from supplyplan.plans.inputs import Inputs
from supplyplan.plans.reports import ALLOCATION, REPORTS, SUPPLY
from supplyplan.session import run_concurrently
from supplyplan.settings import DEFAULT_SETTINGS, Settings
from supplyplan.sinks.reports import get_previous_edition
from supplyplan.storage import Folder, get_output_folder

log = logging.getLogger(__name__)


class ReportsFailedError(RuntimeError):
    """Raised when the reports in ``errors`` have failed. All other reports have been published."""

    def __init__(self, errors: dict[str, Exception]):
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in sorted(errors.items()))
        )
        self.errors = errors


def weekly_planning_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    reports: Sequence[str] = tuple(REPORTS),
) -> DataFrame:
    """Publish the weekly reports concurrently and return the row count of each published result.

    Each report validates its inputs and is published atomically. A rerun with the same output
    folder, run time and input skips completed reports and retries the rest.
    """
    validate_report_names(reports)
    inputs = Inputs(spark, data_dir, settings)
    output_folder = get_output_folder(spark, output_dir)
    editions = publish_reports_concurrently(
        spark, reports, lambda name: REPORTS[name].publish(inputs, output_folder.path)
    )
    row_counts = (
        edition.read_table(*table_names).selectExpr(
            f"'{result_name}' AS table_name",
            f"'{report_name}' AS report",
            f"'{settings.minute_stamp}' AS run_stamp",
            "count(*) AS row_count",
        )
        for report_name, edition in editions.items()
        for result_name, table_names in REPORTS[report_name].results.items()
    )
    return union_all(*row_counts)


def remake_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Republish the current week's ledger and today's allocation, and return the changed rows.

    Each report is compared with its previous edition, so a rerun returns the same diff.
    """
    inputs = Inputs(spark, data_dir, settings)
    editions = publish_reports_concurrently(
        spark,
        ["supply", "allocation"],
        lambda name: REPORTS[name].publish(inputs, output_dir),
    )

    def read_shipments(edition: Folder) -> DataFrame:
        columns = [
            "group_id",
            "component",
            "supplier",
            "etd AS plan_date",
            "bigint(NULL) AS stock",
            "qty",
        ]
        return SUPPLY.read(edition, "supply_ledger").selectExpr(
            "'supply_' || kind AS table_name", *columns
        )

    def read_demand(edition: Folder) -> DataFrame:
        columns = [
            "component",
            "week_start AS plan_date",
            "stock",
            "double(gross_demand) AS qty",
        ]
        return ALLOCATION.read(edition, "allocation").selectExpr(
            "'allocation' AS table_name", *columns
        )

    def diff_with_previous(
        read_rows: Callable[[Folder], DataFrame], edition: Folder
    ) -> DataFrame:
        previous_edition = get_previous_edition(edition)
        current_df = read_rows(edition)
        return find_changed_rows(
            read_rows(previous_edition) if previous_edition else current_df.limit(0),
            current_df,
        )

    return union_all(
        diff_with_previous(read_shipments, editions["supply"]),
        diff_with_previous(read_demand, editions["allocation"]),
    )


def validate_report_names(names: Sequence[str]) -> None:
    unknown = sorted(set(names) - set(REPORTS))
    if unknown or not names:
        raise ValueError(f"reports must be among {', '.join(REPORTS)}, not {unknown}")


def publish_reports_concurrently(
    spark: SparkSession, names: Sequence[str], publish: Callable[[str], Folder]
) -> dict[str, Folder]:
    """Publish reports concurrently and return their editions. A failed report does not stop the others."""
    editions, errors = {}, {}

    def try_publish(name: str) -> None:
        try:
            editions[name] = publish(name)
        except Exception as error:
            log.exception("report %s failed", name)
            errors[name] = error

    run_concurrently(spark, try_publish, dict.fromkeys(names))
    if errors:
        raise ReportsFailedError(errors)
    return editions
