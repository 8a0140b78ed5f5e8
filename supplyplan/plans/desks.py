"""Build the weekly reports for all desks directly from each desk's current workbooks.

``desk_id`` is an additional key in the standard reports, which isolates desks without looping over
them. Each report contains its standard tables and also lists any invalid files, missing inputs and
unparseable export cells.
"""

from collections.abc import Callable, Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from supplyplan.operators.dispo import find_rejected_cells
from supplyplan.operators.joins import equi_join, union_all
from supplyplan.operators.transfers import compute_desk_positions, plan_transfers
from supplyplan.plans.inputs import Inputs
from supplyplan.plans.reports import BALANCES, LEDGER_TABLES, REPORTS, Report
from supplyplan.plans.weekly_run import (
    validate_report_names,
    publish_reports_concurrently,
)
from supplyplan.plans.workbooks import publish_from_inbox
from supplyplan.schemas import LEDGER_LINE_SCHEMA, TRACKING_SCHEMA
from supplyplan.session import run_concurrently
from supplyplan.settings import DEFAULT_SETTINGS, Settings
from supplyplan.sinks.reports import (
    Tables,
    is_up_to_date,
    build_fingerprint,
    publish,
    write_tables,
)
from supplyplan.sources.intake import CurrentFiles, DeskTables
from supplyplan.sources.layouts import get_inbox_folder
from supplyplan.sources.workbooks import get_inbox_revision, read_inbox
from supplyplan.storage import Folder, checkpoint, get_output_folder

# Additional results of the per-desk reports, mapped to the tables that store them.
ADDITIONAL_RESULTS = {
    "balances": {
        "All_data": ["All_data"],
        "Groups": ["Groups"],
        "dispo_rejects": ["Unreadable_cells"],
    },
    "forecast_check": {"attach_rates_clean": ["All_forecast"]},
    "dos": {"Raw_forecast": ["Raw_forecast"]},
}


class DeskInputs(Inputs):
    """Input tables for all desks. A workbook's periods are validated before it becomes current."""

    scope = ("desk_id",)
    checks_periods = False

    def __init__(self, spark: SparkSession, data_dir: str, tables: DeskTables):
        super().__init__(spark, data_dir, tables.settings)
        self.tables = tables

    def read(self, table: str) -> DataFrame:
        return self.tables.read(table)


def desk_planning_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    reports: Sequence[str] = tuple(REPORTS),
) -> DataFrame:
    """Publish every desk's weekly reports from its workbooks and return row counts per desk and result.

    A desk without a valid workbook for a report gets the status ``missing_input`` for that report.
    """
    validate_report_names(reports)
    published = publish_reports_concurrently(
        spark, reports, _make_publisher(spark, data_dir, output_dir, settings, reports)
    )
    desks = read_inbox(spark, data_dir).select("desk_id").distinct()
    entries = []
    for report, folder in published.items():
        results = {**REPORTS[report].results, **ADDITIONAL_RESULTS.get(report, {})}
        keys = ["desk_id", f"'{report}' AS report"]
        table_name_expr = (
            f"explode(array({', '.join(map(repr, results))})) AS table_name"
        )
        entries.append(desks.selectExpr(*keys, table_name_expr))
        entries.append(
            folder.read_table("Missing_inputs").selectExpr(
                *keys, table_name_expr, "1 AS missing"
            )
        )
        for result, tables in results.items():
            entries.append(
                folder.read_table(*tables).selectExpr(
                    *keys, f"'{result}' AS table_name", "1 AS found"
                )
            )
    by_table = union_all(*entries).groupBy("desk_id", "table_name", "report")
    return by_table.agg(
        expr("IF(count(missing) > 0, 'missing_input', 'published') AS status"),
        expr("IF(count(missing) > 0, NULL, count(found)) AS row_count"),
    )


def desk_group_balances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish every desk's balance report from its export, master and ledger workbooks."""
    return _publish_single_report(
        spark, data_dir, output_dir, settings, "balances"
    ).read_table("Groups_balances")


def desk_supply_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish every desk's new shipment ledger from its supplier and master workbooks."""
    lines = _publish_single_report(
        spark, data_dir, output_dir, settings, "supply"
    ).read_table(*LEDGER_TABLES)
    return lines.selectExpr(
        "desk_id", "source_file", "row_id AS row_no", *LEDGER_LINE_SCHEMA
    ).drop(*TRACKING_SCHEMA)


def desk_forecast_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish every desk's attach-rate check from its export workbook."""
    checked_rates = _publish_single_report(
        spark, data_dir, output_dir, settings, "forecast_check"
    ).read_table("Forecast_check")
    return checked_rates.withColumnsRenamed(
        {"row_id": "row_no", "override_row_id": "override_row_no"}
    )


def desk_dos_groups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish every desk's five-month group demand from its forecast and master workbooks."""
    return _publish_single_report(
        spark, data_dir, output_dir, settings, "dos"
    ).read_table("DoS_groups")


def desk_purchase_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write every desk's upload files, one per vendor, from its order template workbook."""
    folder = _publish_single_report(spark, data_dir, output_dir, settings, "orders")
    return folder.read_table("Orders").withColumnRenamed("row_id", "row_no")


def desk_allocation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish every desk's stock and gross demand per component from its export and master."""
    return _publish_single_report(
        spark, data_dir, output_dir, settings, "allocation"
    ).read_table("Allocation")


def desk_group_overview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish every desk's group overview from its workbooks and return each desk's group index."""
    return _publish_single_report(
        spark, data_dir, output_dir, settings, "overview"
    ).read_table("Groups")


def desk_stock_transfers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish transfers that cover each desk's shortages with other desks' surplus stock of the same group."""
    folders = _get_inbox_folders(BALANCES)

    def build_tables(inbox: DataFrame) -> Tables:
        desk_tables = DeskTables(
            CurrentFiles(
                inbox, folders, settings, _get_header_store(spark, output_dir)
            ),
            folders,
        )
        series = DeskInputs(spark, data_dir, desk_tables).series(settings.horizon)
        positions = checkpoint(compute_desk_positions(series, settings.alert_horizon))
        return {
            "Transfers": plan_transfers(positions),
            "Positions": positions,
            "Faulty_files": desk_tables.faulty_files,
            "Missing_inputs": desk_tables.missing_inputs,
        }

    report_folder = (
        get_output_folder(spark, output_dir)
        / "desks"
        / f"Stock_transfers_{settings.minute_stamp}"
    )
    return publish_from_inbox(
        data_dir, report_folder, build_tables, settings
    ).read_table("Transfers")


def _publish_single_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: Settings,
    name: str,
) -> Folder:
    return _make_publisher(spark, data_dir, output_dir, settings, [name])(name)


def _make_publisher(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: Settings,
    report_names: Sequence[str],
) -> Callable[[str], Folder]:
    """Build a function that publishes a report by name under ``desks/`` and returns its version folder.

    Workbooks are parsed once for all reports. Parsing is skipped for reports that are up to date.
    """
    output = get_output_folder(spark, output_dir) / "desks"
    fingerprint = build_fingerprint(settings, get_inbox_revision(spark, data_dir))
    folders = {name: REPORTS[name].folder(output, settings) for name in report_names}
    stale_reports = [
        REPORTS[name]
        for name in report_names
        if not is_up_to_date(folders[name], fingerprint)
    ]
    header_store = _get_header_store(spark, output_dir)
    files = (
        CurrentFiles(
            read_inbox(spark, data_dir),
            _get_inbox_folders(*stale_reports),
            settings,
            header_store,
        )
        if stale_reports
        else None
    )

    def write_report(report: Report, draft: Folder) -> None:
        tables = DeskTables(files, _get_inbox_folders(report))
        inputs = DeskInputs(spark, data_dir, tables)
        quality_tables = {
            "Faulty_files": tables.faulty_files,
            "Missing_inputs": tables.missing_inputs,
        }
        if "dispo_export" in report.reads:
            rejected_cells = find_rejected_cells(inputs.export, inputs.scope)
            quality_tables["Unreadable_cells"] = equi_join(
                rejected_cells, tables.source_files("dispo"), inputs.scope
            )
        writers = (
            lambda: report.write(inputs, draft),
            lambda: write_tables(draft, quality_tables, inputs.scope),
        )
        run_concurrently(spark, call, writers)

    return lambda name: publish(
        folders[name], partial(write_report, REPORTS[name]), fingerprint
    )


def _get_header_store(spark: SparkSession, output_dir: str | None) -> Folder | None:
    """Return the workbook header cache shared by runs with this ``output_dir``, or None if unset, as no run could reuse it."""
    return (
        None if output_dir is None else Folder(spark, output_dir) / "desks" / "_headers"
    )


def _get_inbox_folders(*reports: Report) -> list[str]:
    return sorted(
        {get_inbox_folder(table) for report in reports for table in report.reads}
    )
