"""Definitions of the seven weekly reports: their validations, output tables and folder names.

A report writes the parsed export to one table, then reads it back to derive its other tables.
"""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from operator import call

from pyspark.sql import DataFrame

from supplyplan.operators import (
    allocation,
    attach_rates,
    balances,
    dos,
    orders,
    overview,
    sheets,
    supply,
)
from supplyplan.operators.ledger import label_lines
from supplyplan.operators.reshape import collect_distinct_dates, pivot_weeks
from supplyplan.plans.inputs import Inputs
from supplyplan.schemas import LEDGER_LINE_SCHEMA, InputError
from supplyplan.session import run_concurrently
from supplyplan.settings import Settings
from supplyplan.sinks.reports import Tables, cluster_by_range, publish, write_tables
from supplyplan.sinks.vendor_files import build_file_index, write_vendor_files
from supplyplan.storage import Folder, checkpoint, get_output_folder

log = logging.getLogger(__name__)

# Maximum number of vendors without a code to list in a message. The full list is written to a table.
MAX_VENDORS_IN_MESSAGE = 10

# Output tables for each line kind in a new ledger and in the balance report.
LEDGER_TABLES = ("supply_confirmed", "supply_requested")
SUPPLY_TABLES = ("Supply_confirmed", "Supply_requested", "Supply_other")


@dataclass(frozen=True)
class Report:
    """A report definition: a folder name template formatted with the settings, input tables and a writer.

    ``results`` maps each result name to the tables that store its rows.
    """

    folder_name: str
    reads: Sequence[str]
    write: Callable[[Inputs, Folder], None]
    results: Mapping[str, Sequence[str]]

    def folder(self, output: Folder, settings: Settings) -> Folder:
        return output / self.folder_name.format(settings)

    def publish(self, inputs: Inputs, output_dir: str | None = None) -> Folder:
        """Publish the report unless it is up to date, and return the folder of its current version."""
        folder = self.folder(
            get_output_folder(inputs.spark, output_dir), inputs.settings
        )
        return publish(
            folder, lambda draft: self.write(inputs, draft), inputs.origin(*self.reads)
        )

    def read(self, version_folder: Folder, result_name: str) -> DataFrame:
        """Read the named result from a published version of the report."""
        return version_folder.read_table(*self.results[result_name])


def write_orders(
    draft: Folder,
    coded: DataFrame,
    settings: Settings,
    scope: Sequence[str] = (),
    placed_on: str | None = None,
    stamp: str | None = None,
) -> None:
    """Write the orders, quarantine the lines without a vendor code, then write the upload files.

    ``placed_on`` (the order date column) and ``stamp`` default to the run's date and timestamp.
    In strict mode, a line without a vendor code raises ``InputError`` instead of being quarantined.
    """
    coded = checkpoint(coded)
    stamp = stamp or settings.minute_stamp
    vendors_missing_code = orders.find_vendors_missing_code(coded, scope)
    if settings.orders.strict:
        _fail_on_missing_vendor_codes(vendors_missing_code, draft.parent.parent)
    lines = orders.build_upload_lines(
        coded, settings.orders, placed_on or f"DATE'{settings.today}'", scope
    )
    written_tables = write_tables(
        draft,
        {
            "Orders": lines,
            "Files": build_file_index(lines, stamp, scope),
            "Vendors_without_code": vendors_missing_code,
            "Quarantine": orders.filter_lines_missing_code(coded),
        },
        scope,
    )
    if vendor_sample := _format_vendor_sample(written_tables["Vendors_without_code"]):
        log.warning(
            "lines are quarantined for vendors without a code, such as %s",
            vendor_sample,
        )
    write_vendor_files(written_tables["Orders"], draft / "uploads", stamp, scope)


def _fail_on_missing_vendor_codes(vendors: DataFrame, output: Folder) -> None:
    """If ``vendors`` is not empty, write it to the output folder and raise ``InputError``."""
    if vendor_sample := _format_vendor_sample(vendors):
        table = f"Vendors_without_code_{uuid.uuid4().hex[:8]}"
        output.write_table(table, vendors)
        raise InputError(
            f"vendors have no code: {vendor_sample}; all are listed in {output / table}"
        )


def _format_vendor_sample(vendors: DataFrame) -> str:
    return ", ".join(
        repr(row.vendor)
        for row in vendors.orderBy("vendor").take(MAX_VENDORS_IN_MESSAGE)
    )


def _with_target_table(lines: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Add a ``table`` column routing confirmed lines to the first table, requested to the second, others to the last."""
    cases = f"WHEN 'confirmed' THEN '{tables[0]}' WHEN 'requested' THEN '{tables[1]}' ELSE '{tables[-1]}'"
    return lines.selectExpr("*", f"CASE kind {cases} END AS `table`")


def _write_cells_and_tables(
    inputs: Inputs,
    draft: Folder,
    name: str,
    cells: DataFrame,
    derive_tables: Callable[[DataFrame], Tables],
    independent_tables: Tables,
) -> None:
    """Write the export cells followed by their derived tables, concurrently with the independent tables."""

    def write_cells_and_derived_tables() -> None:
        written_cells = write_tables(draft, {name: cells}, inputs.scope)[name]
        if written_cells.isEmpty():
            log.warning(
                "there is no export of %s, so all stock and demand count as 0",
                inputs.settings.monday,
            )
        write_tables(draft, derive_tables(written_cells), inputs.scope)

    run_concurrently(
        draft.spark,
        call,
        (
            write_cells_and_derived_tables,
            lambda: write_tables(draft, independent_tables, inputs.scope),
        ),
    )


def _write_supply_report(inputs: Inputs, draft: Folder) -> None:
    scope = inputs.scope
    lines = supply.build_new_ledger_lines(
        inputs.grid, inputs.master, inputs.settings, scope
    )
    inputs.require_grid_week()
    ledger = _with_target_table(
        lines.select(*scope, "row_id", "source_file", *LEDGER_LINE_SCHEMA),
        LEDGER_TABLES,
    )
    write_tables(
        draft,
        {LEDGER_TABLES: ledger, "INFO": supply.source_files(inputs.grid, scope)},
        scope,
    )


def _write_balances_report(inputs: Inputs, draft: Folder) -> None:
    master = inputs.master
    ledger = inputs.ledger
    settings = inputs.settings
    scope = inputs.scope

    def derive_tables(cells: DataFrame) -> Tables:
        flows = checkpoint(
            balances.weekly_flows_from_cells(
                cells, master, ledger, settings.horizon, scope
            )
        )
        report = balances.build_balance_report(flows, master, settings, scope)
        return {
            "Groups_balances": report,
            "Groups_balances_wide": balances.pivot_balances(
                report, settings.horizon, scope
            ),
            "SAP_supply": balances.scheduled_receipts_from_cells(cells, scope),
        }

    independent_tables = {
        SUPPLY_TABLES: _with_target_table(
            label_lines(ledger, master, scope), SUPPLY_TABLES
        ),
        "Groups": master,
    }
    cells = balances.cells_with_groups(inputs.export, master, scope)
    _write_cells_and_tables(
        inputs, draft, "All_data", cells, derive_tables, independent_tables
    )


def _write_overview_report(inputs: Inputs, draft: Folder) -> None:
    """Write the overview tables clustered by group, then the group index and the distinct weeks."""
    export = inputs.export
    master = inputs.master
    ledger = inputs.ledger
    scope = inputs.scope
    group_keys = [*scope, "group_id"]

    def write_bom() -> DataFrame:
        bom = overview.build_bill_of_materials(master, scope)
        return draft.write_table(
            "Bom",
            cluster_by_range(
                bom,
                *group_keys,
                *overview.MATRIX_ROW_KEYS,
                *overview.MATRIX_COLUMN_KEYS,
            ),
        )

    def write_figures() -> DataFrame:
        lines = overview.figure_lines(export, master, scope).sortWithinPartitions(
            *group_keys, "line_no"
        )
        return draft.write_table("Dispo_data", overview.unpivot_figure_lines(lines))

    def write_supply() -> DataFrame:
        shipments = overview.get_group_supply(ledger, master, scope)
        return draft.write_table(
            "Supply", cluster_by_range(shipments, *group_keys, "line_id", "codenumber")
        )

    written_tables = run_concurrently(
        draft.spark, call, (write_bom, write_figures, write_supply)
    )
    tables_to_count = dict(
        zip(("bom_rows", "dispo_rows", "supply_rows"), written_tables)
    )
    weeks = tables_to_count["dispo_rows"].select(*scope, "week_start").distinct()
    write_tables(
        draft,
        {
            "Groups": overview.build_index_with_counts(master, tables_to_count, scope),
            "Weeks": weeks,
        },
        scope,
    )


def _write_allocation_report(inputs: Inputs, draft: Folder) -> None:
    scope = inputs.scope

    def derive_tables(cells: DataFrame) -> Tables:
        demand = allocation.component_demand(cells, scope)
        stock = allocation.component_stock(cells, inputs.settings.monday, scope)
        demand, stock = run_concurrently(draft.spark, checkpoint, (demand, stock))
        wide_demand = pivot_weeks(
            demand,
            [*scope, "component"],
            "gross_demand",
            collect_distinct_dates(demand, "week_start"),
        )
        demand_tables = {"Allocation": demand, "Sheet1": wide_demand}
        return {
            name: allocation.join_demand_with_stock(df, stock, scope)
            for name, df in demand_tables.items()
        }

    cells = allocation.component_cells(inputs.export, inputs.master, scope)
    _write_cells_and_tables(
        inputs,
        draft,
        "Raw_dispoview",
        cells,
        derive_tables,
        {"Raw_groups": inputs.master},
    )


def _write_forecast_check_report(inputs: Inputs, draft: Folder) -> None:
    rates, scope = inputs.rates, inputs.scope
    inputs.require_rate_months()

    def write_forecast_check() -> None:
        checked_rates = attach_rates.check_forecast(rates, inputs.settings.month, scope)
        sort_keys = [*scope, "system_key", "soi", "row_id", "override_row_id"]
        draft.write_table("Forecast_check", cluster_by_range(checked_rates, *sort_keys))

    def write_systems_and_rates() -> None:
        systems = attach_rates.index_systems(rates, scope)
        write_tables(
            draft,
            {
                "Systems": systems,
                "All_forecast": attach_rates.clean_rates(rates, scope),
            },
            scope,
        )

    run_concurrently(draft.spark, call, (write_forecast_check, write_systems_and_rates))


def _write_dos_report(inputs: Inputs, draft: Folder) -> None:
    """Write the DoS tables. Month headers can differ between desks, so per-desk rows keep months as an array."""
    forecast = inputs.forecast
    master = inputs.master
    scope = inputs.scope
    averages = dos.averages_by_group(forecast, master, scope)
    tables = {
        "DoS_groups": dos.compute_group_demand(forecast, master, scope),
        "DoS_SOI": averages if scope else sheets.pivot_months(averages, forecast),
        "Raw_forecast": forecast,
    }
    write_tables(draft, tables, scope)


def _write_orders_report(inputs: Inputs, draft: Folder) -> None:
    lines_with_codes = orders.with_vendor_codes(
        inputs.order_lines, inputs.vendor_codes, inputs.scope
    )
    write_orders(draft, lines_with_codes, inputs.settings, inputs.scope)


SUPPLY = Report(
    "new_Components_supply_{0.week_stamp}",
    ["supplier_grid", "group_master"],
    _write_supply_report,
    {"supply_ledger": LEDGER_TABLES},
)
BALANCES = Report(
    "Report_groups_dispoview_{0.minute_stamp}",
    ["dispo_export", "group_master", "shipment_ledger"],
    _write_balances_report,
    {
        "group_balances": ["Groups_balances"],
        "scheduled_receipts": ["SAP_supply"],
        "balance_supply_sheets": SUPPLY_TABLES,
    },
)
OVERVIEW = Report(
    "Report_groups_overview_{0.minute_stamp}",
    ["dispo_export", "group_master", "shipment_ledger"],
    _write_overview_report,
    {
        "group_overview": ["Groups"],
        "overview_bom": ["Bom"],
        "overview_dispo": ["Dispo_data"],
        "overview_supply": ["Supply"],
    },
)
ALLOCATION = Report(
    "EMS_forecast_{0.day_stamp}",
    ["dispo_export", "group_master"],
    _write_allocation_report,
    {"allocation": ["Allocation"]},
)
FORECAST_CHECK = Report(
    "Report_forecast_check_{0.minute_stamp}",
    ["attach_export"],
    _write_forecast_check_report,
    {"forecast_check": ["Forecast_check"], "system_index": ["Systems"]},
)
DOS = Report(
    "Report_DoS_{0.minute_stamp}",
    ["soi_forecast", "group_master"],
    _write_dos_report,
    {"dos_soi": ["DoS_SOI"], "dos_groups": ["DoS_groups"]},
)
ORDERS = Report(
    "Purchase_orders_{0.minute_stamp}",
    ["po_lines", "vendor_codes"],
    _write_orders_report,
    {"purchase_orders": ["Orders"]},
)

REPORTS = {
    "supply": SUPPLY,
    "balances": BALANCES,
    "overview": OVERVIEW,
    "allocation": ALLOCATION,
    "forecast_check": FORECAST_CHECK,
    "dos": DOS,
    "orders": ORDERS,
}
