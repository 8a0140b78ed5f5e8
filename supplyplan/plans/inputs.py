"""Input tables for a run, lazily loaded and validated on first access."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from supplyplan.operators.attach_rates import require_months, select_system_rows
from supplyplan.operators.balances import forecast_series
from supplyplan.operators.dispo import filter_exports_by_date, relabel_weeks_by_position
from supplyplan.operators.reshape import collect_distinct_dates
from supplyplan.operators.shortages import short_groups
from supplyplan.operators.supply import filter_by_grid_dates, validate_current_week
from supplyplan.schemas import InputError
from supplyplan.settings import DEFAULT_SETTINGS, Horizon, Settings
from supplyplan.sinks.reports import build_fingerprint
from supplyplan.sources.tables import read_table, get_table_revision


def _table(name: str) -> cached_property:
    return cached_property(lambda inputs: inputs.read(name))


class Inputs:
    """The input tables in a data directory, with views filtered to the run's week."""

    # Additional key columns shared by all tables. Rows with different values are processed separately.
    scope: Sequence[str] = ()
    checks_periods = True

    exports = _table("dispo_export")
    master = _table("group_master")
    grids = _table("supplier_grid")
    ledger = _table("shipment_ledger")
    edits = _table("ledger_edits")
    rate_export = _table("attach_export")
    forecast = _table("soi_forecast")
    order_lines = _table("po_lines")
    vendor_codes = _table("vendor_codes")

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self._revisions: dict[str, str] = {}

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def origin(self, *tables: str) -> str:
        """Return a fingerprint of the settings and table revisions. Call this before reading the tables.

        Each table's first revision is cached for the whole run. A late-arriving file can therefore only
        trigger a rebuild on the next run, and is never mistaken for one the report already includes.
        """
        for table in set(tables) - set(self._revisions):
            self._revisions.setdefault(
                table, get_table_revision(self.spark, self.data_dir, table)
            )
        return build_fingerprint(
            self.settings, *(self._revisions[table] for table in tables)
        )

    @cached_property
    def export(self) -> DataFrame:
        """This week's planning export."""
        export = filter_exports_by_date(self.exports, self.settings.monday)
        first_week = self.settings.first_export_week
        if self.checks_periods and self.settings.require_export and export.isEmpty():
            raise InputError(
                f"dispo_export lacks the current week: {self.settings.monday}"
            )
        return (
            export
            if first_week is None
            else relabel_weeks_by_position(export, first_week)
        )

    @cached_property
    def export_dates(self) -> list[date]:
        return collect_distinct_dates(self.exports, "export_date")

    @cached_property
    def grid(self) -> DataFrame:
        """This week's snapshot of the supplier grid."""
        return filter_by_grid_dates(self.grids, self.settings.monday)

    @cached_property
    def rates(self) -> DataFrame:
        """The attach-rate rows of the planned systems."""
        return select_system_rows(self.rate_export, self.settings.system_key_length)

    def require_grid_week(self) -> None:
        if self.checks_periods:
            validate_current_week(self.grid, self.settings.monday)

    def require_rate_months(self) -> None:
        if self.checks_periods:
            require_months(self.rate_export, self.settings.month)

    def series(self, horizon: Horizon) -> DataFrame:
        """Return each group's projected weekly balance from forecast demand and confirmed supply."""
        return forecast_series(
            self.export, self.master, self.ledger, horizon, self.scope
        )

    def short_groups(self) -> DataFrame:
        """Return the groups whose balance in ``series`` goes negative within the alert horizon."""
        return short_groups(self.series(self.settings.alert_horizon))
