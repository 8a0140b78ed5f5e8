"""Jobs that validate the weekly planning exports and load them into persistent tables."""

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from supplyplan.operators import dispo, history
from supplyplan.operators.demand import profile_exports
from supplyplan.plans.inputs import Inputs
from supplyplan.sinks.versioned import ExportTables, KeyedTable
from supplyplan.storage import checkpoint, get_output_folder

# Number of exports merged per table version. This bounds the work lost if a run is interrupted.
EXPORTS_PER_LOAD = 8


def dispo_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Store the exports as a long-format table of integer quantities and quarantine unparseable cells.

    Loads ``export_dates`` if given, otherwise all input exports. Other stored exports are preserved.
    """
    inputs = Inputs(spark, data_dir)
    dates = inputs.export_dates if export_dates is None else export_dates
    exports = dispo.filter_exports_by_date(inputs.exports, *dates)
    cleaned_cells = dispo.clean_cells(exports).select(*dispo.CLEAN_COLUMNS)
    export_tables = ExportTables(get_output_folder(spark, output_dir) / "dispo")
    export_tables.load(
        dates, {"clean": cleaned_cells, "rejects": dispo.find_rejected_cells(exports)}
    )
    return export_tables.read("clean")


def dispo_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the export cells that cannot be parsed into a week and a quantity."""
    return dispo.find_rejected_cells(Inputs(spark, data_dir).exports)


def approx_export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate statistics per export and key figure to detect bad exports before reports run."""
    return profile_exports(Inputs(spark, data_dir).exports)


def dispo_plan_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exports_per_load: int = EXPORTS_PER_LOAD,
) -> DataFrame:
    """Upsert each export into a rolling plan, overwriting the weeks it covers and retaining past weeks.

    Reloading a redelivered export also deletes the cells that it no longer contains.
    """
    exports = Inputs(spark, data_dir).exports
    table = KeyedTable(
        get_output_folder(spark, output_dir) / "plan",
        history.PLAN_SCHEMA,
        history.PLAN_KEYS,
    )
    for dates, load_state in _iter_pending_loads(exports, table, exports_per_load):
        entries = history.build_plan_entries(exports, dates, table.bucket())
        is_initial_load = table.next_version() == 0
        if not is_initial_load:
            entries = checkpoint(entries)
            affected_keys = entries.select(*history.PLAN_KEYS)
            if table.note().keys() & set(map(str, dates)):
                affected_keys = affected_keys.union(
                    history.get_keys_for_exports(table.read(), dates)
                )
            entries = history.replace_exports(
                table.matching(affected_keys), entries, dates
            )
        table.upsert(
            entries, table.next_version(), load_state, in_order=is_initial_load
        )
    return history.build_rolling_plan(table.read())


def material_attribute_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exports_per_load: int = EXPORTS_PER_LOAD,
) -> DataFrame:
    """Maintain an SCD Type 2 history of each material's vendor, lead time and buyer."""
    exports = Inputs(spark, data_dir).exports
    folder = get_output_folder(spark, output_dir) / "material_attributes"
    table = KeyedTable(
        folder, history.ATTRIBUTE_HISTORY_SCHEMA, [*history.ENTITY_KEYS, "version_no"]
    )
    for dates, load_state in _iter_pending_loads(exports, table, exports_per_load):
        # An export contains nearly every material, so overwrite the whole table.
        merged = history.merge_attributes(table.read(), exports, dates)
        table.replace(merged, table.next_version(), load_state)
    return table.read().drop("exports")


def _iter_pending_loads(
    exports: DataFrame, table: KeyedTable, batch_size: int
) -> Iterator[tuple[Sequence[date], dict]]:
    """Yield batches of pending export dates, each with the table's load state after that batch.

    An export's fingerprint combines its row count, latest load time and a hash of its file metadata,
    so an export with late-arriving rows or corrections is merged again. This reads no cell values.
    """
    file_hash_sql = "bit_xor(xxhash64(row_id, _metadata.file_size, _metadata.file_modification_time))"
    fingerprint_expr = expr(
        f"concat(count(*), ' rows until ', max(loaded_at), ' in files ', {file_hash_sql})"
    )
    fingerprints = dict(exports.groupBy("export_date").agg(fingerprint_expr).collect())
    load_state = table.note()
    pending_dates = sorted(
        day for day in fingerprints if load_state.get(str(day)) != fingerprints[day]
    )
    for dates in batched(pending_dates, batch_size):
        load_state = load_state | {str(day): fingerprints[day] for day in dates}
        yield dates, load_state
