"""Input table schemas, as ordered mappings of column name to Spark type."""

from collections.abc import Mapping

TEXT_CELLS_TYPE = "array<struct<heading:string,val:string>>"
NUMBER_CELLS_TYPE = "array<struct<heading:string,val:double>>"

# Ledger columns that planners fill in manually.
TRACKING_SCHEMA = {
    "status": "string",
    "shipment_id": "string",
    "comment_text": "string",
    "eta": "date",
    "in_sap": "string",
}

LEDGER_LINE_SCHEMA = {
    "kind": "string",
    "group_id": "string",
    "component": "string",
    "supplier": "string",
    "etd": "date",
    "qty": "double",
    **TRACKING_SCHEMA,
}

TABLE_SCHEMAS = {
    "dispo_export": {
        "row_id": "bigint",
        "export_date": "date",
        "loaded_at": "timestamp_ntz",
        "codenumber": "string",
        "figure": "string",
        "material_description": "string",
        "material_number": "string",
        "purchasing_group": "string",
        "strat_buyer": "string",
        "mrp_type": "string",
        "mrp_controller": "string",
        "frame_contract": "string",
        "planned_deliv_days": "int",
        "partner_code": "string",
        "vendor_name": "string",
        "cells": TEXT_CELLS_TYPE,
    },
    "group_master": {
        "row_id": "bigint",
        "group_id": "string",
        "group_description": "string",
        "group_status": "string",
        "component": "string",
        "component_status": "string",
        "codenumber": "string",
        "soi": "string",
        "soi_status": "string",
        "usage_qty": "double",
    },
    "supplier_grid": {
        "row_id": "bigint",
        "grid_date": "date",
        "source_file": "string",
        "component": "string",
        "factory": "string",
        "row_tag": "string",
        "supplier": "string",
        "cells": NUMBER_CELLS_TYPE,
    },
    "shipment_ledger": {"line_id": "bigint", **LEDGER_LINE_SCHEMA},
    "ledger_edits": {
        "edit_id": "bigint",
        "line_id": "bigint",
        "edited_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "is_deleted": "boolean",
        **LEDGER_LINE_SCHEMA,
    },
    "attach_export": {
        "row_id": "bigint",
        "system_name": "string",
        "system_status": "string",
        "soi_submodel": "string",
        "soi": "string",
        "av_comment": "string",
        "soi_description": "string",
        "soi_status": "string",
        "measure_name": "string",
        "cells": NUMBER_CELLS_TYPE,
    },
    "soi_forecast": {
        "row_id": "bigint",
        "soi": "string",
        "measure_name": "string",
        "sales_text": "string",
        "cells": NUMBER_CELLS_TYPE,
    },
    "po_lines": {
        "row_id": "bigint",
        "entered_at": "timestamp_ntz",
        "requestor": "string",
        "vendor": "string",
        "pr_item": "string",
        "reqd_date": "date",
        "order_qty": "bigint",
    },
    "vendor_codes": {"row_id": "bigint", "vendor": "string", "vendor_code": "string"},
    "workbook_inbox": {
        "file_id": "bigint",
        "desk_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
}


class InputError(ValueError):
    """Raised when required input data is missing, before the job writes any output."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
