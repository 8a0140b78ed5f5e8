"""Sheet layouts for each input table in the workbooks that planners submit."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class SheetLayout:
    """The layout of a table's sheet: its required headers and the column names they map to.

    If ``name`` is not set, the first sheet is used. Cells above ``header_row`` or left of
    ``first_column`` are ignored.
    """

    table: str
    headers: Mapping[str, str]
    name: str | None = None
    header_row: int = 1
    first_column: int = 1


# Required headers for each sheet type, as spelled in the workbooks, mapped to column names.
DISPO_HEADERS = {
    "SAP - Product Number Print": "codenumber",
    "Figure": "figure",
    "SAP - Material Description": "material_description",
    "SAP - Material Number (106xxx)": "material_number",
    "SAP - Purchasing Group": "purchasing_group",
    "StratBuyer": "strat_buyer",
    "MRPtype": "mrp_type",
    "SAP - MRP Controller": "mrp_controller",
    "FrameContract": "frame_contract",
    "SAP - Planned Deliv. Time": "planned_deliv_days",
    "Trading Partner Code": "partner_code",
    "SAP - Vendor Name": "vendor_name",
}

MASTER_HEADERS = {
    "GROUP": "group_id",
    "GROUP_DESCRIPTION": "group_description",
    "GROUP_STATUS": "group_status",
    "COMPONENT": "component",
    "COMPONENT_status": "component_status",
    "CODENUMBER": "codenumber",
    "SOI": "soi",
    "SOI_status": "soi_status",
    "USAGE": "usage_qty",
}

LEDGER_HEADERS = {
    "GROUP": "group_id",
    "COMPONENT": "component",
    "SUPPLIER": "supplier",
    "ETD_DATE_WEEK": "etd",
    "QTY": "qty",
    "STATUS": "status",
    "SHIPMENT_ID": "shipment_id",
    "COMMENT": "comment_text",
    "ETA_DATE_WEEK": "eta",
    "IN_SAP": "in_sap",
}

# The grid's first column is the component, regardless of its header.
GRID_HEADERS = {
    "factory\n(destination)": "factory",
    "date": "row_tag",
    "Supplier": "supplier",
}

RATE_HEADERS = {
    "System SubModel": "system_name",
    "System SubModel - Sales Status Code": "system_status",
    "SOI SubModel": "soi_submodel",
    "SOI SubModel - Product Code": "soi",
    "SOI SubModel - Availability list -Comment": "av_comment",
    "SOI SubModel - Sales Text": "soi_description",
    "System SubModel Sales Status Code": "soi_status",
    "Measure": "measure_name",
}

FORECAST_HEADERS = {"Product Code": "soi", "Measure": "measure_name"}

ORDER_HEADERS = {
    "REQUESTOR": "requestor",
    "VENDOR": "vendor",
    "PR_ITEM": "pr_item",
    "REQD_DATE": "reqd_date",
    "ORDER_QTY": "order_qty",
}

VENDOR_HEADERS = {"VENDOR": "vendor", "CODE": "vendor_code"}

# Required sheets for the workbooks in each inbox folder.
LAYOUTS = {
    "dispo": (SheetLayout("dispo_export", DISPO_HEADERS),),
    "groups": (SheetLayout("group_master", MASTER_HEADERS, "groups"),),
    "ledger": (
        SheetLayout("shipment_ledger", LEDGER_HEADERS, "supply_confirmed"),
        SheetLayout("shipment_ledger", LEDGER_HEADERS, "supply_requested"),
    ),
    "grid": (
        SheetLayout(
            "supplier_grid", GRID_HEADERS, "SUPPLY", header_row=3, first_column=5
        ),
    ),
    "rates": (SheetLayout("attach_export", RATE_HEADERS),),
    "forecast": (SheetLayout("soi_forecast", FORECAST_HEADERS),),
    "orders": (
        SheetLayout("po_lines", ORDER_HEADERS, "po_data"),
        SheetLayout("vendor_codes", VENDOR_HEADERS, "vendor_code"),
    ),
}


def get_inbox_folder(table: str) -> str:
    """Return the inbox folder whose workbooks contain the table."""
    return {
        sheet.table: folder for folder, sheets in LAYOUTS.items() for sheet in sheets
    }[table]
