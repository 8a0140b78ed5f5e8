"""Generate small random test tables with a high rate of edge cases and malformed values.

Keys are drawn from short lists to produce collisions, duplicates and variants that differ only in
case or whitespace. Keys are skewed: the first in each list accounts for about a third of the rows.
"""

import random
from datetime import date, datetime, timedelta

from supplyplan.settings import DEFAULT_SETTINGS, get_week_start
from tests.support.tables import build_month_cells, month_heading, build_week_cells

NAN = float("nan")
MONDAY = DEFAULT_SETTINGS.monday

# The last two values sort differently by code point than by UTF-16 code unit.
GROUPS = ["G1", "G2", "G3", "G4", "G5", "G6", "g1", "G2 ", "", None, "￮", "\U0001f600"]
MATERIALS = [*(f"N{number}" for number in range(1, 19)), "n1", "N2 ", "", None]
COMPONENTS = ["C-11", "C-12", "C-112", "c-11", "D-7", "Ž-1", "X", "", None]
MISSPELT_COMPONENTS = [
    "C-1",
    "C-111",
    "c -12",
    "C-13",
    "ž-1",
    "Z-1",
    "C-21 ",
    "D7-",
    " ",
    "unknown",
]
ITEMS = [*(f"S{number}" for number in range(1, 10)), "s1", None]
VENDORS = [
    "Acme",
    "acme",
    'Works "East"',
    "Drives A/S",
    "Drives A_S",
    "電子",
    "Line\nBreak",
    "",
    None,
]
STATUSES = [
    None,
    "",
    "Shipped",
    "Shipped",
    "Open_WH",
    "Delivered",
    "Delivered",
    "Other",
    "shipped",
    " ",
]
TEXTS = [None, "plain", 'say " "\nthen, go', "\r\n", " padded ", "\\", "待ち"]
LIFECYCLE_STATUSES = ["Active", "Active", "EOL", None]
SYSTEMS = [
    "Box 1",
    "Box_1",
    "Box CS2",
    "Box cs",
    "BoxCS",
    "é" * 31 + "a",
    "é" * 31 + "b",
    None,
]
FIGURES = ["Stock", "NetForecast", "CustOrders RDD", "CustOrders CDD", "Supply LP"]
EDGE_CASE_FIGURES = ["'NetForecast", "stock", "Safety Stock", None]
EDGE_CASE_VALUES = [
    "",
    " ",
    "'",
    "1'200",
    "-3.75",
    "+7",
    " 15 ",
    "-0.5",
    "007",
    "1,200",
    "1e3",
    "n/a",
    "5\n",
    "\t5",
]
EDGE_CASE_VALUES += ["5.", ".5", "-", "1234567890123", "٣"]
EDGE_CASE_WEEKS = [
    None,
    "Total",
    "W53.2020",
    "W53.2024",
    "W01.2025",
    "W0.2024",
    "w42.2024",
    "W42.2024\n",
]
EDGE_CASE_WEEKS += ["W42.2024", "W43.2024", "W30.2025"]
EDGE_CASE_MONTHS = [
    None,
    "Total",
    "[",
    *map(month_heading, ["Sep-FY24", "Oct-FY24", "oct-FY24", "Oct-FY024"]),
]
EDGE_CASE_MONTHS += map(month_heading, ["Jan-FY5", "Jan-FY05"])
EDGE_CASE_DAYS = [
    None,
    "Total",
    "2024-10-16",
    "2025-02-30",
    "2024-11-4",
    "2024-10-21",
    "2024-10-21 ",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table except the workbook inbox."""
    generator = RowGenerator(seed)
    table_specs = {
        "dispo_export": (generator.export_row, 330),
        "group_master": (generator.master_row, 45),
        "supplier_grid": (generator.grid_row, 90),
        "attach_export": (generator.rate_row, 170),
        "soi_forecast": (generator.forecast_row, 30),
        "po_lines": (generator.order_line, 90),
        "vendor_codes": (generator.vendor_code, 14),
    }
    tables = {
        table: generator.table(make_row, count, "row_id")
        for table, (make_row, count) in table_specs.items()
    }
    edits = generator.table(generator.edit, 160, "edit_id")
    return {
        **tables,
        "shipment_ledger": generator.table(generator.ledger_line, 260, "line_id"),
        "ledger_edits": edits + generator.sample(edits, 20),
    }


class RowGenerator(random.Random):
    def table(self, make_row, count: int, id_column: str) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        rows += self.sample(rows, count // 8)
        ids = self.sample(range(2 * len(rows)), len(rows))
        return [{**row, id_column: row_id} for row, row_id in zip(rows, ids)]

    def key(self, keys: list):
        return keys[0] if self.random() < 0.3 else self.choice(keys)

    def seldom(self, edge_cases: list, default, probability: float = 0.1):
        return self.choice(edge_cases) if self.random() < probability else default

    def day(self, min_offset: int, max_offset: int):
        return self.seldom(
            [None], MONDAY + timedelta(self.randint(min_offset, max_offset))
        )

    def quantity(self):
        return self.seldom(
            [None, NAN, 0.0, -20.0, 0.5], float(self.randint(1, 300)), 0.25
        )

    def damaged(self, cells: list[tuple], edge_case_headings: list):
        cells = [
            (self.seldom(edge_case_headings, heading, 0.05), value)
            for heading, value in cells
        ]
        null_cells = [(heading, None) for heading, _ in cells]
        return self.seldom(
            [None, [], cells[:3], cells[::-1], null_cells, [None, *cells]], cells, 0.2
        )

    def export_row(self) -> dict:
        export_date = MONDAY - timedelta(self.choice([0, 0, 0, 7, 7, 21, 26]))
        values = (
            self.seldom(EDGE_CASE_VALUES, self.choice([None, 0, self.randint(-5, 30)]))
            for _ in range(25)
        )
        cells = build_week_cells(
            self.randint(-50, 400), *values, first=get_week_start(export_date)
        )
        keys = {
            "codenumber": self.seldom(["'N3", "N99", "'"], self.key(MATERIALS)),
            "figure": self.seldom(EDGE_CASE_FIGURES, self.key(FIGURES)),
        }
        return {
            **self.seldom([{}], keys, 0.05),
            "export_date": export_date,
            "frame_contract": self.choice(["F1", "F2", None]),
            "purchasing_group": self.choice(["P1", "P2", None]),
            "strat_buyer": self.seldom([None], "buyer"),
            "planned_deliv_days": self.seldom([None, None, 0, 70], 28, 0.3),
            "vendor_name": self.seldom(VENDORS, "Acme", 0.2),
            "cells": self.damaged(cells, EDGE_CASE_WEEKS),
        }

    def master_row(self) -> dict:
        return {
            "group_id": self.key(GROUPS),
            "group_description": self.seldom([None, "other"], "parts", 0.2),
            "group_status": self.choice(LIFECYCLE_STATUSES),
            "component": self.key(COMPONENTS),
            "component_status": self.choice(LIFECYCLE_STATUSES),
            "codenumber": self.choice(MATERIALS),
            "soi": self.key(ITEMS),
            "soi_status": self.choice(LIFECYCLE_STATUSES),
            "usage_qty": self.choice([1.0, 1.0, 2.0, 0.5, 0.0, -1.0, None, NAN]),
        }

    def grid_row(self) -> dict:
        grid_date = MONDAY - timedelta(self.choice([0, 0, 7, 7, 14]))
        weeks = (grid_date + timedelta(weeks=week) for week in range(-2, 29))
        cells = [(str(day), self.seldom([None], self.quantity(), 0.7)) for day in weeks]
        tags = [
            "Commit: C",
            "Request:B",
            "Request:B",
            "Agreed: C/:B",
            "Commit:C",
            "commit: c",
            None,
        ]
        return {
            "grid_date": grid_date,
            "source_file": self.choice(["a.xlsx", "b.xlsx"]),
            "component": self.seldom(MISSPELT_COMPONENTS, self.key(COMPONENTS), 0.3),
            "factory": self.seldom(["DE", "cz", None], "CZ", 0.2),
            "row_tag": self.key(tags),
            "supplier": self.choice(["Acme", None]),
            "cells": self.damaged(cells, EDGE_CASE_DAYS),
        }

    def ledger_line(self) -> dict:
        return {
            "kind": self.seldom(
                ["requested", "requested", "outlook"], "confirmed", 0.3
            ),
            "group_id": self.seldom(["G99"], self.key(GROUPS)),
            "component": self.seldom(MISSPELT_COMPONENTS, self.key(COMPONENTS)),
            "supplier": self.key(VENDORS),
            "etd": self.seldom(
                [self.day(-30, 190)],
                MONDAY + timedelta(weeks=self.randint(-2, 11)),
                0.5,
            ),
            "qty": self.quantity(),
            "status": self.key(STATUSES),
            "shipment_id": self.choice([None, "SH1", "4711"]),
            "comment_text": self.choice(TEXTS),
            "eta": self.seldom([self.day(-3, 3)], self.day(-20, 200), 0.4),
            "in_sap": self.key(["True", "False", "TRUE", "", None]),
        }

    def edit(self) -> dict:
        edited_at = datetime(2024, 10, 14) + timedelta(hours=7 * self.randint(0, 25))
        edited_at += timedelta(microseconds=self.seldom([400_000, 900_000], 0))
        return {
            **self.ledger_line(),
            "line_id": self.key([*range(1, 30), 9001, 9002]),
            "edited_at": edited_at,
            "received_at": edited_at
            + timedelta(seconds=self.choice([0, 3600, 3600.5, 864_000])),
            "is_deleted": self.random() < 0.15,
        }

    def rate_row(self) -> dict:
        rates = (
            self.choice([None, NAN, 0.0, 0.25, 0.25, 0.5, 0.75, -0.125, 40.0])
            for _ in range(15)
        )
        measures = ["Attach Rate As Is", "Attach Rate Override"]
        return {
            "system_name": self.key(SYSTEMS),
            "system_status": self.choice(["30", "60", None]),
            "soi": self.seldom(["S99"], self.key(ITEMS)),
            "av_comment": self.choice(TEXTS),
            "soi_description": self.choice(["option", None]),
            "soi_status": self.choice(LIFECYCLE_STATUSES),
            "measure_name": self.seldom(
                ["Attach Rate Proposal", None], self.choice(measures)
            ),
            "cells": self.damaged(
                build_month_cells(date(2023, 10, 1), *rates), EDGE_CASE_MONTHS
            ),
        }

    def forecast_row(self) -> dict:
        units = (self.choice([None, NAN, 2.0, 3.0, 2.5, 400.0, -1.0]) for _ in range(9))
        cells = [
            ("Prior year", 999.0),
            *build_month_cells(DEFAULT_SETTINGS.month, *units),
            ("Total", 999.0),
        ]
        return {
            "soi": self.seldom(["S99"], self.key(ITEMS)),
            "measure_name": self.choice(["Run Rate", "Project", None]),
            "cells": self.damaged(cells, EDGE_CASE_MONTHS),
        }

    def order_line(self) -> dict:
        return {
            "entered_at": datetime(2024, 10, 16, 23)
            - timedelta(hours=self.randint(0, 1000)),
            "requestor": self.choice(TEXTS),
            "vendor": self.seldom(["Nobody"], self.key(VENDORS)),
            "pr_item": self.seldom(["'N3"], self.key(MATERIALS)),
            "reqd_date": self.day(-5, 60),
            "order_qty": self.choice([None, 0, -4, 40, 10**12]),
        }

    def vendor_code(self) -> dict:
        return {
            "vendor": self.choice(VENDORS),
            "vendor_code": self.choice(["4711", "0632", "A-1", "", None]),
        }
