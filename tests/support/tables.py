"""Build small input tables from dicts. Omitted IDs are sequential; other omitted columns get a default or null."""

import uuid
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from supplyplan.functions.calendar import fiscal_month_name, iso_week_name
from supplyplan.schemas import NUMBER_CELLS_TYPE, TABLE_SCHEMAS, TEXT_CELLS_TYPE, to_ddl
from supplyplan.settings import DEFAULT_SETTINGS, Horizon, add_months

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    TEXT_CELLS_TYPE: pa.list_(pa.struct({"heading": pa.string(), "val": pa.string()})),
    NUMBER_CELLS_TYPE: pa.list_(
        pa.struct({"heading": pa.string(), "val": pa.float64()})
    ),
}

DEFAULT_TIMESTAMP = datetime(2024, 10, 14, 8)
NON_NULL_DEFAULTS = {
    "export_date": DEFAULT_SETTINGS.monday,
    "grid_date": DEFAULT_SETTINGS.monday,
    "source_file": "grid.xlsx",
    "file_name": "book.xlsx",
    "desk_id": 1,
    "kind": "confirmed",
    "is_deleted": False,
    **dict.fromkeys(
        ("loaded_at", "edited_at", "received_at", "entered_at"), DEFAULT_TIMESTAMP
    ),
}


def create_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    columns = TABLE_SCHEMAS[table]
    id_column = next(iter(columns))
    records = [
        {id_column: row_id, **NON_NULL_DEFAULTS, **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def create_dataframe(spark, table: str, rows: list[dict]):
    return spark.createDataFrame(
        create_arrow_table(table, rows), to_ddl(TABLE_SCHEMAS[table])
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append the given rows to each named table in ``folder`` as a new Parquet file."""
    for table, rows in tables.items():
        table_dir = Path(folder) / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(table, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(folder)


def to_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def build_week_cells(*values, first: date = DEFAULT_SETTINGS.monday) -> list[tuple]:
    weeks = zip(Horizon(first, len(values)), values)
    return [
        (iso_week_name(day), None if value is None else str(value))
        for day, value in weeks
    ]


def month_heading(label: str) -> str:
    return f"Planning Calendar - Months [{label}]"


def build_month_cells(first: date, *values) -> list[tuple]:
    months = (add_months(first, offset) for offset in range(len(values)))
    return [
        (month_heading(fiscal_month_name(month)), value)
        for month, value in zip(months, values)
    ]
