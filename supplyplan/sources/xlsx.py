"""Decode XLSX bytes into rows of typed cells on the executors. Spark handles all other processing.

This module is pickled by value for the executors, so it must not import anything from ``supplyplan``.
"""

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from contextlib import suppress
from datetime import date, timedelta
from itertools import batched, chain
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa

ROWS_PER_PART = 1000
ROWS_PER_BATCH = 10_000
MAX_COLUMNS = 16_384

# IDs of Excel's built-in date formats.
DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 55), 57, 58}

# A cell holds text, a number or a date; blank and error cells are None. Booleans are text with is_truth set.
Cell = tuple[str | None, float | None, date | None, bool]
CELLS_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "number": pa.float64(),
            "day": pa.date32(),
            "is_truth": pa.bool_(),
        }
    )
)
PART_SCHEMA = pa.schema(
    {
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "error": pa.string(),
        "part_no": pa.int32(),
        "header": CELLS_TYPE,
        "rows": pa.list_(pa.struct({"row_no": pa.int32(), "cells": CELLS_TYPE})),
    }
)


def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode each file, replacing its ``file_bytes`` and ``wanted`` columns with bounded-size ``PART_SCHEMA`` rows."""
    for batch in batches:
        file_metadata = batch.drop_columns(["file_bytes", "wanted"])
        file_indices, parts, row_count = [], [], 0
        for file_index, (content, requested_sheets) in enumerate(
            zip(batch["file_bytes"], batch["wanted"])
        ):
            for part in _iter_file_parts(content.as_py(), requested_sheets.as_py()):
                file_indices.append(file_index)
                parts.append(part)
                row_count += len(part.get("rows", ())) + 1
                if row_count >= ROWS_PER_BATCH:
                    yield _build_record_batch(file_metadata.take(file_indices), parts)
                    file_indices, parts, row_count = [], [], 0
        if parts:
            yield _build_record_batch(file_metadata.take(file_indices), parts)


def _build_record_batch(
    file_metadata: pa.RecordBatch, parts: list[dict]
) -> pa.RecordBatch:
    columns = (
        file_metadata.columns + pa.RecordBatch.from_pylist(parts, PART_SCHEMA).columns
    )
    return pa.record_batch(
        columns, names=file_metadata.schema.names + PART_SCHEMA.names
    )


def _iter_file_parts(
    content: bytes, requested_sheets: list[dict] | None
) -> Iterator[dict]:
    """Yield the requested sheets in parts. Part 0 is emitted for every file and sheet, even a missing one."""
    try:
        workbook = Workbook(content)
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt archives and XML raise many exception types. Record the error for this file without failing the task.
        yield {"part_no": 0, "error": f"{type(error).__name__}: {error}"}
        return
    if not requested_sheets:
        yield {"part_no": 0}
    for sheet_no, sheet in enumerate(requested_sheets or ()):
        name = sheet["name"] or next(iter(workbook.sheets))
        if name not in workbook.sheets:
            yield {"part_no": 0, "sheet_no": sheet_no}
            continue
        header, data_rows = _split_header(workbook.rows(name), sheet["header_row"])
        chunks = batched(data_rows if sheet["with_rows"] else (), ROWS_PER_PART)
        for part_no, rows in enumerate(chain([next(chunks, ())], chunks)):
            yield dict(
                part_no=part_no,
                sheet_no=sheet_no,
                sheet_name=name,
                header=header,
                rows=rows,
            )


def _split_header(
    rows: Iterator[tuple], header_row: int
) -> tuple[list, Iterator[tuple]]:
    for row_no, cells in rows:
        if row_no == header_row:
            return cells, rows
        if row_no > header_row:
            return [], chain([(row_no, cells)], rows)
    return [], rows


class Workbook:
    """An XLSX reader that validates every sheet's XML on open, so later reads cannot fail partway."""

    def __init__(self, content: bytes):
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_path = self._targets("")["officeDocument"]
        workbook_xml = self._xml(workbook_path)
        targets = self._targets(workbook_path)
        self.sheets = {
            sheet.attrib["name"]: targets[
                next(v for k, v in sheet.items() if k.endswith("}id"))
            ]
            for sheet in workbook_xml.iterfind("{*}sheets/{*}sheet")
        }
        if not self.sheets:
            raise ValueError("the workbook has no sheets")
        for member in self.sheets.values():
            expat.ParserCreate(namespace_separator="}").ParseFile(
                self.archive.open(member)
            )
        shared_strings = (
            self._xml(targets["sharedStrings"]) if "sharedStrings" in targets else ()
        )
        self.strings = [_parse_rich_text(item) for item in shared_strings]
        self.date_styles = (
            _find_date_styles(self._xml(targets["styles"]))
            if "styles" in targets
            else set()
        )
        uses_1904_epoch = any(
            p.get("date1904") in ("1", "true")
            for p in workbook_xml.iterfind("{*}workbookPr")
        )
        self.day_zero = date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30)

    def rows(self, sheet_name: str) -> Iterator[tuple[int, list[Cell | None]]]:
        """Yield the row number and cells of each non-empty row, starting at column A and padding gaps with None."""
        row_no = 0
        for _, row in ElementTree.iterparse(self.archive.open(self.sheets[sheet_name])):
            if not row.tag.endswith("}row"):
                continue
            namespace = row.tag.removesuffix("row")
            row_ref = row.get("r", "")
            row_no = (
                int(row_ref)
                if row_ref.isdecimal() and len(row_ref) < 10
                else row_no + 1
            )
            cells, column = {}, 0
            for cell in row.iter(f"{namespace}c"):
                column = (
                    _column_number(cell.get("r", "").rstrip("0123456789")) or column + 1
                )
                if value := self._value(cell, namespace):
                    cells[column] = value
            row.clear()
            if cells:
                yield row_no, [cells.get(column) for column in range(1, max(cells) + 1)]

    def _value(self, cell: ElementTree.Element, namespace: str) -> Cell | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{namespace}v")
        try:
            if cell_type == "n":
                return self._number(float(raw_value), cell.get("s", "0"))
            if cell_type == "d":
                return None, None, date.fromisoformat(raw_value[:10]), False
            if cell_type == "s":
                text = self.strings[int(raw_value)]
            elif cell_type == "inlineStr":
                text = "".join(map(_parse_rich_text, cell.findall(f"{namespace}is")))
            elif cell_type == "b":
                text = raw_value and str(raw_value in ("1", "true"))
            else:
                text = _unescape(raw_value) if cell_type == "str" else None
        except (TypeError, ValueError, IndexError):
            return None
        return (text, None, None, cell_type == "b") if text else None

    def _number(self, number: float, style_id: str) -> Cell | None:
        if not math.isfinite(number):
            return None
        if style_id in self.date_styles:
            with suppress(OverflowError):
                return (
                    None,
                    None,
                    self.day_zero + timedelta(days=math.floor(number)),
                    False,
                )
        return None, number, None, False

    def _xml(self, member: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.archive.read(member))

    def _targets(self, member: str) -> dict[str, str]:
        """Return an archive member's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(member)
        targets = {}
        for rel in self._xml(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            targets[rel.attrib["Id"]] = targets[
                posixpath.basename(rel.attrib["Type"])
            ] = target
        return targets


def _find_date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the IDs of cell styles whose number format includes a day, month or year."""
    is_date = dict.fromkeys(map(str, DATE_FORMAT_IDS), True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = custom_format.get("formatCode", "").lower()
        symbols = set(
            re.sub(r'"[^"]*"|\[(?![hms]+\])[^\]]*\]|[\\_*].', "", format_code)
        )
        has_month = "m" in symbols and not symbols & {"h", "s", "["}
        is_date[custom_format.get("numFmtId")] = bool(symbols & {"d", "y"}) or has_month
    format_ids = (
        style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Concatenate a string item's plain text and rich text runs, ignoring phonetic annotations."""
    namespace = item.tag[: item.tag.find("}") + 1]
    runs = (item, *item.findall(f"{namespace}r"))
    return _unescape("".join(run.findtext(f"{namespace}t", "") for run in runs))


def _unescape(text: str) -> str:
    """Decode OOXML escapes such as ``_x000D_``, used for characters that XML cannot store."""
    if "_x" not in text:
        return text
    return re.sub(
        r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_",
        lambda match: chr(int(match[1], 16)),
        text,
    )


def _column_number(letters: str) -> int:
    """Convert column letters to a 1-based index (A is 1, AA is 27), or 0 if out of range."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number if 0 < number <= MAX_COLUMNS else 0
