"""Decode XLSX workbook rows on executors, since Spark has no built-in XLSX data source.

This module imports nothing from the package, so it can be pickled by value and sent to executors.
"""

import io
import posixpath
import re
from collections.abc import Collection, Iterable, Iterator
from itertools import islice
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

_ROWS_PER_BATCH = 5_000
# XLSX escape sequence for characters that are invalid in XML.
_ESCAPE_PATTERN = re.compile(r"_x([0-9A-Fa-f]{4})_")


def decode_batches(
    batches: Iterable[pa.RecordBatch],
    sheets: Collection[str],
    header_row: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Decode Arrow batches of workbook files into batches of the sheet rows below `header_row`."""
    rows = (
        row
        for batch in batches
        for index in range(batch.num_rows)
        for row in _read_workbook_rows(
            batch.slice(index, 1).to_pylist()[0], sheets, header_row
        )
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _read_workbook_rows(
    file_row: dict, sheets: Collection[str], header_row: int
) -> Iterator[dict]:
    try:
        archive = ZipFile(io.BytesIO(file_row.pop("content")))
        sheet_members, shared_strings = _read_workbook_metadata(archive)
        for sheet in sheet_members.keys() & set(sheets):
            header = {}
            for row_no, values in _read_sheet_rows(
                archive, sheet_members[sheet], shared_strings
            ):
                if row_no == header_row:
                    header = {
                        column: _format_header(value)
                        for column, value in values.items()
                    }
                elif row_no > header_row and values:
                    cells = [
                        _build_cell(column, value, header)
                        for column, value in values.items()
                    ]
                    yield {**file_row, "sheet": sheet, "row_no": row_no, "cells": cells}
    except (BadZipFile, ElementTree.ParseError, LookupError, ValueError) as error:
        raise ValueError(
            f"{file_row['file_name']} is no readable workbook: {error}"
        ) from error


def _read_workbook_metadata(archive: ZipFile) -> tuple[dict[str, str], list[str]]:
    """Return a mapping of sheet names to archive members, and the shared strings table."""
    members_by_id, shared_strings = {}, []
    for rel in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        member = posixpath.normpath(posixpath.join("/xl", rel.get("Target"))).lstrip(
            "/"
        )
        members_by_id[rel.get("Id")] = member
        if rel.get("Type").endswith("/sharedStrings"):
            shared_strings = [
                _parse_rich_text(item) for item in _iter_elements(archive, member, "si")
            ]
    sheet_members = {
        sheet.get("name"): members_by_id[value]
        for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet")
        for attribute, value in sheet.items()
        if attribute.endswith("}id")
    }
    return sheet_members, shared_strings


def _read_sheet_rows(
    archive: ZipFile, member: str, shared_strings: list[str]
) -> Iterator[tuple[int, dict]]:
    """Yield each row's number and non-blank values by column index, inferring omitted positions."""
    row_no = 0
    for row in _iter_elements(archive, member, "row"):
        row_no = int(row.get("r", row_no + 1))
        column = -1
        values = {}
        for cell in row:
            column = _parse_column_index(cell.get("r")) if cell.get("r") else column + 1
            if (value := _value(cell, shared_strings)) != "":
                values[column] = value
        yield row_no, values


def _iter_elements(
    archive: ZipFile, member: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith("}" + tag):
                yield element
                element.clear()


def _value(cell: ElementTree.Element, shared_strings: list[str]) -> str | float:
    namespace = cell.tag.removesuffix("c")
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(map(_parse_rich_text, cell.findall(namespace + "is")))
    raw_value = cell.findtext(namespace + "v")
    if not raw_value:
        return ""
    if cell_type == "n":
        return float(raw_value)
    if cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE"
    return shared_strings[int(raw_value)] if cell_type == "s" else _unescape(raw_value)


def _parse_rich_text(item: ElementTree.Element) -> str:
    namespace = item.tag[: item.tag.index("}") + 1]
    runs = [item, *item.findall(namespace + "r")]
    return "".join([_unescape(run.findtext(namespace + "t", "")) for run in runs])


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    code_units = _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _parse_column_index(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


def _format_header(value: str | float) -> str:
    return (
        str(int(value))
        if isinstance(value, float) and value.is_integer()
        else str(value)
    )


def _build_cell(column: int, value: str | float, header: dict[int, str]) -> tuple:
    text, number = (value, None) if isinstance(value, str) else (None, value)
    return column, header.get(column) or f"Unnamed: {column}", text, number
