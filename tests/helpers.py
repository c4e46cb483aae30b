"""Helpers for building small test inputs and comparing results."""

import io
import math
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from staymart.schemas import INPUT_SCHEMAS

SHEET_TEXT_COLUMNS = (
    "sheet country unnamed_4 unnamed_5 unnamed_6 units y2019 y2020 y2021 y2022b".split()
)
SCHEMAS = {
    **INPUT_SCHEMAS,
    "sheet_rows": StructType(
        [StructField(name, LongType()) for name in ("row_no", "release_id")]
        + [StructField(name, StringType()) for name in SHEET_TEXT_COLUMNS]
    ),
}


def make_arrow_table(table_name: str, records) -> pa.Table:
    """Build a table from dicts, with default `row_no` and `delivered_at` and nulls elsewhere."""
    records_with_defaults = [
        {"row_no": row_no, "delivered_at": datetime(2023, 1, 1), **record}
        for row_no, record in enumerate(records, 1)
    ]
    return pa.Table.from_pylist(
        records_with_defaults, to_arrow_schema(SCHEMAS[table_name])
    )


def make_df(spark, table_name: str, records):
    """Build a DataFrame from dicts using `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def make_records(columns: str, *tuples) -> list[dict]:
    """Build dicts from space-separated column names and one tuple of values per row."""
    return [dict(zip(columns.split(), values, strict=True)) for values in tuples]


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_records(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as dicts without using Spark."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def stored_rows(folder) -> int:
    """Count the rows in all Parquet part files under `folder`."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("part-*.parquet")
    )


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement over a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def rows(df) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(map(tuple, side), key=_sort_key) for side in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        is_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert is_match, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def edit_distance(first: str, second: str) -> int:
    """Return the Levenshtein distance between two strings."""
    previous_row = range(len(second) + 1)
    for i, a in enumerate(first, 1):
        row = [i]
        for b, diagonal, up in zip(second, previous_row, previous_row[1:]):
            row.append(min(diagonal + (a != b), up + 1, row[-1] + 1))
        previous_row = row
    return previous_row[-1]


def least_connected(groups) -> dict:
    """Map each group member to the smallest member of its connected component."""
    components = {}
    for group in groups:
        component = set(group).union(*[components.get(member, ()) for member in group])
        components.update(dict.fromkeys(component, component))
    return {member: min(component) for member, component in components.items()}


def with_failing_column(df, column: str):
    """Make `column` raise an error when evaluated, to simulate a mid-job failure."""
    return df.withColumn(
        column, F.raise_error("made to fail").cast(df.schema[column].dataType)
    )


def workbook(
    sheets: dict[str, list[list] | str], shared_strings: tuple[str, ...] = ()
) -> bytes:
    """Build an XLSX file. Sheets are value grids or raw XML; `shared_strings` items are raw XML."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
    sheets_xml = ""
    targets = f'<Relationship Id="s" Type="{rels_ns}/sharedStrings" Target="/xl/strings.xml"/>'
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for n, (name, grid) in enumerate(sheets.items()):
            sheets_xml += f'<sheet name="{name}" sheetId="{n + 1}" r:id="r{n}"/>'
            targets += f'<Relationship Id="r{n}" Type="{rels_ns}/worksheet" Target="parts/{n}.xml"/>'
            data = f"<sheetData>{grid if isinstance(grid, str) else _grid_to_xml(grid)}</sheetData>"
            archive.writestr(
                f"xl/parts/{n}.xml", f'<worksheet xmlns="{main_ns}">{data}</worksheet>'
            )
        workbook_xml = f'<workbook xmlns="{main_ns}" xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        rels_xml = f'<Relationships xmlns="{package_ns}">{targets}</Relationships>'
        archive.writestr("xl/_rels/workbook.xml.rels", rels_xml)
        items = "".join(f"<si>{item}</si>" for item in shared_strings)
        archive.writestr("xl/strings.xml", f'<sst xmlns="{main_ns}">{items}</sst>')
    return buffer.getvalue()


def _grid_to_xml(grid: list[list]) -> str:
    xml = ""
    for row_no, values in enumerate(grid, 1):
        xml += f'<row r="{row_no}">'
        for letter, value in zip("ABCDEFGHIJKLMNOPQRSTUVWXYZ", values):
            if isinstance(value, str):
                xml += f'<c r="{letter}{row_no}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            elif value is not None:
                xml += f'<c r="{letter}{row_no}"><v>{value}</v></c>'
        xml += "</row>"
    return xml


def _sort_key(row: tuple) -> tuple:
    exact_keys = [repr(None if isinstance(value, float) else value) for value in row]
    float_keys = [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
    return exact_keys, float_keys


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return type(a) is type(b) and a == b
