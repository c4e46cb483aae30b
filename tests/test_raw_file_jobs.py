"""Compare the raw file jobs with reference implementations using Python's standard parsers."""

import csv
import io
import math
import re
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product
from statistics import fmean
from xml.dom import minidom
from zipfile import ZipFile

import pytest

from staymart.functions.months import MONTH_NAMES
from staymart.functions.nulls import MISSING_TOKENS
from staymart.jobs import cleaning, deliveries, loading, sql, streams
from staymart.plans.climate import FILE_MEASURES
from staymart.plans.visitor_sheets import (
    DEPARTURES_SHEET,
    EXPENDITURE_SHEET,
    PURPOSE_SHEET,
    SHEETS,
)
from staymart.schemas import (
    LISTING_TYPES,
    MONTHLY_TYPES,
    TOURISM_MEASURES,
    WEATHER_MEASURES,
)
from tests.helpers import assert_same_rows, read_records, run_sql, write_tables

TABLE_BY_FOLDER = {"listings": "listing_files", "monthly": "monthly_files"}


def is_number(text) -> bool:
    return bool(
        re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "", re.ASCII)
    )


def parse_field(text, dtype: str):
    if dtype == "string" or isinstance(text, float):
        return text
    if dtype == "boolean":
        return text and text.lower() == "true"
    if not is_number(text):
        return None
    if dtype == "double":
        return float(text) if math.isfinite(float(text)) else None
    int_value = int(Decimal(text))
    limit = 2 ** (63 if dtype == "bigint" else 31)
    return int_value if -limit <= int_value < limit else None


def parse_csv_rows(content: str) -> list[list[str]]:
    reader = csv.reader(
        io.StringIO(content.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    )
    return [fields for fields in reader if fields]


def named(header: list[str], fields: list[str]) -> dict[str, str]:
    return {
        name: text for name, text in zip(header, fields) if text not in MISSING_TOKENS
    }


def read_csv_files(data_dir: str, table: str):
    for file in read_records(data_dir, table):
        if file["file_name"].endswith(".csv"):
            header, *body = parse_csv_rows(file["content"])
            yield file["file_name"], header, body


def read_valid_records(data_dir: str, table: str):
    for name, header, body in read_csv_files(data_dir, table):
        for record_no, fields in enumerate(body, 1):
            if len(fields) <= len(header):
                yield name, record_no, named(header, fields)


def read_typed_records(data_dir: str, table: str, types: dict):
    for name, _, record in read_valid_records(data_dir, table):
        record["country"], record["city"], _ = name.split("_", 2)
        typed = {
            c: parse_field(record.get(c), dtype.simpleString())
            for c, dtype in types.items()
        }
        if typed["listing_id"] is not None:
            yield name, typed


def expected_listings(data_dir: str) -> list[dict]:
    return [
        record
        for _, record in read_typed_records(data_dir, "listing_files", LISTING_TYPES)
    ]


def expected_monthly(data_dir: str) -> list[dict]:
    known_ids = {record["listing_id"] for record in expected_listings(data_dir)}
    return [
        {**record, "date": record["date"] and record["date"][:7]}
        for _, record in read_typed_records(data_dir, "monthly_files", MONTHLY_TYPES)
        if record["listing_id"] in known_ids
    ]


def expected_weather(data_dir: str) -> list[dict]:
    readings = defaultdict(list)
    min_temp_countries = set()
    for file in read_records(data_dir, "climate_files"):
        measure = FILE_MEASURES.get(file["file_path"].split("/")[-1])
        header, *body = parse_csv_rows(file["content"])
        for record in (
            named([name.strip() for name in header], fields) for fields in body
        ):
            if measure == "min_temp" and "Country" in record:
                min_temp_countries.add(record["Country"])
            for month in MONTH_NAMES:
                if (value := parse_field(record.get(month), "double")) not in (
                    None,
                    -99.9,
                ):
                    readings[record.get("Country"), month, measure].append(value)
    means = {key: fmean(values) for key, values in readings.items()}
    return [
        {"country": country.lower(), "month": month}
        | {
            measure: means.get((country, month, measure))
            for measure in WEATHER_MEASURES
        }
        for country, month in product(sorted(min_temp_countries), MONTH_NAMES)
    ]


def read_sheet_grids(content: bytes):
    """Yield the name, header and non-blank values by row and column for each sheet in SHEETS."""
    archive = ZipFile(io.BytesIO(content))

    def find_elements(member: str, tag: str):
        path = "xl/" + member.removeprefix("/xl/")
        return minidom.parseString(archive.read(path)).getElementsByTagName(tag)

    def get_text(node, tag: str) -> str:
        return "".join(
            c.data for t in node.getElementsByTagName(tag) for c in t.childNodes
        )

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    members = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        get_text(si, "t") for m in members.values() for si in find_elements(m, "si")
    ]
    for sheet in find_elements("workbook.xml", "sheet"):
        grid = defaultdict(dict)
        for cell in find_elements(members[sheet.getAttribute("r:id")], "c"):
            letters, row_no = re.fullmatch(
                r"(\D+)(\d+)", cell.getAttribute("r")
            ).groups()
            column = (
                sum((ord(c) - 64) * 26**n for n, c in enumerate(reversed(letters))) - 1
            )
            raw = get_text(cell, "v")
            cell_type = cell.getAttribute("t")
            value = (
                shared_strings[int(raw)]
                if cell_type == "s"
                else float(raw) if raw else ""
            )
            if (value := get_text(cell, "t") or value) != "":
                grid[int(row_no)][column] = value
        header = {
            c: f"{v:g}" if isinstance(v, float) else v for c, v in grid[3].items()
        }
        if sheet.getAttribute("name") in SHEETS:
            yield sheet.getAttribute("name"), header, {
                n: r for n, r in grid.items() if n > 3
            }


def expected_tourism(data_dir: str) -> list[dict]:
    arrivals = defaultdict(dict)
    spending = defaultdict(list)
    departures = defaultdict(list)
    for workbook in read_records(data_dir, "tourism_workbooks"):
        for sheet, header, grid in read_sheet_grids(workbook["content"]):
            country = None
            for row in grid.values():
                country = row.get(3, country)
                for column in (
                    c for c in row if country and header.get(c, "").isdigit()
                ):
                    key = workbook["release_id"], country, int(header[column])
                    value = parse_field(row[column], "double")
                    if sheet == PURPOSE_SHEET and 4 not in row and 6 in row:
                        arrivals[key].setdefault(row[6], value)
                    elif value is None:
                        continue
                    elif sheet == DEPARTURES_SHEET and 6 not in row:
                        departures[key].append(value)
                    elif sheet == EXPENDITURE_SHEET and row.get(5) == "Travel":
                        spending[key].append(value)
    cleaned = []
    for key, by_purpose in sorted(arrivals.items()):
        counts = by_purpose.get("Personal"), by_purpose.get("Business and professional")
        for joined in product(spending[key] or [None], departures[key] or [None]):
            measures = zip(
                TOURISM_MEASURES,
                (None if None in counts else sum(counts), *counts, *joined),
            )
            key_fields = {
                "release_id": key[0],
                "country": key[1].lower(),
                "year": key[2],
            }
            cleaned.append(key_fields | dict(measures))
    return cleaned


@pytest.mark.parametrize(
    "job, expected",
    [
        (cleaning.clean_listings, expected_listings),
        (cleaning.clean_monthly, expected_monthly),
        (cleaning.clean_weather, expected_weather),
        (cleaning.clean_tourism, expected_tourism),
    ],
)
def test_cleaning(spark, data_dir, job, expected):
    assert_same_rows(
        job(spark, data_dir).collect(), map(dict.values, expected(data_dir))
    )


def test_cleaning_all_sources(spark, data_dir):
    outputs = {
        "listings": (expected_listings(data_dir), ["listing_id"]),
        "monthly": (expected_monthly(data_dir), ["listing_id", "date"]),
        "tourism": (expected_tourism(data_dir), ["country", "year"]),
        "weather": (expected_weather(data_dir), ["country", "month"]),
    }
    expected = [
        (
            name,
            len(table),
            len({record["country"] for record in table}),
            len({tuple(map(record.get, key_columns)) for record in table}),
        )
        for name, (table, key_columns) in outputs.items()
    ]
    assert_same_rows(cleaning.clean_all_sources(spark, data_dir).collect(), expected)


def test_full_refresh(spark, data_dir, tmp_path):
    staged_dir = write_tables(
        tmp_path,
        monthly_data=expected_monthly(data_dir),
        tourism_data=expected_tourism(data_dir),
    )
    _, expected = run_sql(staged_dir, sql.load_statement("occupancy_vs_arrivals"))
    assert_same_rows(
        loading.full_refresh_from_files(spark, data_dir).collect(), expected
    )


def test_workbook_cells(spark, data_dir):
    expected = [
        (
            workbook["file_name"],
            sheet,
            row_no,
            column,
            header.get(column, f"Unnamed: {column}"),
        )
        + ((value, None) if isinstance(value, str) else (None, value))
        for workbook in read_records(data_dir, "tourism_workbooks")
        for sheet, header, grid in read_sheet_grids(workbook["content"])
        for row_no, row in grid.items()
        for column, value in row.items()
    ]
    assert_same_rows(cleaning.workbook_cells(spark, data_dir).collect(), expected)


def test_union_aligns_columns_to_template(spark, data_dir):
    template = deliveries.LISTING_TEMPLATE
    expected = [
        (name, record_no, *map(record.get, template))
        + (
            [
                f"{column}={record[column]}"
                for column in sorted(record.keys() - template)
            ],
        )
        for name, record_no, record in read_valid_records(data_dir, "listing_files")
    ]
    assert_same_rows(
        deliveries.listing_files_union(spark, data_dir).collect(), expected
    )


def test_bad_line_audit_counts_and_quarantines(spark, data_dir, tmp_path):
    expected_counts, dropped = [], []
    for folder, table in TABLE_BY_FOLDER.items():
        for name, header, body in read_csv_files(data_dir, table):
            counts = Counter()
            for record_no, fields in enumerate(body, 1):
                field_count_diff = len(fields) - len(header)
                counts[
                    (
                        "long"
                        if field_count_diff > 0
                        else "short" if field_count_diff else "full"
                    )
                ] += 1
                if field_count_diff > 0:
                    dropped.append((folder, name, record_no, "too_many_fields", fields))
                elif (
                    parse_field(named(header, fields).get("listing_id"), "bigint")
                    is None
                ):
                    counts["bad_id"] += 1
                    dropped.append((folder, name, record_no, "bad_id", fields))
            categories = ("full", "short", "long", "bad_id")
            expected_counts.append(
                (folder, name, len(body), *[counts[c] for c in categories])
            )
    audit = deliveries.csv_bad_line_audit(spark, data_dir, str(tmp_path))
    assert_same_rows(audit.collect(), expected_counts)
    quarantine = read_records(tmp_path, "dropped_records")
    parsed = [
        {**row, "record": parse_csv_rows(row["record"])[0]}.values()
        for row in quarantine
    ]
    assert_same_rows(parsed, dropped)


def test_duplicate_record_counts(spark, data_dir):
    counts, first_file = defaultdict(Counter), {}
    known_ids = {record["listing_id"] for record in expected_listings(data_dir)}
    for (folder, table), types in zip(
        TABLE_BY_FOLDER.items(), (LISTING_TYPES, MONTHLY_TYPES)
    ):
        delivered_at = {
            f["file_name"]: f["delivered_at"] for f in read_records(data_dir, table)
        }
        valid = [
            r
            for r in read_typed_records(data_dir, table, types)
            if r[1]["listing_id"] in known_ids
        ]
        for name, record in sorted(valid, key=lambda r: (delivered_at[r[0]], r[0])):
            dedup_key = folder, (record.pop("date", None) or "")[:7], *record.values()
            category = {None: "new", name: "own"}.get(
                first_file.get(dedup_key), "earlier"
            )
            first_file.setdefault(dedup_key, name)
            counts[folder, name][category] += 1
    expected = [
        (*file, n.total(), n["new"], n["own"], n["earlier"])
        for file, n in counts.items()
    ]
    assert_same_rows(deliveries.resent_records(spark, data_dir).collect(), expected)


def test_duplicates_are_counted_after_cleaning_and_exclude_dropped_records(
    spark, tmp_path
):
    files = [
        {
            "file_name": "a_b_1.csv",
            "content": "listing_id,guests\n12,2\n12,2\n3,NA\nbad,1\nbad,1",
        },
        {"file_name": "a_b_2.csv", "content": 'guests,listing_id\n"2",12.0\n,3'},
        {
            "file_name": "a_b_3.csv",
            "content": "listing_id,guests,unused\n12,2,x\n12,4,x",
        },
    ]
    result = deliveries.resent_records(
        spark, write_tables(tmp_path, listing_files=files)
    )
    expected = [
        ("a_b_1.csv", 3, 2, 1, 0),
        ("a_b_2.csv", 2, 0, 0, 2),
        ("a_b_3.csv", 2, 1, 0, 1),
    ]
    assert_same_rows(result.drop("folder").collect(), expected)


def infer_narrowest_type(values: list[str]) -> str:
    if values and all(
        not re.search("[.eE]", v) and parse_field(v, "bigint") is not None
        for v in values
    ):
        return "bigint"
    if all(map(is_number, values)):
        return "double"
    return "boolean" if {v.lower() for v in values} <= {"true", "false"} else "string"


def test_column_types_and_header_drift(spark, data_dir):
    expected = []
    for folder, table in TABLE_BY_FOLDER.items():
        headers = [header for _, header, _ in read_csv_files(data_dir, table)]
        valid_records = [record for _, _, record in read_valid_records(data_dir, table)]
        for column in {name for header in headers for name in header}:
            positions = [header.index(column) for header in headers if column in header]
            values = [record[column] for record in valid_records if column in record]
            expected.append(
                (
                    folder,
                    column,
                    len(positions),
                    len(headers) - len(positions),
                    len(set(positions)),
                )
                + (
                    len(values),
                    sum(map(is_number, values)),
                    infer_narrowest_type(values),
                )
            )
    assert_same_rows(deliveries.csv_schema_survey(spark, data_dir).collect(), expected)


def test_stream_monthly_files(spark, data_dir):
    groups = defaultdict(list)
    for name, record in read_typed_records(data_dir, "monthly_files", MONTHLY_TYPES):
        month = record["date"] and record["date"][:7]
        groups[name, month, record["country"], record["city"]].append(
            record["reserved_days"]
        )
    expected = [
        (*key, len(days), None if set(days) == {None} else sum(filter(None, days)))
        for key, days in groups.items()
    ]
    assert_same_rows(streams.stream_monthly_files(spark, data_dir).collect(), expected)
