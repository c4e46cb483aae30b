"""Tests for the five reports: hand-calculated results, row order, filters and export."""

import json
from datetime import date

import pytest

from staymart.jobs import loading, reports, sql
from staymart.plans.dashboard import REPORTS
from tests.helpers import assert_same_rows, make_records, rows, run_sql, write_tables

EXCELLENT = "Excellent (4.5–5.0)"
LOW = "Low (<3.0)"
# Covers rounding ties (0.285, 0.645, 180.5, 30.5), a mean of means, all-null groups, a listing
# with no fact rows, and countries that appear in only one fact table.
EXPECTED_REPORTS = {
    "occupancy_by_country": [
        ("tarn", "01", 0.29),
        ("tarn", "02", 0.75),
        ("tarn", "ALL MONTHS", 0.52),
        ("vell", "01", None),
        ("vell", "ALL MONTHS", None),
        ("ALL COUNTRIES", "ALL MONTHS", 0.52),
    ],
    "occupancy_vs_arrivals": [
        ("lomb", "2021", None, 9),
        ("lomb", "ALL YEARS", None, 9),
        ("tarn", "2020", None, 121),
        ("tarn", "2021", 0.39, None),
        ("tarn", "2022", 0.9, 240),
        ("tarn", "ALL YEARS", 0.65, 181),
        ("ALL COUNTRIES", "ALL YEARS", 0.65, 123),
    ],
    "occupancy_by_type": [
        ("tarn", "Guest room", 0.29, 1),
        ("tarn", "Villa", 0.59, 1),
        ("tarn", "ALL TYPES", 0.52, 2),
        ("vell", "Villa", None, 1),
        ("vell", "ALL TYPES", None, 1),
        ("ALL COUNTRIES", "ALL TYPES", 0.52, 3),
    ],
    "occupancy_by_rating": [
        (EXCELLENT, "tarn", "entire_home", 0.59, 1),
        (EXCELLENT, "tarn", "ALL ROOM TYPES", 0.59, 1),
        (EXCELLENT, "ALL COUNTRIES", "ALL ROOM TYPES", 0.59, 1),
        (LOW, "vell", "entire_home", None, 1),
        (LOW, "vell", "ALL ROOM TYPES", None, 1),
        (LOW, "ALL COUNTRIES", "ALL ROOM TYPES", None, 1),
        ("Unrated", "tarn", "hotel_room", 0.29, 1),
        ("Unrated", "tarn", "ALL ROOM TYPES", 0.29, 1),
        ("Unrated", "ALL COUNTRIES", "ALL ROOM TYPES", 0.29, 1),
        ("ALL RATING GROUPS", "ALL COUNTRIES", "ALL ROOM TYPES", 0.52, 3),
    ],
    "tourism_rollup": [
        ("lomb", "2021", 9, None, 7, 2),
        ("lomb", "ALL YEARS", 9, None, 7, 2),
        ("tarn", "2020", 121, 50, 100, 21),
        ("tarn", "2021", None, 5, 10, None),
        ("tarn", "2022", 240, None, 200, 40),
        ("tarn", "ALL YEARS", 361, 55, 103, 31),
        ("ALL COUNTRIES", "ALL YEARS", 370, 55, 79, 21),
    ],
}


@pytest.fixture(scope="module")
def staged_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("staged"),
        listings_data=make_records(
            "listing_id country listing_type room_type rating_overall",
            (1, "tarn", "Villa", "entire_home", 4.5),
            (2, "tarn", "Guest room", "hotel_room", None),
            (3, "vell", "Villa", "entire_home", 2.99),
            (4, "vell", "Hut", "entire_home", 4.0),
        ),
        monthly_data=make_records(
            "listing_id country date occupancy",
            (1, "tarn", "2021-01", 0.28),
            (2, "tarn", "2021-01", 0.29),
            (1, "tarn", "2021-02", 0.6),
            (1, "tarn", "2022-02", 0.9),
            (3, "vell", "2021-01", None),
        ),
        tourism_data=make_records(
            "country year total_arrivals arrivals_personal arrivals_business total_departures",
            ("tarn", 2020, 121, 100, 21, 50),
            ("tarn", 2021, None, 10, None, 5),
            ("tarn", 2022, 240, 200, 40, None),
            ("lomb", 2021, 9, 7, 2, None),
        ),
    )


@pytest.fixture(scope="module")
def warehouse_dir(spark, staged_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("warehouse"))
    loading.load_warehouse(spark, staged_dir, output_dir)
    return output_dir


@pytest.fixture(params=["staged", "published"])
def answer(request, spark, staged_dir, warehouse_dir):
    def run_report(name: str, **filters: str) -> list[tuple]:
        if request.param == "staged":
            return rows(getattr(reports, name)(spark, staged_dir, **filters))
        return rows(reports.warehouse_report(spark, warehouse_dir, name, filters))

    return run_report


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_expected_rows_in_order(answer, name):
    assert answer(name) == EXPECTED_REPORTS[name]


@pytest.mark.parametrize("name", REPORTS)
def test_country_filter_returns_matching_rows(answer, name):
    country_rows = [
        row for row in answer(name, country="TARN") if "ALL COUNTRIES" not in row
    ]
    assert country_rows == [row for row in EXPECTED_REPORTS[name] if "tarn" in row]


def test_totals_respect_filters(answer):
    by_type = answer("occupancy_by_type", country="All Countries", listing_type="villa")
    assert by_type[-1] == ("ALL COUNTRIES", "ALL TYPES", 0.59, 2)
    assert answer("occupancy_by_rating", room_type="Hotel_Room")[-1][3:] == (0.29, 1)


def test_filter_with_no_matches_returns_only_grand_total(answer):
    assert answer("occupancy_by_type", country="x") == [
        ("ALL COUNTRIES", "ALL TYPES", None, 0)
    ]
    assert answer("occupancy_by_country", country="x") == [
        ("ALL COUNTRIES", "ALL MONTHS", None)
    ]


def test_adhoc_sql_with_parameters(spark, warehouse_dir):
    statement = """SELECT count(*) FROM fact_monthly JOIN dim_country USING (country_id)
        WHERE country_name = :name"""
    result = reports.warehouse_adhoc_sql(
        spark, warehouse_dir, statement, {"name": "tarn"}
    )
    assert rows(result) == [(4,)]


@pytest.mark.parametrize(
    "selection, problem",
    [
        (("profit",), "unknown metric 'profit'"),
        (("arrivals", None, "Ostrel"), "take no city"),
    ],
)
def test_invalid_metric_requests_are_rejected(spark, staged_dir, selection, problem):
    with pytest.raises(ValueError, match=problem):
        reports.metric_slice(spark, staged_dir, [selection])


def report_order(keys: dict) -> list[tuple]:
    def get_sort_key(column: str, text: str | None) -> tuple:
        if text is None or text.startswith("ALL "):
            return (1 if text is None else 2, None)
        return (0, int(text) if column in ("year", "month") else text)

    return [get_sort_key(*key) for key in keys.items()]


def test_dashboard_export(spark, data_dir, tmp_path):
    index = (
        reports.dashboard_export(spark, data_dir, str(tmp_path))
        .orderBy("position")
        .collect()
    )
    for name in REPORTS:
        columns, expected_rows = run_sql(data_dir, sql.load_statement(name))
        key_count = 3 if name == "occupancy_by_rating" else 2
        expected_rows.sort(
            key=lambda row: report_order(dict(zip(columns[:key_count], row)))
        )
        exported = [row for row in index if row.report == name]
        assert [row.position for row in exported] == list(
            range(1, len(expected_rows) + 1)
        )
        for row, expected in zip(exported, expected_rows):
            keys = ["(null)" if key is None else key for key in expected[:key_count]]
            assert row.row_label == " / ".join(keys)
            assert json.loads(row.json_row) == pytest.approx(
                dict(zip(columns, expected))
            )
        files = sorted((tmp_path / name).glob("*.json"))
        json_lines = [
            line for file in files for line in file.read_text("utf-8").splitlines()
        ]
        assert json_lines == [row.json_row for row in exported]


@pytest.mark.parametrize(
    "batch, single, choices",
    [
        (
            "occupancy_country_slices",
            "occupancy_by_country",
            ["VELMORA", "", "nowhere"],
        ),
        (
            "occupancy_type_dice",
            "occupancy_by_type",
            [("élvaria", "whole flat"), ("", "x")],
        ),
        (
            "occupancy_rating_dice",
            "occupancy_by_rating",
            [("All Countries", "ENTIRE_HOME")],
        ),
    ],
)
def test_batched_requests_match_individual_reports(
    spark, awkward_dir, batch, single, choices
):
    expected = []
    for request_no, choice in enumerate(choices, 1):
        filters = [choice] if isinstance(choice, str) else choice
        report = getattr(reports, single)(spark, awkward_dir, *filters)
        expected += [(request_no, *row) for row in rows(report)]
    assert rows(getattr(reports, batch)(spark, awkward_dir, choices)) == expected


def test_metric_slice_filters_by_region_city_and_date_and_rejects_duplicates(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        monthly_data=make_records(
            "country city date reserved_days occupancy",
            ("a", "x", "2023-01", 1, 0.2),
            ("a", "y", "2023-01", 2, 0.4),
            ("b", "x", "2023-02", 4, 0.9),
        ),
        tourism_data=make_records(
            "country year total_arrivals", ("a", 2022, 7.0), ("a", 2023, 8.0)
        ),
        country_regions=make_records("country region_name", ("a", "North")),
    )
    requests = [
        ("arrivals", None, None, None, "2022-12-31"),
        ("bookings", None, "X", "2023-01-15"),
        ("occupancy", "north"),
    ]
    assert_same_rows(
        reports.metric_slice(spark, data_dir, requests).collect(),
        [
            ("arrivals", "a", date(2022, 1, 1), 7.0),
            ("bookings", "b", date(2023, 2, 1), 4.0),
            ("occupancy", "a", date(2023, 1, 1), 0.3),
        ],
    )
    with pytest.raises(ValueError, match="each metric once"):
        reports.metric_slice(spark, data_dir, [("bookings",), ("bookings", "north")])
