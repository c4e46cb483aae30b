"""Small tables sampled from short lists of edge-case values, so duplicate keys and ties are common.

All names and corrupted text are synthetic.
"""

import csv
import io
import random
from datetime import datetime

from staymart.functions.months import MONTH_NAMES
from staymart.plans.climate import FILE_MEASURES
from staymart.plans.visitor_sheets import SHEETS
from staymart.schemas import TOURISM_MEASURES, WEATHER_MEASURES
from tests.helpers import workbook

COUNTRIES = ["velmora"] * 6 + [
    "Velmora",
    "velmora ",
    "élvaria",
    "côte d'ymre",
    "",
    "ｚ",
    "𝔸",
    None,
]
CITIES = ["marovan bay"] * 4 + ["Marovan Bay", "ostrel", "", "x" * 101, None]
IDS = [*range(1, 9), 1, 1, 1, 0, -5, 2**63 - 1, 2**63 - 2, -(2**63)]
MONTHS = [
    f"{year}-{month:02d}" for year in (2022, 2023, 2024) for month in range(1, 13)
]
RARE_MONTHS = ["0001-01", "1582-10", "9999-12", "2020-02", None, None]
INVALID_MONTHS = [
    "2023-13",
    "2023-00",
    "0000-05",
    "2023-1",
    "2023-01-15",
    "2023-01\n",
    "",
    "soon",
]
DELIVERY_TIMESTAMPS = [
    datetime(2022, 3, 13, 2, 30),
    datetime(2023, 6, 4, 23, 59, 59, 999999),
    datetime(2023, 6, 5),
    datetime(2023, 12, 31, 23, 59, 59),
    datetime(2024, 1, 1),
    datetime(2024, 8, 9, 10, 11, 12, 131415),
]
NAMES = [
    "Loft",
    "",
    " padded ",
    "N/A",
    "007",
    'the "nest"',
    '"',
    "a,b",
    "two\nlines",
    "cr\r\nlf",
]
NAMES += [
    "back\\slash\\",
    "tab\t",
    "海辺の小屋",
    "🏠" * 255,
    "🏠" * 256,
    "#1",
    "\n",
    '""',
    None,
]
AMOUNTS = [
    10.0,
    10.005,
    250.5,
    99.99,
    0.0,
    -0.0,
    -3.0,
    1e-7,
    1e13,
    9999999999999.99,
    None,
]
CELL_VALUES = [
    "12",
    "7.5",
    " 8 ",
    "1.2e4",
    "+.5",
    "3.",
    "-0",
    "..",
    "45d",
    "1,200",
    "NaN",
    "1e999",
    None,
]
NUMERIC_FIELD_VALUES = [
    "3",
    "12.0",
    "-2.9",
    " 7 ",
    "1.2e1",
    "0.5",
    "3e9",
    "1e999",
    "45d",
    "",
    "NA",
    "inf",
    "٣",
]
ID_FIELD_VALUES = [
    "1",
    "2",
    "3.0",
    " 4 ",
    "5e0",
    "0.9999999999999999999999",
    "9223372036854775807.9",
]
ID_FIELD_VALUES += [
    "-9223372036854775808",
    "9223372036854775808",
    "1234567890123456789",
    "L-1",
    "",
]
SHEET_LABELS = {
    "country": [None] * 12
    + ["VELMORA", "Velmora", "Élvaria ", "Null", "Remarks: none"],
    "unnamed_4": [None] * 5 + ["Visitors"],
    "unnamed_5": [None, "Travel", "Travel", "travel", "Travel "],
    "unnamed_6": [
        None,
        None,
        "Personal",
        "Personal",
        "Business and professional",
        "personal",
    ],
}


def tables(invalid_months: bool = True) -> dict[str, list[dict]]:
    """Generate all input tables deterministically."""
    rng = random.Random(7)

    def generate_rows(count: int, **pools) -> list[dict]:
        records = [
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]
        return records + rng.sample(records, count // 10)

    dates = MONTHS + RARE_MONTHS + (INVALID_MONTHS if invalid_months else [])
    weather_values = [-99.9, -99.8, 0.0, 12.5, 21.0, 30.25, 1e4, None]
    tourism_values = [0.0, 30.0, 31.0, 100.5, 250.25, 4000.0, None]
    return {
        "listings_data": generate_rows(
            60,
            listing_id=IDS[2:] + [40, 41],
            listing_name=NAMES,
            country=COUNTRIES,
            city=CITIES,
            listing_type=["Whole villa", "WHOLE VILLA", "Whole flat", "", None],
            room_type=["entire_home", "private_room", "r" * 51, None],
            currency=["QVE", "QVE", "qve", "ABCDEF", None],
            guests=[1, 4, 0, -1, 2**31 - 1, None],
            bedrooms=[0, 2, None],
            cancellation_policy=["Easy", "Tight", "None", None],
            rating_overall=[
                4.5,
                4.495,
                4.0,
                3.0,
                2.99,
                -1.005,
                999.995,
                999.994,
                None,
                None,
            ],
            ttm_revenue=AMOUNTS,
            ttm_avg_rate=AMOUNTS,
            delivered_at=DELIVERY_TIMESTAMPS,
        )
        + generate_rows(
            4,
            listing_id=[50, 51, -50],
            delivered_at=DELIVERY_TIMESTAMPS[-2:],
            ttm_avg_rate=AMOUNTS,
        ),
        "monthly_data": generate_rows(
            900,
            listing_id=IDS + [50],
            country=COUNTRIES + ["velmorra", "north quessia"],
            city=CITIES,
            date=dates,
            vacant_days=[0, 10, 11, 2**31 - 1, None],
            reserved_days=[0, 18, 19, 20, 31, -1, 2**31 - 1, None],
            length_of_stay_avg=[2.5, 3.0, 4.0, 7.0, 1e10, None],
            occupancy=[0.28, 0.29, 0.645, 0.6, 0.0, 1.0, -1.0, 45.2, 999.995, None],
            rate_avg=AMOUNTS,
            native_revenue=AMOUNTS,
            revenue=AMOUNTS,
            delivered_at=DELIVERY_TIMESTAMPS * 9 + [datetime(2025, 1, 1)],
        ),
        "tourism_data": generate_rows(
            60,
            country=COUNTRIES[:6] + ["élvaria", " velmora", "velmorb", "lone", None],
            year=[2018, 2019, 2021, 2022, 2023, 2024, 9999, 0, 2**31 - 1, -(2**31)],
            **dict.fromkeys(TOURISM_MEASURES, tourism_values),
        ),
        "weather_data": generate_rows(
            150,
            country=COUNTRIES,
            month=[*MONTH_NAMES, "jan", "Sept", None],
            **dict.fromkeys(WEATHER_MEASURES, weather_values),
        ),
        "country_regions": [
            {"country": "velmora", "region_name": "Ochre Shore"},
            {"country": "élvaria", "region_name": "OCHRE SHORE"},
            {"country": "lone", "region_name": "Far"},
        ],
        "station_normals": generate_rows(
            40,
            station_id=[1, 2, 3],
            measure=WEATHER_MEASURES,
            country=COUNTRIES,
            **{name.lower(): weather_values for name in MONTH_NAMES},
        ),
        "sheet_rows": generate_rows(
            400,
            release_id=[1, 2, 5],
            sheet=[*SHEETS, SHEETS[0], "Notes"],
            **SHEET_LABELS,
            **dict.fromkeys(["y2019", "y2020", "y2021", "y2022b"], CELL_VALUES),
        ),
        "listing_files": _generate_rental_files(rng, "listings", _LISTING_FIELD_VALUES),
        "monthly_files": _generate_rental_files(rng, "monthly", _MONTHLY_FIELD_VALUES),
        "climate_files": _generate_climate_files(rng),
        "tourism_workbooks": _generate_workbooks(rng),
    }


_TEXT_VALUES = [name for name in NAMES if name is not None]
_LISTING_FIELD_VALUES = {
    "listing_id": ID_FIELD_VALUES[1:],
    **dict.fromkeys(
        ["listing_name", "listing_type", "room_type", "city", "a", "a b", "Z"],
        _TEXT_VALUES,
    ),
    **dict.fromkeys(
        ["guests", "bedrooms", "rating_overall", "ttm_revenue"], NUMERIC_FIELD_VALUES
    ),
    "instant": ["true", "FALSE", "null"],
    "photos": ["1", "+2", " 007 ", "None"],
    "wide": ["1", "9223372036854775808"],
    "blank": ["", "NaN"],
}
_MONTHLY_FIELD_VALUES = {
    "listing_id": ID_FIELD_VALUES,
    "date": ["2019-01", "2019-02-01", "2020-03-28T23:00:00Z", "2021-12", "", "N/A"],
    **dict.fromkeys(
        ["vacant_days", "reserved_days", "occupancy", "revenue", "country"],
        NUMERIC_FIELD_VALUES,
    ),
}


def _generate_csv_text(rng: random.Random, rows: list[list[str]]) -> str:
    line_ending = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(rows)
    bom = rng.choice(["", "\N{BYTE ORDER MARK}"])
    return bom + buffer.getvalue().removesuffix(rng.choice(["", line_ending]))


def _generate_rental_files(
    rng: random.Random, kind: str, pools: dict[str, list[str]]
) -> list[dict]:
    locations = [
        "velmora_marovan bay",
        "velmora_marovan_bay",
        "Élvaria _a+b 100%",
        "NA_None",
        "_",
    ]
    files = []
    for index in range(20):
        header = rng.sample(list(pools), len(pools) - rng.choice([0, 0, 2]))
        rows = [header]
        for _ in range(rng.choice([0, 5, 25])):
            fields = [rng.choice(pools[name]) for name in header]
            rows.append(
                rng.choice([fields] * 8 + [fields[:3], fields + [""], fields * 2, []])
            )
        name = f"{rng.choice(locations)}_{kind}{index}{rng.choice(['.csv'] * 8 + ['.CSV', '.bak'])}"
        delivered_at = rng.choice(DELIVERY_TIMESTAMPS)
        files.append(
            dict(
                file_name=name,
                content=_generate_csv_text(rng, rows),
                delivered_at=delivered_at,
            )
        )
    return files


def _generate_climate_files(rng: random.Random) -> list[dict]:
    countries = ["Velmora", "VELMORA", " Velmora", "Élvaria", "Null", "NA", ""]
    values = ["1.5", " 20 ", "-3", "-99.9", " -99.90", "N/A", "warm", ""]
    files = [{"file_path": "batch/notes.csv", "content": "one\n1,2\n"}]
    for batch in ("early", "late"):
        for name in FILE_MEASURES:
            header = rng.sample(["Site", "Country", *MONTH_NAMES], 14)
            rows = [[rng.choice([column, f"  {column} "]) for column in header]]
            for country in rng.choices(countries + [f"only in {name}"], k=8):
                fields = [
                    country if c == "Country" else rng.choice(values) for c in header
                ]
                rows.append(fields[: rng.choice([14, 14, 14, 9])])
            files.append(
                {
                    "file_path": f"{batch}/{name}",
                    "content": _generate_csv_text(rng, rows),
                }
            )
    return files


def _generate_workbooks(rng: random.Random) -> list[dict]:
    workbooks = []
    for release_id in (1, 2, 3):
        for sheet in SHEETS[: 4 - release_id]:
            header = ["Code", None, "", "Basic data and indicators", None, None, None]
            grid = [["Title"], [], [*header, 2019, "2020", 2021.0, "2022 (plan)", 2.5]]
            for _ in range(40):
                labels = [rng.choice([*pool, ""]) for pool in SHEET_LABELS.values()]
                grid.append(
                    [
                        1,
                        None,
                        None,
                        *labels,
                        *rng.choices([*CELL_VALUES, 5, 1e21, ""], k=6),
                    ]
                )
            content = workbook({"Read me": [[], [], ["x"], ["y"]], sheet: grid})
            name = f"{sheet} {release_id}.xlsx"
            workbooks.append(
                {"file_name": name, "release_id": release_id, "content": content}
            )
    return workbooks
