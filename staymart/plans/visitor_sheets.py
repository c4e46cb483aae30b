"""Parse releases of visitor statistics sheets into yearly measures per country.

A sheet names each country once, above its block of rows. It has three label columns without
headers and one column per year. `from_workbooks` and `from_wide_rows` normalize the two input
formats to the schema that the other functions expect: `release_id`, `sheet`, `row_no`,
`country`, the three labels, and `years`, an array of (year, cell_text).
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.functions.nulls import all_not_null
from staymart.functions.numbers import to_double
from staymart.operators.dedupe import keep_first, keep_top
from staymart.operators.frames import alias_columns
from staymart.operators.running import forward_fill
from staymart.schemas import TOURISM_MEASURES
from staymart.sources.scratch import materialize
from staymart.sources.workbooks import read_rows

# The publisher's layout: sheet names, title rows, label columns (zero-based) and row labels.
PURPOSE_SHEET = "Inbound Tourism-Purpose"
EXPENDITURE_SHEET = "Inbound Tourism-Expenditure"
DEPARTURES_SHEET = "Outbound Tourism-Departures"
SHEETS = (PURPOSE_SHEET, EXPENDITURE_SHEET, DEPARTURES_SHEET)
TITLE_ROWS = 2
LABEL_COLUMNS = {"country": 3, "unnamed_4": 4, "unnamed_5": 5, "unnamed_6": 6}
PURPOSES = {
    "arrivals_personal": "Personal",
    "arrivals_business": "Business and professional",
}
TRAVEL_LABEL = "Travel"

_KEY_COLUMNS = ["release_id", "country", "year"]


def from_workbooks(workbooks: DataFrame) -> DataFrame:
    """Read sheets from XLSX files, decoding each file once. Integer headers are parsed as years."""

    def get_cell_text(cell: Column) -> Column:
        return F.coalesce(cell["cell_text"], cell["cell_number"].cast("string"))

    def get_label(column_no: int) -> Column:
        matching_cells = F.filter("cells", lambda cell: cell["column_no"] == column_no)
        return F.get(F.transform(matching_cells, get_cell_text), 0)

    years = F.transform(
        F.filter("cells", lambda cell: cell["column_name"].rlike(r"\A[0-9]{1,9}\z")),
        lambda cell: _year_cell(cell["column_name"].cast("int"), get_cell_text(cell)),
    )
    labels = {name: get_label(column_no) for name, column_no in LABEL_COLUMNS.items()}
    rows = read_rows(workbooks, SHEETS, TITLE_ROWS)
    return materialize(
        rows.select(
            "release_id",
            "sheet",
            "row_no",
            *alias_columns(labels),
            years.alias("years"),
        )
    )


def from_wide_rows(sheet_rows: DataFrame) -> DataFrame:
    """Read sheets from a wide table with year columns named `y<digits>`, such as `y2019`."""
    cells = [
        _year_cell(F.lit(int(name[1:])), F.col(name).cast("string"))
        for name in sheet_rows.columns
        if re.fullmatch("y[0-9]+", name)
    ]
    years = F.array(*cells).cast("array<struct<year int, cell_text string>>")
    return sheet_rows.select(
        "release_id", "sheet", "row_no", *LABEL_COLUMNS, years.alias("years")
    )


def fill_countries(sheets: DataFrame) -> DataFrame:
    """Forward-fill `country` within each sheet. `label_row_no` is the value's source row."""
    return forward_fill(
        sheets, "country", ["release_id", "sheet"], "row_no", "label_row_no"
    )


def unpivot_years(sheets: DataFrame) -> DataFrame:
    """Unpivot to one row per sheet row and `year`, parsing `cell_text` into `cell_number`."""
    cells = sheets.select("*", F.inline("years")).drop("years")
    return cells.withColumn("cell_number", to_double(F.col("cell_text")))


def clean_arrivals(sheets: DataFrame) -> DataFrame:
    """Return personal, business and total arrivals per release, country and year.

    Each purpose uses its first non-blank cell, even if it is not numeric. The total is the sum of
    the two purposes; the sheet's own total is ignored.
    """
    return (
        _get_non_blank_cells(sheets, PURPOSE_SHEET)
        .groupBy(_KEY_COLUMNS)
        .agg(*_arrival_aggregates())
    )


def clean_expenditure(sheets: DataFrame) -> DataFrame:
    """Extract every inbound travel expenditure value with its `row_no`. Keys may repeat."""
    return _extract_measure(sheets, EXPENDITURE_SHEET, "tourism_expenditure")


def clean_departures(sheets: DataFrame) -> DataFrame:
    """Extract every outbound departures value with its `row_no`. Keys may repeat."""
    return _extract_measure(sheets, DEPARTURES_SHEET, "total_departures")


def clean_tourism(sheets: DataFrame) -> DataFrame:
    """Build the tourism staging table: arrivals with each combination of spending and departures.

    Sheets are matched on the exact country name, which is lowercased afterwards. `row_no` orders
    the rows of each country and year by release, original country name, then sheet row. The
    warehouse keeps the first when it deduplicates.

    All three sheets are forward-filled and grouped together. Each collected list comes from a
    single sheet, so its size is bounded by the sheet row limit.
    """

    def collect_values(sheet: str) -> Column:
        is_sheet_value = (F.col("sheet") == sheet) & all_not_null("cell_number")
        cells = F.sort_array(
            F.collect_list(F.when(is_sheet_value, F.struct("row_no", "cell_number")))
        )
        return F.when(F.size(cells) > 0, cells["cell_number"]).otherwise(
            F.array(F.lit(None))
        )

    aggregated = (
        _get_non_blank_cells(sheets, *SHEETS)
        .groupBy(_KEY_COLUMNS)
        .agg(
            F.bool_or(F.col("sheet") == PURPOSE_SHEET).alias("has_arrivals"),
            *_arrival_aggregates(),
            collect_values(EXPENDITURE_SHEET).alias("spending"),
            collect_values(DEPARTURES_SHEET).alias("departures"),
        )
    )
    country = F.lower("country")
    departures_size = F.size("departures").cast("bigint")
    window = Window.partitionBy(country, "year").orderBy("release_id", "country")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    row_offset = F.sum(F.size("spending") * departures_size).over(window)
    row_no = (
        F.zeroifnull("before")
        + F.col("spending_no") * departures_size
        + F.col("departures_no")
        + 1
    )
    return (
        aggregated.filter("has_arrivals")
        .withColumn("before", row_offset)
        .select(
            "*", F.posexplode("spending").alias("spending_no", "tourism_expenditure")
        )
        .select(
            "*", F.posexplode("departures").alias("departures_no", "total_departures")
        )
        .withColumn("country", country)
        .select(row_no.alias("row_no"), *_KEY_COLUMNS, *TOURISM_MEASURES)
    )


def summarize_arrival_revisions(sheets: DataFrame) -> DataFrame:
    """Return the latest arrivals and revisions across releases per country, year and purpose."""
    purpose = F.col("unnamed_6")
    arrivals = (
        _get_non_blank_cells(sheets, PURPOSE_SHEET)
        .filter(purpose.isin(*PURPOSES.values()))
        .select(
            F.lower("country").alias("country"),
            "year",
            purpose.alias("purpose"),
            "release_id",
            "row_no",
            F.col("cell_number").alias("value"),
        )
    )
    key = ["country", "year", "purpose"]
    value = F.col("value")
    arrivals = arrivals.filter(all_not_null(*key, "value"))
    per_release = materialize(keep_first(arrivals, [*key, "release_id"], ["row_no"]))
    revision_stats = per_release.groupBy(key).agg(
        F.count("*").alias("release_count"),
        F.max("release_id").alias("latest_release_id"),
        F.max_by(value, "release_id").alias("latest_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    previous = keep_top(per_release, key, [F.desc("release_id")], 2, "age").filter(
        F.col("age") == 2
    )
    return revision_stats.join(previous, key, "left").select(
        *key,
        "release_count",
        "latest_release_id",
        "latest_value",
        value.alias("previous_value"),
        "min_value",
        "max_value",
    )


def _year_cell(year: Column, text: Column) -> Column:
    return F.struct(year.alias("year"), text.alias("cell_text"))


def _get_non_blank_cells(sheets: DataFrame, *sheet_names: str) -> DataFrame:
    """Return the named sheets' non-blank data cells, forward-filling countries before filtering."""
    sheet = F.col("sheet")
    is_data_row = (
        F.when(
            sheet == PURPOSE_SHEET,
            F.col("unnamed_4").isNull() & all_not_null("unnamed_6"),
        )
        .when(sheet == EXPENDITURE_SHEET, F.col("unnamed_5") == TRAVEL_LABEL)
        .when(sheet == DEPARTURES_SHEET, F.col("unnamed_6").isNull())
    )
    rows = fill_countries(sheets.filter(sheet.isin(*sheet_names)))
    return unpivot_years(rows.filter(is_data_row & all_not_null("country"))).filter(
        all_not_null("cell_text")
    )


def _arrival_aggregates() -> list[Column]:
    """Return the aggregate expressions for total, personal and business arrivals."""
    purpose = F.when(F.col("sheet") == PURPOSE_SHEET, F.col("unnamed_6"))
    first_values = {
        name: F.min_by("cell_number", F.when(purpose == label, F.col("row_no")))
        for name, label in PURPOSES.items()
    }
    total = first_values["arrivals_personal"] + first_values["arrivals_business"]
    return [total.alias("total_arrivals"), *alias_columns(first_values)]


def _extract_measure(sheets: DataFrame, sheet: str, measure_name: str) -> DataFrame:
    numeric_cells = _get_non_blank_cells(sheets, sheet).filter(
        all_not_null("cell_number")
    )
    return numeric_cells.select(
        *_KEY_COLUMNS, F.col("cell_number").alias(measure_name), "row_no"
    )
