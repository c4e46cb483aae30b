"""Clean raw supplier files into staging tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staymart.plans import (
    climate,
    rental_files,
    staging,
    staging_checks,
    visitor_sheets,
)
from staymart.sources import workbooks
from staymart.sources.flat_files import store_csv
from staymart.sources.raw_files import FOLDERS, read_raw_files
from staymart.sources.scratch import new_scratch_path
from staymart.sources.tables import read_table


def clean_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    separator: str = "_",
) -> DataFrame:
    """Combine the per-city listing files into one typed staging CSV output."""
    files = read_raw_files(spark, data_dir, "listing_files")
    return _write_staging_output(
        rental_files.clean_listings(files, separator), "listings_data", output_dir
    )


def clean_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    separator: str = "_",
) -> DataFrame:
    """Combine the per-city monthly files into one typed staging CSV output, without orphan rows."""
    listing_ids = rental_files.parse_listing_ids(
        read_raw_files(spark, data_dir, "listing_files")
    )
    files = read_raw_files(spark, data_dir, "monthly_files")
    monthly = rental_files.clean_monthly(files, listing_ids, separator)
    return _write_staging_output(monthly, "monthly_data", output_dir)


def clean_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate station climate files into a staging CSV output of monthly means per country."""
    readings = climate.parse_file_readings(
        read_raw_files(spark, data_dir, "climate_files")
    )
    return _write_staging_output(
        climate.clean_weather(readings), "weather_data", output_dir
    )


def clean_tourism(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the workbooks into a staging CSV output of yearly arrivals, spending and departures."""
    sheets = visitor_sheets.from_workbooks(
        read_raw_files(spark, data_dir, "tourism_workbooks")
    )
    return _write_staging_output(
        visitor_sheets.clean_tourism(sheets), "tourism_data", output_dir
    )


def clean_all_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all four staging CSV outputs, and count the rows, countries and keys in each."""
    raw_files = {name: read_raw_files(spark, data_dir, name) for name in FOLDERS}
    outputs = staging.clean_to_csv(
        **raw_files, folder=output_dir or new_scratch_path(spark, "staging")
    )
    return staging_checks.staging_counts(outputs)


def workbook_cells(
    spark: SparkSession,
    data_dir: str,
    sheets: Sequence[str] = visitor_sheets.SHEETS,
    skip_rows: int = visitor_sheets.TITLE_ROWS,
) -> DataFrame:
    """Read the named sheets of all workbooks into one table of cells."""
    files = read_raw_files(spark, data_dir, "tourism_workbooks")
    return workbooks.read_cells(files, sheets, skip_rows)


def sheet_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each country label through its block of sheet rows."""
    filled = visitor_sheets.fill_countries(_read_sheets(spark, data_dir))
    return filled.select("row_no", "release_id", "sheet", "country", "label_row_no")


def sheet_unpivot_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the sheets' year columns into rows, parsing each cell as a number."""
    cells = visitor_sheets.unpivot_years(_read_sheets(spark, data_dir))
    return cells.select(
        "row_no", "year", "release_id", "sheet", "cell_text", "cell_number"
    )


def clean_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract personal, business and total arrivals per country and year from the sheets."""
    return visitor_sheets.clean_arrivals(_read_sheets(spark, data_dir))


def clean_expenditure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract visitors' travel spending per country and year from the sheets."""
    return visitor_sheets.clean_expenditure(_read_sheets(spark, data_dir)).drop(
        "row_no"
    )


def clean_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract outbound departures per country and year from the sheets."""
    return visitor_sheets.clean_departures(_read_sheets(spark, data_dir)).drop("row_no")


def tourism_from_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the `clean_tourism` result from sheets already parsed into columns."""
    return visitor_sheets.clean_tourism(_read_sheets(spark, data_dir)).drop("row_no")


def arrivals_release_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping releases into the latest arrivals figures, showing their revisions."""
    return visitor_sheets.summarize_arrival_revisions(_read_sheets(spark, data_dir))


def station_unpivot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each station series into twelve monthly rows, with missing readings as null."""
    return climate.explode_station_readings(
        read_table(spark, data_dir, "station_normals")
    )


def weather_from_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the `clean_weather` result from station series already parsed into columns."""
    return climate.clean_weather(station_unpivot_months(spark, data_dir)).drop("row_no")


def climate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reading count for each climate mean, and which means cleaning would drop."""
    return climate.compute_station_coverage(
        read_table(spark, data_dir, "station_normals")
    )


def _read_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_sheets.from_wide_rows(read_table(spark, data_dir, "sheet_rows"))


def _write_staging_output(
    cleaned_df: DataFrame, table_name: str, output_dir: str | None
) -> DataFrame:
    """Write a staging output, and return it without the columns only downstream loads need."""
    paths = staging.csv_manifest(
        output_dir or new_scratch_path(cleaned_df.sparkSession, "staging")
    )
    return store_csv(cleaned_df, paths[table_name]).drop("row_no", "delivered_at")
