"""Build the four staging tables from raw files, load them, and read them."""

import logging
from collections.abc import Collection, Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staymart.functions.months import (
    is_valid_month,
    month_index,
    month_number,
    month_of_year,
    start_of_day,
    year_of,
)
from staymart.functions.nulls import MISSING_TOKENS
from staymart.operators.dedupe import keep_first
from staymart.operators.frames import union_with_label
from staymart.operators.running import number_rows
from staymart.plans import climate, rental_files, visitor_sheets
from staymart.schemas import INPUT_SCHEMAS
from staymart.session import run_concurrently
from staymart.sources import filesystem
from staymart.sources.flat_files import read_csv_fields, store_csv, with_types
from staymart.sources.stores import ROWS, Measure, TableStore
from staymart.sources.tables import read_tables

log = logging.getLogger(__name__)

STAGED_TABLES = ("listings_data", "monthly_data", "tourism_data", "weather_data")
# Default cutoff for jobs: deliveries on or after this date are treated as new.
CUTOFF = date(2024, 1, 1)
DISTINCT_LISTINGS = Measure("COUNT(DISTINCT {})", "listing_id")


class Staging(NamedTuple):
    """The staging tables produced by cleaning and consumed by the warehouse load."""

    listings: DataFrame
    monthly: DataFrame
    tourism: DataFrame
    weather: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Staging":
        """Read the four tables from `data_dir`. If one is missing, raise an error naming it."""
        return cls(*read_tables(spark, data_dir, *STAGED_TABLES))

    def tables(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by stored table name."""
        return dict(zip(STAGED_TABLES, self))

    def before(self, cutoff: date) -> "Staging":
        """Return the tables without the rental rows delivered on or after `cutoff`."""
        return self._replace(
            listings=split_deliveries(self.listings, cutoff)[0],
            monthly=split_deliveries(self.monthly, cutoff)[0],
        )


def csv_manifest(folder: str) -> dict[str, str]:
    """Map each staging table name to its CSV path in `folder`."""
    return {name: filesystem.join(folder, f"{name}.csv") for name in STAGED_TABLES}


def clean_to_csv(
    listing_files: DataFrame,
    monthly_files: DataFrame,
    climate_files: DataFrame,
    tourism_workbooks: DataFrame,
    folder: str,
) -> Staging:
    """Clean the raw files, write four CSV outputs to `folder`, and read them back."""
    paths = csv_manifest(folder)

    def write_rentals() -> tuple[DataFrame, DataFrame]:
        listings = store_csv(
            rental_files.clean_listings(listing_files), paths["listings_data"]
        )
        monthly = rental_files.clean_monthly(monthly_files, listings)
        return listings, store_csv(monthly, paths["monthly_data"])

    def write_tourism() -> DataFrame:
        sheets = visitor_sheets.from_workbooks(tourism_workbooks)
        return store_csv(visitor_sheets.clean_tourism(sheets), paths["tourism_data"])

    def write_weather() -> DataFrame:
        readings = climate.parse_file_readings(climate_files)
        return store_csv(climate.clean_weather(readings), paths["weather_data"])

    rental_tables, *other_tables = run_concurrently(
        listing_files.sparkSession, write_rentals, write_tourism, write_weather
    )
    return Staging(*rental_tables, *other_tables)


def stage_csv_files(
    spark: SparkSession,
    manifest: Mapping[str, str],
    store: TableStore,
    missing_tokens: Collection[str] = MISSING_TOKENS,
) -> dict[str, int | None]:
    """Overwrite each table in `manifest` from its CSV file and return the row count per table.

    For tables and columns with no declared schema, the narrowest compatible types are inferred.
    A missing file is skipped with a warning: its table is left unchanged and its count is None.
    """

    def stage_table(name: str, path: str) -> int | None:
        if not filesystem.exists(spark, path):
            log.warning("skipping %s: nothing at %s", name, path)
            return None
        schema = INPUT_SCHEMAS.get(name, StructType())
        raw_df = read_csv_fields(spark, path)
        if "row_no" in schema.names and "row_no" not in raw_df.columns:
            raw_df = _with_file_order(raw_df)
        elif raw_df.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
            # Rebalance so that casting and writing use all cores despite few input partitions.
            raw_df = raw_df.hint("rebalance")
        row_count = store.replace(name, with_types(raw_df, schema, missing_tokens))
        log.info("loaded %d rows into %s", row_count, name)
        return row_count

    row_counts = run_concurrently(
        spark, *[partial(stage_table, *entry) for entry in manifest.items()]
    )
    return dict(zip(manifest, row_counts))


def staging_report(
    spark: SparkSession, loaded_counts: Mapping[str, int | None], store: TableStore
) -> DataFrame:
    """Report each table's status and stored row and listing counts after `stage_csv_files`."""
    measures = {"row_count": ROWS, "listing_count": DISTINCT_LISTINGS}

    def summarize_table(name: str) -> DataFrame:
        if loaded_counts[name] is None:
            return spark.range(1).select(
                F.lit("skipped"), *[F.lit(None).cast("bigint")] * 2
            )
        return store.measure(name, measures).select(F.lit("loaded"), "*")

    summaries = {
        name: summarize_table(name).toDF("status", *measures) for name in loaded_counts
    }
    return union_with_label(summaries, "table_name")


def split_deliveries(table: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split rows by `delivered_at` into (before `cutoff` or null, on or after `cutoff`)."""
    delivered_at = F.col("delivered_at")
    is_new = delivered_at >= start_of_day(cutoff)
    return table.filter(~is_new | delivered_at.isNull()), table.filter(is_new)


def dated(monthly: DataFrame) -> DataFrame:
    """Filter to rows with a valid month and add `year`, `month` and `month_index`."""
    date_col = F.col("date")
    date_parts = {
        "year": year_of(date_col),
        "month": month_of_year(date_col),
        "month_index": month_index(date_col),
    }
    return monthly.filter(is_valid_month(date_col)).withColumns(date_parts)


def deduplicate_tourism(tourism: DataFrame) -> DataFrame:
    """Keep the first staged row per country and year."""
    return keep_first(tourism, ["country", "year"], ["row_no"]).drop("row_no")


def deduplicate_weather(weather: DataFrame) -> DataFrame:
    """Keep the first staged row per country and month number. Invalid month names become null."""
    parsed = weather.withColumn("month", month_number(F.col("month")))
    return keep_first(parsed, ["country", "month"], ["row_no"]).drop("row_no")


def _with_file_order(raw_df: DataFrame) -> DataFrame:
    """Add `row_no` in source file order. `raw_df` must come directly from a CSV read."""
    position_columns = {
        "_file": F.input_file_name(),
        "_split": F.input_file_block_start(),
        "_place": F.monotonically_increasing_id(),
    }
    numbered = number_rows(
        raw_df.withColumns(position_columns), list(position_columns), "row_no"
    )
    return numbered.withColumn("row_no", F.col("row_no").cast("string")).drop(
        *position_columns
    )
