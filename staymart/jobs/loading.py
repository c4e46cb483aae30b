"""Load the staging tables, and build and publish the warehouse."""

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from staymart.plans import dashboard, inferred_tables, staging, warehouse
from staymart.plans.staging import Staging
from staymart.plans.warehouse import Warehouse
from staymart.sources import filesystem
from staymart.sources.flat_files import read_csv, write_csv
from staymart.sources.raw_files import FOLDERS, read_loose_files, read_raw_files
from staymart.sources.scratch import new_scratch_path, output_table_path
from staymart.sources.snapshots import SnapshotStore
from staymart.sources.stores import CatalogStore, DatabaseStore, FolderStore
from staymart.sources.tables import read_table, read_tables, store_table

log = logging.getLogger(__name__)


def stage_csv_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_names: Mapping[str, str] | None = None,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Overwrite the staging tables from the CSV files in a directory, skipping missing files.

    Each table is read from `<table>.csv` unless overridden in `file_names`. Tables are written to
    the database at `jdbc_url` if set, otherwise to the output directory.
    """
    if jdbc_url:
        store = DatabaseStore(spark, jdbc_url)
    else:
        store = FolderStore(spark, output_dir or new_scratch_path(spark, "staging"))
    path_overrides = {
        table: filesystem.join(data_dir, name)
        for table, name in (file_names or {}).items()
    }
    loaded = staging.stage_csv_files(
        spark, staging.csv_manifest(data_dir) | path_overrides, store
    )
    return staging.staging_report(spark, loaded, store)


def load_csv_inferred(
    spark: SparkSession, data_dir: str, table: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite a table from a CSV file or all CSV files under a directory, inferring the schema.

    Returns a profile of each column as stored.
    """
    store = FolderStore(spark, output_dir or new_scratch_path(spark, "inferred"))
    return inferred_tables.load(store, table, read_loose_files(spark, data_dir))


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the staged listings as CSV and read them back as a downstream load would."""
    listings = read_table(spark, data_dir, "listings_data").drop("delivered_at")
    path = staging.csv_manifest(output_dir or new_scratch_path(spark, "export"))[
        "listings_data"
    ]
    write_csv(listings, path)
    return read_csv(spark, path, listings.schema)


def table_replace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Create a named listings table, or overwrite its data and schema.

    The table is written to the database at `jdbc_url` if set, otherwise to the catalog.
    """
    if jdbc_url:
        store = DatabaseStore(spark, jdbc_url)
    else:
        store = CatalogStore(spark, output_dir or new_scratch_path(spark, "catalog"))
    table = table or f"listings_{uuid.uuid4().hex}"
    listings = read_table(spark, data_dir, "listings_data").drop("delivered_at")
    row_count = store.replace(table, listings)
    log.info("wrote %d rows to %s", row_count, table)
    return store.read(table)


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    merge_spellings: bool = False,
    by_country: bool = False,
) -> DataFrame:
    """Atomically publish the six warehouse tables, register them as views, and report row counts.

    With `merge_spellings`, countries that differ only in case or padding share one id. With
    `by_country`, the monthly fact table's layout is optimised for filtering by country.
    """
    staged = Staging.read(spark, data_dir)
    if merge_spellings:
        staged = warehouse.normalize_country_spellings(staged)
    store = SnapshotStore(spark, output_dir or new_scratch_path(spark, "warehouse"))
    published = Warehouse.build(staged).publish(store, by_country)
    published.register_views()
    return published.load_report()


def load_warehouse_database(
    spark: SparkSession, data_dir: str, jdbc_url: str
) -> DataFrame:
    """Atomically replace the six warehouse tables in a database, and report row counts.

    `data_dir` contains either a published warehouse or the staging tables to build one from.
    """
    database = DatabaseStore(spark, jdbc_url)
    database.replace_together(Warehouse.at(spark, data_dir).tables())
    return warehouse.summarize_stored_tables(database)


def full_refresh_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw files, stage them, publish the warehouse, and report occupancy and arrivals.

    The stages write to `csv`, `staging` and `warehouse` under the output directory. If a stage
    fails, downstream stages do not run, so the previous warehouse version stays current.
    """
    root = output_dir or new_scratch_path(spark, "refresh")
    csv_dir, staging_dir, warehouse_dir = (
        filesystem.join(root, stage) for stage in ("csv", "staging", "warehouse")
    )
    raw_files = {name: read_raw_files(spark, data_dir, name) for name in FOLDERS}
    staging.clean_to_csv(**raw_files, folder=csv_dir)
    # Cleaning has already handled missing values, so a country named NA must not become null.
    manifest = staging.csv_manifest(csv_dir)
    staging.stage_csv_files(
        spark, manifest, FolderStore(spark, staging_dir), missing_tokens=()
    )
    new_warehouse = Warehouse.build(Staging.read(spark, staging_dir))
    published = new_warehouse.publish(SnapshotStore(spark, warehouse_dir))
    return dashboard.run_report(published, "occupancy_vs_arrivals")


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conformed country dimension shared by all three fact tables."""
    return warehouse.dim_country(Staging.read(spark, data_dir))


def dim_country_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map country spellings differing only in case or padding to one id, with usage by source."""
    return warehouse.country_spellings(Staging.read(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the months in `monthly_data`."""
    return warehouse.dim_date(read_table(spark, data_dir, "monthly_data"))


def dim_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the listing dimension with its country key."""
    staged = Staging.read(spark, data_dir)
    return warehouse.dim_listing(staged.listings, warehouse.dim_country(staged))


def fact_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the climate fact table: one row per country and month of the year."""
    staged = Staging.read(spark, data_dir)
    return warehouse.fact_weather(staged.weather, warehouse.dim_country(staged))


def fact_tourism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the visitor statistics fact table: one row per country and year."""
    staged = Staging.read(spark, data_dir)
    return warehouse.fact_tourism(staged.tourism, warehouse.dim_country(staged))


def fact_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly rental fact table with its date and country keys."""
    return Warehouse.build(Staging.read(spark, data_dir)).fact_monthly


def monthly_star_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a denormalised table of monthly facts with calendar, listing and climate attributes."""
    inputs = read_tables(
        spark, data_dir, "monthly_data", "listings_data", "weather_data"
    )
    path = output_table_path(spark, output_dir, "monthly_star")
    return store_table(warehouse.monthly_star(*inputs), path)
