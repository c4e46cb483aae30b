"""Data quality checks for the staging tables and the warehouse: keys, types and value ranges.

For the warehouse checks, the data directory can hold either a published warehouse or staging
tables. With staging tables, the checks run against what a load would publish.
"""

from datetime import date
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from staymart.plans import constrained_load, staging_checks, warehouse_checks
from staymart.plans.staging import CUTOFF, Staging
from staymart.plans.warehouse import Warehouse
from staymart.sources.scratch import new_scratch_path, output_table_path
from staymart.sources.snapshots import SnapshotStore
from staymart.sources.tables import read_table, read_tables, write_table


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of the four staging tables before a load."""
    return staging_checks.profile_numeric_columns(Staging.read(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in staging that would violate the warehouse's primary keys."""
    return staging_checks.find_duplicate_staged_keys(Staging.read(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates for every primary and unique key declared in the warehouse."""
    return warehouse_checks.count_duplicate_keys(Warehouse.at(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every required warehouse column."""
    return warehouse_checks.count_required_column_nulls(Warehouse.at(spark, data_dir))


def check_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warehouse values that are too long or too large for their declared type."""
    return warehouse_checks.count_type_overflows(Warehouse.at(spark, data_dir))


def check_foreign_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count orphan rows in the warehouse and write them out with the foreign key they violate."""
    warehouse = Warehouse.at(spark, data_dir)
    coverage = warehouse_checks.foreign_key_coverage(warehouse)
    orphans = warehouse_checks.orphan_rows(warehouse, coverage)
    write_table(orphans, output_table_path(spark, output_dir, "orphan_rows"))
    return warehouse_checks.count_orphans(coverage)


def warehouse_changes(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Count the rows added and removed by the latest reload of a published warehouse.

    On an initial load, every row counts as added. If `data_dir` holds staging tables instead,
    count the changes caused by deliveries on or after `cutoff`.
    """
    if versions := list(islice(SnapshotStore(spark, data_dir).history(), 2)):
        after, *earlier = map(Warehouse.read, versions)
        before = (
            earlier[0] if earlier else Warehouse(*(table.limit(0) for table in after))
        )
        return warehouse_checks.diff_warehouses(before, after)
    staged = Staging.read(spark, data_dir)
    return warehouse_checks.diff_warehouses(
        Warehouse.build(staged.before(cutoff)), Warehouse.build(staged)
    )


def conform_listing_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the listings to their declared types, flagging over-long text and overflows."""
    return constrained_load.enforce_listing_types(
        read_table(spark, data_dir, "listings_data")
    )


def constrained_fact_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the monthly fact table, quarantining rows that violate its type or key constraints."""
    inputs = read_tables(spark, data_dir, "monthly_data", "listings_data")
    store = SnapshotStore(spark, output_dir or new_scratch_path(spark, "constrained"))
    snapshot = constrained_load.load_monthly(store, *inputs)
    loaded = snapshot.table("fact_monthly")
    quarantine = snapshot.table("quarantine")
    return constrained_load.count_outcomes(loaded, quarantine)


def constrained_warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all six tables, quarantining rows that violate their declared constraints."""
    store = SnapshotStore(spark, output_dir or new_scratch_path(spark, "constrained"))
    snapshot = constrained_load.load_warehouse(store, Staging.read(spark, data_dir))
    return constrained_load.summarize_ledger(snapshot.table("ledger"))


def monthly_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count implausible day counts, occupancy and amounts in the monthly rows, per country."""
    return staging_checks.count_implausible_values(
        read_table(spark, data_dir, "monthly_data")
    )


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much each month's bookings and revenue changed after they were first delivered."""
    return staging_checks.summarize_restatements(
        read_table(spark, data_dir, "monthly_data")
    )


def listing_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each listing with its monthly rows to show what the reports drop or duplicate."""
    inputs = read_tables(spark, data_dir, "listings_data", "monthly_data")
    return staging_checks.reconcile_listings(*inputs)


def listing_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing months in each listing's history."""
    return staging_checks.find_month_gaps(read_table(spark, data_dir, "monthly_data"))


def country_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a country name from the tourism data for each unmatched rental country."""
    inputs = read_tables(spark, data_dir, "monthly_data", "tourism_data")
    return staging_checks.suggest_country_names(*inputs)
