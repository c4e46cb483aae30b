"""Update stored tables incrementally, without a full reload.

These jobs run an initial load from the deliveries before a cutoff, then apply the later ones.
Reruns into the same directory are idempotent: they add new deliveries without double counting.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staymart.operators.frames import union_with_label
from staymart.plans import incremental, listings, type_report, warehouse_growth
from staymart.plans.progress import is_watermark_before
from staymart.plans.staging import CUTOFF, Staging, split_deliveries
from staymart.sources.scratch import new_scratch_path, output_table_path
from staymart.sources.snapshots import SnapshotStore
from staymart.sources.tables import read_table, read_tables, store_table


def monthly_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Upsert late-arriving and restated rows into a stored table keyed by listing and month."""
    columns = [
        "listing_id",
        "date",
        "reserved_days",
        "occupancy",
        "rate_avg",
        "revenue",
    ]
    monthly = read_table(spark, data_dir, "monthly_data").select(
        *columns, "delivered_at"
    )
    store = SnapshotStore(spark, output_dir or new_scratch_path(spark, "monthly"))
    initial_df, incremental_df = split_deliveries(monthly, cutoff)
    if not store.latest():
        incremental.merge_monthly(store, initial_df)
    incremental.merge_monthly(store, incremental_df)
    return store.current().table(incremental.MONTHLY_TABLE)


def listing_stable_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Assign listings dense surrogate keys that are stable across incremental loads."""
    store = SnapshotStore(spark, output_dir or new_scratch_path(spark, "listing_keys"))
    initial_df, incremental_df = split_deliveries(
        read_table(spark, data_dir, "listings_data"), cutoff
    )
    if not store.latest():
        incremental.extend_listing_keys(store, initial_df, load_no=1)
    incremental.extend_listing_keys(store, incremental_df, load_no=2)
    return store.current().table(incremental.KEYS_TABLE)


def month_partition_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2025, 1, 1),
) -> DataFrame:
    """Overwrite only the month partitions of a fact table that are affected by late deliveries."""
    monthly = read_table(spark, data_dir, "monthly_data")
    path = output_table_path(spark, output_dir, "monthly_by_date")
    initial_df, incremental_df = split_deliveries(monthly, cutoff)
    before = incremental.build_file_inventory(
        incremental.write_month_partitions(initial_df, path)
    )
    after = incremental.build_file_inventory(
        incremental.refresh_months(monthly, incremental_df, path)
    )
    return incremental.compare_inventories(before, after)


def type_report_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Incrementally refresh the stored report by type, and return its before and after versions."""
    store = SnapshotStore(spark, output_dir or new_scratch_path(spark, "type_report"))
    tables = read_tables(spark, data_dir, "monthly_data", "listings_data")
    base_version = next(
        (
            version
            for version in store.history()
            if is_watermark_before(version, cutoff)
        ),
        None,
    )
    before = type_report.refresh(
        store, base_version, *[split_deliveries(df, cutoff)[0] for df in tables]
    )
    phases = {
        "before": before,
        "after": type_report.refresh(store, store.current(), *tables),
    }
    reports = {
        phase: version.table(type_report.REPORT_TABLE)
        for phase, version in phases.items()
    }
    return union_with_label(reports, "phase")


def warehouse_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Append new deliveries to a published warehouse, and report which load added each id."""
    store = SnapshotStore(spark, output_dir or new_scratch_path(spark, "warehouse"))
    staged = Staging.read(spark, data_dir)
    if not store.latest():
        initial_tourism = staged.tourism.filter(staged.tourism.year < cutoff.year)
        warehouse_growth.append_delivery(
            store, staged.before(cutoff)._replace(tourism=initial_tourism)
        )
    return warehouse_growth.count_member_references(
        warehouse_growth.append_delivery(store, staged)
    )


def listing_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a dated history of each listing's rating, cancellation policy and room type."""
    history = listings.listing_history(read_table(spark, data_dir, "listings_data"))
    return store_table(history, output_table_path(spark, output_dir, "listing_history"))
