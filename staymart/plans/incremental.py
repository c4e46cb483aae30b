"""Update stored tables incrementally with each delivery. Every step is idempotent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.functions.months import is_valid_month, valid_month_or_null
from staymart.functions.numbers import sum_of_counts
from staymart.operators.dedupe import keep_last
from staymart.operators.frames import union_by_name
from staymart.operators.running import number_rows
from staymart.sources.scratch import materialize
from staymart.sources.snapshots import SnapshotStore
from staymart.sources.tables import validate_overwrite_path

MONTHLY_TABLE = "monthly"
KEYS_TABLE = "listing_keys"
# Deduplication keeps the row that sorts last by these columns for each listing and month.
RESTATEMENT_ORDER = (
    "delivered_at",
    "reserved_days",
    "occupancy",
    "rate_avg",
    "revenue",
)


def merge_monthly(store: SnapshotStore, delivery: DataFrame) -> None:
    """Upsert monthly rows into the store's `MONTHLY_TABLE`, keyed by listing and month.

    Only the months present in the delivery are read and rewritten. The commit is atomic, so a
    failed merge leaves the table unchanged.
    """
    rows = delivery.filter(is_valid_month(F.col("date")))
    if snapshot := store.latest():
        # Safe to collect: the number of distinct valid months is bounded.
        months = [row.date for row in rows.select("date").distinct().collect()]
        rows = union_by_name(
            [rows, snapshot.table(MONTHLY_TABLE).filter(F.col("date").isin(months))]
        )
    deduplicated = keep_last(rows, ["listing_id", "date"], RESTATEMENT_ORDER)
    store.publish_partitions(MONTHLY_TABLE, deduplicated, "date")


def extend_listing_keys(
    store: SnapshotStore, listings: DataFrame, load_no: int
) -> None:
    """Assign surrogate keys to new listings and add them to the store's `KEYS_TABLE`.

    Keys continue the sequence in `listing_id` order. Other loads' partitions aren't rewritten.
    """
    new_ids = listings.select("listing_id").distinct()
    max_key = 0
    same_load_keys = []
    if snapshot := store.latest():
        existing_keys = snapshot.table(KEYS_TABLE)
        new_ids = new_ids.join(existing_keys, "listing_id", "left_anti")
        max_key = existing_keys.count()
        same_load_keys.append(existing_keys.filter(F.col("load_no") == load_no))
    new_keys = number_rows(new_ids, ["listing_id"], "listing_key").withColumns(
        {"listing_key": F.col("listing_key") + max_key, "load_no": F.lit(load_no)}
    )
    if not snapshot or not new_keys.isEmpty():
        store.publish_partitions(
            KEYS_TABLE, union_by_name([new_keys, *same_load_keys]), "load_no"
        )


def write_month_partitions(
    monthly: DataFrame, path: str, keep_other_months: bool = False
) -> DataFrame:
    """Overwrite the table at `path` with one partition per date, and return it.

    `keep_other_months` enables dynamic partition overwrite, which leaves the files of dates
    absent from `monthly` untouched.
    """
    validate_overwrite_path(monthly, path)
    rows = monthly.withColumn("period", _month_partition_value()).hint(
        "rebalance", "period"
    )
    overwrite_mode = "dynamic" if keep_other_months else "static"
    writer = rows.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.partitionBy("period").parquet(path)
    return monthly.sparkSession.read.schema(rows.schema).parquet(path)


def refresh_months(monthly: DataFrame, delivery: DataFrame, path: str) -> DataFrame:
    """Overwrite the date partitions affected by a delivery with all their rows from `monthly`."""
    affected_dates = materialize(
        delivery.select(F.col("date").alias("touched")).distinct()
    )
    join_condition = F.col("date").eqNullSafe(F.col("touched"))
    rows = monthly.join(affected_dates, join_condition, "left_semi")
    return write_month_partitions(rows, path, keep_other_months=True)


def build_file_inventory(table: DataFrame) -> DataFrame:
    """Count a stored table's rows per date and file, materialized to capture its current state."""
    return materialize(
        table.groupBy("date", F.col("_metadata.file_name").alias("file")).count()
    )


def compare_inventories(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare row counts per date in two `build_file_inventory` results, flagging new files."""
    inventories = {"rows_before": before, "rows_after": after}
    sums = [sum_of_counts(name).alias(name) for name in inventories]
    rows = union_by_name(
        df.withColumnRenamed("count", name) for name, df in inventories.items()
    )
    files = rows.groupBy("date", "file").agg(*sums)
    return files.groupBy("date").agg(
        *sums, F.bool_or(F.col("rows_before") == 0).alias("replaced")
    )


def _month_partition_value() -> Column:
    """Return a unique partition value per date; Spark would group empty strings with nulls."""
    date = F.col("date")
    return F.coalesce(
        valid_month_or_null(date),
        F.concat(F.lit("other-"), F.sha1(date)),
        F.lit("undated"),
    )
