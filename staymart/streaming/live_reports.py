"""Streaming reports, republished after every micro-batch of monthly rows.

State is one row per country and period, so it stays small without a watermark, and late data is
never dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from staymart.functions.months import months_until, valid_month_or_null, week_start
from staymart.functions.numbers import sum_of_counts
from staymart.operators.rollup import rollup
from staymart.plans import reports
from staymart.sources.snapshots import SnapshotStore

REPORT_TABLE = "report"
# Start these queries with few shuffle partitions. Most aggregation happens map-side, and one state
# store per shuffle partition at cluster scale would only add thousands of files to every batch.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}
# Maximum on-time delay in months: each month's rows are due the following month.
ON_TIME_DELAY = 1


def occupancy_report_writer(
    monthly: DataFrame, store: SnapshotStore
) -> DataStreamWriter:
    """Return a writer for occupancy by country and month of year, with subtotals and row counts."""

    def add_subtotals(totals: DataFrame) -> DataFrame:
        return rollup(
            totals,
            [reports.COUNTRY, reports.MONTH],
            row_count=sum_of_counts("row_count"),
            avg_occupancy=reports.rounded_occupancy(),
        )

    totals = reports.occupancy_totals(reports.with_month_label(monthly), "month")
    return _build_report_writer(totals, store, add_subtotals)


def lateness_writer(monthly: DataFrame, store: SnapshotStore) -> DataStreamWriter:
    """Return a writer for row counts and delay metrics by country and delivery week."""
    delivered_at = F.col("delivered_at")
    delay_months = months_until(valid_month_or_null(F.col("date")), delivered_at)
    weekly_stats = monthly.groupBy(
        week_start(delivered_at).alias("week_start"), "country"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(delay_months > ON_TIME_DELAY).alias("late_count"),
        F.max(delay_months).alias("max_delay"),
    )
    return _build_report_writer(weekly_stats, store)


def _build_report_writer(
    aggregated_df: DataFrame,
    store: SnapshotStore,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    last_version = None

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_version
        draft = store.begin(after=last_version)
        draft.write(REPORT_TABLE, transform(batch_df))
        last_version = draft.commit(batch_id=batch_id).version

    return aggregated_df.writeStream.outputMode("complete").foreachBatch(publish_batch)
