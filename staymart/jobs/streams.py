"""Streaming jobs. The `stream_*` jobs replay stored deliveries, restarting between batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staymart.session import settings
from staymart.sources import filesystem
from staymart.sources.raw_files import read_raw_files
from staymart.sources.scratch import new_scratch_path
from staymart.sources.snapshots import SnapshotStore
from staymart.sources.tables import read_table
from staymart.streaming import ingest, live_reports
from staymart.streaming.batch_tables import BatchTable
from staymart.streaming.orphans import OrphanRelease
from staymart.streaming.replay import replay, run_available

BATCHES = 3


def ingest_new_files(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Append the monthly files that have arrived since the last run with the same `output_dir`."""
    path = filesystem.join(output_dir, "monthly_records")
    files = read_raw_files(spark, data_dir, "monthly_files", streaming=True)
    checkpoint = filesystem.join(output_dir, "checkpoint")
    run_available(ingest.monthly_records_writer(files, path), checkpoint)
    return ingest.summarize_records_per_file(spark.read.parquet(path))


def stream_monthly_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Ingest each monthly file exactly once and summarize the records per file and month."""
    work_dir = output_dir or new_scratch_path(spark, "stream")
    path = filesystem.join(work_dir, "monthly_records")
    files = read_raw_files(spark, data_dir, "monthly_files")
    replay(
        {"files": files},
        partial(ingest.monthly_records_writer, path=path),
        work_dir,
        batches,
    )
    return ingest.summarize_records_per_file(spark.read.parquet(path))


def stream_new_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Deduplicate the stream by listing and month, emitting each key when it first arrives."""
    work_dir = output_dir or new_scratch_path(spark, "stream")
    table = BatchTable(filesystem.join(work_dir, "new_months"))
    monthly = _monthly(spark, data_dir, "listing_id", "date")
    writer = partial(ingest.new_months_writer, table=table)
    with settings(spark, ingest.ROCKSDB_STATE_SETTINGS):
        replay({"monthly": monthly}, writer, work_dir, batches)
    return table.read(spark)


def stream_occupancy_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Keep the occupancy-by-country report up to date from a stream of monthly rows."""
    monthly = _monthly(spark, data_dir, "country", "date", "occupancy")
    return _run_report_stream(
        monthly, live_reports.occupancy_report_writer, output_dir, batches
    )


def stream_delivery_lateness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Monitor the volume and lateness of incoming monthly rows per country and week."""
    monthly = _monthly(spark, data_dir, "country", "date")
    return _run_report_stream(
        monthly, live_reports.lateness_writer, output_dir, batches
    )


def stream_orphan_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Buffer streamed monthly rows until their listing has arrived, then release them."""
    work_dir = output_dir or new_scratch_path(spark, "stream")
    orphan_release = OrphanRelease(work_dir)
    tables = {
        name: read_table(spark, data_dir, f"{name}_data")
        for name in ("monthly", "listings")
    }
    replay(tables, orphan_release.writer, work_dir, batches)
    return orphan_release.status(spark)


def _monthly(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "monthly_data").select(*columns, "delivered_at")


def _run_report_stream(
    monthly: DataFrame, writer: Callable, output_dir: str | None, batches: int
) -> DataFrame:
    spark = monthly.sparkSession
    work_dir = output_dir or new_scratch_path(spark, "stream")
    store = SnapshotStore(spark, filesystem.join(work_dir, "report"))
    with settings(spark, live_reports.SMALL_STATE_SETTINGS):
        replay({"monthly": monthly}, partial(writer, store=store), work_dir, batches)
    return store.current().table(live_reports.REPORT_TABLE)
