"""Streaming ingestion of monthly files and rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from staymart.functions.months import is_valid_month
from staymart.plans.rental_files import monthly_records
from staymart.streaming.batch_tables import BatchTable

# Keep streaming state on disk in RocksDB rather than on the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def monthly_records_writer(files: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends typed monthly records, with their file name, to a table."""
    return monthly_records(files).writeStream.format("parquet").option("path", path)


def summarize_records_per_file(records: DataFrame) -> DataFrame:
    """Count rows and sum reserved days in `monthly_records_writer` output.

    Results are grouped by file, month, country and city.
    """
    return records.groupBy("file_name", "date", "country", "city").agg(
        F.count("*").alias("row_count"), F.sum("reserved_days").alias("reserved_days")
    )


def new_months_writer(monthly: DataFrame, table: BatchTable) -> DataStreamWriter:
    """Return a writer that appends each (listing, month) key once, with its first delivery time.

    A month can be restated years later, so keys never expire: start the query with
    `ROCKSDB_STATE_SETTINGS`. Deduplication uses an aggregation because `dropDuplicates` would keep
    an arbitrary row from the first batch and shuffle all duplicates of a skewed key to one task.
    """
    batch_time = F.col("batch_time")
    keys = (
        monthly.filter(is_valid_month(F.col("date")))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("listing_id", "date")
        .agg(
            F.min("delivered_at").alias("first_delivered_at"),
            # `current_timestamp` is constant within a micro-batch, even on retry. A key updated
            # by this batch is therefore new if it has only one distinct batch timestamp.
            (F.min(batch_time) == F.max(batch_time)).alias("is_new"),
        )
    )
    new_keys = keys.filter("is_new").drop("is_new")
    return new_keys.writeStream.outputMode("update").foreachBatch(table.write)
