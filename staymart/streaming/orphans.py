"""Buffer orphaned monthly rows until their listing arrives.

A listing may be years late, so no watermark applies. A stream-stream join would keep every monthly
row in state indefinitely, with all rows of a hot key in one task. Instead, state is stored in two
tables that each batch appends to: the listings seen so far, and the rows partitioned by status. An
orphaned row is written only twice: as held on arrival, and as released when its listing arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from staymart.operators.frames import union_by_name, union_with_label
from staymart.schemas import INPUT_SCHEMAS
from staymart.session import settings
from staymart.sources import filesystem
from staymart.streaming.batch_tables import BatchTable

# Target number of rows each task sorts for a join, regardless of batch and state size.
TASK_ROWS = 250_000

_HELD, _RELEASED = "held", "released"


class OrphanRelease:
    """Manage the stream's state tables under one folder, for monthly rows of a given schema."""

    def __init__(
        self, folder: str, schema: StructType = INPUT_SCHEMAS["monthly_data"]
    ) -> None:
        self.listed = BatchTable(
            filesystem.join(folder, "listed"),
            "listing_id bigint, listed_at timestamp_ntz",
        )
        rows_ddl = f"{schema.toDDL()}, listed_at timestamp_ntz, status string"
        self.rows = BatchTable(
            filesystem.join(folder, "rows"), rows_ddl, partition_by="status"
        )

    def writer(self, monthly: DataFrame, listings: DataFrame) -> DataStreamWriter:
        """Return a writer that releases monthly rows with `listed_at` once their listing arrives."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            is_listing = F.col("source") == "listings"
            with settings(
                batch_df.sparkSession, self._bounded_tasks(batch_df, batch_id)
            ):
                self._remember(batch_df.filter(is_listing), batch_id)
                self._sort_out(batch_df.filter(~is_listing).drop("source"), batch_id)

        sources = {
            "monthly": monthly,
            "listings": listings.select("listing_id", "delivered_at"),
        }
        return union_with_label(sources, "source").writeStream.foreachBatch(
            process_batch
        )

    def released(self, spark: SparkSession) -> DataFrame:
        """Return the rows whose listing has arrived."""
        return _filter_by_status(self.rows.read(spark), _RELEASED)

    def held(self, spark: SparkSession) -> DataFrame:
        """Return the rows whose listing has not arrived yet."""
        held_history_df = _filter_by_status(self.rows.read(spark), _HELD)
        return held_history_df.join(self.listed.read(spark), "listing_id", "left_anti")

    def status(self, spark: SparkSession) -> DataFrame:
        """Count the released rows, rows released after a delay, and held rows per listing id."""
        listed_at = F.col("listed_at")
        rows = union_with_label(
            {_RELEASED: self.released(spark), _HELD: self.held(spark)}, "status"
        )
        return rows.groupBy("listing_id").agg(
            *[
                F.count_if(F.col("status") == s).alias(f"{s}_rows")
                for s in (_RELEASED, _HELD)
            ],
            F.count_if(F.col("delivered_at") < listed_at).alias("waited_rows"),
            F.min(listed_at).alias("listed_at"),
        )

    def _bounded_tasks(self, batch_df: DataFrame, batch_id: int) -> dict[str, str]:
        """Return Spark settings that scale partitions with input size to bound per-task memory."""
        spark = batch_df.sparkSession
        known_df = self.listed.read_before(spark, batch_id)
        held_history_df = _filter_by_status(
            self.rows.read_before(spark, batch_id), _HELD
        )
        row_count = union_by_name(
            df.select("listing_id") for df in (batch_df, known_df, held_history_df)
        ).count()
        # Allowing more concurrent writers than statuses lets a task skip the sort before writing.
        writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": "3"}
        if row_count <= TASK_ROWS:
            return writer_conf
        num_partitions = max(
            -(-row_count // TASK_ROWS), spark.sparkContext.defaultParallelism
        )
        return writer_conf | {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }

    def _remember(self, listings: DataFrame, batch_id: int) -> None:
        """Add a batch's previously unseen listings to `listed`."""
        arrivals_df = listings.groupBy("listing_id").agg(
            F.min("delivered_at").alias("listed_at")
        )
        known_df = self.listed.read_before(listings.sparkSession, batch_id)
        self.listed.write(
            arrivals_df.join(known_df, "listing_id", "left_anti"), batch_id
        )

    def _sort_out(self, monthly: DataFrame, batch_id: int) -> None:
        """Write new rows with their status, and release held rows matching this batch's listings."""
        spark = monthly.sparkSession
        released_status = F.lit(_RELEASED)
        listed_df = self.listed.read(spark).withColumn("status", released_status)
        new_rows_df = monthly.join(listed_df, "listing_id", "left").fillna(
            _HELD, "status"
        )
        new_listings_df = self.listed.read_batch(spark, batch_id).withColumn(
            "status", released_status
        )
        held_df = _filter_by_status(self.rows.read_before(spark, batch_id), _HELD).drop(
            "listed_at"
        )
        self.rows.write(
            union_by_name([new_rows_df, held_df.join(new_listings_df, "listing_id")]),
            batch_id,
        )


def _filter_by_status(rows: DataFrame, status: str) -> DataFrame:
    return rows.filter(F.col("status") == status).drop("status")
