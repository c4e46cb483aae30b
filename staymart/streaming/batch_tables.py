"""Idempotent `foreachBatch` sinks for exactly-once writes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.sources import filesystem


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by micro-batch ID.

    Spark retries an interrupted batch with the same ID, so the retry overwrites its partition.
    Set `columns` to a DDL schema to make the table readable before any rows are written.
    """

    path: str
    columns: str | None = None
    partition_by: str | None = None

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, overwriting any previous attempt."""
        df.write.parquet(self._folder(batch_id), "overwrite", self.partition_by)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all batches."""
        return self._batches(spark).drop("batch_id")

    def read_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the batches before `batch_id`, whether or not that batch was already attempted."""
        return (
            self._batches(spark).filter(F.col("batch_id") < batch_id).drop("batch_id")
        )

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return spark.read.parquet(self._folder(batch_id))

    def _batches(self, spark: SparkSession) -> DataFrame:
        if self.columns is None:
            return spark.read.parquet(self.path)
        paths = [self.path] if filesystem.exists(spark, self.path) else []
        return spark.read.schema(f"{self.columns}, batch_id bigint").parquet(*paths)

    def _folder(self, batch_id: int) -> str:
        return filesystem.join(self.path, f"batch_id={batch_id}")
