"""Read Parquet input tables and safely overwrite Parquet outputs."""

import re
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from staymart.schemas import INPUT_SCHEMAS
from staymart.sources import filesystem

# Entries in a Spark output directory: data files, markers, checksums and partition directories.
_OUTPUT_ENTRY_PATTERN = re.compile(
    r"\.?(part-|_SUCCESS|_temporary|spark-staging-)|\w+="
)


class MissingTableError(FileNotFoundError):
    """Raised when a required table is not found at its expected path."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`."""
    return filesystem.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its schema, raising `MissingTableError` if it doesn't exist."""
    path = table_path(data_dir, name)
    if not filesystem.exists(spark, path):
        raise MissingTableError(f"input table {name} is missing: nothing at {path}")
    reader = (
        spark.read.schema(INPUT_SCHEMAS[name]) if name in INPUT_SCHEMAS else spark.read
    )
    return reader.parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite the table at `path`, optionally partitioned by `partition_by`."""
    validate_overwrite_path(df, path)
    # Rebalance to limit the files per partition while spreading skewed partitions across tasks.
    output_df = df.hint("rebalance", partition_by) if partition_by else df
    output_df.write.parquet(path, mode="overwrite", partitionBy=partition_by)


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` and read it back."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def validate_overwrite_path(df: DataFrame, path: str) -> None:
    """Raise unless `path` is missing, empty, or contains only Spark output that `df` doesn't read.

    Spark's overwrite mode would delete everything at the path, even the job's own input.
    """
    spark = df.sparkSession
    names = filesystem.list_names(spark, path)
    if not names:
        return
    target = _normalize_uri(filesystem.to_uri(spark, path))
    if any(_normalize_uri(source).startswith(target) for source in df.inputFiles()):
        raise ValueError(
            f"refusing to overwrite {path}: it holds input of the same job"
        )
    if unknown := [name for name in names if not _OUTPUT_ENTRY_PATTERN.match(name)]:
        raise ValueError(
            f"refusing to overwrite {path}: {unknown[0]} is no part of a Spark output"
        )


def _normalize_uri(uri: str) -> str:
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path).rstrip('/')}/"
