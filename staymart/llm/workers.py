"""Run vectorised Python functions in Spark tasks, on blocks of bounded size."""

import gc
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import staymart
from staymart.sources import filesystem
from staymart.sources.scratch import new_scratch_path

# Intermediate arrays take about 30x the text size, so blocks are much smaller than Spark's batches.
BLOCK_BYTES = 3 << 20

Columns = Mapping[str, object]

_shipped_to = WeakSet()


def select_id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only `id` (bigint) and `text` (empty if null), to avoid column name collisions."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return df.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each block, which holds up to `BLOCK_BYTES` or a single row."""
    return map_partitions(
        df, lambda blocks: (x for b in blocks for x in func(b)), schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to an iterator over the blocks of each partition.

    `func` yields columns keyed by name; any `schema` columns it omits are filled with nulls.
    """
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(block for batch in batches for block in split_batch(batch)):
            yield from to_table(columns, output_schema).to_batches()
        # The worker is reused by later tasks, whose NumPy arrays cannot use Arrow's memory pool.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Group by `key` and apply `func` to each group. The caller must keep groups small."""
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        _prepare_for_short_tasks()
        return pa.concat_tables(
            to_table(columns, output_schema) for columns in func(group)
        )

    return df.groupBy(key).applyInArrow(process_group, schema)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    """Build a table from lists, NumPy or Arrow arrays, filling missing columns with nulls."""
    num_rows = len(next(iter(columns.values()), ()))
    arrays = [
        columns[f.name] if f.name in columns else pa.nulls(num_rows, f.type)
        for f in schema
    ]
    return pa.table(arrays, schema=schema)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    package_dir = Path(staymart.__file__).parent
    # If the library runs from an archive, it was already submitted with the application.
    if spark.sparkContext in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = new_scratch_path(spark, "staymart")
    zip_path = filesystem.join(folder, f"{folder.rpartition('/')[2]}.zip")
    filesystem.create_folder(spark, folder, temporary=True)
    filesystem.create_file(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _shipped_to.add(spark.sparkContext)


def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Halve a batch until each slice fits in `BLOCK_BYTES` or has one row, preserving order."""
    if batch.num_rows > 1 and batch.nbytes > BLOCK_BYTES:
        yield from split_batch(batch[: batch.num_rows // 2])
        yield from split_batch(batch[batch.num_rows // 2 :])
    elif batch.num_rows:
        yield batch


@cache
def _prepare_for_short_tasks() -> None:
    """Reduce the Python worker's fixed overhead per task and per group."""
    # A full garbage collection follows every task; freezing makes it skip the imported libraries.
    gc.collect()
    gc.freeze()
    # glibc retains freed memory for reuse, up to twice the largest freed allocation under 32 MB.
    np.empty(30 << 20, np.uint8)
