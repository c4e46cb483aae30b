"""Read raw supplier files as tables with one row per file.

Files are read from a compacted Parquet table if one exists, otherwise from their landing directory.
Compaction helps once there are so many files that listing and opening them is slow.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staymart.schemas import INPUT_SCHEMAS
from staymart.sources import filesystem
from staymart.sources.csv_records import FILE_BYTES
from staymart.sources.tables import read_table, table_path

# Landing directory and glob pattern for each raw file table.
FOLDERS = {
    "listing_files": ("listings", "*.csv"),
    "monthly_files": ("monthly", "*.csv"),
    "climate_files": ("climate", "*.csv"),
    "tourism_workbooks": ("workbooks", "*.xlsx"),
}
# Below this size per core, a compacted table has too few input splits to use all cores.
_MIN_BYTES_PER_CORE = 16 * 1024 * 1024
_LOOSE_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_raw_files(
    spark: SparkSession, data_dir: str, table_name: str, streaming: bool = False
) -> DataFrame:
    """Read a raw file table in `FOLDERS` from compacted Parquet or its landing directory.

    Streaming reads always use the landing directory. There, a workbook's release ID is the numeric
    name of its parent directory, defaulting to 0. As in every Spark file source, files whose names
    start with `_` or `.` are treated as hidden.
    """
    folder_name, pattern = FOLDERS[table_name]
    landing_dir = filesystem.join(data_dir, folder_name)
    is_compacted = filesystem.exists(spark, table_path(data_dir, table_name))
    if not streaming and (is_compacted or not filesystem.exists(spark, landing_dir)):
        return _read_packed(spark, data_dir, table_name)
    return read_loose_files(
        spark, landing_dir, pattern, streaming, INPUT_SCHEMAS[table_name]
    )


def read_loose_files(
    spark: SparkSession,
    path: str,
    pattern: str = "*.csv",
    streaming: bool = False,
    schema: StructType = INPUT_SCHEMAS["listing_files"],
) -> DataFrame:
    """Read a file, or a directory recursively, with the columns of `schema` plus `FILE_BYTES`."""
    reader = (spark.readStream if streaming else spark.read).schema(_LOOSE_FILE_SCHEMA)
    files = reader.load(
        path, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    release_id = F.regexp_extract("path", r"/workbooks/([0-9]+)/[^/]*\z", 1).try_cast(
        "bigint"
    )
    columns = {
        "file_path": F.col("path"),
        "file_name": F.substring_index("path", "/", -1),
        "release_id": F.coalesce(release_id, F.lit(0)),
        "delivered_at": F.col("modificationTime"),
        "content": F.col("content"),
    }
    selected_cols = [columns[field.name].cast(field.dataType) for field in schema]
    return files.select(*selected_cols, "length").toDF(*schema.names, FILE_BYTES)


def _read_packed(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a compacted table, repartitioning a small workbook table across all cores.

    Decoding a workbook costs far more than shuffling it.
    """
    files = read_table(spark, data_dir, table_name)
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        filesystem.size(spark, table_path(data_dir, table_name))
        < cores * _MIN_BYTES_PER_CORE
    )
    if is_small and table_name == "tourism_workbooks":
        return files.repartition(cores, "file_name")
    return files
