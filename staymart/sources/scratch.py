"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from staymart.session import is_local
from staymart.sources import filesystem
from staymart.sources.tables import table_path

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _local_scratch_dir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory, for output with no explicit location."""
    return filesystem.join(get_checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def output_table_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of table `name` in `output_dir`, defaulting to a new scratch directory."""
    return table_path(output_dir or new_scratch_path(spark, "output"), name)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a table in the checkpoint directory, kept until the application exits.

    Besides truncating lineage, this prepares the lookup side of a join. Spark then knows its actual
    size and broadcasts it only below the session's threshold. Above that, both sides are plain
    shuffles, the only plan shape in which AQE splits a skewed key across tasks.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "work")
    filesystem.create_folder(spark, folder, temporary=True)
    return _stored(df, folder)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes large intermediate tables, deleted on context exit."""
    with filesystem.passing_folder(spark, get_checkpoint_dir(spark)) as folder:
        yield lambda df: _stored(df, filesystem.join(folder, uuid.uuid4().hex))


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@cache
def _local_scratch_dir() -> str:
    folder = tempfile.mkdtemp(prefix="staymart-")
    log.warning(
        "%s is not set: output without a folder of its own goes to %s and is deleted at exit",
        SHARED_FOLDER_SETTING,
        folder,
    )
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
