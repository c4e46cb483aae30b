"""Replay stored deliveries through a stream, as in a backfill before switching to the live feed."""

from collections.abc import Callable, Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from staymart.operators.frames import union_by_name
from staymart.sources import filesystem


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start a stream from its checkpoint, process all available data, and stop it."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    tables: Mapping[str, DataFrame],
    make_writer: Callable[..., DataStreamWriter],
    folder: str,
    batches: int,
) -> None:
    """Stream whole tables in `delivered_at` order, split into `batches` periods of equal length.

    `make_writer` receives each stream as a keyword argument named after its table. Each period is
    appended to a landing folder under `folder`, and the stream is restarted between periods.
    """
    spark = next(iter(tables.values())).sparkSession
    checkpoint = filesystem.join(folder, "checkpoint")
    landing_paths = {name: filesystem.join(folder, "landing", name) for name in tables}
    for path in landing_paths.values():
        # Fails if the folder exists from an earlier replay, whose rows would be double-counted.
        filesystem.create_folder(spark, path)
    streams = {
        name: spark.readStream.schema(df.schema).parquet(landing_paths[name])
        for name, df in tables.items()
    }
    writer = make_writer(**streams)
    for period_filter in _build_period_filters(
        union_by_name(df.select("delivered_at") for df in tables.values()), batches
    ):
        for name, df in tables.items():
            df.filter(period_filter).write.mode("append").parquet(landing_paths[name])
        run_available(writer, checkpoint)


def _build_period_filters(deliveries_df: DataFrame, count: int) -> list[Column]:
    """Return chronological filters on `delivered_at` such that each row matches exactly one.

    Rows with a null timestamp match the first filter.
    """
    if count < 1:
        raise ValueError("a replay needs at least one batch")
    ts = F.col("delivered_at")
    bounds = [F.min(ts) + (F.max(ts) - F.min(ts)) * (n / count) for n in range(count)]
    # Collect the bounds as strings to avoid time zone conversion.
    bound_strings = deliveries_df.agg(
        *[bound.cast("string") for bound in bounds]
    ).first()
    bound_filters = [
        ts.isNotNull() & (ts >= F.lit(bound).cast("timestamp_ntz"))
        for bound in bound_strings[1:]
    ]
    start_filters = [F.lit(True), *bound_filters]
    return [
        started & ~ended for started, ended in pairwise(start_filters)
    ] + start_filters[-1:]
