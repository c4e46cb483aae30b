"""Deduplication and top-N selection within groups. Null keys are treated as equal."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.operators.skew import MAX_GROUP_ROWS, apply_by_group_size

Order = Sequence[Column | str]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep each group's first row by `order`, nulls first, breaking ties on the other columns.

    Partial aggregation reduces a skewed group to one row per task before the shuffle.
    """
    return _deduplicate(df, keys, order, F.min)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate like `keep_first`, but keep each group's last row."""
    return _deduplicate(df, keys, order, F.max)


def keep_top(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int, rank_column: str
) -> DataFrame:
    """Keep the first `limit` rows of each group, numbered from 1 in `rank_column`.

    Spark applies a row number limit both before and after the shuffle, so each task emits at
    most `limit` rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= limit)


def flag_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    flag_column: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add `flag_column`, true for exactly one row per group: the first by `order`.

    Rows with a skewed leading key are ranked in two stages: within each input partition, which
    also breaks ties between exact duplicates, and then across the partitions' first rows.
    """

    def is_first(*extra_keys: str) -> Column:
        return (
            F.row_number().over(Window.partitionBy(*keys, *extra_keys).orderBy(*order))
            == 1
        )

    def flag_single_stage(rows: DataFrame) -> DataFrame:
        # Partition by the leading key only, so a later join on it avoids a shuffle.
        return rows.repartition(keys[0]).withColumn(flag_column, is_first())

    def flag_two_stage(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("_lane", F.spark_partition_id())
            .withColumn("_lost_in", F.when(~is_first("_lane"), F.col("_lane")))
            .withColumn(flag_column, F.col("_lost_in").isNull() & is_first("_lost_in"))
            .drop("_lane", "_lost_in")
        )

    return apply_by_group_size(
        df, keys[0], flag_single_stage, flag_two_stage, max_group_rows
    )


def _deduplicate(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: Callable
) -> DataFrame:
    tiebreak_columns = sorted({*df.columns} - {*keys, *order})
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order, *tiebreak_columns)).alias("_kept")
    )
    return deduplicated.select(*keys, "_kept.*").select(df.columns)
