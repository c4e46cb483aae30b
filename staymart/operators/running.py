"""Running aggregates and row numbers over ordered groups of any size.

A window function sorts an entire group in one task. To avoid this, a group can be split into
slices of consecutive rows: each slice is aggregated, the partial results are accumulated, and
each slice is then seeded with the aggregate of the preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.operators.frames import union_by_name
from staymart.sources.scratch import materialize

FILL_SLICE_ROWS = 50_000


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of `value` within each group, added as the column `name`.

    `aggregate` must give the same result when applied to partial results, as `sum`, `min` and
    `max` do. `exclusive` excludes the current row, and `backwards` reverses the sort order.
    """

    name: str
    aggregate: Callable[[Column], Column]
    value: Column
    keys: Sequence[str]
    order: Sequence[str]
    exclusive: bool = False
    backwards: bool = False

    def over_groups(self, df: DataFrame) -> DataFrame:
        """Add the aggregate using one window per group. Each group must fit in a single task."""
        return df.withColumn(
            self.name, self._over(self.value, self.keys, self._sort(self.order))
        )

    def over_slices(self, df: DataFrame, slice_no: Column) -> DataFrame:
        """Add the aggregate slice by slice. `slice_no` must be non-decreasing in `order`."""
        value = F.col("_value")
        slice_keys = [*self.keys, "_slice"]
        data_rows = df.withColumns(
            {"_slice": slice_no, "_value": self.value, "_is_row": F.lit(True)}
        )
        slice_totals = data_rows.groupBy(*slice_keys).agg(
            self.aggregate(value).alias("_value")
        )
        preceding_total = self._over(
            value, self.keys, self._sort(["_slice"]), exclusive=True
        )
        seed_rows = slice_totals.withColumns(
            {"_value": preceding_total, "_is_row": F.lit(False)}
        )
        running_value = self._over(
            value, slice_keys, [F.col("_is_row"), *self._sort(self.order)]
        )
        return (
            union_by_name([data_rows, seed_rows])
            .withColumn(self.name, running_value)
            .filter("_is_row")
            .drop("_slice", "_value", "_is_row")
        )

    def over_ranges(self, df: DataFrame) -> DataFrame:
        """Add the aggregate using balanced range partitions, for data of unknown distribution."""
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        materialized = materialize(
            partitioned.withColumn("_slice", F.spark_partition_id())
        )
        return self.over_slices(materialized, F.col("_slice"))

    def _sort(self, columns: Sequence[str]) -> list[Column]:
        return [
            F.desc(column) if self.backwards else F.asc(column) for column in columns
        ]

    def _over(
        self,
        value: Column,
        keys: Sequence[str],
        order: list[Column],
        exclusive: bool = False,
    ) -> Column:
        frame_end = -1 if exclusive or self.exclusive else Window.currentRow
        window = Window.partitionBy(*keys).orderBy(*order)
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def forward_fill(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    position_column: str,
    source_position_column: str,
    slice_rows: int = FILL_SLICE_ROWS,
) -> DataFrame:
    """Fill nulls in `column` with the last preceding non-null value in the group.

    `position_column` holds the row number within a group. The new `source_position_column`
    records the position of the row that supplied the value.
    """
    non_null_entry = F.when(
        F.col(column).isNotNull(), F.struct(position_column, column)
    )
    last_non_null = RunningAggregate(
        "_nearest", F.max, non_null_entry, keys, [position_column]
    )
    filled = last_non_null.over_slices(df, F.floor(F.col(position_column) / slice_rows))
    fill_entry = F.col("_nearest")
    return filled.withColumns(
        {
            column: fill_entry[column],
            source_position_column: fill_entry[position_column],
        }
    ).drop("_nearest")


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add consecutive bigint row numbers as `output_column`, starting at 1 and following `order`."""
    return number_sorted_rows(df.orderBy(*order), output_column)


def number_sorted_rows(df: DataFrame, output_column: str) -> DataFrame:
    """Add row numbers like `number_rows` to a DataFrame that is already sorted.

    Rows are numbered within each partition and materialized so that the numbers are stable across
    retries. The numbers are then offset by the row count of the preceding partitions.
    """
    id_columns = {
        "_part": F.spark_partition_id(),
        output_column: F.monotonically_increasing_id() + 1,
    }
    indexed = materialize(df.withColumns(id_columns))
    # The first partition writes a file even when it is empty, so a single file needs no offset.
    if len(indexed.inputFiles()) == 1:
        return indexed.drop("_part")
    partition_stats = indexed.groupBy("_part").agg(
        F.count("*").alias("rows"), F.max(output_column).alias("last")
    )
    offset = F.sum("rows").over(Window.orderBy("_part")) - F.col("last")
    # Safe to broadcast: one row per sorted partition.
    offsets = F.broadcast(partition_stats.select("_part", offset.alias("_shift")))
    numbered = indexed.join(offsets, "_part").withColumn(
        output_column, F.col(output_column) + F.col("_shift")
    )
    return numbered.drop("_part", "_shift")
