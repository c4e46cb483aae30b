"""Aggregations with labelled subtotals, sorted in report order.

Report order sorts by each key in turn: non-null values, then null values, then the subtotal. The
grand total is present even for empty input. Measures must ignore nulls, as `sum`, `avg` and
`count(column)` do.

Spark replicates each input row once per grouping set, so pre-aggregate large inputs.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.functions.nulls import all_not_null
from staymart.operators.frames import alias_columns, union_by_name

_PLACEHOLDER_COLUMN = "_blank"


class Level(NamedTuple):
    """A report's grouping column and the label it shows on subtotal rows."""

    column: str
    total_label: str


def rollup(df: DataFrame, levels: Sequence[Level], **measures: Column) -> DataFrame:
    """Aggregate by every prefix of `levels`, down to the grand total."""
    return _aggregate_grouping_sets(
        _with_placeholder_row(df), [], levels, _rollup_grouping_sets(levels), measures
    )


def unordered_rollup(
    df: DataFrame, levels: Sequence[Level], **measures: Column
) -> DataFrame:
    """Compute `rollup` without sorting, for results that are regrouped downstream."""
    return _aggregate_grouping_sets(
        _with_placeholder_row(df),
        [],
        levels,
        _rollup_grouping_sets(levels),
        measures,
        in_order=False,
    )


def cube(df: DataFrame, levels: Sequence[Level], **measures: Column) -> DataFrame:
    """Aggregate by every subset of `levels`, without sorting."""
    grouping_sets = [
        subset
        for size in range(len(levels) + 1)
        for subset in combinations(levels, size)
    ]
    return _aggregate_grouping_sets(
        _with_placeholder_row(df), [], levels, grouping_sets, measures, in_order=False
    )


def rollup_each(
    df: DataFrame,
    predicates: Sequence[Column],
    levels: Sequence[Level],
    **measures: Column
) -> DataFrame:
    """Compute one `rollup` per filter predicate in one pass, numbered from 1 in `request_no`."""
    request_numbers = [
        F.when(F.col(_PLACEHOLDER_COLUMN) | predicate, n)
        for n, predicate in enumerate(predicates, 1)
    ]
    request_no = F.explode(F.array(*request_numbers).cast("array<int>"))
    request_rows = (
        _with_placeholder_row(df)
        .withColumn("request_no", request_no)
        .filter(all_not_null("request_no"))
    )
    return _aggregate_grouping_sets(
        request_rows, ["request_no"], levels, _rollup_grouping_sets(levels), measures
    )


def _rollup_grouping_sets(levels: Sequence[Level]) -> list[Sequence[Level]]:
    return [levels[:size] for size in range(len(levels) + 1)]


def _with_placeholder_row(df: DataFrame) -> DataFrame:
    """Append a placeholder row of nulls, because Spark returns no grand total for empty input."""
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(True).alias(_PLACEHOLDER_COLUMN)
    )
    return union_by_name(
        [df.withColumn(_PLACEHOLDER_COLUMN, F.lit(False)), placeholder]
    )


def _aggregate_grouping_sets(
    df: DataFrame,
    fixed_keys: Sequence[str],
    levels: Sequence[Level],
    groupings: Iterable[Sequence[Level]],
    measures: dict[str, Column],
    in_order: bool = True,
) -> DataFrame:
    keys = [level.column for level in levels]
    grouping_sets = [
        [*fixed_keys, *(level.column for level in grouping)] for grouping in groupings
    ]
    aggregated = df.groupingSets(grouping_sets, *fixed_keys, *keys).agg(
        F.array(*[F.grouping(key) == 1 for key in keys]).alias("_totalled"),
        F.bool_and(_PLACEHOLDER_COLUMN).alias(_PLACEHOLDER_COLUMN),
        *alias_columns(measures),
    )
    order, labelled_keys = [], []
    for index, (key, label) in enumerate(levels):
        is_subtotal = F.col("_totalled")[index]
        order += [is_subtotal, F.asc_nulls_last(key)]
        labelled_keys.append(
            F.when(is_subtotal, label).otherwise(F.col(key).cast("string")).alias(key)
        )
    result = aggregated.filter(~F.col(_PLACEHOLDER_COLUMN) | F.array_min("_totalled"))
    return (result.orderBy(*fixed_keys, *order) if in_order else result).select(
        *fixed_keys, *labelled_keys, *measures
    )
