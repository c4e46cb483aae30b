"""Helpers to union DataFrames, add columns and assert row conditions."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Apply `union_by_name`, recording each DataFrame's name in a leading `label_column`."""
    return union_by_name(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its mapping key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters don't re-evaluate them.

    Predicate pushdown inlines a regular column's expression into every filter that references
    it, whereas a generator's output is computed only once.
    """
    return df.select("*", F.inline(F.array(F.struct(*alias_columns(columns)))))


def assert_rows(df: DataFrame, condition: Column, error_message: Column) -> DataFrame:
    """Return rows unchanged, failing the job with `error_message` if any violates `condition`."""
    return df.filter(F.assert_true(condition, error_message).isNull())
