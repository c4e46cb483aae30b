"""Database-style constraint checks, implemented as queries that return the violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, VarcharType

from staymart.functions.nulls import all_not_null
from staymart.operators.frames import union_by_name


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys, treating nulls as equal.

    `row_count` is the number of rows per key, and `variant_count` the number of distinct rows.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    key_counts = distinct_rows.groupBy(*keys).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("variant_count")
    )
    return key_counts.filter(F.col("row_count") > 1)


def count_violations(
    df: DataFrame, conditions: Mapping[str, Column], output_column: str
) -> DataFrame:
    """Count the rows matching each column's violation condition in a single pass. Return one row
    per `column_name`, with the table's `row_count` and the violation count in `output_column`.
    """
    counts = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count_if(condition).alias(output_column),
        )
        for column, condition in conditions.items()
    ]
    totals = df.agg(F.count("*").alias("row_count"), F.array(*counts).alias("counts"))
    return totals.select("row_count", F.inline("counts")).select(
        "column_name", "row_count", output_column
    )


def key_coverage(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the child's `row_count` per `orphan_key`, a foreign key value missing from `parent`.

    Matched rows are counted under a null `orphan_key`. Rows with a null key are excluded.
    """
    combined_keys = union_by_name(
        [
            child.select(key, F.lit(True).alias("is_child")),
            parent.select(key, F.lit(False).alias("is_child")),
        ]
    )
    key_counts = (
        combined_keys.filter(all_not_null(key))
        .groupBy(key)
        .agg(
            F.count_if("is_child").alias("rows"),
            F.bool_and("is_child").alias("is_orphan"),
        )
    )
    orphan_key = F.when(F.col("is_orphan"), F.col(key)).alias("orphan_key")
    return key_counts.groupBy(orphan_key).agg(F.sum("rows").alias("row_count"))


def cast_to_declared_type(value: Column, declared_type: DataType) -> Column:
    """Cast to `declared_type`, rounding half away from zero. Values that don't fit become null."""
    if isinstance(declared_type, VarcharType):
        return F.when(F.length(value) <= declared_type.length, value)
    if isinstance(declared_type, IntegralType):
        return value.try_cast("decimal(38,0)").try_cast(declared_type)
    return value.try_cast(declared_type)


def overflow_conditions(column_types: Mapping[str, DataType]) -> dict[str, Column]:
    """Build a condition per column that matches values too long or too large for its type."""
    return {
        name: F.col(name).isNotNull()
        & cast_to_declared_type(F.col(name), declared_type).isNull()
        for name, declared_type in column_types.items()
    }


def enforce_types(df: DataFrame, column_types: Mapping[str, DataType]) -> DataFrame:
    """Cast to the declared types, listing nulled columns in the comma-separated `violations`."""
    violations = F.concat_ws(
        ",",
        *[
            F.when(overflows, name)
            for name, overflows in overflow_conditions(column_types).items()
        ]
    )
    casts = {
        name: cast_to_declared_type(F.col(name), declared_type)
        for name, declared_type in column_types.items()
    }
    return df.withColumns({**casts, "violations": violations})
