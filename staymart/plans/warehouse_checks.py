"""Validate the warehouse against its declared keys and types, and diff warehouse versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.functions.numbers import sum_of_counts
from staymart.operators import constraints
from staymart.operators.frames import union_by_name, union_with_label
from staymart.plans.warehouse import Warehouse
from staymart.schemas import (
    DECLARED_TYPES,
    FOREIGN_KEYS,
    REQUIRED_COLUMNS,
    WAREHOUSE_KEYS,
    ForeignKey,
    UniqueKey,
)
from staymart.sources.scratch import materialize


def count_duplicate_keys(warehouse: Warehouse) -> DataFrame:
    """Count the total rows, duplicated key values and surplus rows for each unique key."""

    def count_duplicates(key: UniqueKey) -> DataFrame:
        row_count = F.col("count")
        return (
            warehouse.tables()[key.table]
            .groupBy(*key.columns)
            .count()
            .agg(
                F.lit(key.table).alias("table_name"),
                F.lit(",".join(key.columns)).alias("key_columns"),
                sum_of_counts(row_count).alias("row_count"),
                F.count_if(row_count > 1).alias("repeated_keys"),
                sum_of_counts(row_count - 1).alias("surplus_rows"),
            )
        )

    return union_by_name(map(count_duplicates, WAREHOUSE_KEYS))


def count_required_column_nulls(warehouse: Warehouse) -> DataFrame:
    """Return the `null_count` of each required column."""
    counts = {
        name: constraints.count_violations(
            table, {c: F.col(c).isNull() for c in REQUIRED_COLUMNS[name]}, "null_count"
        )
        for name, table in warehouse.tables().items()
    }
    return union_with_label(counts, "table_name")


def count_type_overflows(warehouse: Warehouse) -> DataFrame:
    """Return the `overflow_count` of each column declared narrower than its loaded type."""
    tables = warehouse.tables()
    counts = {
        name: constraints.count_violations(
            tables[name], constraints.overflow_conditions(types), "overflow_count"
        )
        for name, types in DECLARED_TYPES.items()
    }
    return union_with_label(counts, "table_name")


def foreign_key_coverage(warehouse: Warehouse) -> DataFrame:
    """Compute `constraints.key_coverage` for all declared foreign keys.

    The result is materialized so that `count_orphans` and `orphan_rows` can both reuse it.
    """
    tables = warehouse.tables()

    def compute_coverage(key: ForeignKey) -> DataFrame:
        labels = {
            "table_name": key.table,
            "column_name": key.column,
            "parent_table": key.parent,
        }
        counts = constraints.key_coverage(
            tables[key.table], tables[key.parent], key.column
        )
        # An all-null placeholder row keeps the key in the summary when both tables are empty.
        df = union_by_name(
            [counts, counts.sparkSession.range(1, numPartitions=1).select()]
        )
        return df.withColumns({name: F.lit(value) for name, value in labels.items()})

    return materialize(union_by_name(map(compute_coverage, FOREIGN_KEYS)))


def count_orphans(coverage: DataFrame) -> DataFrame:
    """Count the checked rows, orphan rows and distinct orphan values for each foreign key."""
    is_orphan = F.col("orphan_key").isNotNull()
    return coverage.groupBy("table_name", "column_name", "parent_table").agg(
        sum_of_counts("row_count").alias("checked_rows"),
        sum_of_counts(F.when(is_orphan, F.col("row_count"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


def orphan_rows(warehouse: Warehouse, coverage: DataFrame) -> DataFrame:
    """Return each orphan row as JSON in `row`, once per foreign key it violates."""

    def find_orphans(key: ForeignKey) -> DataFrame:
        child = warehouse.tables()[key.table]
        matches_key = (F.col("table_name") == key.table) & (
            F.col("column_name") == key.column
        )
        row_json = F.to_json(F.struct(*child.columns), {"ignoreNullFields": "false"})
        return child.join(
            coverage.filter(matches_key), F.col(key.column) == F.col("orphan_key")
        ).select(
            "table_name",
            "column_name",
            "parent_table",
            "orphan_key",
            row_json.alias("row"),
        )

    return union_by_name(map(find_orphans, FOREIGN_KEYS))


def diff_warehouses(before: Warehouse, after: Warehouse) -> DataFrame:
    """Count the rows that a reload added and removed per table. A changed row counts as both.

    Surrogate keys shift when a country or month is added, so rows are compared using natural keys.
    """
    rows_before = F.col("rows_before")
    rows_after = F.col("rows_after")

    def diff_table(name: str) -> DataFrame:
        sides = {
            "rows_before": _without_ids(before, name),
            "rows_after": _without_ids(after, name),
        }
        combined = union_with_label(sides, "side")
        row_counts = combined.groupBy(combined.drop("side").columns).agg(
            *[F.count_if(F.col("side") == side).alias(side) for side in sides]
        )
        return row_counts.agg(
            *[sum_of_counts(side).alias(side) for side in sides],
            sum_of_counts(F.greatest(rows_after - rows_before, F.lit(0))).alias(
                "rows_added"
            ),
            sum_of_counts(F.greatest(rows_before - rows_after, F.lit(0))).alias(
                "rows_removed"
            ),
        )

    return union_with_label(
        {name: diff_table(name) for name in after.tables()}, "table_name"
    )


def _without_ids(warehouse: Warehouse, table_name: str) -> DataFrame:
    table = warehouse.tables()[table_name]
    for key, dimension in (("country_id", "dim_country"), ("date_id", "dim_date")):
        if key in table.columns and table_name != dimension:
            table = table.join(warehouse.tables()[dimension], key, "left")
    return table.drop("country_id", "date_id")
