"""Handle data skew by routing groups too large for one task through a separate plan."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.sources.scratch import materialize

# Well above the typical row count per listing or station, and well below a task's capacity.
MAX_GROUP_ROWS = 10_000

Plan = Callable[[DataFrame], DataFrame]


def apply_by_group_size(
    df: DataFrame,
    key: str,
    default_plan: Plan,
    skew_plan: Plan,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Apply `skew_plan` to groups larger than `max_group_rows` and `default_plan` to the rest.

    Both plans must produce the same result. `default_plan` may process a whole group in one task
    to save shuffles; `skew_plan` must not. Group sizes are computed once, reading only the key.
    """
    group_sizes = df.groupBy(F.col(key).alias("_hot_key")).count()
    hot_keys = materialize(
        group_sizes.filter(F.col("count") > max_group_rows).select("_hot_key")
    )
    if hot_keys.isEmpty():
        return default_plan(df)
    is_hot_key = F.col(key).eqNullSafe(F.col("_hot_key"))
    return default_plan(df.join(hot_keys, is_hot_key, "left_anti")).unionByName(
        skew_plan(df.join(hot_keys, is_hot_key, "left_semi"))
    )


def apply_colocated(
    df: DataFrame, key: str, plan: Plan, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Apply a multi-step plan with a single shuffle. Each step must work within groups of `key`.

    Non-skewed groups are repartitioned by `key` up front, so no later step needs a shuffle. Skewed
    groups skip the repartition, so the plan must start with an aggregation that makes them small.
    """
    return apply_by_group_size(
        df, key, lambda rows: plan(rows.repartition(key)), plan, max_group_rows
    )
