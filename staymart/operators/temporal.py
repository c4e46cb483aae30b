"""Temporal operators: SCD Type 2 change history and as-of joins."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.operators.frames import union_by_name
from staymart.operators.running import RunningAggregate
from staymart.operators.skew import MAX_GROUP_ROWS, apply_by_group_size
from staymart.sources.scratch import materialize


def build_change_history(
    df: DataFrame,
    key: str,
    time_column: str,
    tracked_columns: Sequence[str],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Build an SCD Type 2 history, with a new version whenever a key's `tracked_columns` change.

    Timestamp ties resolve to the greatest tracked values. `version_no` starts at 1, and each
    version covers [`valid_from`, `valid_to`). `valid_to` is null for the current version.
    """
    running_agg = partial(RunningAggregate, keys=[key], order=[time_column])
    previous_state = running_agg(
        "_before", F.max, F.struct(time_column, "_state"), exclusive=True
    )
    version_no = running_agg("version_no", F.sum, F.lit(1))
    valid_to = running_agg(
        "valid_to", F.min, F.col(time_column), exclusive=True, backwards=True
    )

    def build_versions(
        rows: DataFrame, apply_agg: Callable[[RunningAggregate, DataFrame], DataFrame]
    ) -> DataFrame:
        states = apply_agg(
            previous_state, _deduplicate_states(rows, key, time_column, tracked_columns)
        )
        changes = states.filter(~F.col("_state").eqNullSafe(F.col("_before._state")))
        return apply_agg(
            valid_to, apply_agg(version_no, changes.drop("_before"))
        ).select(
            key,
            F.col("version_no").cast("int"),
            "_state.*",
            F.col(time_column).alias("valid_from"),
            "valid_to",
        )

    default_plan = partial(build_versions, apply_agg=RunningAggregate.over_groups)
    skew_plan = partial(build_versions, apply_agg=RunningAggregate.over_ranges)
    return apply_by_group_size(df, key, default_plan, skew_plan, max_group_rows)


def as_of_join(
    facts: DataFrame,
    updates: DataFrame,
    key: str,
    time_column: str,
    tracked_columns: Sequence[str],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add an `as_of` struct holding the key's `tracked_columns` as of each fact's timestamp.

    Uses the latest update at or before that time, with ties resolved to the greatest values; the
    struct is null if there is none. Keys and timestamps must be non-null. Facts and updates are
    sorted into one timeline, so each fact matches at most one update.
    """
    state = F.col("_state")
    timeline = union_by_name(
        [
            facts.withColumn("_is_fact", F.lit(True)),
            _deduplicate_states(updates, key, time_column, tracked_columns).withColumn(
                "_is_fact", F.lit(False)
            ),
        ]
    )
    update = F.when(~F.col("_is_fact"), F.struct(time_column, state))
    latest_update = RunningAggregate(
        "_latest", F.max, update, [key], [time_column, "_is_fact"]
    )

    def join_skewed_groups(rows: DataFrame) -> DataFrame:
        distinct_events = rows.select(key, time_column, "_is_fact", state).distinct()
        state_lookup = (
            latest_update.over_ranges(distinct_events)
            .filter("_is_fact")
            .select(key, time_column, "_latest")
        )
        return rows.filter("_is_fact").join(
            materialize(state_lookup), [key, time_column]
        )

    joined = apply_by_group_size(
        timeline, key, latest_update.over_groups, join_skewed_groups, max_group_rows
    )
    return joined.filter("_is_fact").select(
        *facts.columns, F.col("_latest._state").alias("as_of")
    )


def _deduplicate_states(
    df: DataFrame, key: str, time_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    return df.groupBy(key, time_column).agg(
        F.max(F.struct(*tracked_columns)).alias("_state")
    )
