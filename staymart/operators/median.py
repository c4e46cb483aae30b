"""Exact medians of groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.operators.frames import assert_rows
from staymart.operators.running import RunningAggregate
from staymart.sources.scratch import materialize

SKETCH_ACCURACY = 2_000
_SLICE_VALUES = 100_000


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Return the `row_count` and `median` of `column` per group. Keys and values must be non-null.

    Spark's built-in `median` collects a group's values in one task. This instead uses a quantile
    sketch to find guaranteed lower and upper bounds on the median. A second pass only counts the
    values outside the bounds, and sorts the few within them in slices.
    """
    values = materialize(df.select(*keys, F.col(column).alias("value")))
    value = F.col("value")
    lower_bound = F.col("low")
    upper_bound = F.col("high")
    bucketed_value = (
        F.when(value < lower_bound, -math.inf)
        .when(value > upper_bound, math.inf)
        .otherwise(value)
    )
    value_counts = (
        values.join(
            materialize(_compute_median_bounds(values, keys, accuracy)), list(keys)
        )
        .groupBy(*keys, "row_count", "low", "high", bucketed_value.alias("value"))
        .count()
    )
    # The fraction of a large group that lies within its bounds is at most about 8 / `accuracy`.
    num_slices = F.ceil(F.col("row_count") * (8 / accuracy / _SLICE_VALUES))
    slice_no = F.coalesce(
        F.width_bucket(value, lower_bound, upper_bound, num_slices), F.lit(0)
    )
    ranked = RunningAggregate(
        "last_rank", F.sum, F.col("count"), keys, ["value"]
    ).over_slices(value_counts, slice_no)
    median_rank = (F.col("row_count") + 1) / 2
    middle_values = ranked.groupBy(*keys, "row_count", "low", "high").agg(
        F.min(F.when(F.col("last_rank") >= F.floor(median_rank), value)).alias("lower"),
        F.min(F.when(F.col("last_rank") >= F.ceil(median_rank), value)).alias("upper"),
    )
    lower_median = F.col("lower")
    upper_median = F.col("upper")
    validated = assert_rows(
        middle_values,
        (lower_median >= lower_bound) & (upper_median <= upper_bound),
        F.lit("the sketch missed a median"),
    )
    return validated.select(
        *keys, "row_count", (lower_median / 2 + upper_median / 2).alias("median")
    )


def _compute_median_bounds(
    values: DataFrame, keys: Sequence[str], accuracy: int
) -> DataFrame:
    """Return `low` and `high` bounds that contain both middle values of each group.

    Small groups need wider margins, so several are computed and each group uses its narrowest
    safe margin.
    """
    margins = [margin for step in range(8) if (margin := 3 * 4**step / accuracy) < 0.5]
    quantiles = [
        quantile for margin in margins for quantile in (0.5 - margin, 0.5 + margin)
    ]
    group_stats = values.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.percentile_approx("value", quantiles, accuracy).alias("narrow"),
        F.array(F.min("value"), F.max("value")).alias("whole"),
    )
    # Allow twice the sketch's rank error, plus two rows for rank rounding.
    min_margin = 2 / accuracy + 2 / F.col("row_count")
    margin_index = F.size(F.filter(F.lit(margins), lambda margin: margin < min_margin))
    bounds = F.slice(F.concat("narrow", "whole"), 2 * margin_index + 1, 2)
    return group_stats.select(
        *keys, "row_count", bounds[0].alias("low"), bounds[1].alias("high")
    )
