"""Correlation and least-squares regression within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.operators.frames import alias_columns

# Predictors whose absolute correlation exceeds this threshold are treated as collinear.
MAX_PREDICTOR_CORRELATION = 0.9999


def varies(value: Column | str) -> Column:
    """Check whether a group has multiple distinct values. A near-zero variance is inconclusive."""
    return F.min(value) < F.max(value)


def correlation(first: Column, second: Column) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either series is constant."""
    x = F.when(second.isNotNull(), first)
    y = F.when(first.isNotNull(), second)
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies(x) & varies(y), coefficient)


def fit_plane(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    z: str,
    y: str,
    weight: Column,
    min_predictors: int = 2,
    **extra_aggs: Column,
) -> DataFrame:
    """Fit `y = intercept + x_slope * x + z_slope * z` per group by weighted least squares.

    Also returns `y_mean`, the weighted total and explained sums of squares (`total_squares` and
    `explained_squares`), and the aggregates in `extra_aggs`. `predictors` is the number of
    predictors used: a constant predictor gets slope 0, as does z if it is collinear with x.
    The fit is null if fewer than `min_predictors` are used. Inputs must be non-null.

    Values are mean-centred with a window over each group before they are multiplied, so
    pre-aggregate large groups to weighted means.
    """
    group_window = Window.partitionBy(*keys)

    def weighted_mean(name: str) -> Column:
        return F.try_divide(
            F.sum(weight * F.col(name)).over(group_window),
            F.sum(weight).over(group_window),
        )

    variables = {"x": x, "z": z, "y": y}
    centred = {
        variable: F.col(name) - F.col(f"{variable}_mean")
        for variable, name in variables.items()
    }
    means = {
        f"{variable}_mean": weighted_mean(name) for variable, name in variables.items()
    }
    pairs = ("xx", "zz", "xz", "xy", "zy", "yy")
    moments = (
        df.withColumns(means)
        .groupBy(*keys)
        .agg(
            *[F.sum(weight * centred[a] * centred[b]).alias(a + b) for a, b in pairs],
            *[F.first(name).alias(name) for name in means],
            varies(x).alias("x_varies"),
            varies(z).alias("z_varies"),
            *alias_columns(extra_aggs),
        )
    )
    xx, zz, xz, xy, zy, yy = map(F.col, pairs)
    x_varies = F.col("x_varies")
    z_varies = F.col("z_varies")
    is_full_rank = (
        x_varies & z_varies & (xz * xz <= MAX_PREDICTOR_CORRELATION**2 * xx * zz)
    )
    x_only_slope = F.when(x_varies, F.try_divide(xy, xx))
    z_only_slope = F.when(z_varies & ~x_varies, F.try_divide(zy, zz))
    num_predictors = F.when(is_full_rank, 2).when(x_varies | z_varies, 1).otherwise(0)

    def compute_slope(numerator: Column, univariate_slope: Column) -> Column:
        joint_slope = F.when(is_full_rank, F.try_divide(numerator, xx * zz - xz * xz))
        return joint_slope.when(
            num_predictors >= min_predictors, F.zeroifnull(univariate_slope)
        )

    x_slope = compute_slope(xy * zz - zy * xz, x_only_slope)
    z_slope = compute_slope(zy * xx - xy * xz, z_only_slope)
    intercept = F.col("y_mean") - x_slope * F.col("x_mean") - z_slope * F.col("z_mean")
    return moments.select(
        *keys,
        intercept.alias("intercept"),
        x_slope.alias("x_slope"),
        z_slope.alias("z_slope"),
        "y_mean",
        yy.alias("total_squares"),
        (x_slope * xy + z_slope * zy).alias("explained_squares"),
        num_predictors.alias("predictors"),
        *extra_aggs,
    )
