"""Compute a monthly same-listing price index using a two-way fixed effects model.

Log rates are fitted as a listing effect plus a month effect. Centring each listing's rates on
their mean eliminates the listing effects, leaving one equation per month. These are solved with
matrix-free conjugate gradients: Spark computes each matrix-vector product in one pass over the
listings' distinct sets of months, and the driver only holds vectors of one value per month.
"""

import json
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.functions.months import month_from_index
from staymart.operators.components import find_connected_components
from staymart.operators.skew import apply_colocated
from staymart.plans.staging import dated
from staymart.sources.scratch import materialize

# Relative tolerance: the solver stops once the residual norm has shrunk by this factor.
TOLERANCE = 1e-11

LinearOperator = Callable[[np.ndarray], np.ndarray]


def same_listing_rate_index(monthly: DataFrame) -> DataFrame:
    """Return each month's count of listings with a rate, and its `rate_index` (first month = 100).

    The index is null for months not connected to the first by a chain of shared listings.
    """
    rates = monthly.filter(F.col("rate_avg") > 0).select(
        "listing_id", "date", "rate_avg"
    )
    histories = materialize(
        apply_colocated(rates, "listing_id", _collect_rate_histories)
    )
    month_sets = materialize(
        histories.groupBy("months").agg(F.count("*").alias("listings"))
    )
    equations = (
        _build_normal_equations(histories)
        .toArrow()
        .to_pandas()
        .set_index("month")
        .sort_index()
    )
    edges = month_sets.select(F.get("months", 0), F.explode("months")).toDF(
        "first", "month"
    )
    components = find_connected_components(edges).toArrow().to_pandas()
    reduced_system = equations.loc[
        sorted(components["node"][components["root"] == equations.index.min()])
    ]
    effects = pd.Series(np.nan, equations.index)
    effects.iloc[:1] = 0
    effects.loc[reduced_system.index] = _solve_conjugate_gradient(
        lambda vector: _multiply(month_sets, reduced_system.index, vector),
        _build_preconditioner(reduced_system),
        reduced_system["centred"].to_numpy(),
    )
    index_columns = {
        "month": equations.index.to_numpy(),
        "listing_count": equations["listing_count"].to_numpy(),
        "rate_index": pa.array(100 * np.exp(effects), from_pandas=True),
    }
    index_df = monthly.sparkSession.createDataFrame(pa.table(index_columns))
    return index_df.select(
        month_from_index(F.col("month")).alias("date"), "listing_count", "rate_index"
    )


def _collect_rate_histories(rates: DataFrame) -> DataFrame:
    """Collect each listing's sorted `months` and mean log rates; the date range bounds both."""
    return (
        dated(rates)
        .groupBy("listing_id", "month_index")
        .agg(F.avg(F.log("rate_avg")).alias("log_rate"))
        .groupBy("listing_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("month_index", "log_rate"))).alias(
                "history"
            )
        )
        .select("history.month_index", "history.log_rate")
        .toDF("months", "log_rates")
    )


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.size("months")


def _build_normal_equations(histories: DataFrame) -> DataFrame:
    """Compute each month's `centred` rate sum, `diagonal` and highest-overlap later `neighbour`.

    Two months' `overlap` is the sum of 1/n over the n-month histories where they are adjacent.
    """
    position = F.col("place")
    weight = 1 / F.size("months")
    month_pairs = (
        histories.withColumn("mean", _mean(F.col("log_rates")))
        .select("*", F.posexplode("months").alias("place", "month"))
        .groupBy("month", F.get("months", position + 1).alias("neighbour"))
        .agg(
            F.count("*").alias("listings"),
            F.sum(weight).alias("overlap"),
            F.sum(F.get("log_rates", position) - F.col("mean")).alias("centred"),
        )
    )
    top_neighbour = F.max(
        F.when(F.isnotnull("neighbour"), F.struct("overlap", "neighbour"))
    )
    return month_pairs.groupBy("month").agg(
        F.sum("listings").alias("listing_count"),
        F.sum("centred").alias("centred"),
        F.sum(F.col("listings") - F.col("overlap")).alias("diagonal"),
        *[top_neighbour[name].alias(name) for name in ("neighbour", "overlap")],
    )


def _multiply(
    month_sets: DataFrame, months: pd.Index, effects: np.ndarray
) -> np.ndarray:
    """Compute the matrix-vector product: centre the effects per listing, then sum by month."""
    start = int(months[0])
    dense_effects = np.zeros(months[-1] - start + 1)
    dense_effects[months - start] = effects
    effect_lookup = F.from_json(
        F.lit(json.dumps(dense_effects.tolist())), "array<double>"
    )
    month_effects = F.transform(
        "months",
        lambda month: F.coalesce(F.get(effect_lookup, month - start), F.lit(0.0)),
    )
    sums = (
        month_sets.withColumn("own", month_effects)
        .withColumn("mean", _mean(F.col("own")))
        .select("listings", "mean", F.inline(F.arrays_zip("months", "own")))
        .groupBy("months")
        .agg(F.sum(F.col("listings") * (F.col("own") - F.col("mean"))))
    )
    return pd.Series(dict(sums.collect())).loc[months].to_numpy()


def _build_preconditioner(equations: pd.DataFrame) -> LinearOperator:
    """Build a preconditioner that links each month only to its highest-overlap later neighbour.

    Those edges form a forest, so eliminating the months in order takes linear time. A long chain
    of months, on which plain conjugate gradients converge slowly, is then solved in one iteration.
    """
    parents = equations.index.get_indexer(equations["neighbour"])
    overlaps = equations["overlap"].to_numpy()
    pivots = equations["diagonal"].to_numpy(copy=True)
    child_months = np.flatnonzero(parents >= 0)
    for month in child_months:
        pivots[parents[month]] -= overlaps[month] ** 2 / pivots[month]

    def solve(residual: np.ndarray) -> np.ndarray:
        values = residual.copy()
        for month in child_months:
            values[parents[month]] += values[month] * overlaps[month] / pivots[month]
        values /= pivots
        for month in child_months[::-1]:
            values[month] += values[parents[month]] * overlaps[month] / pivots[month]
        return values

    return solve


def _solve_conjugate_gradient(
    matvec: LinearOperator, precondition: LinearOperator, rhs: np.ndarray
) -> np.ndarray:
    solution, residual = np.zeros(len(rhs)), rhs
    direction = precondition(residual)
    norm_sq = residual @ direction
    threshold = TOLERANCE**2 * norm_sq
    while norm_sq > threshold:
        product = matvec(direction)
        step = norm_sq / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        preconditioned = precondition(residual)
        norm_sq, prev_norm_sq = residual @ preconditioned, norm_sq
        direction = preconditioned + norm_sq / prev_norm_sq * direction
    return solution
