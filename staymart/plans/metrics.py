"""Metric time series for the trends panel, filtered by region, city and date range."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.functions.months import first_day
from staymart.functions.nulls import all_not_null
from staymart.functions.text import matches_choice
from staymart.operators.frames import union_by_name
from staymart.plans.staging import dated, deduplicate_tourism

ALL_REGIONS = ("All Regions",)
YEARLY_METRIC = "arrivals"
# Maps each metric to its aggregate function and source column.
METRICS = {
    YEARLY_METRIC: (F.sum, "total_arrivals"),
    "occupancy": (F.avg, "occupancy"),
    "bookings": (F.sum, "reserved_days"),
    "avg_price": (F.avg, "rate_avg"),
}


class MetricRequest(NamedTuple):
    """A metric and its filters. `start` and `end` are inclusive and may be ISO date strings."""

    metric: str
    region: str | None = None
    city: str | None = None
    start: date | str | None = None
    end: date | str | None = None


def compute_metric_series(
    monthly: DataFrame,
    tourism: DataFrame,
    regions: DataFrame,
    requests: Sequence[MetricRequest],
) -> DataFrame:
    """Compute each requested metric per country and period: yearly for arrivals, else monthly.

    Each table is scanned at most once, and only if a request needs it.
    """
    _validate_requests(requests)
    yearly_requests = [
        request for request in requests if request.metric == YEARLY_METRIC
    ]
    monthly_requests = [
        request for request in requests if request.metric != YEARLY_METRIC
    ]
    yearly = deduplicate_tourism(tourism).withColumn(
        "date", F.format_string("%04d-01", "year")
    )
    batches = [(yearly, yearly_requests), (monthly, monthly_requests)]
    return union_by_name(
        _aggregate_series(table, regions, batch) for table, batch in batches if batch
    )


def _validate_requests(requests: Sequence[MetricRequest]) -> None:
    if not requests:
        raise ValueError("no metric was requested")
    if len({request.metric for request in requests}) < len(requests):
        raise ValueError(
            "a batch takes each metric once, since its rows name no request"
        )
    for request in requests:
        if request.metric not in METRICS:
            raise ValueError(
                f"unknown metric {request.metric!r}: choose from {', '.join(METRICS)}"
            )
        if request.metric == YEARLY_METRIC and request.city:
            raise ValueError(
                "arrivals are known per country only, so they take no city"
            )


def _aggregate_series(
    table: DataFrame, regions: DataFrame, requests: Sequence[MetricRequest]
) -> DataFrame:
    predicates, match_flags, aggregates = [], {}, []
    for index, request in enumerate(requests):
        name = f"_selected_{index}"
        predicate = _in_range(request) & matches_choice(F.col("city"), request.city)
        predicates.append(predicate)
        match_flags[name] = predicate & matches_choice(
            F.col("region_name"), request.region, ALL_REGIONS
        )
        aggregates.append(_metric_aggregate(request.metric, F.col(name)))
    return (
        dated(table.filter(all_not_null("country") & reduce(or_, predicates)))
        .join(regions, "country", "left")
        .withColumns(match_flags)
        .groupBy("country", first_day(F.col("date")).alias("period_start"))
        .agg(F.array_compact(F.array(*aggregates)).alias("answers"))
        .select("country", "period_start", F.inline("answers"))
        .select("metric", "country", "period_start", "metric_value")
    )


def _in_range(request: MetricRequest) -> Column:
    """Check whether the month starts within the range, comparing strings for predicate pushdown."""
    start = date.fromisoformat(str(request.start or date.min)).isoformat()
    end = date.fromisoformat(str(request.end or date.max)).isoformat()
    # "YYYY-MM" sorts just before "YYYY-MM-01", so only a start on the 1st needs truncating.
    return F.col("date").between(start.removesuffix("-01"), end)


def _metric_aggregate(metric: str, is_selected: Column) -> Column:
    """Aggregate the selected rows into a (metric, value) struct, or null if none are selected."""
    agg_func, column = METRICS[metric]
    value = agg_func(F.when(is_selected, F.col(column))).cast("double")
    result = F.struct(F.lit(metric).alias("metric"), value.alias("metric_value"))
    return F.when(F.bool_or(is_selected), result)
