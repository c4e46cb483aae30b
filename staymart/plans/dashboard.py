"""Dashboard queries over a published warehouse: reports, JSON exports and filter options."""

import inspect
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from staymart.functions.nulls import all_not_null
from staymart.operators.frames import union_with_label
from staymart.operators.running import number_rows, number_sorted_rows
from staymart.plans import reports
from staymart.plans.reports import FilterValue
from staymart.plans.warehouse import Warehouse
from staymart.session import run_concurrently
from staymart.sources import filesystem
from staymart.sources.flat_files import write_json

FILTER_COLUMNS = ("country", "listing_type", "room_type")


class Report(NamedTuple):
    """A report function, paired with a function that builds its inputs from the warehouse."""

    answer: Callable[..., DataFrame]
    inputs: Callable[[Warehouse], list[DataFrame]]


def _monthly(warehouse: Warehouse) -> DataFrame:
    return warehouse.with_names(warehouse.fact_monthly)


def _tourism_with_names(warehouse: Warehouse) -> DataFrame:
    return warehouse.with_names(warehouse.fact_tourism)


REPORTS = {
    "occupancy_by_country": Report(
        reports.occupancy_by_country, lambda w: [_monthly(w)]
    ),
    "occupancy_vs_arrivals": Report(
        reports.occupancy_vs_arrivals, lambda w: [_monthly(w), _tourism_with_names(w)]
    ),
    "occupancy_by_type": Report(
        reports.occupancy_by_type,
        lambda w: [reports.listing_totals_by_type(_monthly(w), w.dim_listing)],
    ),
    "occupancy_by_rating": Report(
        reports.occupancy_by_rating,
        lambda w: [reports.listing_totals_by_rating(_monthly(w), w.dim_listing)],
    ),
    "tourism_rollup": Report(
        reports.tourism_rollup, lambda w: [_tourism_with_names(w)]
    ),
}


def run_report(warehouse: Warehouse, name: str, **filters: FilterValue) -> DataFrame:
    """Run one of the `REPORTS` against the warehouse, rejecting unsupported filters."""
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}: choose from {', '.join(REPORTS)}")
    report = REPORTS[name]
    if unknown := filters.keys() - inspect.signature(report.answer).parameters.keys():
        raise ValueError(f"{name} has no filter on {', '.join(sorted(unknown))}")
    return report.answer(*report.inputs(warehouse), **filters)


def export_reports(warehouse: Warehouse, folder: str) -> DataFrame:
    """Write each unfiltered report to its own folder as JSON Lines, preserving row order.

    Returns an index of the exported rows: `report`, `position`, `row_label` and `json_row`.
    """
    tasks = [partial(_export_report, warehouse, name, folder) for name in REPORTS]
    exported = run_concurrently(warehouse.dim_country.sparkSession, *tasks)
    return union_with_label(dict(zip(REPORTS, exported)), "report")


def get_filter_options(listings: DataFrame) -> DataFrame:
    """Return each filter's distinct values with their sort position and listing count."""
    options = (
        listings.unpivot(
            "listing_id", list(FILTER_COLUMNS), "filter_name", "option_value"
        )
        .filter(all_not_null("option_value"))
        .groupBy("filter_name", "option_value")
        .agg(F.count_distinct("listing_id").alias("listing_count"))
    )
    numbered = number_rows(options, ["filter_name", "option_value"], "number")
    offsets = numbered.groupBy("filter_name").agg(F.min("number").alias("start"))
    position = (F.col("number") - F.col("start") + 1).cast("int").alias("position")
    # `offsets` has one row per filter, so it is safe to broadcast.
    return numbered.join(F.broadcast(offsets), "filter_name").select(
        "filter_name", "option_value", position, "listing_count"
    )


def _export_report(warehouse: Warehouse, name: str, folder: str) -> DataFrame:
    report = run_report(warehouse, name)
    rows = number_sorted_rows(report, "position")
    write_json(
        rows.orderBy("position").select(report.columns), filesystem.join(folder, name)
    )
    label_columns = [
        field.name for field in report.schema if field.dataType == StringType()
    ]
    label = F.concat_ws(
        " / ", *[F.coalesce(column, F.lit("(null)")) for column in label_columns]
    )
    return rows.select(
        F.col("position").cast("int"),
        label.alias("row_label"),
        F.to_json(F.struct(*report.columns), {"ignoreNullFields": "false"}).alias(
            "json_row"
        ),
    )
