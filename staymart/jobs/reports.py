"""Jobs for dashboard reports, report export and ad hoc SQL."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.functions.months import valid_month_or_null
from staymart.plans import dashboard, reports
from staymart.plans.metrics import MetricRequest, compute_metric_series
from staymart.plans.staging import Staging, deduplicate_tourism
from staymart.plans.warehouse import Warehouse
from staymart.sources.scratch import new_scratch_path, output_table_path
from staymart.sources.snapshots import SnapshotStore
from staymart.sources.tables import read_table, read_tables, store_table

# Uses all six tables. Each fact is aggregated before the joins to avoid fan-out.
DEMAND_AND_CLIMATE_SQL = """
WITH demand AS (
    SELECT country_id, date_id, sum(reserved_days) AS reserved_days, avg(occupancy) AS avg_occupancy
    FROM fact_monthly
    GROUP BY country_id, date_id
),
supply AS (
    SELECT country_id, count(DISTINCT listing_id) AS country_listings
    FROM dim_listing
    GROUP BY country_id
)
SELECT c.country_name, d.year, d.month, m.reserved_days, m.avg_occupancy, s.country_listings,
    w.mean_temp, w.precipitation, t.total_arrivals AS year_arrivals
FROM demand m
JOIN dim_country c ON c.country_id = m.country_id
JOIN dim_date d ON d.date_id = m.date_id
LEFT JOIN supply s ON s.country_id = m.country_id
LEFT JOIN fact_weather w ON w.country_id = m.country_id AND w.month = d.month
LEFT JOIN fact_tourism t ON t.country_id = m.country_id AND t.year = d.year
"""


def occupancy_by_country(
    spark: SparkSession, data_dir: str, country: str | None = None
) -> DataFrame:
    """Report mean occupancy by country and month of the year, with totals."""
    return reports.occupancy_by_country(
        read_table(spark, data_dir, "monthly_data"), country
    )


def occupancy_vs_arrivals(
    spark: SparkSession, data_dir: str, country: str | None = None
) -> DataFrame:
    """Report yearly rental occupancy and visitor arrivals per country, with totals."""
    monthly, tourism = read_tables(spark, data_dir, "monthly_data", "tourism_data")
    return reports.occupancy_vs_arrivals(monthly, deduplicate_tourism(tourism), country)


def occupancy_by_type(
    spark: SparkSession,
    data_dir: str,
    country: str | None = None,
    listing_type: str | None = None,
) -> DataFrame:
    """Report mean occupancy and listings by country and listing type, with totals."""
    listing_totals = reports.listing_totals_by_type(
        *_read_rental_tables(spark, data_dir)
    )
    return reports.occupancy_by_type(listing_totals, country, listing_type)


def occupancy_by_rating(
    spark: SparkSession,
    data_dir: str,
    country: str | None = None,
    room_type: str | None = None,
) -> DataFrame:
    """Report mean occupancy and listings by rating band, country and room type, with totals."""
    listing_totals = reports.listing_totals_by_rating(
        *_read_rental_tables(spark, data_dir)
    )
    return reports.occupancy_by_rating(listing_totals, country, room_type)


def tourism_rollup(
    spark: SparkSession, data_dir: str, country: str | None = None
) -> DataFrame:
    """Report arrivals and departures by country and year, with totals."""
    tourism = deduplicate_tourism(read_table(spark, data_dir, "tourism_data"))
    return reports.tourism_rollup(tourism, country)


def occupancy_country_slices(
    spark: SparkSession, data_dir: str, countries: Sequence[str]
) -> DataFrame:
    """Run the occupancy-by-country report for a batch of country filters."""
    monthly = read_table(spark, data_dir, "monthly_data")
    return reports.occupancy_by_country_batch(monthly, countries)


def occupancy_type_dice(
    spark: SparkSession, data_dir: str, filters: Sequence[tuple[str, str]]
) -> DataFrame:
    """Run the occupancy-by-type report for a batch of (country, listing type) filters."""
    return reports.occupancy_by_type_batch(
        reports.listing_totals_by_type(*_read_rental_tables(spark, data_dir)), filters
    )


def occupancy_rating_dice(
    spark: SparkSession, data_dir: str, filters: Sequence[tuple[str, str]]
) -> DataFrame:
    """Run the occupancy-by-rating report for a batch of (country, room type) filters."""
    listing_totals = reports.listing_totals_by_rating(
        *_read_rental_tables(spark, data_dir)
    )
    return reports.occupancy_by_rating_batch(listing_totals, filters)


def rating_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the occupancy cube over rating band, country and room type."""
    cube = reports.rating_cube(
        reports.listing_totals_by_rating(*_read_rental_tables(spark, data_dir))
    )
    return store_table(cube, output_table_path(spark, output_dir, "rating_cube"))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries, listing types and room types available as dashboard filters."""
    return dashboard.get_filter_options(read_table(spark, data_dir, "listings_data"))


def metric_slice(
    spark: SparkSession, data_dir: str, requests: Sequence[MetricRequest]
) -> DataFrame:
    """Return the time series for each (metric, region, city, start, end) request."""
    inputs = read_tables(
        spark, data_dir, "monthly_data", "tourism_data", "country_regions"
    )
    return compute_metric_series(
        *inputs, [MetricRequest(*request) for request in requests]
    )


def dashboard_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the five reports as ordered JSON rows, all from the same warehouse snapshot.

    If the warehouse is built from staging tables, invalid months are treated as null.
    """
    export_dir = output_dir or new_scratch_path(spark, "dashboard")
    return dashboard.export_reports(
        _get_warehouse(spark, data_dir, forgive_months=True), export_dir
    )


def warehouse_report(
    spark: SparkSession,
    data_dir: str,
    report: str = "occupancy_by_country",
    filters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run one of the five reports against the published warehouse, as a dashboard request does."""
    return dashboard.run_report(
        _get_warehouse(spark, data_dir), report, **(filters or {})
    )


def warehouse_adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = DEMAND_AND_CLIMATE_SQL,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run SQL over the six published warehouse tables, binding `:name` markers to `parameters`."""
    _get_warehouse(spark, data_dir).register_views()
    return spark.sql(statement, args=dict(parameters or {}))


def _read_rental_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "monthly_data", "listings_data")


def _get_warehouse(
    spark: SparkSession, data_dir: str, forgive_months: bool = False
) -> Warehouse:
    """Return the warehouse published at `data_dir`, or build one from the staging tables there."""
    if snapshot := SnapshotStore(spark, data_dir).latest():
        return Warehouse.read(snapshot)
    staged = Staging.read(spark, data_dir)
    if forgive_months:
        cleaned_monthly = staged.monthly.withColumn(
            "date", valid_month_or_null(F.col("date"))
        )
        staged = staged._replace(monthly=cleaned_monthly)
    return Warehouse.build(staged).publish(
        SnapshotStore(spark, new_scratch_path(spark, "warehouse"))
    )
