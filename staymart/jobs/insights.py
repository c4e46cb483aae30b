"""Demand analyses by time, geography and climate."""

from pyspark.sql import DataFrame, SparkSession

from staymart.plans import listings, places, reports, sketches, trends, weather_effects
from staymart.plans.weather_years import arrivals_sensitivity
from staymart.sources.scratch import output_table_path
from staymart.sources.tables import read_table, read_tables, store_table


def tourism_growth(
    spark: SparkSession, data_dir: str, country: str | None = None
) -> DataFrame:
    """Report yearly arrivals per country and their year-over-year change."""
    return trends.tourism_growth(read_table(spark, data_dir, "tourism_data"), country)


def arrivals_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum yearly arrivals per region of the country mapping, with each region's share."""
    inputs = read_tables(spark, data_dir, "tourism_data", "country_regions")
    return places.arrivals_by_region(*inputs)


def seasonal_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean reserved days by country, quarter and month of the year, with totals."""
    return trends.seasonal_pattern(read_table(spark, data_dir, "monthly_data"))


def country_year_drill_across(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine rental, visitor and climate metrics by country and year."""
    inputs = read_tables(
        spark, data_dir, "monthly_data", "tourism_data", "weather_data"
    )
    return trends.country_years(*inputs)


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's bookings year over year, using only listings present in both months."""
    return trends.like_for_like_growth(read_table(spark, data_dir, "monthly_data"))


def listing_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing twelve-month revenue, bookings and rate for every listing and month."""
    return trends.compute_trailing_year_metrics(
        read_table(spark, data_dir, "monthly_data")
    )


def listing_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing retention by cohort, based on the year of each listing's first booking."""
    return trends.listing_cohorts(read_table(spark, data_dir, "monthly_data"))


def implied_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive monthly exchange rates from the facts, to compare native revenue across countries."""
    inputs = read_tables(spark, data_dir, "monthly_data", "listings_data")
    return trends.implied_exchange_rates(*inputs)


def occupancy_by_rating_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report occupancy by listing rating as of each monthly row's delivery time."""
    inputs = read_tables(spark, data_dir, "monthly_data", "listings_data")
    return listings.occupancy_by_rating_as_of(*inputs)


def geography_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bookings, revenue and listings by region, country and city, with totals."""
    inputs = read_tables(spark, data_dir, "monthly_data", "country_regions")
    return places.geography_drill_down(*inputs)


def city_month_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each city's occupancy into one column per month of the year."""
    return places.city_month_crosstab(read_table(spark, data_dir, "monthly_data"))


def top_destinations(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Rank the top cities in each country by reserved days."""
    return places.top_destinations(read_table(spark, data_dir, "monthly_data"), count)


def top_listings_per_city(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the most booked listings per city and year."""
    inputs = read_tables(spark, data_dir, "monthly_data", "listings_data")
    return places.top_listings(*inputs, count)


def overlapping_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities that share listings into markets, so that each listing counts only once."""
    inputs = read_tables(spark, data_dir, "listings_data", "monthly_data")
    return places.overlapping_markets(*inputs)


def weather_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate monthly occupancy with temperature and rainfall for each country."""
    inputs = read_tables(spark, data_dir, "monthly_data", "weather_data")
    return weather_effects.demand_correlation(*inputs)


def weather_occupancy_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress occupancy on temperature (degrees) and rainfall (mm) for each country."""
    inputs = read_tables(spark, data_dir, "monthly_data", "weather_data")
    return weather_effects.occupancy_regression(*inputs)


def weather_influence_on_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much arrivals growth is associated with weather, per country and year."""
    inputs = read_tables(
        spark, data_dir, "tourism_data", "weather_data", "monthly_data"
    )
    return weather_effects.decompose_arrivals_growth(*inputs)


def arrivals_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sensitivity of arrivals to annual temperature and rainfall for each country."""
    inputs = read_tables(spark, data_dir, "tourism_data", "weather_history")
    return arrivals_sensitivity(*inputs)


def approx_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listing counts at every aggregation level of the report by type."""
    inputs = read_tables(spark, data_dir, "monthly_data", "listings_data")
    return sketches.estimate_listing_counts(reports.listing_totals_by_type(*inputs))


def approx_active_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a sketch per country and month; merge them to estimate booked listings over years."""
    monthly_sketches = sketches.booked_listing_sketches(
        read_table(spark, data_dir, "monthly_data")
    )
    stored_sketches = store_table(
        monthly_sketches,
        output_table_path(spark, output_dir, "booked_listing_sketches"),
    )
    return sketches.estimate_active_listings(stored_sketches)


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of nightly rates per country and year."""
    return sketches.rate_quantiles(read_table(spark, data_dir, "monthly_data"))
