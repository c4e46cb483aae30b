"""Fit pricing, seasonality, demand and rating models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staymart.models import rate_index, season_clusters
from staymart.models.occupancy_forecast import forecast_occupancy
from staymart.models.rate_model import suggest_rates
from staymart.models.rating_model import score_listings
from staymart.plans.staging import CUTOFF
from staymart.sources.scratch import output_table_path
from staymart.sources.tables import read_table, read_tables, store_table


def same_listing_rate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly same-listing price index that controls for market entry and exit."""
    return rate_index.same_listing_rate_index(
        read_table(spark, data_dir, "monthly_data")
    )


def listing_season_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster listings by seasonal demand, and write each cluster's mean profile."""
    profiles = season_clusters.season_profiles(
        read_table(spark, data_dir, "monthly_data")
    )
    clustered = season_clusters.cluster_profiles(profiles, clusters)
    path = output_table_path(spark, output_dir, "season_profiles")
    cluster_means = store_table(season_clusters.mean_profiles(clustered), path)
    return season_clusters.describe_members(clustered, cluster_means)


def occupancy_forecast(
    spark: SparkSession, data_dir: str, year: int = CUTOFF.year
) -> DataFrame:
    """Forecast each active listing's occupancy for a year from history, location and climate."""
    return forecast_occupancy(
        *read_tables(spark, data_dir, "monthly_data", "weather_data"), year
    )


def new_listing_rate_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Train a model on established listings and suggest a nightly rate for each new listing."""
    return suggest_rates(read_table(spark, data_dir, "listings_data"), cutoff)


def unrated_listing_scores(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Score how likely unrated and new listings are to belong in the top rating band."""
    return score_listings(
        *read_tables(spark, data_dir, "listings_data", "monthly_data"), cutoff
    )
