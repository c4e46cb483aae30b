"""Suggest a nightly rate for new listings."""

import logging
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.functions.months import start_of_day
from staymart.models.listing_features import (
    latest_attributes,
    non_negative,
    with_features,
)
from staymart.sources.scratch import materialize

log = logging.getLogger(__name__)

CATEGORIES = ("country", "listing_type", "room_type", "cancellation_policy")
# Shrink each city's premium towards zero by adding this many zero-premium pseudo-observations.
CITY_WEIGHT = 1.0

_LOCATION_KEYS = ["country", "city"]


def suggest_rates(listings: DataFrame, new_since: date) -> DataFrame:
    """Return a `predicted_rate` for each listing first delivered on or after `new_since`.

    A ridge regression is fitted in a single pass on the log rates of the other listings, one row
    each. City has too high a cardinality to be a feature, so each city gets a premium from its
    mean residual instead. `actual_rate` is for comparison only.
    """
    is_training = ~F.col("is_new") & F.col("actual_rate").isNotNull()
    per_listing = listings.groupBy("listing_id").agg(
        (F.min("delivered_at") >= start_of_day(new_since)).alias("is_new"),
        F.avg(F.when(F.col("ttm_avg_rate") > 0, F.col("ttm_avg_rate"))).alias(
            "actual_rate"
        ),
        latest_attributes([*CATEGORIES, "city", "guests", "bedrooms"]).alias("latest"),
    )
    latest_listings = materialize(per_listing.select("*", "latest.*").drop("latest"))
    if latest_listings.filter(is_training).isEmpty():
        log.warning(
            "no established listing has a rate, so every suggestion is a placeholder of 1"
        )
        return latest_listings.filter("is_new").select(
            "listing_id", F.lit(1.0).alias("predicted_rate"), "actual_rate"
        )
    log_sizes = {
        f"log_{name}": F.log1p(non_negative(F.col(name)))
        for name in ("bedrooms", "guests")
    }
    # Also treat bedrooms as categorical, so that common counts can deviate from the log trend.
    with_size = latest_listings.withColumn("size", F.col("bedrooms").cast("string"))
    features_df = with_features(with_size, [*CATEGORIES, "size"], log_sizes, 1_024)
    features_df = features_df.withColumn("label", F.log("actual_rate"))
    ridge = LinearRegression(solver="normal", regParam=0.001)
    predictions = ridge.fit(features_df.filter(is_training)).transform(features_df)
    premium = F.sum(F.col("label") - F.col("prediction")) / (F.count("*") + CITY_WEIGHT)
    city_premiums = materialize(
        predictions.filter(is_training)
        .groupBy(_LOCATION_KEYS)
        .agg(premium.alias("premium"))
    )
    # Round off floating-point noise from Spark's non-deterministic summation order.
    log_rate = F.round(F.col("prediction") + F.coalesce("premium", F.lit(0.0)), 6)
    return (
        predictions.filter("is_new")
        .join(city_premiums, _LOCATION_KEYS, "left")
        .select("listing_id", F.exp(log_rate).alias("predicted_rate"), "actual_rate")
    )
