"""Predict which listings belong in the top rating band."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.functions.measures import EXCELLENT_RATING
from staymart.functions.months import start_of_day
from staymart.functions.nulls import all_not_null
from staymart.models.listing_features import (
    latest_attributes,
    non_negative,
    with_features,
)
from staymart.sources.scratch import materialize

CATEGORIES = ("country", "room_type", "cancellation_policy")
DAYS_PER_YEAR = 365


def score_listings(
    listings: DataFrame, monthly: DataFrame, split_date: date
) -> DataFrame:
    """Predict each listing's probability of a top rating (`score`) with logistic regression.

    Features describe a listing's demand and booking terms. `role` is `train` for rated listings
    first delivered before `split_date`, `test` for later rated listings, which are held out for
    evaluation, and `unrated` for the rest.
    """
    label = F.when(F.col("role") == "train", F.col("is_excellent").cast("double"))
    enriched = _assign_roles(listings, split_date).join(
        _build_demand_features(monthly), "listing_id", "left"
    )
    labelled = materialize(enriched.withColumn("label", label))
    positive_rate = labelled.agg(F.avg("label")).first()[0]
    output_columns = ["listing_id", "role", "is_excellent"]
    if positive_rate in (None, 0.0, 1.0):
        return labelled.select(
            *output_columns,
            F.lit(0.5 if positive_rate is None else positive_rate).alias("score"),
        )
    booked_years = (
        non_negative(F.try_divide("ttm_revenue", "ttm_avg_rate")) / DAYS_PER_YEAR
    )
    numeric_features = {
        "occupancy": F.col("occupancy"),
        "log_stay": F.col("log_stay"),
        "log_booked": F.log1p(booked_years),
    }
    features_df = with_features(labelled, CATEGORIES, numeric_features, 1_024)
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        features_df.filter(all_not_null("label"))
    )
    # Round away floating-point noise from Spark's non-deterministic summation order.
    score = F.round(vector_to_array(F.col("probability"))[1], 6)
    return model.transform(features_df).select(*output_columns, score.alias("score"))


def _assign_roles(listings: DataFrame, split_date: date) -> DataFrame:
    rating = F.max("rating_overall")
    role = (
        F.when(rating.isNull(), "unrated")
        .when(F.min("delivered_at") < start_of_day(split_date), "train")
        .otherwise("test")
    )
    per_listing = listings.groupBy("listing_id").agg(
        role.alias("role"),
        (rating >= EXCELLENT_RATING).alias("is_excellent"),
        latest_attributes([*CATEGORIES, "ttm_revenue", "ttm_avg_rate"]).alias("latest"),
    )
    return per_listing.select("*", "latest.*").drop("latest")


def _build_demand_features(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("listing_id").agg(
        F.avg(F.when(F.col("occupancy").between(0, 1), F.col("occupancy"))).alias(
            "occupancy"
        ),
        F.avg(F.log1p(non_negative(F.col("length_of_stay_avg")))).alias("log_stay"),
    )
