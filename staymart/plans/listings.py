"""Latest values, change history and point-in-time lookups for repeatedly delivered listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.functions.measures import rating_band
from staymart.functions.months import age
from staymart.operators.dedupe import keep_first
from staymart.operators.temporal import as_of_join, build_change_history
from staymart.plans.staging import dated

TRACKED_COLUMNS = ("rating_overall", "cancellation_policy", "room_type")


def latest_value(listings: DataFrame, column: str) -> DataFrame:
    """Return each listing's latest `column` value, breaking ties by the lowest non-null value."""
    sort_keys = {"age": age(F.col("delivered_at")), "is_null": F.col(column).isNull()}
    rows = listings.withColumns(sort_keys).select("listing_id", *sort_keys, column)
    return keep_first(rows, ["listing_id"], [*sort_keys, column]).drop(*sort_keys)


def listing_history(listings: DataFrame) -> DataFrame:
    """Build each listing's history, with one dated version per change in `TRACKED_COLUMNS`."""
    return build_change_history(listings, "listing_id", "delivered_at", TRACKED_COLUMNS)


def occupancy_by_rating_as_of(monthly: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute yearly occupancy by the listing's rating band as of each monthly row's delivery."""
    facts = dated(monthly).select("listing_id", "delivered_at", "year", "occupancy")
    with_rating = as_of_join(
        facts, listings, "listing_id", "delivered_at", ["rating_overall"]
    )
    listing = F.col("as_of")
    band = F.when(listing.isNull(), "Unlisted").otherwise(
        rating_band(listing["rating_overall"])
    )
    return with_rating.groupBy(band.alias("rating_group"), "year").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("listing_id").alias("listing_count"),
        F.avg("occupancy").alias("avg_occupancy"),
    )
