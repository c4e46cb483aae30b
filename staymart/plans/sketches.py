"""Approximate distinct counts and quantiles using mergeable sketches, to avoid costly exact ones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymart.functions.months import month_index
from staymart.functions.nulls import all_not_null
from staymart.functions.numbers import sum_of_counts
from staymart.operators.rollup import rollup
from staymart.plans.reports import COUNTRY, LISTING_TYPE
from staymart.plans.staging import dated

# 2**14 buckets: at most 16 KiB per HLL sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def estimate_listing_counts(listing_totals: DataFrame) -> DataFrame:
    """Estimate distinct listings by country and type from `reports.listing_totals_by_type`.

    Listing ids are read only at the finest grain. Totals are computed by merging those sketches.
    """
    sketches = listing_totals.groupBy("country_name", "listing_type").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_agg("listing_id", SKETCH_BITS).alias("listings"),
    )
    return rollup(
        sketches,
        [COUNTRY, LISTING_TYPE],
        pair_count=sum_of_counts("row_count"),
        listing_estimate=F.hll_sketch_estimate(F.hll_union_agg("listings")),
    )


def booked_listing_sketches(monthly: DataFrame) -> DataFrame:
    """Count booked rows and build an HLL sketch of their listing ids per country and month."""
    booked = (
        dated(monthly)
        .filter(all_not_null("country"))
        .filter(F.col("reserved_days") > 0)
    )
    return booked.groupBy("country", "date").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("listing_id", SKETCH_BITS).alias("listings"),
    )


def estimate_active_listings(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and trailing 12-month booked listings from `booked_listing_sketches`."""
    ttm_window = (
        Window.partitionBy("country")
        .orderBy(month_index(F.col("date")))
        .rangeBetween(-11, 0)
    )
    return sketches.select(
        "country",
        "date",
        "row_count",
        F.hll_sketch_estimate("listings").alias("month_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("listings").over(ttm_window)).alias(
            "year_estimate"
        ),
    )


def rate_quantiles(monthly: DataFrame) -> DataFrame:
    """Return the range and approximate `QUANTILES` of nightly rates per country and year."""
    rates = dated(monthly).filter(all_not_null("country", "rate_avg"))
    quantiles = F.percentile_approx(
        "rate_avg", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return rates.groupBy("country", "year").agg(
        F.count("*").alias("rate_count"),
        F.min("rate_avg").alias("min_rate"),
        *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        F.max("rate_avg").alias("max_rate"),
    )
