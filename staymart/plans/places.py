"""Demand by region, country, city and market. Cities are keyed by (country, city)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymart.functions.nulls import all_not_null
from staymart.operators.components import find_connected_components
from staymart.operators.dedupe import keep_top
from staymart.operators.frames import union_by_name
from staymart.operators.rollup import Level, unordered_rollup
from staymart.plans.listings import latest_value
from staymart.plans.reports import COUNTRY
from staymart.plans.staging import dated, deduplicate_tourism
from staymart.sources.scratch import materialize

REGION = Level("region_name", "ALL REGIONS")
CITY = Level("city", "ALL CITIES")

_LOCATION_KEYS = ["country", "city"]


def arrivals_by_region(tourism: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute each region's yearly arrivals and share. Unmapped countries form a null region."""
    totals = (
        deduplicate_tourism(tourism)
        .filter(all_not_null("country"))
        .join(regions, "country", "left")
        .groupBy("region_name", "year")
        .agg(
            F.count("*").alias("country_count"),
            F.count("total_arrivals").alias("reporting_count"),
            F.sum("total_arrivals").alias("total_arrivals"),
        )
    )
    yearly_total = F.sum("total_arrivals").over(Window.partitionBy("year"))
    return totals.withColumn("share", F.try_divide("total_arrivals", yearly_total))


def geography_drill_down(monthly: DataFrame, regions: DataFrame) -> DataFrame:
    """Roll up listings, bookings and revenue from cities to the grand total at `depth` 0.

    `parent_share` is a row's fraction of its parent's reserved days.
    """
    sums = {name: F.sum(name) for name in ("reserved_days", "revenue")}
    per_listing = (
        monthly.filter(all_not_null("country"))
        .groupBy(*_LOCATION_KEYS, "listing_id")
        .agg(*[total.alias(name) for name, total in sums.items()])
    )
    levels = [REGION, COUNTRY, CITY]
    report = unordered_rollup(
        per_listing.join(regions, "country", "left").withColumnRenamed(
            "country", "country_name"
        ),
        levels,
        depth=len(levels) - F.bit_count(F.grouping_id()),
        listing_count=F.count_distinct("listing_id"),
        **sums,
    )
    depth = F.col("depth")
    parent_keys = [
        F.when(depth > n, F.col(level.column)) for n, level in enumerate(levels[:-1], 1)
    ]
    parent_days = F.when(
        depth > 0, F.sum("reserved_days").over(Window.partitionBy(depth, *parent_keys))
    )
    return report.select(
        depth,
        *report.drop("depth").columns,
        F.try_divide("reserved_days", parent_days).alias("parent_share"),
    )


def city_month_crosstab(monthly: DataFrame) -> DataFrame:
    """Pivot each city's mean occupancy into columns `m01` to `m12`, plus `all_months` overall."""
    monthly_averages = [
        F.avg(F.when(F.col("month") == month, F.col("occupancy"))).alias(
            f"m{month:02d}"
        )
        for month in range(1, 13)
    ]
    by_city = (
        dated(monthly).filter(all_not_null(*_LOCATION_KEYS)).groupBy(_LOCATION_KEYS)
    )
    return by_city.agg(*monthly_averages, F.avg("occupancy").alias("all_months"))


def top_destinations(monthly: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` cities per country by reserved days, breaking ties by name."""
    cities = (
        monthly.filter(all_not_null(*_LOCATION_KEYS, "reserved_days"))
        .groupBy(_LOCATION_KEYS)
        .agg(
            F.sum("reserved_days").alias("reserved_days"),
            F.count_distinct("listing_id").alias("listing_count"),
        )
    )
    ranked = keep_top(
        cities, ["country"], [F.desc("reserved_days"), "city"], top_n, "city_rank"
    )
    return ranked.select(
        "country", "city_rank", "city", "reserved_days", "listing_count"
    )


def top_listings(monthly: DataFrame, listings: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` listings per city and year by reserved days, among those in `listings`."""
    group_keys = [*_LOCATION_KEYS, "year"]
    totals = (
        dated(monthly)
        .filter(all_not_null(*_LOCATION_KEYS, "reserved_days"))
        .groupBy(*group_keys, "listing_id")
        .agg(F.sum("reserved_days").alias("reserved_days"))
        .join(listings.select("listing_id").distinct(), "listing_id", "left_semi")
    )
    ranked = keep_top(
        totals,
        group_keys,
        [F.desc("reserved_days"), "listing_id"],
        top_n,
        "listing_rank",
    )
    with_names = ranked.join(latest_value(listings, "listing_name"), "listing_id")
    return with_names.select(
        *group_keys, "listing_rank", "listing_id", "listing_name", "reserved_days"
    )


def overlapping_markets(listings: DataFrame, monthly: DataFrame) -> DataFrame:
    """Assign each location to a market: a connected component of locations that share listings.

    A market is named after its first location in sort order. Each listing links its locations to
    its own first location (`home`), which takes one edge per location rather than one per pair.
    """
    rows = union_by_name(
        table.select("listing_id", *_LOCATION_KEYS) for table in (listings, monthly)
    ).dropna()
    listing_locations = materialize(rows.distinct()).select(
        "listing_id", F.struct(*_LOCATION_KEYS).alias("place")
    )
    first_locations = listing_locations.groupBy("listing_id").agg(
        F.min("place").alias("home")
    )
    edges = materialize(
        listing_locations.join(first_locations, "listing_id")
        .groupBy("place", "home")
        .count()
    )
    home_listing_count = F.sum(F.when(F.col("place") == F.col("home"), F.col("count")))
    components = find_connected_components(edges.select("place", "home"))
    locations = (
        edges.groupBy("place")
        .agg(home_listing_count.alias("residents"))
        .join(components, F.col("place") == F.col("node"), "left")
        .withColumn("market", F.coalesce("root", "place"))
    )
    markets = locations.groupBy("market").agg(
        F.count("*").alias("place_count"), F.sum("residents").alias("market_listings")
    )
    return locations.join(markets, "market").select(
        "place.*",
        F.col("market.country").alias("market_country"),
        F.col("market.city").alias("market_city"),
        "place_count",
        "market_listings",
    )
