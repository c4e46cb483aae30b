"""Forecast a year of monthly occupancy for every active listing.

A forecast is the previous year's market mean, plus the listing's typical offset from the market,
plus a seasonal effect. The seasonal effect starts from a climate-based prior and is updated with
country, city and listing history in turn, each weighted by its number of observations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.functions.months import two_digits
from staymart.functions.nulls import all_not_null
from staymart.operators.regression import fit_plane
from staymart.operators.skew import apply_colocated
from staymart.plans.staging import dated, deduplicate_weather
from staymart.sources.scratch import materialize

# Weight of each prior, as an equivalent number of listing-month observations.
COUNTRY_SEASON_PRIOR_WEIGHT = 20
CITY_SEASON_PRIOR_WEIGHT = 2
LISTING_SEASON_PRIOR_WEIGHT = 4
LISTING_LEVEL_PRIOR_WEIGHT = 0.5

_LOCATION_KEYS = ["country", "city"]


def forecast_occupancy(monthly: DataFrame, weather: DataFrame, year: int) -> DataFrame:
    """Return twelve monthly `forecast` rows for each listing observed in the year before `year`.

    Data from `year` onward is excluded from training. For comparison, `baseline` is the
    listing's historical mean and `actual` is the observed occupancy, where available.
    """
    observations = (
        dated(monthly)
        .filter(F.col("occupancy").between(0, 1) & (F.col("year") <= year))
        .fillna("", subset=_LOCATION_KEYS)
        .select("listing_id", *_LOCATION_KEYS, "year", "month", "occupancy")
    )
    history_by_year = observations.filter(F.col("year") < year).groupBy("year")
    market_means = materialize(history_by_year.agg(F.avg("occupancy").alias("market")))
    listings = materialize(
        apply_colocated(
            observations.join(market_means, "year", "left"),
            "listing_id",
            _summarize_listings,
        )
    )
    seasonality = materialize(_estimate_city_seasonality(listings, weather))
    return _forecast_months(
        listings.filter(F.col("last_year") == year - 1).join(
            seasonality, _LOCATION_KEYS
        ),
        year,
    )


def _summarize_listings(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per listing with history, meaning rows with a non-null `market`.

    `seen` counts its historical months, and `excess` sums their deviations from the market mean.
    The `months` map holds the same per calendar month, plus the forecast year's `actual`.
    """
    value = F.col("value")
    is_historical = all_not_null("market")
    # Use each listing's latest location, preferring rows with both country and city.
    location = F.struct(
        F.col("country") != "", F.col("city") != "", "year", "month", *_LOCATION_KEYS
    )
    monthly_means = rows.groupBy("listing_id", "month", "year", "market").agg(
        F.avg("occupancy").alias("value"),
        F.max(F.when(is_historical, location)).alias("place"),
    )
    month_stats = monthly_means.groupBy("listing_id", "month").agg(
        F.count_if(is_historical).alias("seen"),
        F.sum(value - F.col("market")).alias("excess"),
        F.sum(F.when(is_historical, value)).alias("total"),
        F.max(F.when(~is_historical, value)).alias("actual"),
        F.max(F.when(is_historical, F.struct("year", "market"))).alias("last"),
        F.max("place").alias("place"),
    )
    entries = F.collect_list(F.struct("month", F.struct("seen", "excess", "actual")))
    listings = month_stats.groupBy("listing_id").agg(
        *[F.max("place")[name].alias(name) for name in _LOCATION_KEYS],
        *[F.max("last")[name].alias(f"last_{name}") for name in ("year", "market")],
        *[F.sum(name).alias(name) for name in ("seen", "excess", "total")],
        F.map_from_entries(entries).alias("months"),
    )
    return listings.filter(F.col("seen") > 0)


def _estimate_city_seasonality(listings: DataFrame, weather: DataFrame) -> DataFrame:
    """Estimate each city's seasonal effect for all twelve months, as a `seasons` map."""
    deviation = F.col("own.excess") - F.col("own.seen") * F.col("excess") / F.col(
        "seen"
    )
    city_stats = materialize(
        listings.select("*", F.explode("months").alias("month", "own"))
        .filter(F.col("own.seen") > 0)
        .groupBy(*_LOCATION_KEYS, "month")
        .agg(F.sum("own.seen").alias("seen"), F.sum(deviation).alias("swing"))
    )
    country_stats = city_stats.groupBy("country", "month").agg(
        F.sum("seen").alias("country_seen"), F.sum("swing").alias("country_swing")
    )
    climate_prior = F.coalesce("climate_season", F.lit(0.0))
    sum_and_count = F.col("country_swing"), F.col("country_seen")
    country_effect = _smoothed_mean(
        climate_prior, COUNTRY_SEASON_PRIOR_WEIGHT, *sum_and_count
    )
    city_effect = _smoothed_mean(
        country_effect, CITY_SEASON_PRIOR_WEIGHT, F.col("swing"), F.col("seen")
    )
    return (
        _explode_months(city_stats.select(_LOCATION_KEYS).distinct())
        .join(city_stats, [*_LOCATION_KEYS, "month"], "left")
        .join(country_stats, ["country", "month"], "left")
        .join(
            _estimate_climate_seasonality(country_stats, weather),
            ["country", "month"],
            "left",
        )
        .groupBy(_LOCATION_KEYS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", city_effect))).alias(
                "seasons"
            )
        )
    )


def _estimate_climate_seasonality(
    country_stats: DataFrame, weather: DataFrame
) -> DataFrame:
    """Predict seasonality from per-country temperature and precipitation anomalies (global fit)."""
    country_window = Window.partitionBy("country")
    valid_weather = deduplicate_weather(weather).filter(
        all_not_null("month", "mean_temp", "precipitation")
    )
    anomalies = valid_weather.select(
        "country",
        "month",
        (F.col("mean_temp") - F.avg("mean_temp").over(country_window)).alias("warmth"),
        (F.col("precipitation") - F.avg("precipitation").over(country_window)).alias(
            "wetness"
        ),
    )
    num_observations = F.col("country_seen")
    observed = anomalies.join(country_stats, ["country", "month"])
    training_df = observed.withColumn(
        "swing", F.col("country_swing") / num_observations
    )
    fit = fit_plane(
        training_df, [], "warmth", "wetness", "swing", num_observations
    ).first()
    seasonal_effect = F.lit(fit.x_slope) * F.col("warmth") + F.lit(fit.z_slope) * F.col(
        "wetness"
    )
    return anomalies.select("country", "month", seasonal_effect.alias("climate_season"))


def _forecast_months(listings: DataFrame, year: int) -> DataFrame:
    """Forecast all twelve months from `_summarize_listings` rows joined with city `seasons`."""
    city_effects = F.col("seasons")
    month = F.col("month")
    level = F.col("level")
    seasonal_excess = F.aggregate(
        F.map_entries("months"),
        F.lit(0.0),
        lambda total, entry: total
        + entry["value"]["seen"] * city_effects[entry["key"]],
    )
    level_stats = F.col("excess") - seasonal_excess, F.col("seen")
    month_stats = F.col("months")[month]
    season_stats = (
        month_stats["excess"] - month_stats["seen"] * level,
        month_stats["seen"],
    )
    seasonal_effect = _smoothed_mean(
        city_effects[month], LISTING_SEASON_PRIOR_WEIGHT, *season_stats
    )
    forecast = F.round(F.col("last_market") + level + seasonal_effect, 6)
    with_level = listings.withColumn(
        "level", _smoothed_mean(F.lit(0.0), LISTING_LEVEL_PRIOR_WEIGHT, *level_stats)
    )
    return _explode_months(with_level).select(
        "listing_id",
        F.concat(F.lit(f"{year:04d}-"), two_digits(month)).alias("date"),
        F.least(F.greatest(forecast, F.lit(0.0)), F.lit(1.0)).alias("forecast"),
        (F.col("total") / F.col("seen")).alias("baseline"),
        month_stats["actual"].alias("actual"),
    )


def _explode_months(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))


def _smoothed_mean(
    prior: Column, weight: float, total: Column, count: Column
) -> Column:
    """Shrink the observed mean towards `prior`, which counts as `weight` pseudo-observations."""
    return F.coalesce((total + weight * prior) / (count + weight), prior)
