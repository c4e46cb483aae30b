"""Sensitivity of a country's arrivals to year-over-year temperature and precipitation changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymart.functions.measures import null_if_missing_reading
from staymart.functions.nulls import all_not_null
from staymart.operators.regression import fit_plane, varies
from staymart.plans.weather_effects import adjusted_r_squared, log_growth

_MEASURES = {"warmth": "mean_temp", "wetness": "precipitation"}


def yearly_anomalies(history: DataFrame) -> DataFrame:
    """Compute the mean temperature and precipitation anomalies per country and year.

    These are returned as `warmth` and `wetness`. Each reading's baseline is its station's mean for
    that calendar month, so stations opening or closing aren't mistaken for a change in the
    weather. Duplicate readings for a month are averaged and count once.
    """
    series_keys = ["station_id", "country", "month"]
    readings = (
        history.withColumn("country", F.trim("country"))
        .filter(all_not_null("country"))
        .groupBy(*series_keys, "year")
        .agg(
            *[
                F.avg(null_if_missing_reading(F.col(c))).alias(name)
                for name, c in _MEASURES.items()
            ]
        )
    )
    baseline_window = Window.partitionBy(*series_keys)
    anomalies = readings.withColumns(
        {n: F.col(n) - F.avg(n).over(baseline_window) for n in _MEASURES}
    )
    return anomalies.groupBy("country", "year").agg(
        *[F.avg(n).alias(n) for n in _MEASURES]
    )


def arrivals_sensitivity(tourism: DataFrame, history: DataFrame) -> DataFrame:
    """Estimate each country's arrivals growth per extra degree or millimetre of monthly rain.

    Each year's log growth, minus that year's cross-country mean, is regressed on the country's
    year-over-year change in weather. `weather_share` is the fit's adjusted R-squared. This
    measures association, not causation.
    """
    prior_year_window = (
        Window.partitionBy("country").orderBy("year").rangeBetween(-1, -1)
    )
    # Round so that floating-point error isn't treated as a change.
    changes = {
        n: F.round(F.col(n) - F.first(n).over(prior_year_window), 9) for n in _MEASURES
    }
    weather = yearly_anomalies(history).withColumns(changes).dropna()
    excess_growth = F.col("log_growth") - F.avg("log_growth").over(
        Window.partitionBy("year")
    )
    panel = (
        log_growth(tourism)
        .withColumn("growth", excess_growth)
        .join(weather, ["country", "year"])
    )
    fits = fit_plane(
        panel,
        ["country"],
        *_MEASURES,
        "growth",
        weight=F.lit(1),
        min_predictors=1,
        year_count=F.count("*"),
        growth_varies=varies("growth"),
    )
    return fits.select(
        "country",
        "year_count",
        F.col("x_slope").alias("growth_per_degree"),
        F.col("z_slope").alias("growth_per_millimetre"),
        adjusted_r_squared(F.col("year_count")).alias("weather_share"),
    )
