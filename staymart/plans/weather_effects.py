"""Correlation and regression analysis of demand against climate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.functions.nulls import all_not_null
from staymart.operators.regression import correlation, fit_plane, varies
from staymart.plans.staging import dated, deduplicate_weather
from staymart.plans.trends import tourism_growth
from staymart.sources.scratch import materialize

_COUNTRY_MONTH_KEYS = ["country", "month"]
_PREDICTORS = ["mean_temp", "precipitation"]


def demand_correlation(monthly: DataFrame, weather: DataFrame) -> DataFrame:
    """Correlate each country's mean monthly occupancy with temperature and precipitation."""
    measures = []
    for prefix, column in zip(("temp", "rain"), _PREDICTORS):
        measures += [
            F.count(column).cast("int").alias(f"{prefix}_months"),
            correlation(F.col("occupancy"), F.col(column)).alias(
                f"{prefix}_correlation"
            ),
        ]
    occupancy_stats = _aggregate_occupancy(monthly.filter(all_not_null("occupancy")))
    return (
        occupancy_stats.join(deduplicate_weather(weather), _COUNTRY_MONTH_KEYS)
        .groupBy("country")
        .agg(*measures)
    )


def occupancy_regression(monthly: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit a least-squares regression of occupancy on temperature and precipitation per country.

    All rows for a country and month have the same weather, so fitting the twelve monthly means,
    weighted by row count, gives the same coefficients as fitting the individual rows.
    """
    valid_rows = monthly.filter(F.col("occupancy").between(0, 1))
    fits = fit_plane(
        _aggregate_occupancy(valid_rows).join(
            _get_complete_weather_rows(weather), _COUNTRY_MONTH_KEYS
        ),
        ["country"],
        *_PREDICTORS,
        "occupancy",
        weight=F.col("rows"),
        row_count=F.sum("rows"),
        squares_within_months=F.sum(F.col("variance") * F.col("rows")),
        varies=F.min("lowest") < F.max("highest"),
    )
    total_sum_of_squares = F.when(
        F.col("varies"), F.col("total_squares") + F.col("squares_within_months")
    )
    return fits.select(
        "country",
        "row_count",
        "intercept",
        F.col("x_slope").alias("temp_slope"),
        F.col("z_slope").alias("rain_slope"),
        F.try_divide("explained_squares", total_sum_of_squares).alias("r_squared"),
    )


def decompose_arrivals_growth(
    tourism: DataFrame, weather: DataFrame, monthly: DataFrame
) -> DataFrame:
    """Decompose each country's yearly arrivals growth into common, weather and residual components.

    Climate normals are constant across years, so they can only explain differences in growth
    between countries. For each year, log growth is regressed on demand-weighted temperature and
    precipitation across all countries. `common_growth` is the yearly mean, `weather_growth` the
    country's fitted value minus that mean, and `other_growth` the residual; the three sum to
    `log_growth`. `weather_share` is the share of that year's between-country variance explained
    by weather: the adjusted R-squared, floored at 0. This measures association, not causation.

    `weather_growth` is null only if all countries have the same weather. `weather_share` is null
    in that case too, and if all countries have the same growth or the fit has no residual degrees
    of freedom.
    """
    panel = materialize(
        _with_demand_weighted_weather(log_growth(tourism), weather, monthly)
    )
    variables = ["visitor_temp", "visitor_rain", "log_growth"]
    extra_aggs = {"country_count": F.count("*"), "growth_varies": varies("log_growth")}
    yearly_fits = fit_plane(
        panel, ["year"], *variables, weight=F.lit(1), min_predictors=1, **extra_aggs
    )
    country_count = F.col("country_count")
    mean_growth = F.col("y_mean")
    fitted = (
        F.col("intercept")
        + F.col("x_slope") * F.col("visitor_temp")
        + F.col("z_slope") * F.col("visitor_rain")
    )
    has_fit = F.col("predictors") > 0
    return panel.join(yearly_fits, "year").select(
        *panel.columns,
        mean_growth.alias("common_growth"),
        F.when(has_fit, fitted - mean_growth).alias("weather_growth"),
        (F.col("log_growth") - F.when(has_fit, fitted).otherwise(mean_growth)).alias(
            "other_growth"
        ),
        adjusted_r_squared(country_count).alias("weather_share"),
        country_count,
    )


def log_growth(tourism: DataFrame) -> DataFrame:
    """Compute the year-over-year log growth in arrivals for each country."""
    arrivals = F.col("total_arrivals")
    previous = F.col("previous_arrivals")
    return (
        tourism_growth(tourism)
        .filter((arrivals > 0) & (previous > 0))
        .select("country", "year", F.log(arrivals / previous).alias("log_growth"))
    )


def adjusted_r_squared(sample_size: Column) -> Column:
    """Return the adjusted R-squared, floored at 0, of a `fit_plane` result with `growth_varies`."""
    unexplained = 1 - F.try_divide("explained_squares", "total_squares")
    residual_dof = sample_size - F.col("predictors") - 1
    adjusted = F.greatest(
        1 - unexplained * F.try_divide(sample_size - 1, residual_dof), F.lit(0.0)
    )
    return F.when(
        (F.col("predictors") > 0) & F.col("growth_varies") & (residual_dof > 0),
        adjusted,
    )


def _aggregate_occupancy(monthly: DataFrame) -> DataFrame:
    minimum = F.min("occupancy")
    maximum = F.max("occupancy")
    # Floating-point error must not make equal means differ, or a constant series appears to vary.
    mean = F.round(
        F.when(minimum == maximum, minimum).otherwise(F.avg("occupancy")), 13
    )
    return (
        dated(monthly)
        .groupBy(_COUNTRY_MONTH_KEYS)
        .agg(
            F.count("*").alias("rows"),
            mean.alias("occupancy"),
            F.var_pop("occupancy").alias("variance"),
            minimum.alias("lowest"),
            maximum.alias("highest"),
        )
    )


def _get_complete_weather_rows(weather: DataFrame) -> DataFrame:
    return (
        deduplicate_weather(weather).select(*_COUNTRY_MONTH_KEYS, *_PREDICTORS).dropna()
    )


def _with_demand_weighted_weather(
    country_years: DataFrame, weather: DataFrame, monthly: DataFrame
) -> DataFrame:
    """Add each country's mean monthly weather, weighted by that year's reserved days.
    Falls back to an unweighted mean if the rental data doesn't cover every month."""
    join_keys = ["country", "year", "month"]
    bookings = dated(monthly).filter(F.col("reserved_days") >= 0).groupBy(join_keys)
    days = F.col("days")
    is_weighted = (F.count(days) == F.count("*")) & (F.sum(days) > 0)

    def weighted_mean(column: str) -> Column:
        weighted = F.try_divide(F.sum(days * F.col(column)), F.sum(days))
        return F.when(is_weighted, weighted).otherwise(F.avg(column))

    return (
        country_years.join(_get_complete_weather_rows(weather), "country")
        .join(bookings.agg(F.sum("reserved_days").alias("days")), join_keys, "left")
        .groupBy(country_years.columns)
        .agg(
            weighted_mean("mean_temp").alias("visitor_temp"),
            weighted_mean("precipitation").alias("visitor_rain"),
            is_weighted.alias("weighted_by_bookings"),
        )
    )
