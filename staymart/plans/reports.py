"""The dashboard's five reports, with subtotals and a grand total.

Inputs are staging tables or warehouse facts from `Warehouse.with_names`. Filters are
case-insensitive and applied before the rollup, so the grand total covers only matching rows.
Monthly rows are always pre-aggregated to sums and counts to avoid skew from hot countries or
listings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.functions.measures import rating_band
from staymart.functions.months import (
    month_of_year,
    two_digits,
    valid_month_or_null,
    year_of,
)
from staymart.functions.nulls import all_not_null
from staymart.functions.numbers import round_decimal, sum_of_counts
from staymart.functions.text import matches_choice
from staymart.operators.rollup import Level, cube, rollup, rollup_each

COUNTRY = Level("country_name", "ALL COUNTRIES")
MONTH = Level("month", "ALL MONTHS")
YEAR = Level("year", "ALL YEARS")
LISTING_TYPE = Level("listing_type", "ALL TYPES")
RATING_GROUP = Level("rating_group", "ALL RATING GROUPS")
ROOM_TYPE = Level("room_type", "ALL ROOM TYPES")

# Dashboard filter values that disable filtering on a column.
ALL_TOKENS = {
    "country_name": ("All Countries",),
    "listing_type": ("All Types", "All listing types"),
    "room_type": ("All Room Types", "All room types"),
}

ADDITIVE_MEASURES = ("row_count", "occupancy_count", "occupancy_sum")

FilterValue = str | None


def occupancy_by_country(monthly: DataFrame, country: FilterValue = None) -> DataFrame:
    """Return mean occupancy by country and month of the year, across all years."""
    monthly_totals = with_month_label(occupancy_totals(monthly, "date"))
    return rollup(
        monthly_totals.filter(_build_filter_condition(country_name=country)),
        [COUNTRY, MONTH],
        avg_occupancy=rounded_occupancy(),
    )


def occupancy_by_country_batch(
    monthly: DataFrame, countries: Sequence[FilterValue]
) -> DataFrame:
    """Compute `occupancy_by_country` for multiple filters in one scan."""
    return rollup_each(
        with_month_label(occupancy_totals(monthly, "date")),
        [_build_filter_condition(country_name=country) for country in countries],
        [COUNTRY, MONTH],
        avg_occupancy=rounded_occupancy(),
    )


def occupancy_vs_arrivals(
    monthly: DataFrame, visitors: DataFrame, country: FilterValue = None
) -> DataFrame:
    """Return yearly occupancy and arrivals for each country and year in `visitors`.

    Totals are unweighted averages of the rounded yearly values.
    """
    yearly_occupancy = (
        occupancy_totals(monthly, "date")
        .groupBy(
            "country_name", year_of(valid_month_or_null(F.col("date"))).alias("year")
        )
        .agg(rounded_occupancy().alias("occupancy"))
    )
    return rollup(
        _with_country_name(visitors, country).join(
            yearly_occupancy, ["country_name", "year"], "left"
        ),
        [COUNTRY, YEAR],
        avg_occupancy=round_decimal(F.avg("occupancy"), 2),
        avg_arrivals=round_decimal(F.avg("total_arrivals"), 0),
    )


def occupancy_by_type(
    pairs: DataFrame, country: FilterValue = None, listing_type: FilterValue = None
) -> DataFrame:
    """Return mean occupancy and listing count by country and listing type.

    `pairs` is the output of `listing_totals_by_type`.
    """
    filtered = pairs.filter(
        _build_filter_condition(country_name=country, listing_type=listing_type)
    )
    return rollup(filtered, [COUNTRY, LISTING_TYPE], **_listing_measures())


def occupancy_by_type_batch(
    pairs: DataFrame, filters: Sequence[tuple[FilterValue, FilterValue]]
) -> DataFrame:
    """Compute `occupancy_by_type` for multiple (country, listing type) filters in one scan."""
    conditions = [
        _build_filter_condition(country_name=country, listing_type=listing_type)
        for country, listing_type in filters
    ]
    return rollup_each(
        pairs, conditions, [COUNTRY, LISTING_TYPE], **_listing_measures()
    )


def occupancy_by_rating(
    pairs: DataFrame, country: FilterValue = None, room_type: FilterValue = None
) -> DataFrame:
    """Return mean occupancy and listing count by rating band, country and room type.

    `pairs` is the output of `listing_totals_by_rating`.
    """
    filtered = pairs.filter(
        _build_filter_condition(country_name=country, room_type=room_type)
    )
    return rollup(filtered, [RATING_GROUP, COUNTRY, ROOM_TYPE], **_listing_measures())


def occupancy_by_rating_batch(
    pairs: DataFrame, filters: Sequence[tuple[FilterValue, FilterValue]]
) -> DataFrame:
    """Compute `occupancy_by_rating` for multiple (country, room type) filters in one scan."""
    conditions = [
        _build_filter_condition(country_name=country, room_type=room_type)
        for country, room_type in filters
    ]
    return rollup_each(
        pairs, conditions, [RATING_GROUP, COUNTRY, ROOM_TYPE], **_listing_measures()
    )


def rating_cube(pairs: DataFrame) -> DataFrame:
    """Return a cube of unrounded occupancy over the dimensions of `occupancy_by_rating`."""
    return cube(
        pairs,
        [RATING_GROUP, COUNTRY, ROOM_TYPE],
        occupancy_count=sum_of_counts("occupancy_count"),
        avg_occupancy=_mean_occupancy(),
        listing_count=F.count_distinct("listing_id"),
    )


def tourism_rollup(visitors: DataFrame, country: FilterValue = None) -> DataFrame:
    """Roll up arrivals and departures by country and year. Expects one row per country and year."""
    return rollup(
        _with_country_name(visitors, country),
        [COUNTRY, YEAR],
        total_arrivals=F.sum("total_arrivals"),
        total_departures=F.sum("total_departures"),
        avg_personal_arrivals=round_decimal(F.avg("arrivals_personal"), 0),
        avg_business_arrivals=round_decimal(F.avg("arrivals_business"), 0),
    )


def listing_totals_by_type(monthly: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate `ADDITIVE_MEASURES` by listing, country and listing type."""
    copy_counts = count_listing_copies(listings, "listing_type")
    return weight_totals_by_copies(occupancy_totals(monthly, "listing_id"), copy_counts)


def listing_totals_by_rating(monthly: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate `ADDITIVE_MEASURES` by listing, country, rating band and room type."""
    rating_group = rating_band(F.col("rating_overall")).alias("rating_group")
    copy_counts = count_listing_copies(listings, rating_group, "room_type")
    return weight_totals_by_copies(occupancy_totals(monthly, "listing_id"), copy_counts)


def occupancy_totals(monthly: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate `ADDITIVE_MEASURES` by country and `keys`, excluding rows with a null country."""
    aggregates = [F.count("*"), F.count("occupancy"), F.sum("occupancy")]
    grouped = _with_country_name(monthly).groupBy("country_name", *keys)
    return grouped.agg(
        *[expr.alias(name) for expr, name in zip(aggregates, ADDITIVE_MEASURES)]
    )


def count_listing_copies(listings: DataFrame, *attributes: Column | str) -> DataFrame:
    """Count the rows per listing and combination of `attributes`, as `copies`."""
    return listings.groupBy("listing_id", *attributes).agg(F.count("*").alias("copies"))


def weight_totals_by_copies(totals: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Multiply each listing's totals by its number of listing rows.

    A listing delivered twice has double weight in the reports. This gives the same totals as a
    row-level join of monthly data to listings, without the fan-out.
    """
    weighted = {name: F.col(name) * F.col("copies") for name in ADDITIVE_MEASURES}
    return totals.join(copy_counts, "listing_id").withColumns(weighted).drop("copies")


def with_month_label(df: DataFrame) -> DataFrame:
    """Add `month` (`01` to `12`) from `date`, or null if `date` is not a valid month."""
    return df.withColumn(
        "month", two_digits(month_of_year(valid_month_or_null(F.col("date"))))
    )


def rounded_occupancy() -> Column:
    """Return the mean occupancy aggregate over `ADDITIVE_MEASURES`, rounded to two decimals."""
    return round_decimal(_mean_occupancy(), 2)


def _mean_occupancy() -> Column:
    return F.try_divide(F.sum("occupancy_sum"), F.sum("occupancy_count"))


def _listing_measures() -> dict[str, Column]:
    return {
        "avg_occupancy": rounded_occupancy(),
        "listing_count": F.count_distinct("listing_id"),
    }


def _with_country_name(df: DataFrame, country: FilterValue = None) -> DataFrame:
    renamed = df.filter(all_not_null("country")).withColumnRenamed(
        "country", "country_name"
    )
    return renamed.filter(_build_filter_condition(country_name=country))


def _build_filter_condition(**filters: FilterValue) -> Column:
    condition = F.lit(True)
    for column, value in filters.items():
        condition &= matches_choice(F.col(column), value, ALL_TOKENS[column])
    return condition
