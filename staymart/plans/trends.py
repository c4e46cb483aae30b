"""Time-series trends in arrivals, bookings and prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.functions.months import two_digits
from staymart.functions.nulls import all_not_null
from staymart.functions.numbers import sum_of_counts
from staymart.functions.text import matches_choice
from staymart.operators.dedupe import keep_last
from staymart.operators.median import exact_median
from staymart.operators.rollup import Level, rollup
from staymart.operators.skew import apply_colocated
from staymart.plans.listings import latest_value
from staymart.plans.reports import ALL_TOKENS, COUNTRY, MONTH, FilterValue
from staymart.plans.staging import dated, deduplicate_tourism, deduplicate_weather
from staymart.sources.scratch import materialize

QUARTER = Level("quarter", "ALL QUARTERS")


def tourism_growth(tourism: DataFrame, country: FilterValue = None) -> DataFrame:
    """Return yearly arrivals per country with year-over-year growth."""
    arrivals = F.col("total_arrivals")
    previous = F.col("previous_arrivals")
    matches_country = matches_choice(
        F.col("country"), country, ALL_TOKENS["country_name"]
    )
    yearly = deduplicate_tourism(tourism).filter(
        all_not_null("country") & matches_country
    )
    lagged_arrivals = _previous_year_value("total_arrivals", ["country"]).alias(
        "previous_arrivals"
    )
    return yearly.select("country", "year", arrivals, lagged_arrivals).withColumns(
        {
            "arrivals_change": arrivals - previous,
            "growth_rate": _growth_rate(arrivals, previous),
        }
    )


def seasonal_pattern(monthly: DataFrame) -> DataFrame:
    """Return mean reserved days by country, quarter and month of the year, with subtotals."""
    totals = (
        monthly.filter(all_not_null("country"))
        .groupBy(F.col("country").alias("country_name"), "date")
        .agg(
            F.count("reserved_days").alias("values"),
            F.sum("reserved_days").alias("days"),
        )
    )
    month = F.col("month")
    return rollup(
        dated(totals).withColumns(
            {"quarter": F.ceil(month / 3), "month": two_digits(month)}
        ),
        [COUNTRY, QUARTER, MONTH],
        value_count=sum_of_counts("values"),
        avg_reserved_days=F.try_divide(F.sum("days"), F.sum("values")),
    )


def country_years(
    monthly: DataFrame, tourism: DataFrame, weather: DataFrame
) -> DataFrame:
    """Join rental, visitor and climate metrics for every country and year in either fact table.

    Each source is reduced to one row per join key first to avoid fan-out.
    """
    key = ["country", "year"]
    visitors = deduplicate_tourism(tourism).select(
        *key, "total_arrivals", "tourism_expenditure"
    )
    rentals = (
        dated(monthly)
        .groupBy(key)
        .agg(
            F.count_distinct("listing_id").alias("listing_count"),
            F.sum("reserved_days").alias("reserved_days"),
            F.avg("occupancy").alias("avg_occupancy"),
        )
    )
    monthly_weather = deduplicate_weather(weather).filter(all_not_null("month"))
    climate = monthly_weather.groupBy("country").agg(
        F.avg("mean_temp").alias("mean_temp")
    )
    return (
        visitors.join(rentals, key, "full")
        .filter(all_not_null("country"))
        .join(climate, "country", "left")
        .fillna(0, subset="listing_count")
    )


def like_for_like_growth(monthly: DataFrame) -> DataFrame:
    """Return year-over-year booking growth by city and month, for listings in both periods."""
    listing_key = ["listing_id", "country", "city"]
    order_by = ["delivered_at", "reserved_days"]
    key = [*listing_key, "month", "year", "date"]

    def with_previous_year(df: DataFrame) -> DataFrame:
        latest = keep_last(dated(df).select(*key, *order_by), key, order_by)
        return latest.withColumn(
            "previous", _previous_year_value("reserved_days", [*listing_key, "month"])
        )

    bookings = monthly.select(*listing_key, "date", *order_by).filter(
        all_not_null(*listing_key, "reserved_days")
    )
    current_days = F.sum("reserved_days")
    previous_days = F.sum("previous")
    return (
        apply_colocated(bookings, "listing_id", with_previous_year)
        .filter(all_not_null("previous"))
        .groupBy("country", "city", "date")
        .agg(
            F.count("*").alias("listing_count"),
            current_days.alias("reserved_days"),
            previous_days.alias("previous_reserved_days"),
            _growth_rate(current_days, previous_days).alias("growth_rate"),
        )
    )


def compute_trailing_year_metrics(monthly: DataFrame) -> DataFrame:
    """Compute trailing 12-month (TTM) revenue, bookings and mean rate per listing and month.

    Restated rows are deduplicated first, so the window sees one row per listing and calendar month.
    """
    key = ["listing_id", "month_index", "date"]
    order_by = ["delivered_at", "revenue", "reserved_days", "rate_avg"]
    ttm_window = (
        Window.partitionBy("listing_id").orderBy("month_index").rangeBetween(-11, 0)
    )

    def compute_ttm(df: DataFrame) -> DataFrame:
        return keep_last(dated(df).select(*key, *order_by), key, order_by).select(
            "listing_id",
            "date",
            F.count("*").over(ttm_window).cast("int").alias("month_count"),
            F.sum("revenue").over(ttm_window).alias("ttm_revenue"),
            F.sum("reserved_days").over(ttm_window).alias("ttm_reserved_days"),
            F.avg("rate_avg").over(ttm_window).alias("ttm_avg_rate"),
        )

    return apply_colocated(
        monthly.select("listing_id", "date", *order_by), "listing_id", compute_ttm
    )


def listing_cohorts(monthly: DataFrame) -> DataFrame:
    """Return yearly listing retention by `cohort_year`, the year of a listing's first booking."""
    booked = dated(monthly).filter(F.col("reserved_days") > 0)
    listing_years = booked.groupBy("listing_id", "year").agg(
        F.sum("reserved_days").alias("days")
    )
    cohorts = (
        listing_years.withColumn(
            "cohort_year", F.min("year").over(Window.partitionBy("listing_id"))
        )
        .groupBy("cohort_year", "year")
        .agg(
            F.count("*").alias("listing_count"),
            F.avg("days").alias("avg_reserved_days"),
        )
    )
    # Every listing is booked in its cohort year, so the maximum count is the cohort size.
    cohort_size = F.max("listing_count").over(Window.partitionBy("cohort_year"))
    return cohorts.withColumn("retention", F.col("listing_count") / cohort_size)


def implied_exchange_rates(monthly: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the median ratio of native to common-currency revenue per currency and month."""
    currencies = materialize(
        latest_value(listings.filter(all_not_null("currency")), "currency")
    )
    native_revenue = F.col("native_revenue")
    revenue = F.col("revenue")
    rates = (
        dated(monthly)
        .filter((native_revenue > 0) & (revenue > 0))
        .select("listing_id", "date", (native_revenue / revenue).alias("rate"))
        .join(currencies, "listing_id")
    )
    medians = exact_median(rates, ["currency", "date"], "rate")
    return medians.withColumnRenamed("median", "median_rate")


def _previous_year_value(column: str, keys: list[str]) -> Column:
    """Return the previous year's value of `column` per `keys`, or null if that year is missing."""
    window = Window.partitionBy(keys).orderBy("year")
    return F.when(
        F.lag("year").over(window) + 1 == F.col("year"), F.lag(column).over(window)
    )


def _growth_rate(current: Column, previous: Column) -> Column:
    return F.try_divide(current - previous, previous)
