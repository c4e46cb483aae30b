"""Profile the staging tables and check them for duplicate, implausible or missing data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.functions.months import age, first_day, is_valid_month, month_from_index
from staymart.functions.numbers import sum_of_counts
from staymart.operators import constraints
from staymart.operators.frames import union_by_name, union_with_label
from staymart.operators.matching import match_nearest_names
from staymart.operators.skew import apply_colocated
from staymart.plans.staging import Staging, dated
from staymart.schemas import STAGING_KEYS, UniqueKey

# Suppliers report occupancy to three decimals, so it may differ this much from the day-count ratio.
OCCUPANCY_TOLERANCE = 0.0011
MEASURE_COLUMNS = (
    "reserved_days",
    "revenue",
    "vacant_days",
    "length_of_stay_avg",
    "occupancy",
    "rate_avg",
    "native_revenue",
)


def staging_counts(staging: Staging) -> DataFrame:
    """Count the rows, distinct countries and distinct keys in each staging table."""
    keys = dict(STAGING_KEYS)
    counts = {
        name.removesuffix("_data"): table.agg(
            F.count("*").alias("row_count"),
            F.count_distinct("country").alias("country_count"),
            F.count_distinct(F.struct(*keys[name])).alias("key_count"),
        )
        for name, table in staging.tables().items()
    }
    return union_with_label(counts, "output_name")


def profile_numeric_columns(staging: Staging) -> DataFrame:
    """Return counts, min, max and mean for every int and double column in the staging tables."""
    value_counts = {
        name: _count_values(table) for name, table in staging.tables().items()
    }
    value, frequency = F.col("value"), F.col("count")
    non_null_count = sum_of_counts(F.when(value.isNotNull(), frequency))
    return (
        union_with_label(value_counts, "table_name")
        .groupBy("table_name", "column_name")
        .agg(
            sum_of_counts(frequency).alias("row_count"),
            (sum_of_counts(frequency) - non_null_count).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.try_divide(F.sum(value * frequency), non_null_count).alias("mean_value"),
        )
    )


def find_duplicate_staged_keys(staging: Staging) -> DataFrame:
    """Return duplicate key values as strings in `key_1` and `key_2`.

    A `variant_count` of 1 means the rows are exact duplicates, ignoring `row_no` and
    `delivered_at`.
    """

    def find_duplicates(key: UniqueKey) -> DataFrame:
        df = staging.tables()[key.table].drop("row_no", "delivered_at")
        key_strings = {
            f"key_{n}": F.col(name).cast("string")
            for n, name in enumerate(key.columns, 1)
        }
        return (
            constraints.repeated_keys(df, key.columns)
            .withColumns(key_strings)
            .drop(*key.columns)
        )

    duplicates = union_with_label(
        {key.table: find_duplicates(key) for key in STAGING_KEYS}, "table_name"
    )
    return duplicates.select(
        "table_name", "key_1", "key_2", "row_count", "variant_count"
    )


def summarize_restatements(monthly: DataFrame) -> DataFrame:
    """Summarize, per month, the changes between each listing's first and latest delivery.

    A listing is restated if any of its `MEASURE_COLUMNS` differs. Net changes treat nulls as 0.
    Ties within a delivery go to the row that sorts highest by those columns.
    """
    key = ["listing_id", "date"]
    measures = F.struct(*MEASURE_COLUMNS).alias("figures")
    listing_months = (
        dated(monthly)
        .groupBy(key)
        .agg(
            F.max(F.struct(age(F.col("delivered_at")), measures))["figures"].alias(
                "first"
            ),
            F.max(F.struct("delivered_at", measures))["figures"].alias("latest"),
            (F.min("delivered_at") < F.max("delivered_at")).alias("is_redelivered"),
        )
    )
    first, latest = F.col("first"), F.col("latest")

    def net_change(name: str, exact_type: str) -> Column:
        # Use an exact type: deltas cancel out, so a sum of doubles would depend on row order.
        new, old = (
            F.zeroifnull(version[name].try_cast(exact_type))
            for version in (latest, first)
        )
        return F.sum(new - old)

    return listing_months.groupBy("date").agg(
        F.count("*").alias("listing_count"),
        F.count_if("is_redelivered").alias("redelivered_count"),
        F.count_if(first != latest).alias("restated_count"),
        net_change("reserved_days", "bigint").alias("days_change"),
        net_change("revenue", "decimal(24,2)").alias("revenue_change"),
    )


def count_implausible_values(monthly: DataFrame) -> DataFrame:
    """Count the monthly rows that violate each data quality rule, per country."""
    days = F.col("days")
    occupancy = F.col("occupancy")
    reserved = F.col("reserved_days")
    rules = {
        "bad_days": F.col("vacant_days").cast("bigint") + reserved != days,
        "bad_occupancy": ~occupancy.between(0, 1),
        "occupancy_mismatch": F.abs(occupancy - reserved / days) > OCCUPANCY_TOLERANCE,
        "negative_amount": F.least("rate_avg", "native_revenue", "revenue") < 0,
        "bad_date": days.isNull(),
    }
    month_end = F.when(
        is_valid_month(F.col("date")), F.last_day(first_day(F.col("date")))
    )
    return (
        monthly.withColumn("days", F.dayofmonth(month_end))
        .groupBy("country")
        .agg(
            F.count("*").alias("row_count"),
            *[F.count_if(r).alias(n) for n, r in rules.items()],
        )
    )


def reconcile_listings(listings: DataFrame, monthly: DataFrame) -> DataFrame:
    """Report, per listing id, the rows that joining listings to monthly data drops or fans out."""
    key = ["listing_id", "country"]
    combined = union_with_label(
        {"listing": listings.select(key), "monthly": monthly.select(key)}, "side"
    )
    per_country = combined.groupBy(key).agg(
        F.count_if(F.col("side") == "listing").alias("listed"),
        F.count_if(F.col("side") == "monthly").alias("reported"),
    )
    listing_rows = F.sum("listed")
    monthly_rows = F.sum("reported")
    status = (
        F.when(listing_rows == 0, "orphan")
        .when(monthly_rows == 0, "no_facts")
        .when(listing_rows > 1, "multiplied")
        .otherwise("matched")
    )
    is_country_mismatch = F.col("country").isNotNull() & (F.col("listed") == 0)
    mismatch_count = sum_of_counts(F.when(is_country_mismatch, F.col("reported")))
    return per_country.groupBy("listing_id").agg(
        status.alias("status"),
        listing_rows.alias("listing_rows"),
        monthly_rows.alias("monthly_rows"),
        (listing_rows * monthly_rows).alias("paired_rows"),
        F.when(listing_rows > 0, mismatch_count)
        .otherwise(0)
        .alias("other_country_rows"),
    )


def find_month_gaps(monthly: DataFrame) -> DataFrame:
    """Return each range of missing months between a listing's first and last month."""

    def with_next_month(df: DataFrame) -> DataFrame:
        months = dated(df).select("listing_id", "month_index").distinct()
        window = Window.partitionBy("listing_id").orderBy("month_index")
        return months.withColumn("resumed", F.lead("month_index").over(window))

    gap_start = F.col("month_index") + 1
    next_month = F.col("resumed")
    return (
        apply_colocated(
            monthly.select("listing_id", "date"), "listing_id", with_next_month
        )
        .filter(next_month > gap_start)
        .select(
            "listing_id",
            month_from_index(gap_start).alias("first_missing"),
            month_from_index(next_month - 1).alias("last_missing"),
            (next_month - gap_start).alias("month_count"),
        )
    )


def suggest_country_names(monthly: DataFrame, tourism: DataFrame) -> DataFrame:
    """Suggest the closest country name in `tourism` for each unmatched rental country."""
    known_names = tourism.select("country")
    countries = (
        monthly.groupBy("country").agg(F.count("*").alias("monthly_rows")).dropna()
    )
    return match_nearest_names(
        countries.join(known_names, "country", "left_anti"), "country", known_names
    )


def _count_values(table: DataFrame) -> DataFrame:
    """Return value counts for each numeric column, with at least one row per column."""
    columns = [name for name, dtype in table.dtypes if dtype in ("int", "double")]
    values = F.array(*[F.col(name).cast("double") for name in columns])
    value_counts = (
        table.select(F.posexplode(values).alias("id", "value"))
        .groupBy("id", "value")
        .count()
    )
    column_ids = table.sparkSession.range(len(columns), numPartitions=1)
    name = F.get(F.lit(columns), F.col("id").cast("int"))
    return union_by_name([value_counts, column_ids]).select(
        name.alias("column_name"), "value", "count"
    )
