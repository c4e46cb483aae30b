"""The dimensional model: three fact tables that share a country dimension.

Surrogate keys are assigned in sort order, so they shift when a new country or month appears.
Facts and dimensions are therefore always published together.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymart.functions.months import (
    first_day,
    month_of_year,
    require_month,
    valid_month_or_null,
    year_of,
)
from staymart.functions.nulls import all_not_null
from staymart.functions.text import normalise_name
from staymart.operators.frames import union_by_name, union_with_label
from staymart.operators.running import number_rows
from staymart.plans.staging import (
    DISTINCT_LISTINGS,
    Staging,
    deduplicate_tourism,
    deduplicate_weather,
)
from staymart.schemas import DECLARED_TYPES
from staymart.sources.scratch import materialize
from staymart.sources.snapshots import Snapshot, SnapshotStore
from staymart.sources.stores import ROWS, Measure, TableStore

# Maps staging column names to warehouse column names.
COLUMN_RENAMES = {
    "currency": "currency_code",
    "guests": "guest_count",
    "bedrooms": "bedroom_count",
    "length_of_stay_avg": "avg_length_of_stay",
}
TABLE_COLUMNS = {
    "dim_country": ("country_id", "country_name"),
    "dim_date": ("date_id", "date_actual", "year", "month", "day"),
    "dim_listing": (
        "listing_id",
        "listing_name",
        "city",
        "country_id",
        "listing_type",
        "room_type",
        "currency_code",
        "guest_count",
        "bedroom_count",
        "cancellation_policy",
        "rating_overall",
        "ttm_revenue",
        "ttm_avg_rate",
    ),
    "fact_weather": ("country_id", "month", *DECLARED_TYPES["fact_weather"]),
    "fact_tourism": ("country_id", "year", *DECLARED_TYPES["fact_tourism"]),
    "fact_monthly": (
        "listing_id",
        "date_id",
        "country_id",
        "vacant_days",
        "reserved_days",
        *DECLARED_TYPES["fact_monthly"],
    ),
}


class Warehouse(NamedTuple):
    """The six warehouse tables, in load order."""

    dim_country: DataFrame
    dim_date: DataFrame
    dim_listing: DataFrame
    fact_weather: DataFrame
    fact_tourism: DataFrame
    fact_monthly: DataFrame

    @classmethod
    def build(cls, staging: Staging) -> "Warehouse":
        """Build the country and date dimensions eagerly and the other four tables lazily."""
        return cls.keyed_by(staging, *build_dimensions(staging))

    @classmethod
    def keyed_by(
        cls, staging: Staging, countries: DataFrame, dates: DataFrame
    ) -> "Warehouse":
        """Build a warehouse from staging, using the surrogate keys of the given dimensions."""
        return cls(
            countries,
            dates,
            dim_listing(staging.listings, countries),
            fact_weather(staging.weather, countries),
            fact_tourism(staging.tourism, countries),
            fact_monthly(staging.monthly, countries, dates),
        )

    @classmethod
    def read(cls, snapshot: Snapshot) -> "Warehouse":
        """Read the warehouse tables from a published snapshot."""
        return cls(*map(snapshot.table, cls._fields))

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """Read the latest snapshot in `data_dir`, or build from staging if there is none."""
        snapshot = SnapshotStore(spark, data_dir).latest()
        return (
            cls.read(snapshot) if snapshot else cls.build(Staging.read(spark, data_dir))
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables keyed by name."""
        return self._asdict()

    def publish(self, store: SnapshotStore, by_country: bool = False) -> "Warehouse":
        """Atomically replace the store's warehouse and return the published tables.

        `by_country` partitions `fact_monthly` by country. This adds a shuffle to the load, but
        enables partition pruning for single-country reports.
        """
        partition_by = {"fact_monthly": "country_id"} if by_country else {}
        steps = [
            {
                name: table
                for name, table in self.tables().items()
                if name.startswith(prefix)
            }
            for prefix in ("dim_", "fact_")
        ]
        return self.read(store.publish(*steps, partition_by=partition_by))

    def register_views(self) -> None:
        """Register each table as a temporary view for `spark.sql`."""
        for name, table in self.tables().items():
            table.createOrReplaceTempView(name)

    def with_names(self, fact: DataFrame) -> DataFrame:
        """Add `country` to a fact table, and `date` as `yyyy-MM` if it has a `date_id`.

        Rows without a country are dropped.
        """
        countries = self.dim_country.withColumnRenamed("country_name", "country")
        joined = fact.join(countries, "country_id")
        if "date_id" not in fact.columns:
            return joined
        date = F.date_format("date_actual", "yyyy-MM").alias("date")
        return joined.join(self.dim_date.select("date_id", date), "date_id")

    def load_report(self) -> DataFrame:
        """Report each table's load order, row count and surrogate key sums (as checksums)."""
        keys = ("country_id", "date_id")
        load_order = F.col("load_order")
        null_id = F.lit(None)
        key_dfs = [
            table.select(
                F.lit(n),
                F.lit(True),
                *[k if k in table.columns else null_id for k in keys],
            )
            for n, table in enumerate(self, 1)
        ]
        # Add a placeholder row per table so that empty tables still appear in the report.
        placeholders = self.dim_country.sparkSession.range(
            1, len(self) + 1, numPartitions=1
        )
        key_dfs.append(
            placeholders.select(F.col("id").cast("int"), F.lit(False), null_id, null_id)
        )
        report = (
            union_by_name(df.toDF("load_order", "is_row", *keys) for df in key_dfs)
            .groupBy(load_order)
            .agg(
                F.count_if("is_row").alias("row_count"),
                *[F.sum(k).alias(f"{k}_sum") for k in keys],
            )
        )
        table_name = F.element_at(F.lit(list(self._fields)), load_order).alias(
            "table_name"
        )
        return (
            report.select(table_name, "*").coalesce(1).sortWithinPartitions(load_order)
        )


def summarize_stored_tables(store: TableStore) -> DataFrame:
    """Return each stored warehouse table's row count, key sums and distinct listing count."""
    sum_template = "SUM(CAST({} AS BIGINT))"
    checksums = {
        f"{key}_sum": Measure(sum_template, key) for key in ("country_id", "date_id")
    }
    measures = {"row_count": ROWS, **checksums, "listing_count": DISTINCT_LISTINGS}
    return union_with_label(
        {n: store.measure(n, measures) for n in Warehouse._fields}, "table_name"
    )


def build_dimensions(staging: Staging) -> tuple[DataFrame, DataFrame]:
    """Build `dim_country` and `dim_date` with a single scan and sort."""
    return assign_dimension_ids(extract_dimension_members(staging))


def extract_dimension_members(staging: Staging) -> DataFrame:
    """Return distinct countries and dates as (`is_date`, `name`) rows. Only dates may be null."""
    monthly = staging.monthly.select(F.posexplode(F.array("country", "date")))
    other_tables = (staging.listings, staging.tourism, staging.weather)
    member_dfs = [table.select(F.lit(False), "country") for table in other_tables]
    member_dfs.append(monthly.select(F.col("pos") == 1, "col"))
    members = union_by_name(df.toDF("is_date", "name") for df in member_dfs)
    return members.filter(F.col("is_date") | all_not_null("name")).distinct()


def assign_dimension_ids(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign surrogate keys to the output of `extract_dimension_members`.

    Returns the country and date dimensions. An invalid month fails the job.
    """
    is_date = F.col("is_date")
    name = F.col("name")
    row_number = F.col("number")
    validated = members.withColumn(
        "name", F.when(is_date, require_month(name)).otherwise(name)
    )
    numbered = number_rows(validated, [is_date, name.asc_nulls_last()], "number")
    countries = numbered.filter(~is_date).select(row_number.cast("int"), name)
    # Dates have bounded cardinality, so a single task can renumber them from 1.
    date_id = F.row_number().over(Window.partitionBy(is_date).orderBy(row_number))
    dates = numbered.filter(is_date).coalesce(1).select(date_id, first_day(name))
    return countries.toDF(*TABLE_COLUMNS["dim_country"]), _with_date_parts(dates)


def dim_country(staging: Staging) -> DataFrame:
    """Build the country dimension from all distinct staged spellings, keyed in code-point order."""
    names = (
        _country_rows(staging).select(F.col("country").alias("country_name")).distinct()
    )
    return _with_surrogate_key(names, "country_name", "country_id")


def dim_date(monthly: DataFrame) -> DataFrame:
    """Build the date dimension from the distinct months, keyed chronologically with null last.

    An invalid month fails the job.
    """
    day = first_day(require_month(F.col("date"))).alias("day")
    return _with_date_parts(
        _with_surrogate_key(monthly.select("date").distinct().select(day), "day", "id")
    )


def dim_listing(listings: DataFrame, countries: DataFrame) -> DataFrame:
    """Build the listing dimension with `country_id`. Duplicate listing IDs are preserved."""
    return with_country_id(listings, countries).select(*TABLE_COLUMNS["dim_listing"])


def fact_weather(weather: DataFrame, countries: DataFrame) -> DataFrame:
    """Build the fact table of climate normals, keyed and sorted by country and calendar month."""
    df = with_country_id(deduplicate_weather(weather), countries)
    ordered = df.orderBy(F.asc_nulls_last("country_id"), F.asc_nulls_last("month"))
    return ordered.select(*TABLE_COLUMNS["fact_weather"])


def fact_tourism(tourism: DataFrame, countries: DataFrame) -> DataFrame:
    """Build the fact table of visitor statistics per country and year."""
    df = with_country_id(deduplicate_tourism(tourism), countries)
    return df.select(*TABLE_COLUMNS["fact_tourism"])


def fact_monthly(
    monthly: DataFrame, countries: DataFrame, dates: DataFrame
) -> DataFrame:
    """Build the monthly fact table, looking up keys from each staged row's own date and country.

    Null dates also get a `date_id`.
    """
    df = with_date_id(with_country_id(monthly, countries), dates)
    return df.select(*TABLE_COLUMNS["fact_monthly"])


def with_country_id(staged: DataFrame, countries: DataFrame) -> DataFrame:
    """Rename staging columns to their warehouse names and look up `country_id`."""
    renamed = staged.withColumnsRenamed(COLUMN_RENAMES)
    return renamed.join(countries, F.col("country") == F.col("country_name"), "left")


def with_date_id(monthly: DataFrame, dates: DataFrame) -> DataFrame:
    """Look up `date_id` for monthly rows with a null-safe join."""
    return monthly.join(
        dates, first_day(F.col("date")).eqNullSafe(F.col("date_actual")), "left"
    )


def monthly_star(
    monthly: DataFrame, listings: DataFrame, weather: DataFrame
) -> DataFrame:
    """Join monthly rows that have a country to all matching listing rows and climate normals."""
    month = valid_month_or_null(F.col("date"))
    measures = ["occupancy", "reserved_days", "rate_avg"]
    attributes = ["city", "listing_type", "room_type", "rating_overall"]
    normals = ["mean_temp", "precipitation"]
    climate = materialize(
        deduplicate_weather(weather).select("country", "month", *normals)
    )
    return (
        monthly.filter(all_not_null("country"))
        .withColumns({"year": year_of(month), "month": month_of_year(month)})
        .select("listing_id", "country", "year", "month", *measures)
        .join(listings.select("listing_id", *attributes), "listing_id")
        .join(climate, ["country", "month"], "left")
        .withColumnRenamed("country", "country_name")
        .select(
            "listing_id",
            "country_name",
            "year",
            "month",
            *attributes,
            *measures,
            *normals,
        )
    )


def normalize_country_spellings(staging: Staging) -> Staging:
    """Normalize the case and padding of country names so that variants share one ID."""
    name = normalise_name(F.col("country"))
    return Staging(*(table.withColumn("country", name) for table in staging))


def country_spellings(staging: Staging) -> DataFrame:
    """Return each spelling's row count per source and ID after `normalize_country_spellings`."""
    count_columns = ("listing_rows", "monthly_rows", "tourism_rows", "weather_rows")
    counts = [
        F.count_if(F.col("source") == source).alias(name)
        for source, name in zip(staging.tables(), count_columns)
    ]
    spellings = materialize(
        _country_rows(staging).groupBy(F.col("country").alias("spelling")).agg(*counts)
    ).withColumn("country_name", normalise_name(F.col("spelling")))
    ids = _with_surrogate_key(
        spellings.select("country_name").distinct(), "country_name", "country_id"
    )
    return spellings.join(ids, "country_name").select(
        "spelling", "country_name", "country_id", *count_columns
    )


def _country_rows(staging: Staging) -> DataFrame:
    country_dfs = {
        name: table.select("country") for name, table in staging.tables().items()
    }
    return union_with_label(country_dfs, "source").dropna()


def _with_surrogate_key(members: DataFrame, column: str, key: str) -> DataFrame:
    numbered = number_rows(members, [F.asc_nulls_last(column)], key)
    return numbered.select(F.col(key).cast("int"), column)


def _with_date_parts(df: DataFrame) -> DataFrame:
    parts = {"year": F.year, "month": F.month, "day": F.dayofmonth}
    dates = df.toDF("date_id", "date_actual")
    return dates.withColumns(
        {name: extract("date_actual") for name, extract in parts.items()}
    )
