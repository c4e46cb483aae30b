"""Input table schemas, and the warehouse's declared types and key constraints."""

from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

from staymart.functions.months import MONTH_NAMES

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()
READING = DecimalType(12, 2)
AMOUNT = DecimalType(15, 2)


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


LISTING_TYPES = dict(
    listing_id=BIGINT,
    listing_name=TEXT,
    country=TEXT,
    city=TEXT,
    listing_type=TEXT,
    room_type=TEXT,
    currency=TEXT,
    guests=INT,
    bedrooms=INT,
    cancellation_policy=TEXT,
    rating_overall=DOUBLE,
    ttm_revenue=DOUBLE,
    ttm_avg_rate=DOUBLE,
)
MONTHLY_TYPES = dict(
    listing_id=BIGINT,
    country=TEXT,
    city=TEXT,
    date=TEXT,
    vacant_days=INT,
    reserved_days=INT,
    length_of_stay_avg=DOUBLE,
    occupancy=DOUBLE,
    rate_avg=DOUBLE,
    native_revenue=DOUBLE,
    revenue=DOUBLE,
)
TOURISM_MEASURES = (
    "total_arrivals",
    "arrivals_personal",
    "arrivals_business",
    "tourism_expenditure",
    "total_departures",
)
WEATHER_MEASURES = (
    "min_temp",
    "mean_temp",
    "max_temp",
    "precipitation",
    "hours_of_sunshine",
)

# `sheet_rows` is omitted: it has one column per year, so its schema is read from its files.
INPUT_SCHEMAS = {
    "listing_files": _schema(file_name=TEXT, content=TEXT, delivered_at=TIMESTAMP),
    "monthly_files": _schema(file_name=TEXT, content=TEXT, delivered_at=TIMESTAMP),
    "climate_files": _schema(file_path=TEXT, content=TEXT),
    "tourism_workbooks": _schema(
        file_name=TEXT, release_id=BIGINT, content=BinaryType()
    ),
    "station_normals": _schema(
        station_id=BIGINT,
        measure=TEXT,
        country=TEXT,
        **{name.lower(): DOUBLE for name in MONTH_NAMES},
    ),
    "listings_data": _schema(**LISTING_TYPES, delivered_at=TIMESTAMP),
    "monthly_data": _schema(**MONTHLY_TYPES, delivered_at=TIMESTAMP),
    "tourism_data": _schema(
        row_no=BIGINT, country=TEXT, year=INT, **dict.fromkeys(TOURISM_MEASURES, DOUBLE)
    ),
    "weather_data": _schema(
        row_no=BIGINT,
        country=TEXT,
        month=TEXT,
        **dict.fromkeys(WEATHER_MEASURES, DOUBLE),
    ),
    "weather_history": _schema(
        station_id=BIGINT,
        country=TEXT,
        year=INT,
        month=INT,
        mean_temp=DOUBLE,
        precipitation=DOUBLE,
    ),
    "country_regions": _schema(country=TEXT, region_name=TEXT),
}

# The load stores text as unbounded strings and measures as doubles. A relational copy of the
# warehouse declares these narrower types; the data quality jobs validate and apply them.
DECLARED_TYPES = {
    "dim_country": dict(country_name=VarcharType(100)),
    "dim_listing": dict(
        listing_name=VarcharType(255),
        city=VarcharType(100),
        listing_type=VarcharType(50),
        room_type=VarcharType(50),
        currency_code=VarcharType(5),
        cancellation_policy=VarcharType(100),
        rating_overall=DecimalType(5, 2),
        ttm_revenue=AMOUNT,
        ttm_avg_rate=AMOUNT,
    ),
    "fact_weather": dict(
        mean_temp=READING,
        min_temp=READING,
        max_temp=READING,
        precipitation=READING,
        hours_of_sunshine=AMOUNT,
    ),
    "fact_tourism": dict(
        total_arrivals=BIGINT,
        total_departures=BIGINT,
        tourism_expenditure=AMOUNT,
        arrivals_personal=BIGINT,
        arrivals_business=BIGINT,
    ),
    "fact_monthly": dict(
        avg_length_of_stay=READING,
        occupancy=DecimalType(5, 2),
        rate_avg=AMOUNT,
        native_revenue=AMOUNT,
    ),
}

REQUIRED_COLUMNS = {
    "dim_country": ("country_name",),
    "dim_date": ("date_actual", "year", "month"),
    "dim_listing": ("city", "country_id", "listing_type", "room_type"),
    "fact_weather": ("country_id", "month"),
    "fact_tourism": ("country_id", "year"),
    "fact_monthly": ("listing_id", "date_id", "country_id"),
}


class UniqueKey(NamedTuple):
    """A uniqueness constraint on one or more columns of a table."""

    table: str
    columns: tuple[str, ...]


class ForeignKey(NamedTuple):
    """A column that references the column of the same name in the parent table."""

    table: str
    column: str
    parent: str


STAGING_KEYS = (
    UniqueKey("listings_data", ("listing_id",)),
    UniqueKey("monthly_data", ("listing_id", "date")),
    UniqueKey("tourism_data", ("country", "year")),
    UniqueKey("weather_data", ("country", "month")),
)

WAREHOUSE_KEYS = (
    UniqueKey("dim_country", ("country_id",)),
    UniqueKey("dim_country", ("country_name",)),
    UniqueKey("dim_date", ("date_id",)),
    UniqueKey("dim_listing", ("listing_id",)),
    UniqueKey("fact_weather", ("country_id", "month")),
    UniqueKey("fact_tourism", ("country_id", "year")),
    UniqueKey("fact_monthly", ("listing_id", "date_id")),
)

FOREIGN_KEYS = (
    ForeignKey("dim_listing", "country_id", "dim_country"),
    ForeignKey("fact_weather", "country_id", "dim_country"),
    ForeignKey("fact_tourism", "country_id", "dim_country"),
    ForeignKey("fact_monthly", "country_id", "dim_country"),
    ForeignKey("fact_monthly", "date_id", "dim_date"),
    ForeignKey("fact_monthly", "listing_id", "dim_listing"),
)
