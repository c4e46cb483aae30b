"""Aggregate weather station climate normals into monthly means per country."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymart.functions.measures import null_if_missing_reading
from staymart.functions.months import MONTH_NAMES, month_name
from staymart.functions.nulls import all_not_null
from staymart.functions.numbers import to_double
from staymart.operators.frames import assert_rows
from staymart.operators.running import number_rows
from staymart.operators.skew import apply_colocated
from staymart.schemas import WEATHER_MEASURES
from staymart.sources.csv_records import read_records, with_header

# Maps each climate file name to the measure it contains.
FILE_MEASURES = {
    "tempMin.csv": "min_temp",
    "tempAvg.csv": "mean_temp",
    "tempMax.csv": "max_temp",
    "precipitation.csv": "precipitation",
    "hoursOfSunshine.csv": "hours_of_sunshine",
}
# A country is included in the weather table only if it has a series for this measure.
ANCHOR_MEASURE = "min_temp"


def parse_file_readings(climate_files: DataFrame) -> DataFrame:
    """Parse each climate record into twelve monthly rows, shaped like `explode_station_readings`.

    Fails the job if a file is missing `Country` or a month column, or a record has too many fields.
    """
    measure_map = F.create_map(
        *[F.lit(item) for pair in FILE_MEASURES.items() for item in pair]
    )
    measure = F.try_element_at(measure_map, F.substring_index("file_path", "/", -1))
    known_files = climate_files.withColumn("measure", measure).filter(
        all_not_null("measure")
    )
    required_columns = ["Country", *MONTH_NAMES]
    missing_columns = F.array_except(F.lit(required_columns), "header")
    validated_files = assert_rows(
        with_header(known_files, trim=True),
        F.size(missing_columns) == 0,
        F.format_string(
            "%s lacks the columns %s", "file_path", F.array_join(missing_columns, ", ")
        ),
    )
    records = assert_rows(
        read_records(validated_files, required_columns),
        F.col("surplus") <= 0,
        F.format_string(
            "record %d of %s has too many fields", "record_no", "file_path"
        ),
    )
    raw_readings = _unpivot_months(records.select("measure", "named.*"), MONTH_NAMES)
    return (
        raw_readings.withColumnRenamed("Country", "country")
        .withColumn("reading", to_double(F.col("reading")))
        .withColumn("reading", null_if_missing_reading(F.col("reading")))
    )


def explode_station_readings(stations: DataFrame) -> DataFrame:
    """Explode each station series into twelve monthly rows, with a null `reading` where missing."""
    monthly_readings = _unpivot_months(stations, [name.lower() for name in MONTH_NAMES])
    return monthly_readings.withColumn(
        "reading", null_if_missing_reading(F.col("reading"))
    )


def clean_weather(readings: DataFrame) -> DataFrame:
    """Build the weather staging table: the mean of each measure per country spelling and month.

    All five measures come from one aggregation. Countries are lower-cased afterwards, so case
    variants stay separate; `row_no` orders them for the warehouse, which keeps the first.
    """
    measure = F.col("measure")
    monthly_means = (
        readings.filter(all_not_null("country"))
        .groupBy("country", "month")
        .agg(
            F.bool_or(measure == ANCHOR_MEASURE).alias("has_anchor"),
            *[
                F.avg(F.when(measure == m, F.col("reading"))).alias(m)
                for m in WEATHER_MEASURES
            ],
        )
    )
    return number_rows(
        monthly_means.filter("has_anchor"), ["country", "month"], "row_no"
    ).select(
        "row_no",
        F.lower("country").alias("country"),
        month_name(F.col("month")).alias("month"),
        *WEATHER_MEASURES,
    )


def compute_station_coverage(stations: DataFrame) -> DataFrame:
    """Compute the mean reading and coverage counts per country, measure and month."""
    group_keys = ["country", "measure", "month"]
    reading = F.col("reading")

    def aggregate_by_station(rows: DataFrame) -> DataFrame:
        return (
            explode_station_readings(rows)
            .groupBy("station_id", *group_keys)
            .agg(
                F.count(reading).alias("usable"),
                F.count_if(reading.isNull()).alias("missing"),
                F.sum(reading).alias("total"),
            )
        )

    monthly_coverage = (
        apply_colocated(
            stations.filter(all_not_null("country")), "station_id", aggregate_by_station
        )
        .groupBy(group_keys)
        .agg(
            F.sum("usable").alias("reading_count"),
            F.sum("missing").alias("missing_count"),
            F.count_if(F.col("usable") > 0).alias("station_count"),
            F.try_divide(F.sum("total"), F.sum("usable")).alias("mean_value"),
        )
    )
    has_anchor = F.bool_or(F.col("measure") == ANCHOR_MEASURE).over(
        Window.partitionBy("country")
    )
    return monthly_coverage.withColumn("has_min_temp", has_anchor)


def _unpivot_months(df: DataFrame, month_columns: Sequence[str]) -> DataFrame:
    id_columns = [column for column in df.columns if column not in month_columns]
    month = F.col("index") + 1
    return df.select(
        *id_columns, F.posexplode(F.array(*month_columns)).alias("index", "reading")
    ).select(
        *id_columns,
        month_name(month).alias("month_name"),
        month.alias("month"),
        "reading",
    )
