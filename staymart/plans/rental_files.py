"""Parse and clean the per-city CSV files of listings and their monthly metrics.

Files are named `<country>_<city>_<rest>.csv`. The country and city in the file name override any
matching columns in the file. Every record inherits its file's `delivered_at`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from staymart.functions.nulls import all_not_null
from staymart.functions.numbers import parse_as, to_integer
from staymart.operators.frames import assert_rows
from staymart.schemas import LISTING_TYPES, MONTHLY_TYPES
from staymart.sources.csv_records import read_records, with_header
from staymart.sources.scratch import materialize

_FILE_NAME_PARTS = ("country", "city", "rest")


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Keep only `.csv` files, excluding others such as backups and notes."""
    return files.filter(F.col("file_name").endswith(".csv"))


def extract_file_name_part(part: str, separator: str = "_") -> Column:
    """Extract `country`, `city` or `rest` from `file_name`, or null if it has too few parts."""
    parts = F.split("file_name", rf"\Q{separator}\E", len(_FILE_NAME_PARTS))
    return F.when(
        F.size(parts) == len(_FILE_NAME_PARTS),
        F.get(parts, _FILE_NAME_PARTS.index(part)),
    )


def read_valid_records(files: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Read records from the CSV files, dropping those with more fields than their header."""
    return read_records(with_header(filter_csv_files(files)), columns).filter(
        F.col("surplus") <= 0
    )


def clean_listings(listing_files: DataFrame, separator: str = "_") -> DataFrame:
    """Return one typed row per listing record with a valid id, keeping duplicates."""
    return parse_listing_records(listing_files, separator).drop("file_name")


def parse_listing_records(listing_files: DataFrame, separator: str = "_") -> DataFrame:
    """Return the same rows as `clean_listings`, with their source `file_name`."""
    return _parse_typed_records(listing_files, LISTING_TYPES, separator)


def parse_listing_ids(listing_files: DataFrame) -> DataFrame:
    """Return the `listing_id` column of `clean_listings` without parsing the other columns."""
    raw = read_valid_records(listing_files, ["listing_id"]).select("named.*")
    return raw.select(to_integer(F.col("listing_id")).alias("listing_id")).dropna()


def monthly_records(monthly_files: DataFrame, separator: str = "_") -> DataFrame:
    """Return one typed row per monthly record with a valid id, including its `file_name`.

    Dates are truncated to the month. The input may be a streaming DataFrame.
    """
    records = _parse_typed_records(monthly_files, MONTHLY_TYPES, separator)
    return records.withColumn("date", F.substring("date", 1, 7))


def clean_monthly(
    monthly_files: DataFrame, listings: DataFrame, separator: str = "_"
) -> DataFrame:
    """Return the typed monthly records whose `listing_id` is in `listings`, keeping duplicates."""
    return drop_orphans(
        monthly_records(monthly_files, separator).drop("file_name"), listings
    )


def drop_orphans(records: DataFrame, listings: DataFrame) -> DataFrame:
    """Drop records whose `listing_id` has no match in `listings`."""
    listing_ids = materialize(listings.select("listing_id").distinct())
    return records.join(listing_ids, "listing_id", "left_semi")


def _parse_typed_records(
    files: DataFrame, types: Mapping[str, DataType], separator: str
) -> DataFrame:
    location_columns = {
        part: extract_file_name_part(part, separator) for part in ("country", "city")
    }
    error_message = F.concat(
        F.lit("no country and city in the file name "), "file_name"
    )
    validated = assert_rows(
        filter_csv_files(files).withColumns(location_columns),
        F.col("city").isNotNull(),
        error_message,
    )
    parsed_columns = {
        name: parse_as(F.col(name), types[name])
        for name in types
        if name not in location_columns
    }
    raw = read_valid_records(validated, list(parsed_columns)).select("*", "named.*")
    typed = raw.withColumns(parsed_columns).filter(all_not_null("listing_id"))
    return typed.select("file_name", *types, "delivered_at")
