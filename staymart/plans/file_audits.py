"""Data quality audits of the files, columns and records delivered by rental suppliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.functions.inference import infer_narrowest_type
from staymart.functions.nulls import all_not_null, null_if_missing
from staymart.functions.numbers import is_number, sum_of_counts, to_integer
from staymart.operators.dedupe import keep_first
from staymart.operators.frames import union_by_name, union_with_label
from staymart.plans import rental_files
from staymart.plans.rental_files import (
    filter_csv_files,
    read_valid_records,
    extract_file_name_part,
)
from staymart.sources.csv_records import read_records, with_header
from staymart.sources.scratch import materialize


def union_rental_files(listing_files: DataFrame, monthly_files: DataFrame) -> DataFrame:
    """Union the listing and monthly CSV files, labeling each with its source `folder`."""
    files_by_folder = {"listings": listing_files, "monthly": monthly_files}
    return filter_csv_files(union_with_label(files_by_folder, "folder"))


def align_to_template(files: DataFrame, template: Sequence[str]) -> DataFrame:
    """Align records from files with differing headers to the `template` columns, as strings.

    All other non-missing fields are preserved in `extras` as `name=value`, sorted by name.
    """
    extras = F.transform(
        _non_missing_fields(without=template),
        lambda field: F.concat_ws("=", field.column, field.text),
    )
    return read_valid_records(files, template).select(
        "file_name", "record_no", "named.*", extras.alias("extras")
    )


def count_duplicate_records(
    listing_files: DataFrame, monthly_files: DataFrame
) -> DataFrame:
    """Count new and duplicate records for each file that has records left after cleaning.

    Cleaning does not deduplicate, so every report double-counts these duplicates. Records are
    compared after cleaning, which ignores number formatting and extra fields.
    """

    def hash_records(records: DataFrame) -> DataFrame:
        row = F.struct(*records.drop("file_name", "delivered_at").columns)
        row_hash = F.sha2(F.to_json(row), 256).alias("identity")
        return records.select(row_hash, "file_name", "delivered_at")

    monthly = rental_files.monthly_records(monthly_files)
    cleaned = {
        "listings": rental_files.parse_listing_records(listing_files),
        "monthly": rental_files.drop_orphans(
            monthly, rental_files.parse_listing_ids(listing_files)
        ),
    }
    records = union_with_label(
        {folder: hash_records(df) for folder, df in cleaned.items()}, "folder"
    )
    hash_counts = materialize(records.groupBy(records.columns).count())
    first_seen = keep_first(hash_counts, ["identity"], ["delivered_at", "file_name"])
    is_original = F.col("kind") == "original"
    count = F.col("count")
    total_count = sum_of_counts(F.when(~is_original, count))
    first_file_count = sum_of_counts(F.when(is_original, count))
    return (
        union_with_label({"any": hash_counts, "original": first_seen}, "kind")
        .groupBy("folder", "file_name")
        .agg(
            total_count.alias("record_count"),
            F.count_if(is_original).alias("new_count"),
            (first_file_count - F.count_if(is_original)).alias("repeated_in_file"),
            (total_count - first_file_count).alias("from_earlier_files"),
        )
    )


def build_record_ledger(files: DataFrame) -> DataFrame:
    """Build a compact audit ledger of all records in the output of `union_rental_files`.

    Each record dropped by cleaning gets its own row with a `reason`. The remaining records are
    counted per file and `shape`. Every file has at least one row.
    """
    surplus = F.col("surplus")
    shape = F.when(surplus > 0, "long").when(surplus < 0, "short").otherwise("full")
    has_invalid_id = to_integer(F.col("named.listing_id")).isNull()
    reason = F.when(surplus > 0, "too_many_fields").when(has_invalid_id, "bad_id")
    is_dropped = F.col("reason").isNotNull()
    records = (
        read_records(with_header(files), ["listing_id"])
        .withColumns({"shape": shape, "reason": reason})
        .withColumns(
            {name: F.when(is_dropped, F.col(name)) for name in ("record_no", "record")}
        )
        .groupBy("folder", "file_name", "shape", "reason", "record_no", "record")
        .count()
    )
    return union_by_name([records, files.select("folder", "file_name")])


def dropped_records(ledger: DataFrame) -> DataFrame:
    """Return the dropped records from `build_record_ledger`, with file, position and reason."""
    dropped = ledger.filter(all_not_null("reason"))
    return dropped.select("folder", "file_name", "record_no", "reason", "record")


def count_records(ledger: DataFrame) -> DataFrame:
    """Count `build_record_ledger` records per file: in total, by shape and with an invalid id."""
    conditions = {
        "record": F.lit(True),
        **{shape: F.col("shape") == shape for shape in ("full", "short", "long")},
        "bad_id": F.col("reason") == "bad_id",
    }
    counts = [
        sum_of_counts(F.when(condition, F.col("count"))).alias(f"{name}_count")
        for name, condition in conditions.items()
    ]
    return ledger.groupBy("folder", "file_name").agg(*counts)


def profile_column_types(files: DataFrame) -> DataFrame:
    """Profile header drift and infer the narrowest type per CSV column in `union_rental_files`."""
    records = read_records(with_header(files), first_record=0)
    is_header = F.col("record_no") == 0
    position = F.col("pos")
    text = F.col("text")
    fields = (
        records.filter(is_header | (F.col("surplus") <= 0))
        .select("folder", "header", "record_no", F.posexplode_outer("fields"))
        .withColumn("text", F.when(~is_header, null_if_missing(F.col("col"))))
    )
    positions = F.collect_set(F.when(is_header, position))
    column_stats = fields.groupBy(
        "folder", F.get("header", position).alias("column_name")
    ).agg(
        # Count each file once: it has one first column, or one row of nulls if it is empty.
        F.count_if(is_header & (F.zeroifnull(position) == 0)).alias("files_led"),
        F.count_if(is_header).alias("files_with"),
        positions.alias("positions"),
        F.count(text).alias("value_count"),
        F.count_if(is_number(text)).alias("number_count"),
        infer_narrowest_type(text).alias("inferred_type"),
    )
    total_files = F.sum("files_led").over(Window.partitionBy("folder"))
    return column_stats.select(
        "folder",
        "column_name",
        "files_with",
        (total_files - F.col("files_with")).alias("files_without"),
        F.size("positions").alias("position_count"),
        "value_count",
        "number_count",
        "inferred_type",
        F.array_min("positions").alias("first_position"),
    ).filter(all_not_null("column_name"))


def count_files_per_city(files: DataFrame) -> DataFrame:
    """Count the files from `union_rental_files` by the country and city in their names.

    A file name is suspect if its `rest` part doesn't start with the folder name, which happens
    when the country or city contains an underscore.
    """
    folder = F.col("folder")
    is_suspect = ~F.coalesce(
        extract_file_name_part("rest").startswith(folder), F.lit(False)
    )
    location_columns = [
        extract_file_name_part(part).alias(part) for part in ("country", "city")
    ]
    return files.groupBy(*location_columns).agg(
        F.count_if(folder == "listings").alias("listing_file_count"),
        F.count_if(folder == "monthly").alias("monthly_file_count"),
        F.count_if(is_suspect).alias("suspect_count"),
        F.max("delivered_at").alias("last_delivered_at"),
    )


def _non_missing_fields(without: Sequence[str]) -> Column:
    """Return non-missing fields not in `without` as (column, text) structs, sorted by column."""
    fields = F.zip_with(
        "header",
        "fields",
        lambda name, field: F.struct(
            name.alias("column"), null_if_missing(field).alias("text")
        ),
    )
    filtered = F.filter(
        fields, lambda field: field.text.isNotNull() & ~field.column.isin(*without)
    )
    return F.sort_array(filtered)
