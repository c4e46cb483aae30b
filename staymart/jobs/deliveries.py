"""Audit the rental suppliers' raw files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staymart.plans import file_audits
from staymart.sources.raw_files import read_raw_files
from staymart.sources.scratch import materialize, output_table_path
from staymart.sources.tables import write_table

LISTING_TEMPLATE = (
    "listing_id",
    "listing_name",
    "room_type",
    "rating_overall",
    "licence",
)


def listing_files_union(
    spark: SparkSession, data_dir: str, template: Sequence[str] = LISTING_TEMPLATE
) -> DataFrame:
    """Union the listing files by column name, aligning to a template and keeping extra columns."""
    files = read_raw_files(spark, data_dir, "listing_files")
    return file_audits.align_to_template(files, template)


def csv_bad_line_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the rental files' record counts, and quarantine the records that cleaning drops."""
    ledger = materialize(
        file_audits.build_record_ledger(_read_rental_files(spark, data_dir))
    )
    quarantine_path = output_table_path(spark, output_dir, "dropped_records")
    write_table(file_audits.dropped_records(ledger), quarantine_path)
    return file_audits.count_records(ledger)


def csv_schema_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types across the rental files, and report schema drift in their headers."""
    return file_audits.profile_column_types(_read_rental_files(spark, data_dir)).drop(
        "first_position"
    )


def city_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files per city to detect missing deliveries and incorrectly parsed file names."""
    return file_audits.count_files_per_city(_read_rental_files(spark, data_dir))


def resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate records per rental file, within the file and against earlier deliveries."""
    return file_audits.count_duplicate_records(*_folders(spark, data_dir))


def _folders(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_raw_files(spark, data_dir, name)
        for name in ("listing_files", "monthly_files")
    ]


def _read_rental_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_audits.union_rental_files(*_folders(spark, data_dir))
