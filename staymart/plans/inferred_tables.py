"""Infer schemas and load typed tables from CSV files whose headers may differ."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from staymart.functions.numbers import parse_as, sum_of_counts
from staymart.operators.frames import union_by_name
from staymart.plans.file_audits import profile_column_types
from staymart.plans.rental_files import filter_csv_files, read_valid_records
from staymart.session import settings
from staymart.sources.scratch import materialize
from staymart.sources.stores import TableStore

log = logging.getLogger(__name__)


def load(store: TableStore, name: str, files: DataFrame) -> DataFrame:
    """Overwrite a table with the result of `infer_typed_table` and return its column profile.

    If no file has a header, the table is left unchanged and the profile is empty.
    """
    spark = files.sparkSession
    # Headers may contain distinct columns whose names differ only by case.
    with settings(spark, {"spark.sql.caseSensitive": "true"}):
        table = infer_typed_table(files)
        if table.columns:
            row_count = store.replace(name, table)
            log.info("loaded %d rows into %s", row_count, name)
            profile = materialize(profile_columns(store.read(name)))
        else:
            log.warning("skipping %s: no file has a header", name)
            profile = profile_columns(spark.range(0)).limit(0)
    return profile.select(F.lit(name).alias("table_name"), "*")


def infer_typed_table(files: DataFrame) -> DataFrame:
    """Read the files with their headers merged, casting each column to its narrowest type.

    Missing-value tokens and absent fields become null. Records with too many fields are dropped.
    """
    profile = profile_column_types(
        filter_csv_files(files).withColumn("folder", F.lit(""))
    )
    # Safe to collect: the profile has one row per column.
    columns = sorted(
        profile.select("first_position", "column_name", "inferred_type").collect()
    )
    if not columns:
        return files.sparkSession.range(0).select()
    _, names, types = zip(*columns)
    raw = _rename_by_position(read_valid_records(files, names).select("named.*"))
    parsed_columns = [
        parse_as(F.col(c), DataType.fromDDL(dtype))
        for c, dtype in zip(raw.columns, types)
    ]
    return raw.select(parsed_columns).toDF(*names)


def profile_columns(table: DataFrame) -> DataFrame:
    """Profile each `infer_typed_table` column: type, row/null/distinct counts and numeric max."""

    def to_value_struct(column: str, dtype: str) -> Column:
        value_type = dtype if dtype in ("bigint", "double") else "string"
        fields = [
            (F.col(column) if field_type == value_type else F.lit(None))
            .cast(field_type)
            .alias(field_type)
            for field_type in ("bigint", "double", "string")
        ]
        return F.struct(*fields)

    names, types = map(list, zip(*table.dtypes))
    rows = _rename_by_position(table)
    # A zero-weight placeholder row keeps the columns of an empty table in the profile.
    placeholder = table.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("weight")
    )
    value_counts = (
        union_by_name([rows.withColumn("weight", F.lit(1)), placeholder])
        .select(
            "weight", F.posexplode(F.array(*map(to_value_struct, rows.columns, types)))
        )
        .groupBy("pos", "col.bigint", "col.double", "col.string")
        .agg(F.sum("weight").alias("weight"))
    )
    is_null = F.isnull("bigint") & F.isnull("double") & F.isnull("string")
    return value_counts.groupBy(
        F.get(F.lit(names), "pos").alias("column_name"),
        F.get(F.lit(types), "pos").alias("stored_type"),
    ).agg(
        F.sum("weight").alias("row_count"),
        sum_of_counts(F.when(is_null, F.col("weight"))).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.max("bigint").alias("max_bigint"),
        F.max("double").alias("max_double"),
    )


def _rename_by_position(table: DataFrame) -> DataFrame:
    """Rename columns by position, since header names may contain dots or backticks."""
    return table.toDF(*[f"_{n}" for n in range(len(table.columns))])
