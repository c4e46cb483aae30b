"""Write CSV and JSON outputs, and read CSV files that share a header."""

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from staymart.functions.inference import infer_narrowest_type
from staymart.functions.nulls import MISSING_TOKENS, null_if_missing
from staymart.functions.numbers import parse_as
from staymart.sources import filesystem
from staymart.sources.csv_splits import split_records
from staymart.sources.tables import validate_overwrite_path

# Up to this size, parsing a file in one task is faster than checking whether it is splittable.
LARGE_FILE_BYTES = 128 * 1024 * 1024
# Multiline CSV files are expensive to split, so cap the number of records per output file.
_RECORDS_PER_FILE = 1_000_000
_CSV_OPTIONS = {"header": True, "escape": '"'}
# Spark reads a quoted empty field as null unless `nullValue` is a sentinel absent from the data.
_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "nullValue": uuid.uuid4().hex}
# Matches a line that is a complete record: no unclosed quoted field and no embedded line break.
_COMPLETE_RECORD_PATTERN = r'\A(?:(?:"(?:[^"\r]++|"")*+"|(?!"))[^,\r]*+(?:,|\r?\z))*+\z'


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV output at `path`, preserving quotes, line breaks and whitespace."""
    validate_overwrite_path(df, path)
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_RECORDS_PER_FILE,
    ).csv(path)


def store_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV output at `path` and read it back losslessly."""
    write_csv(df, path)
    return df.sparkSession.read.schema(df.schema).options(**_READ_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    missing_tokens: Collection[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read CSV with `read_csv_fields`, applying the types in `schema` and inferring the rest."""
    return with_types(read_csv_fields(spark, path), schema, missing_tokens)


def read_csv_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, as string columns.

    Large files are parsed in parallel, even if they contain multiline quoted fields.
    """
    reader = spark.read.options(**_READ_OPTIONS, enforceSchema=False)
    if not _has_large_file(spark, path):
        return reader.csv(path)
    if _lines_are_records(spark, path):
        return reader.csv(path, multiLine=False)
    unsplit_df = reader.csv(path)
    records = split_records(spark, path)
    schema = ", ".join(f"_{i} string" for i in range(len(unsplit_df.columns)))
    parsed = records.withColumn("fields", F.from_csv("record", schema, _READ_OPTIONS))
    is_header = F.col("record_no") == 0
    headers = parsed.filter(is_header).select(
        "fields", F.col("record").contains("\r").alias("cr")
    )
    # Fall back to Spark's reader for mismatched headers or CR-only line endings.
    if [header.cr for header in headers.distinct().take(2)] != [False]:
        return unsplit_df
    return parsed.filter(~is_header).select("fields.*").toDF(*unsplit_df.columns)


def with_types(
    fields: DataFrame, schema: StructType | None, missing_tokens: Collection[str]
) -> DataFrame:
    """Cast string columns to their types in `schema`, matching by name, and infer the rest.

    Inference scans all values. Values in `missing_tokens` become null. A value that cannot be
    parsed as its declared type fails the job.
    """
    # Headers may contain dots or backticks, so temporarily use positional column names.
    aliases = [f"_{i}" for i in range(len(fields.columns))]
    df = fields.toDF(*aliases)
    declared = {field.name: field for field in schema or ()}
    raw_cols = {
        n: null_if_missing(df[a], missing_tokens)
        for n, a in zip(fields.columns, aliases)
    }
    typed_cols = {
        n: _parse_or_fail(raw_cols[n], declared[n]) for n in raw_cols if n in declared
    }
    if undeclared := [name for name in raw_cols if name not in declared]:
        inferred = df.agg(
            *[infer_narrowest_type(raw_cols[name]) for name in undeclared]
        ).first()
        typed_cols |= {
            n: parse_as(raw_cols[n], DataType.fromDDL(ddl))
            for n, ddl in zip(undeclared, inferred)
        }
    return df.select([typed_cols[name] for name in raw_cols]).toDF(*raw_cols)


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite the output at `path` with one JSON object per row, including null fields."""
    validate_overwrite_path(df, path)
    df.write.mode("overwrite").json(path, ignoreNullFields=False)


def _has_large_file(spark: SparkSession, path: str) -> bool:
    """Return whether any file exceeds `LARGE_FILE_BYTES`."""
    if filesystem.size(spark, path) <= LARGE_FILE_BYTES:
        return False
    files = spark.read.load(path, "binaryFile")
    return not files.filter(F.col("length") > LARGE_FILE_BYTES).isEmpty()


def _lines_are_records(spark: SparkSession, path: str) -> bool:
    """Return whether every line is a complete record, using a parallel scan."""
    line = F.col("value")
    is_plain = ~line.contains('"') & ~line.contains("\r")
    lines = spark.read.text(path, lineSep="\n")
    return lines.filter(~is_plain & ~line.rlike(_COMPLETE_RECORD_PATTERN)).isEmpty()


def _parse_or_fail(text: Column, field: StructField) -> Column:
    if field.dataType == StringType():
        return text
    error_message = F.concat(
        F.lit(f"{field.name} is no {field.dataType.simpleString()}: "), text
    )
    value = F.coalesce(parse_as(text, field.dataType), F.raise_error(error_message))
    return F.when(text.isNotNull(), value)
