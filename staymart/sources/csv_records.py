"""Parse a DataFrame of CSV files, each with its own header.

Spark's CSV source maps all files to one header by position, and cannot distinguish a record with
an empty extra field from a well-formed one. Headers vary between supplier files, so each file is
represented as a row with a `content` column and exploded into records with built-in expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.functions.nulls import null_if_missing
from staymart.operators.frames import with_columns_once

# Files above this size are split into blocks of records so that they can be parsed in parallel.
LARGE_FILE_BYTES = 8 * 1024 * 1024
# Optional column in which a source provides each file's size without reading its content.
FILE_BYTES = "file_bytes"
_BLOCK_RECORDS = 2_000

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_FIELD_START = rf"(?<=\A|{_BYTE_ORDER_MARK}|[,\n])"
# Matches to the end of the line. A quote opens a quoted section only at the start of a field.
_RECORD_PATTERN = rf'(?:{_BYTE_ORDER_MARK})?+((?:[^"\r\n]++|{_FIELD_START}{_QUOTED_PATTERN}|"|\r(?!\n))++)'
_FIELD_PATTERN = rf",((?:{_QUOTED_PATTERN})?+[^,]*+)"


def with_header(files: DataFrame, trim: bool = False) -> DataFrame:
    """Add `header`, an array of each file's column names, optionally trimmed of spaces."""
    line = F.col("header")
    names = F.when(line == "", F.array()).otherwise(_split(line))
    return files.withColumn(
        "header", F.regexp_extract("content", _RECORD_PATTERN, 1)
    ).withColumn(
        "header", F.transform(names, lambda name: F.trim(name)) if trim else names
    )


def read_records(
    files: DataFrame,
    columns: Sequence[str] = (),
    large_file_bytes: int = LARGE_FILE_BYTES,
    first_record: int = 1,
) -> DataFrame:
    """Explode the output of `with_header` into one row per CSV record, skipping empty lines.

    Each row has all of its file's columns except `content`, plus:

    - `record_no`: its position in the file, starting at 1 after the header;
    - `record`: its raw text;
    - `fields`: its unquoted fields;
    - `surplus`: its field count minus the header's, negative if it has fewer fields;
    - `named`: a struct of the string values of `columns`, null if missing or not in the file.

    With `first_record=0`, each file's header is also returned as a record (null for an empty file).
    """
    column_names = F.lit(list(columns)).cast("array<string>")
    header_indices = F.transform(
        column_names, lambda name: F.array_position("header", name).cast("int") - 1
    )
    indexed_files = files.withColumn("_places", header_indices)
    exploded = F.posexplode_outer(_extract_records(F.col("_block"))).alias(
        "record_no", "record"
    )
    records = (
        _distribute_blocks(indexed_files, large_file_bytes)
        .select("*", exploded)
        .withColumn(
            "record_no", F.col("_block_no") * _BLOCK_RECORDS + F.zeroifnull("record_no")
        )
        .filter(F.col("record_no") >= first_record)
        .drop("_block", "_block_no")
    )
    fields = F.col("fields")
    indices = F.col("_places")
    named_fields = [
        null_if_missing(F.get(fields, indices[i])).alias(name)
        for i, name in enumerate(columns)
    ]
    return (
        with_columns_once(records, fields=_split(F.col("record")))
        .withColumns(
            {
                "surplus": F.size(fields) - F.size("header"),
                "named": F.struct(*named_fields),
            }
        )
        .drop("_places")
    )


def _distribute_blocks(files: DataFrame, large_file_bytes: int) -> DataFrame:
    """Split file content into numbered blocks of bounded size and distribute them across tasks.

    The content is read once. If the scan can filter on `FILE_BYTES`, only large files are shuffled.
    """
    spark = files.sparkSession
    content = F.col("content")
    num_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    chunks = F.transform(F.array(_extract_records(content)), _chunk_records)[0]
    block_texts = F.when(F.octet_length(content) > large_file_bytes, chunks).otherwise(
        F.array(content)
    )
    blocks = files.select(
        "*", F.posexplode(block_texts).alias("_block_no", "_block")
    ).drop("content")
    if FILE_BYTES in files.columns:
        is_large = F.col(FILE_BYTES) > large_file_bytes
        return blocks.filter(~is_large).union(blocks.filter(is_large).hint("rebalance"))
    # Parsing a block costs far more than shuffling it, so even small inputs use full parallelism.
    return blocks.repartition(
        int(num_partitions or spark.sparkContext.defaultParallelism), *blocks.columns
    )


def _extract_records(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1)


def _chunk_records(records: Column) -> Column:
    """Join consecutive records into re-parseable text blocks of up to `_BLOCK_RECORDS` each."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(records), F.lit(1)), F.lit(_BLOCK_RECORDS)
    )
    return F.transform(
        starts,
        lambda start: F.concat_ws(
            "\r\n", F.lit(""), F.slice(records, start, _BLOCK_RECORDS)
        ),
    )


def _split(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN), 1
    )
    has_quotes = record.contains('"')
    return F.when(has_quotes, F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'(?s)\A"(.*)"', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
