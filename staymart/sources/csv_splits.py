"""Split large CSV files into records in parallel, including multiline quoted fields.

An input split cannot tell whether it starts inside a quoted field, so the quote state is tracked
for both cases. A running aggregate over one row per split then resolves the actual start state.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from staymart.operators.running import RunningAggregate
from staymart.sources.scratch import materialize

# Matches text with no unclosed quoted field. An opening quote only counts at the start of a field.
_CLOSED_QUOTES_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+(?:,|\z))*+\z'


def split_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each `record` and its zero-based, per-file `record_no`, materialized in file order.

    Empty lines between records are skipped. As in Spark's CSV reader, a quoted CRLF is normalized
    to LF if the file's first line ends in CRLF.
    """
    line = F.col("value")
    lines = spark.read.text(path, lineSep="\n").select(
        line,
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("split"),
        F.monotonically_increasing_id().alias("place"),
        (line.contains('"') & ~line.rlike(_CLOSED_QUOTES_PATTERN)).alias("opens"),
        (
            ~line.contains('"')
            | ~F.concat(F.lit('"'), line).rlike(_CLOSED_QUOTES_PATTERN)
        ).alias("stays_open"),
    )
    lines = materialize(
        _accumulate_quote_state(
            lines, Window.partitionBy("file", "split").orderBy("place")
        )
    )
    start_states = materialize(_get_split_start_states(lines))
    in_quotes = F.when(F.col("starts_open"), F.col("stays_open")).otherwise(
        F.col("opens")
    )
    record_lines = lines.join(F.broadcast(start_states), ["file", "split"])
    record_lines = record_lines.filter(in_quotes | ~line.isin("", "\r"))
    record_count = RunningAggregate(
        "ended", F.sum, (~in_quotes).cast("long"), ["file"], ["place"], exclusive=True
    )
    records = (
        record_count.over_slices(record_lines, F.col("split"))
        .withColumn("record_no", F.zeroifnull("ended"))
        .repartitionByRange(max(start_states.count(), 1), "file", "record_no")
        .groupBy("file", "record_no")
        .agg(_join_lines().alias("record"))
    )
    return materialize(records.sortWithinPartitions("file", "record_no")).drop("file")


def _accumulate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Accumulate `opens` and `stays_open` from the start of the window through the current row.

    Both flags indicate whether the text ends inside a quoted field: `opens` assumes it starts
    outside one, `stays_open` inside one. A row with equal flags determines the state regardless of
    earlier rows; any other row preserves or toggles it.
    """
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    flipped = F.col("flipped")
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    resolved = F.last(
        F.when(opens == stays_open, opens != flipped), ignorenulls=True
    ).over(running)
    return (
        df.withColumn("flipped", F.count_if(opens & ~stays_open).over(running) % 2 == 1)
        .withColumn("settled", resolved)
        .withColumn("opens", F.coalesce("settled", F.lit(False)) != flipped)
        .withColumn("stays_open", F.coalesce("settled", F.lit(True)) != flipped)
        .drop("flipped", "settled")
    )


def _get_split_start_states(lines: DataFrame) -> DataFrame:
    """Return whether each split starts inside a quoted field and whether its file uses CRLF."""
    splits = lines.groupBy("file", "split").agg(
        *[F.max_by(name, "place").alias(name) for name in ("opens", "stays_open")],
        F.min_by(F.col("value").endswith("\r"), "place").alias("is_crlf"),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    return _accumulate_quote_state(splits, file_window).select(
        "file",
        "split",
        F.lag("opens", 1, False).over(file_window).alias("starts_open"),
        F.first("is_crlf").over(file_window).alias("is_crlf"),
    )


def _join_lines() -> Column:
    lines = F.sort_array(F.collect_list(F.struct("split", "place", "value")))["value"]
    text = F.regexp_replace(F.array_join(lines, "\n"), r"\r\z", "")
    return F.when(
        F.bool_or("is_crlf"), F.replace(text, F.lit("\r\n"), F.lit("\n"))
    ).otherwise(text)
