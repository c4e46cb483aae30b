"""Fuzzy-match misspelt names against a reference list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.functions.text import normalise_name
from staymart.operators.dedupe import keep_first
from staymart.sources.scratch import materialize

BLOCK_NAMES = 1_000


def match_nearest_names(
    df: DataFrame, column: str, reference_df: DataFrame, block_size: int = BLOCK_NAMES
) -> DataFrame:
    """Add the reference name closest to `column` as `suggestion`, with its Levenshtein `distance`.

    `df` has one row per name, and `reference_df` a single column. Case and padding are ignored,
    and ties go to the name that sorts first. Both columns are null if there are no reference names.

    Exact matches are resolved with a join. There is no distance threshold, so each remaining name
    is compared with all reference names, grouped into blocks of about `block_size`. A task holds
    one block at a time and emits only the best match from each block.
    """
    spellings = reference_df.toDF("suggestion").dropna()
    grouped_spellings = spellings.groupBy(
        normalise_name(F.col("suggestion")).alias("_plain")
    )
    reference_names = materialize(
        grouped_spellings.agg(F.min("suggestion").alias("suggestion"))
    )
    max_block_id = reference_names.count() // block_size
    blocks = reference_names.groupBy(
        F.pmod(F.hash("_plain"), F.lit(max_block_id + 1)).alias("_block")
    ).agg(F.collect_list(F.struct("_plain", "suggestion")).alias("_names"))
    search_block_ids = F.when(
        F.col("suggestion").isNull(), F.sequence(F.lit(0), F.lit(max_block_id))
    )
    fuzzy_matches = F.transform(
        "_names",
        lambda candidate: F.struct(
            F.levenshtein(candidate["_plain"], "_plain").alias("distance"),
            candidate["suggestion"].alias("suggestion"),
        ),
    )
    exact_match = F.when(
        F.col("suggestion").isNotNull(),
        F.struct(F.lit(0).alias("distance"), "suggestion"),
    )
    candidates = (
        df.withColumn("_plain", normalise_name(F.col(column)))
        .join(reference_names, "_plain", "left")
        .withColumn("_block", F.explode_outer(search_block_ids))
        .join(blocks, "_block", "left")
        .withColumn("_best", F.coalesce(exact_match, F.array_min(fuzzy_matches)))
        .select(*df.columns, "_best.suggestion", "_best.distance")
    )
    return keep_first(candidates, [column], ["distance", "suggestion"])
