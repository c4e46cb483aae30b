"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `labels` and `benchmark` tables.
All stages but the last preserve the input columns. Null text is treated as empty, and an empty
table passes through. Each row is evaluated on its own text, even if its id is null or duplicated;
the near-duplicate stage keeps one row from each set of duplicates.
"""

from pyspark.sql import DataFrame, SparkSession

from staymart import cli
from staymart.llm import decontamination, jobs, packing, pseudonyms, quality, simhash
from staymart.llm.tokenization import tokenizer_path
from staymart.sources.scratch import materialize
from staymart.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and filter out low-scoring documents."""
    labels = read_table(spark, sf_dir, "labels")
    model = quality.fit_quality_model(docs, labels, quality.text_metadata())
    return docs.filter(quality.quality_score(spark, model) >= jobs.MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with SimHash, keeping the lowest id in each near-duplicate group."""
    return simhash.deduplicate_documents(
        docs, jobs.SHINGLE_WORDS, jobs.MAX_DIFFERING_BITS
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with a benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.remove_contaminated_documents(
        docs, benchmark, jobs.WINDOW_WORDS
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII, preserving text length so that `n_chars` stays accurate."""
    return pseudonyms.pseudonymise(docs, pseudonyms.get_session_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a packed training sequence."""
    tokenizer_file = tokenizer_path(jobs.PACKING_TOKENIZER)
    return packing.pack_documents(docs, tokenizer_file, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents` in order, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    cli.main(offered={"run": run})
