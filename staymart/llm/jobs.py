"""Run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm import (
    decontamination,
    language_model,
    packing,
    pseudonyms,
    quality,
    simhash,
)
from staymart.llm.style_tree import extract_main_text
from staymart.llm.token_counts import count_tokens
from staymart.llm.tokenization import tokenizer_path
from staymart.llm.top_k import quantise, top_k
from staymart.llm.url_filter import ALLOW, BLOCK, filter_urls
from staymart.sources.tables import read_table, read_tables

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 3
MIN_QUALITY = 0.7
SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
# Each rule is (host, path, action).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    documents, benchmark = read_tables(spark, data_dir, "documents", "benchmark")
    contamination = decontamination.find_contamination(
        documents, benchmark, window_words
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack documents into training sequences, splitting only those that exceed `capacity`."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer_file = tokenizer_file or tokenizer_path(PACKING_TOKENIZER)
    return packing.pack_documents(documents, tokenizer_file, capacity)


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, max_distance: int = MAX_DIFFERING_BITS
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near-duplicates."""
    documents = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicates(documents, SHINGLE_WORDS, max_distance)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    query_every: int = 100,
    scale: int = 1024,
) -> DataFrame:
    """Find the `k` nearest neighbours of each vector whose id is a multiple of `query_every`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), scale).alias("embedding")
    )
    return top_k(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a suffix tree language model trained on 90% of them."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0, folds=10)
    model = language_model.fit_language_model(documents.filter(~is_held_out))
    return language_model.score_texts(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "mean_context",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise PII using the key in spark.staymart.pseudonyms.secret."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymised = pseudonyms.pseudonymise(
        documents, pseudonyms.get_session_key(spark), kinds_col="kinds"
    )
    return pseudonymised.withColumn("n_replaced", F.size("kinds").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on 75% of the labels."""
    documents, labels = read_tables(spark, data_dir, "documents", "labels")
    is_held_out = _is_in_fold(2, folds=4)
    train_labels = labels.filter(~is_held_out)
    model = quality.fit_quality_model(documents, train_labels, quality.text_metadata())
    return documents.select(
        "doc_id", quality.quality_score(spark, model).alias("score")
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Count every document's bytes and tokens, and flag those with more tokens than `limit`."""
    documents = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        documents, tokenizer_file or tokenizer_path(COUNTING_TOKENIZER)
    )
    is_over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", is_over_limit, "n_chunks")


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: tuple = URL_RULES
) -> DataFrame:
    """Allow or block each page using (host, path, action) rules, accounting for its aliases."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    rule_rows = F.inline(
        rule_array.cast("array<struct<host: string, path: string, action: string>>")
    )
    return filter_urls(
        read_table(spark, data_dir, "pages"), spark.range(0, 1, 1, 1).select(rule_rows)
    )


def _is_in_fold(fold: int, folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
