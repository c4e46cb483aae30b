"""Score texts with a word-level probabilistic suffix tree.

The tree is built level by level from exact n-gram counts over all training text. Its size grows
with the corpus, so it is stored as a table and queried through sharded lookups. Only the most
frequent n-grams are also broadcast, which avoids most lookups without affecting scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.llm import packets, phrase_lookup, phrases, vocabulary
from staymart.llm.packets import PACKET_SCHEMA, Block
from staymart.llm.phrases import WORD_BYTES, PhraseCache, PhraseFilter, Tokens
from staymart.llm.suffix_tree import Smoothing, estimate_tree
from staymart.llm.workers import Columns, select_id_and_text, map_blocks
from staymart.operators.frames import union_by_name
from staymart.session import settings
from staymart.sources.scratch import Store, materialize, working_tables

# Pseudocount added to every unigram, including the single unknown token.
UNIGRAM_SMOOTHING = 0.1
# Score texts one part at a time so that only one part's lookups are on disk at once.
SCORING_PARTS = 6
MIN_PART_TOKENS = 4_000_000
# Estimate used only to size shards and parts, before exact token counts are available.
_BYTES_PER_TOKEN = 6

_TOTALS_SCHEMA = (
    "id long, n_tokens long, n_known long, log_uses double, lift double, depth long"
)
# Every step is materialized, so its shuffle files can be deleted as soon as it finishes.
_INTERMEDIATE_STORAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    # Word and node rows are small, so large batches are needed to fill a block's packets.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "22m",
}


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: total and distinct token counts, plus the tree and vocabulary tables."""

    train_tokens: int
    distinct_tokens: int
    max_context: int
    tree: DataFrame
    words: DataFrame

    def root_probability(self, uses: Column | float):
        """Return the unigram probability of a token seen `uses` times in training."""
        return _unigram_probability(uses, self.train_tokens, self.distinct_tokens)

    def frequent(self, min_share: float) -> DataFrame:
        """Return n-grams with relative frequency >= `min_share`, at most 1 / `min_share` per length."""
        return self.tree.filter(F.col("uses") >= min_share * self.train_tokens)

    def head(self, min_share: float) -> DataFrame:
        """Return the `frequent` n-grams with their decoded text in a `phrase` column."""
        return vocabulary.decode_phrases(self.frequent(min_share), self.words)


def fit_language_model(
    documents: DataFrame,
    max_context: int = 3,
    min_count: int = 3,
    smoothing: Smoothing = Smoothing(),
    text_col: str = "text",
) -> LanguageModel:
    """Fit a model on all texts, using contexts of up to `max_context` tokens.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null text
    is treated as empty, and duplicate rows are counted separately. An n-gram is retained if it
    occurs at least `min_count` times, regardless of corpus size; the counts of rarer n-grams form
    their context's back-off mass. With no input rows, the model contains only the unknown token,
    with probability 1.
    """
    if not 0 <= smoothing.discount < min_count:
        raise ValueError("the discount must be at least 0 and below min_count")
    spark = documents.sparkSession
    texts = documents.select(
        F.lit(0).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    with settings(spark, _INTERMEDIATE_STORAGE_CONF), working_tables(spark) as store:
        shards = packets.shard_count(spark, _estimate_token_count(texts))
        with working_tables(spark) as store_texts:
            words, encoded_blocks = _encode_texts(texts, min_count, shards, store_texts)
            levels = [store(vocabulary.build_unigram_level(words))]
            for length in range(2, max_context + 2):
                # Bigrams need no filter: the word ids already show which words meet min_count.
                previous_filter = (
                    PhraseFilter.of(levels[-1], length - 1) if length > 2 else None
                )
                broadcast_filter = spark.sparkContext.broadcast(previous_filter)
                ngram_counts = phrases.count_phrases(
                    encoded_blocks, length, min_count, broadcast_filter, shards
                )
                levels.append(store(ngram_counts))
                broadcast_filter.destroy()
        total, distinct = words.agg(F.zeroifnull(F.sum("uses")), F.count("*")).first()
        root_probability = partial(_unigram_probability, total=total, distinct=distinct)
        tree = materialize(estimate_tree(levels, root_probability, smoothing, store))
    return LanguageModel(total, distinct, max_context, tree, words)


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_share: float = 1e-6,
) -> DataFrame:
    """Compute each text's log10 probability, using each token's longest retained context.

    N-grams with a relative training frequency of at least `broadcast_share` are broadcast and
    looked up locally. The rest are looked up in the sharded tree. Both paths give the same result.

    Returns one row per input row, including duplicates and null ids, with the id, `n_tokens`,
    `n_known` (tokens seen in training), `base_score` (unigrams only), `score` and `mean_context`
    (mean length of the contexts used). Null or empty text is scored as a single end token. Other
    columns are ignored.
    """
    if not 0 < broadcast_share <= 1:
        raise ValueError("broadcast_share must be above 0 and at most 1")
    spark = documents.sparkSession
    length = model.max_context + 1
    texts = select_id_and_text(documents, id_col, text_col)
    with settings(spark, _INTERMEDIATE_STORAGE_CONF), working_tables(spark) as store:
        estimated_tokens = _estimate_token_count(texts)
        n_parts = min(SCORING_PARTS, max(estimated_tokens // MIN_PART_TOKENS, 1))
        n_entries = estimated_tokens // n_parts + max(
            model.tree.count(), model.distinct_tokens
        )
        shards = packets.shard_count(spark, n_entries)
        tokenized = store(vocabulary.split_texts(texts, shards))
        vocab_lookup = store(vocabulary.build_vocabulary_lookup(model.words, shards))
        nodes = model.tree.select(phrases.padded_key(length), "is_state", "lift")
        tree = store(
            map_blocks(
                nodes,
                partial(_partition_tree_nodes, length=length, shards=shards),
                PACKET_SCHEMA,
            )
        )
        head = spark.sparkContext.broadcast(
            _collect_frequent_ngrams(model, broadcast_share)
        )
        in_tree = spark.sparkContext.broadcast(PhraseFilter.of(tree, length))
        score_block = partial(
            _score_frequent_ngrams, head=head, in_tree=in_tree, shards=shards
        )
        totals = []
        for part in _parts(tokenized, n_parts):
            lookup_input = union_by_name(
                [vocabulary.map_encoded_blocks(part, vocab_lookup, score_block), tree]
            )
            part_totals = phrase_lookup.map_lookup_results(
                lookup_input, length, _add_lookup_scores, _TOTALS_SCHEMA
            )
            totals.append(materialize(part_totals))
        head.destroy()
        in_tree.destroy()
    base_score = F.col("n_tokens") * math.log10(model.root_probability(0)) + F.col(
        "log_uses"
    )
    return union_by_name(totals).select(
        F.col("id").alias(id_col),
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        (base_score + F.col("lift")).alias("score"),
        (F.col("depth") / F.col("n_tokens")).alias("mean_context"),
    )


def _unigram_probability(uses: Column | np.ndarray | float, total: int, distinct: int):
    return (uses + UNIGRAM_SMOOTHING) / (total + UNIGRAM_SMOOTHING * (distinct + 1))


def _estimate_token_count(texts: DataFrame) -> int:
    n_bytes, n_texts = texts.agg(
        F.zeroifnull(F.sum(F.octet_length("text"))), F.count("*")
    ).first()
    return n_bytes // _BYTES_PER_TOKEN + n_texts


def _encode_texts(
    texts: DataFrame, min_count: int, shards: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the vocabulary and the text blocks encoded as word ids."""
    with working_tables(texts.sparkSession) as store_temp:
        tokenized = store_temp(vocabulary.split_texts(texts, shards))
        word_counts = store_temp(vocabulary.count_words(tokenized))
        words = materialize(vocabulary.assign_word_ids(word_counts, min_count))
        vocab_lookup = vocabulary.build_vocabulary_lookup(
            words.filter("number > 0"), shards
        )
        return words, store(
            vocabulary.map_encoded_blocks(
                tokenized, vocab_lookup, lambda block, _: [block.row()]
            )
        )


def _parts(tokenized: DataFrame, count: int) -> list[DataFrame]:
    """Split into block id ranges of similar size, so each part scans only its own files."""
    quantiles = [i / count for i in range(1, count + 1)]
    bounds = (
        tokenized.filter("shard < 0")
        .agg(F.percentile_approx("block", quantiles))
        .first()[0]
        or []
    )
    above_bounds = [
        F.lit(True),
        *[F.col("block") > bound for bound in sorted(set(bounds))[:-1]],
        F.lit(False),
    ]
    return [
        tokenized.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(above_bounds)
    ]


def _collect_frequent_ngrams(model: LanguageModel, min_share: float) -> list[tuple]:
    """Collect (cache, lifts, states) per n-gram length. Both arrays end in a 0 for cache misses."""
    frequent = model.frequent(min_share).toArrow().sort_by([("uses", "descending")])
    levels = []
    for length in range(1, model.max_context + 2):
        level = frequent.filter(
            pc.equal(pc.binary_length(frequent["key"]), length * WORD_BYTES)
        )
        lifts, states = (
            np.append(level[name].to_numpy(), 0) for name in ("lift", "is_state")
        )
        levels.append(
            (PhraseCache(phrases.from_keys(level["key"], length)), lifts, states)
        )
    return levels


def _partition_tree_nodes(
    nodes: pa.RecordBatch, length: int, shards: int
) -> Iterator[Columns]:
    keys = phrases.from_keys(nodes["key"], length)
    states = nodes["is_state"].to_numpy(zero_copy_only=False)
    yield phrase_lookup.build_lookup_entries(
        keys, states, nodes["lift"].to_numpy(), shards
    )


def _score_frequent_ngrams(
    block: Block, uses: np.ndarray, head: Broadcast, in_tree: Broadcast, shards: int
) -> Iterator[Columns]:
    """Yield partial per-text scores from the broadcast cache, and lookup requests for misses."""
    tokens = Tokens(block)
    max_length = len(head.value)
    lift = np.zeros(len(uses))
    depth = np.zeros(len(uses), np.int64)
    ends = np.arange(len(uses))
    uncached_ends = []
    uncached_ngrams = []
    for length, (cache, lifts, states) in enumerate(head.value, 1):
        # An n-gram can be in the tree only if its suffix is. Every word with an id is in the tree.
        ends = ends[tokens.reach[ends] >= length]
        ngrams = tokens.phrases(ends, length)
        hashes = phrases.hash_phrases(ngrams)
        if length > 1:
            candidates = np.flatnonzero(in_tree.value.may_hold(hashes))
            ends = ends[candidates]
            ngrams = ngrams.take(candidates, axis=0)
            hashes = hashes[candidates]
        cache_indices, misses = cache.find(ngrams, hashes)
        lift[ends] += lifts.take(cache_indices)
        depth[ends] += states.take(cache_indices)
        uncached_ends.append(ends[misses])
        uncached_ngrams.append(ngrams.take(misses, axis=0))
    ends = np.concatenate(uncached_ends)
    token_stats = {
        "n_known": (uses > 0).astype(np.int64),
        # Log ratio of the word's unigram probability to that of the unknown token.
        "log_uses": np.log10(uses / UNIGRAM_SMOOTHING + 1),
        "lift": lift,
        "depth": depth,
        "asked": np.bincount(ends, minlength=len(uses)),
    }
    texts = block.texts
    for name, values in token_stats.items():
        texts = texts.append_column(name, [np.add.reduceat(values, tokens.bounds[:-1])])
    lookup_keys = phrases.padded(uncached_ngrams, max_length).take(
        np.argsort(ends, kind="stable"), axis=0
    )
    yield from phrase_lookup.build_lookup_requests(
        block.number, texts, lookup_keys, shards
    )


def _add_lookup_scores(answered: phrase_lookup.LookupResult) -> Iterator[Columns]:
    texts = answered.kept
    totals = dict(zip(texts.column_names, texts.columns))
    text_indices = np.repeat(np.arange(len(texts)), totals["asked"].to_numpy())
    for name, values in {"depth": answered.numbers, "lift": answered.reals}.items():
        sums = np.bincount(text_indices, values, len(texts))
        totals[name] = totals[name].to_numpy() + sums.astype(values.dtype)
    yield totals
