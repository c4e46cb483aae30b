"""Encode words as integer ids, so that phrases can be counted and joined without their text.

Ids start at 1, in descending order of frequency. Words too rare for a phrase all map to 0.
The vocabulary is a lookup table that each block of texts queries for its distinct words.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.llm import packets
from staymart.llm.packets import PACKET_SCHEMA, Block, ShardPartitioning
from staymart.llm.phrases import LEVEL_SCHEMA, WORD_BYTES, hash_phrases, to_level_row
from staymart.llm.suffix_tree import END_TOKEN
from staymart.llm.words import (
    WHITESPACE_TRANSLATION,
    hash_texts,
    split_words,
    texts_to_bytes,
)
from staymart.llm.workers import Columns, map_blocks, map_groups, map_partitions
from staymart.operators.frames import union_by_name
from staymart.operators.running import number_rows


def split_texts(texts: DataFrame, shards: int) -> DataFrame:
    """Tokenize (`id`, `text`) rows into blocks and word packets. Materialize before any use."""
    return map_partitions(texts, partial(_split_blocks, shards=shards), PACKET_SCHEMA)


def count_words(tokenized: DataFrame) -> DataFrame:
    """Count the occurrences (`uses`) of each `word`, including the end token."""
    counts = map_groups(
        tokenized.filter("shard >= 0"),
        "shard",
        _sum_word_counts,
        "word binary, uses long",
    )
    return counts.withColumn("word", F.col("word").cast("string"))


def assign_word_ids(counts: DataFrame, min_count: int) -> DataFrame:
    """Add a word id (`number`) to materialized counts. Words below `min_count` get id 0."""
    is_frequent = F.col("uses") >= min_count
    frequent_words = number_rows(
        counts.filter(is_frequent), [F.desc("uses"), "word"], "number"
    )
    return union_by_name(
        [frequent_words, counts.filter(~is_frequent).withColumn("number", F.lit(0))]
    )


def words_to_phrase_keys(vocabulary: DataFrame) -> DataFrame:
    """Return the words with a non-zero id, with that id encoded as a phrase `key`."""
    key = F.unhex(F.lpad(F.hex(F.col("number").cast("int")), 2 * WORD_BYTES, "0"))
    return vocabulary.filter("number > 0").select(key.alias("key"), "word", "uses")


def build_unigram_level(vocabulary: DataFrame) -> DataFrame:
    """Pack the words with a non-zero id into the unigram level, as `LEVEL_SCHEMA` rows."""

    def pack_unigrams(block: pa.RecordBatch) -> Iterator[Columns]:
        yield to_level_row(
            block["number"].to_numpy()[:, None], block["uses"].to_numpy()
        )

    return map_blocks(
        vocabulary.filter("number > 0").select("number", "uses"),
        pack_unigrams,
        LEVEL_SCHEMA,
    )


def decode_phrases(phrases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Decode each distinct `key` into a `phrase` column of space-separated words."""
    starts = F.sequence(F.lit(1), F.length("key"), F.lit(WORD_BYTES))
    words = words_to_phrase_keys(vocabulary).select(F.col("key").alias("part"), "word")
    ordered_words = F.sort_array(F.collect_list(F.struct("start", "word")))["word"]
    decoded = (
        phrases.select("key", F.explode(starts).alias("start"))
        .withColumn("part", F.substring("key", F.col("start"), WORD_BYTES))
        .join(words, "part")
        .groupBy("key")
        .agg(F.array_join(ordered_words, " ").alias("phrase"))
    )
    return decoded.join(phrases, "key")


def build_vocabulary_lookup(vocabulary: DataFrame, shards: int) -> DataFrame:
    """Build a sharded vocabulary lookup table. `shards` must match the `split_texts` call."""

    def partition_words(block: pa.RecordBatch) -> Iterator[Columns]:
        partitioning = ShardPartitioning(hash_words(block["word"]), shards)
        ids_and_counts = np.column_stack([block["number"], block["uses"]])
        yield partitioning.packets(ids_and_counts) | {
            "payload": _join_words(block["word"], partitioning)
        }

    return map_blocks(vocabulary, partition_words, PACKET_SCHEMA)


def map_encoded_blocks(
    tokenized: DataFrame,
    table: DataFrame,
    func: Callable[[Block, np.ndarray], Iterable[Columns]],
) -> DataFrame:
    """Encode each block using the lookup `table` and return the packets that `func` yields.

    `func` receives the block, with word ids as its values, and each token's corpus frequency.
    """

    def encode_and_apply(rows: pa.Table) -> Iterable[Columns]:
        block, responses = packets.split_block_and_responses(rows)
        word_ids, counts = packets.decode_varints(responses["numbers"], 2).T
        token_ids = word_ids.astype(np.uint32)[block.values]
        return func(Block(block.number, block.texts, token_ids), counts[block.values])

    responses = map_groups(
        union_by_name([tokenized.filter("shard >= 0"), table]),
        "shard",
        _answer_lookups,
        PACKET_SCHEMA,
    )
    return map_groups(
        union_by_name([tokenized.filter("shard < 0"), responses]),
        "block",
        encode_and_apply,
        PACKET_SCHEMA,
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash all bytes of each word. Only words over 16 bytes need a per-word hash call."""
    content, offsets = texts_to_bytes(words)
    starts, sizes = offsets[:-1], np.diff(offsets)
    # Sliding 8-byte windows at every offset; each word uses its first and last window.
    windows = np.ndarray(len(content) + 1, "<u8", content + bytes(8), strides=1)
    mask = ~(np.uint64(2**64 - 1) << 8 * np.minimum(sizes, 8).view(np.uint64))
    first = windows[starts] & mask
    last = windows[np.maximum(offsets[1:] - 8, starts)] & mask
    long_indices = np.flatnonzero(sizes > 16)
    first[long_indices] = hash_texts(words.take(long_indices))
    return hash_phrases(np.stack([first, last, sizes.view(np.uint64)]).T)


def _split_blocks(blocks: Iterator[pa.RecordBatch], shards: int) -> Iterator[Columns]:
    for block_id, block in packets.enumerate_blocks(blocks):
        words = split_words(block["text"], WHITESPACE_TRANSLATION)
        encoded = words.values.dictionary_encode()
        dictionary = pa.concat_arrays(
            [encoded.dictionary, pa.array([END_TOKEN], encoded.dictionary.type)]
        )
        codes = np.insert(
            encoded.indices.to_numpy(), words.bounds[1:], len(encoded.dictionary)
        )
        partitioning = ShardPartitioning(hash_words(dictionary), shards)
        counts = np.bincount(codes)[:, None]
        yield partitioning.packets(counts, block_id) | {
            "payload": _join_words(dictionary, partitioning)
        }
        texts = pa.table({"id": block["id"], "n_tokens": words.counts + 1})
        yield Block(block_id, texts, partitioning.places()[codes]).row()


def _join_words(words: pa.Array, partitioning: ShardPartitioning) -> pa.Array:
    ordered = words.cast(pa.large_binary()).take(partitioning.order)
    grouped = pa.LargeListArray.from_arrays(partitioning.bounds, ordered)
    return pc.binary_join(grouped, pa.scalar(b" ", ordered.type))


def _extract_payload_words(rows: pa.Table) -> pa.Array:
    return pc.split_pattern(rows["payload"].combine_chunks(), " ").flatten()


def _sum_word_counts(shard: pa.Table) -> Iterator[Columns]:
    encoded = _extract_payload_words(shard).dictionary_encode()
    counts = np.bincount(
        encoded.indices, packets.decode_varints(shard["numbers"], 1)[:, 0]
    )
    yield {"word": encoded.dictionary, "uses": counts.astype(np.int64)}


def _answer_lookups(shard: pa.Table) -> Iterator[Columns]:
    table, requests = packets.split_table_and_requests(shard)
    indices = pc.index_in(
        _extract_payload_words(requests), value_set=_extract_payload_words(table)
    ).fill_null(-1)
    # Out-of-vocabulary words have index -1, which selects the appended row of zeros.
    ids_and_counts = np.vstack([packets.decode_varints(table["numbers"], 2), [0, 0]])
    yield packets.build_responses(
        requests, ids_and_counts.take(indices.to_numpy(), axis=0)
    )
