"""Extract and count phrases (n-grams), pruning candidates with a Bloom filter before the shuffle.

A phrase is a row of word ids. It may start at the end-of-text token preceding its text, but no
earlier. Hashes only determine shards, slots and sort order; phrases are always compared by word id.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.llm import packets
from staymart.llm.packets import PACKET_SCHEMA, Block, ShardPartitioning
from staymart.llm.words import lengths_to_offsets, concat_ranges
from staymart.llm.workers import Columns, map_blocks, map_groups

# Bytes per word id in a phrase key, which is the concatenation of the phrase's word ids.
WORD_BYTES = 4
# Each row packs `size` phrases of the same length, each followed by its count.
LEVEL_SCHEMA = "length int, size int, numbers binary"
# 16 MB. A more saturated filter has more false positives, but never false negatives.
MAX_FILTER_SLOTS = 1 << 21
CACHE_SLOTS_PER_PHRASE = 4
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STORED_WORD = np.dtype(f">u{WORD_BYTES}")


class Tokens:
    """A block's word ids, with an end-of-text token after each text and text offsets in `bounds`.

    `reach` is the length of the longest phrase that ends at each token and has no rare word.
    """

    def __init__(self, block: Block):
        self.words = block.values.astype(np.uint32, copy=False)
        self.bounds = lengths_to_offsets(block.texts["n_tokens"].to_numpy())
        starts = self.bounds[:-1]
        rare_indices = np.flatnonzero(self.words == 0)
        min_starts = np.full(len(self.words), -1)
        min_starts[starts] = starts - (self.words[-1] > 0)
        min_starts[rare_indices] = rare_indices + 1
        self.reach = np.arange(1, len(min_starts) + 1) - np.maximum.accumulate(
            min_starts
        )

    def phrases(self, ends: np.ndarray, length: int) -> np.ndarray:
        """Return the phrases of `length` words that end at the token indices `ends`.

        Indexing wraps around, so the final end-of-text token precedes the first token.
        """
        lags = reversed(range(length))
        return np.column_stack([np.roll(self.words, lag)[ends] for lag in lags])


def hash_phrases(phrases: np.ndarray) -> np.ndarray:
    """Hash each phrase. Leading zero padding does not affect the hash."""
    hashes = np.zeros(len(phrases), np.uint64)
    for word_ids in phrases.T:
        hashes += word_ids
        hashes *= _MULTIPLIER
    hashes ^= hashes >> 32
    hashes *= _MULTIPLIER
    return hashes ^ hashes >> 29


def phrases_differ(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows where the two phrase arrays differ."""
    return reduce(np.logical_or, (left != right).T)


def group_phrases(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stable sort indices that group equal phrases, and the group offsets."""
    # Sorting hashes with the row index in the low bits is several times faster than a hash table.
    row_bits = len(phrases).bit_length()
    keys = hash_phrases(phrases) >> row_bits << row_bits | np.arange(
        len(phrases), dtype=np.uint64
    )
    keys.sort()
    order = (keys & (1 << row_bits) - 1).view(np.int64)
    hashes = keys >> row_bits
    is_boundary = _run_boundary_mask(phrases.take(order, axis=0))
    colliding_hashes = np.unique(
        hashes[1:][is_boundary[1:-1] & (hashes[1:] == hashes[:-1])]
    )
    if len(colliding_hashes):
        # Resolve hash collisions by sorting the affected phrases by word id.
        starts = np.searchsorted(hashes, colliding_hashes)
        collision_indices = concat_ranges(
            starts, np.searchsorted(hashes, colliding_hashes, "right") - starts
        )
        rows = order[collision_indices]
        order[collision_indices] = rows[
            np.lexsort([*phrases[rows].T, hashes[collision_indices]])
        ]
        is_boundary = _run_boundary_mask(phrases.take(order, axis=0))
    return order, np.flatnonzero(is_boundary)


def distinct_phrases(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct phrases and the inverse indices that map each input row to one of them."""
    order, offsets = group_phrases(phrases)
    increments = np.zeros(len(order), np.int64)
    codes = np.empty(len(order), np.int64)
    increments[offsets[1:-1]] = 1
    codes[order] = np.cumsum(increments, out=increments)
    return phrases.take(order[offsets[:-1]], axis=0), codes


def padded(batches: Sequence[np.ndarray], length: int) -> np.ndarray:
    """Concatenate batches of phrases, left-padding each phrase with zeros to `length` words."""
    offsets = lengths_to_offsets(np.array([len(batch) for batch in batches], np.int64))
    phrases = np.zeros((offsets[-1], length), np.uint32)
    for start, batch in zip(offsets, batches):
        for position, word_ids in enumerate(batch.T, length - batch.shape[1]):
            phrases[start : start + len(batch), position] = word_ids
    return phrases


def unpack_phrases(
    packed: pa.Array | pa.ChunkedArray, length: int, num_value_cols: int
) -> list[np.ndarray]:
    """Decode packed rows into a phrase array followed by `num_value_cols` integer columns."""
    rows = packets.decode_varints(packed, length + num_value_cols)
    return [rows[:, :length].astype(np.uint32), *rows.T[length:]]


def to_level_row(phrases: np.ndarray, uses: np.ndarray) -> Columns:
    """Pack phrases and their counts (`uses`) into a single `LEVEL_SCHEMA` row."""
    packed = packets.encode_varints(
        np.column_stack([phrases, uses]), np.array([0, len(uses)])
    )
    return {"length": [phrases.shape[1]], "size": [len(uses)], "numbers": packed}


def padded_key(length: int) -> Column:
    """Return the `key` column, left-padded with zeros to `length` words."""
    size = length * WORD_BYTES
    return F.substring(F.concat(F.lit(bytes(size)), "key"), -size, size).alias("key")


def to_keys(phrases: np.ndarray) -> pa.Array:
    """Encode each phrase as a fixed-width binary key."""
    key_type = pa.binary(phrases.shape[1] * WORD_BYTES)
    data = phrases.astype(_STORED_WORD).ravel()
    return pa.Array.from_buffers(key_type, len(phrases), [None, pa.py_buffer(data)])


def from_keys(keys: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Decode binary keys into phrases. Every key must have `length` words."""
    return (
        packets.from_binary_array(keys, _STORED_WORD)
        .astype(np.uint32)
        .reshape(-1, length)
    )


def count_phrases(
    encoded_blocks: DataFrame,
    length: int,
    min_count: int,
    below: Broadcast,
    shards: int,
) -> DataFrame:
    """Count phrases and return those occurring at least `min_count` times as `LEVEL_SCHEMA` rows.

    `below` holds the Bloom filter of all frequent phrases one word shorter, or None to skip pruning.
    """
    partition_counts = partial(
        _partition_phrase_counts, length=length, below=below, shards=shards
    )
    sum_counts = partial(_sum_phrase_counts, length=length, min_count=min_count)
    return map_groups(
        map_blocks(encoded_blocks, partition_counts, PACKET_SCHEMA),
        "shard",
        sum_counts,
        LEVEL_SCHEMA,
    )


@dataclass(frozen=True)
class PhraseFilter:
    """A blocked Bloom filter in which each phrase sets three bits of one slot."""

    slots: np.ndarray

    @classmethod
    def of(cls, table: DataFrame, length: int) -> "PhraseFilter":
        """Build a filter containing every phrase in a stored level or lookup table."""
        count = packets.count_entries(table)
        slots = np.zeros(min(count + 1, MAX_FILTER_SLOTS), np.int64)
        shards = packets.shard_count(table.sparkSession, count)
        keys = table.select("numbers")
        packets_df = map_blocks(
            keys,
            partial(_partition_hashes, length=length, shards=shards),
            PACKET_SCHEMA,
        )
        build_shard = partial(_build_filter_shard, size=len(slots))
        filter_shards = map_groups(
            packets_df, "shard", build_shard, "slot int, bits binary"
        ).toArrow()
        for start, bits in zip(
            filter_shards["slot"].to_pylist(), filter_shards["bits"]
        ):
            shard_slots = np.frombuffer(bits.as_buffer(), np.int64)
            slots[start : start + len(shard_slots)] |= shard_slots
        return cls(slots.view(np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test phrase hashes for membership. False positives are possible; false negatives are not."""
        slots, bits = _filter_slots_and_bits(hashes, len(self.slots))
        return (self.slots.take(slots) & bits) == bits


class PhraseCache:
    """A direct-mapped phrase cache. If phrases collide on a slot, only the first is cached."""

    def __init__(self, phrases: np.ndarray):
        # Empty slots point to an all-zero sentinel row, which is never a valid phrase.
        self.phrases = np.pad(phrases, ((0, 1), (0, 0)))
        self.slots = np.full(
            CACHE_SLOTS_PER_PHRASE * len(phrases) + 1, len(phrases), np.int32
        )
        indices = np.arange(len(phrases), dtype=np.int32)
        np.minimum.at(
            self.slots, _slot_indices(hash_phrases(phrases), len(self.slots)), indices
        )

    def find(
        self, asked: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each requested phrase's cache index (-1 on a miss) and the positions of the misses."""
        indices = self.slots.take(_slot_indices(hashes, len(self.slots))).astype(
            np.int64
        )
        misses = np.flatnonzero(
            phrases_differ(self.phrases.take(indices, axis=0), asked)
        )
        indices[misses] = -1
        return indices, misses


def _run_boundary_mask(phrases: np.ndarray) -> np.ndarray:
    is_boundary = np.ones(len(phrases) + 1, bool)
    is_boundary[1:-1] = phrases_differ(phrases[1:], phrases[:-1])
    return is_boundary


def _partition_phrase_counts(
    rows: pa.RecordBatch, length: int, below: Broadcast, shards: int
) -> Iterator[Columns]:
    """Yield sharded per-block counts of the phrases whose prefix and suffix may both be frequent."""
    for i in range(rows.num_rows):
        tokens = Tokens(Block.of(rows[i : i + 1]))
        is_candidate = tokens.reach >= length - 1
        if below.value:
            ends = np.flatnonzero(is_candidate)
            is_candidate[ends] = below.value.may_hold(
                hash_phrases(tokens.phrases(ends, length - 1))
            )
        ends = np.flatnonzero(
            (tokens.reach >= length) & is_candidate & np.roll(is_candidate, 1)
        )
        candidates = tokens.phrases(ends, length)
        order, offsets = group_phrases(candidates)
        phrases = candidates.take(order[offsets[:-1]], axis=0)
        phrase_counts = np.column_stack(
            [*phrases.T, np.diff(offsets).astype(np.uint32)]
        )
        yield ShardPartitioning(hash_phrases(phrases), shards).packets(phrase_counts)


def _sum_phrase_counts(
    shard: pa.Table, length: int, min_count: int
) -> Iterator[Columns]:
    phrases, block_counts = unpack_phrases(shard["numbers"], length, 1)
    order, offsets = group_phrases(phrases)
    counts = np.diff(lengths_to_offsets(block_counts[order])[offsets])
    frequent_indices = np.flatnonzero(counts >= min_count)
    yield to_level_row(
        phrases.take(order[offsets[frequent_indices]], axis=0), counts[frequent_indices]
    )


def _slot_indices(hashes: np.ndarray, size: int) -> np.ndarray:
    return ((hashes >> 32) * size >> 32).view(np.int64)


def _filter_slots_and_bits(
    hashes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    bits = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63) | 1 << (hashes >> 12 & 63)
    return _slot_indices(hashes, size), bits


def _partition_hashes(
    block: pa.RecordBatch, length: int, shards: int
) -> Iterator[Columns]:
    hashes = hash_phrases(unpack_phrases(block["numbers"], length, 1)[0])
    sharding = ShardPartitioning(hashes, shards)
    payload = packets.to_binary_array(
        hashes[sharding.order], sharding.bounds * hashes.itemsize
    )
    yield {"shard": sharding.shards, "payload": payload}


def _build_filter_shard(shard: pa.Table, size: int) -> Iterator[Columns]:
    """Build one shard's slice of the Bloom filter.

    Shards and slots both derive from a hash's high bits, so a shard covers a contiguous slot range.
    """
    slots, bits = _filter_slots_and_bits(
        packets.from_binary_array(shard["payload"], np.uint64), size
    )
    shard_slots = np.zeros(np.ptp(slots) + 1, np.uint64)
    np.bitwise_or.at(shard_slots, slots - slots.min(), bits)
    yield {"slot": [slots.min()], "bits": [shard_slots.tobytes()]}
