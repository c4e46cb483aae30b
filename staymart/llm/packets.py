"""Batch small entries into packets to reduce per-row shuffle overhead.

Each shuffled row costs Spark about 20 bytes and a microsecond, too much for one row per token.
Instead, each block of texts hash-partitions its distinct entries into shards and emits one row
(a packet) per shard. A block sends each entry only once, regardless of its frequency.

For lookups, a block also emits a state row recording where each entry occurs. Shards respond in
request order, and grouping by block combines the responses with that state row.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm.words import lengths_to_offsets, texts_to_bytes
from staymart.llm.workers import Columns

# Each block's state row has a unique negative shard. Lookup table packets have a null block.
PACKET_SCHEMA = "shard long, block long, size int, numbers binary, payload binary"
# Approximate number of entries a task holds in memory at once.
ENTRIES_PER_SHARD = 800_000


def shard_count(spark: SparkSession, n_entries: int) -> int:
    """Return the number of shards for `n_entries`, at least the shuffle partition count."""
    return max(
        -(-n_entries // ENTRIES_PER_SHARD),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def count_entries(packets: DataFrame) -> int:
    """Return the total number of entries across all packets."""
    return packets.agg(F.zeroifnull(F.sum("size"))).first()[0]


def enumerate_blocks(blocks: Iterable) -> enumerate:
    """Enumerate a task's blocks with ids that are unique within the stage."""
    return enumerate(blocks, TaskContext.get().partitionId() << 32)


class ShardPartitioning:
    """Hash partitioning of entries: `order` sorts them by shard, and `bounds` holds the offsets."""

    def __init__(self, hashes: np.ndarray, shards: int):
        shard_ids = ((hashes >> 32) * shards >> 32).astype(np.min_scalar_type(shards))
        sizes = np.bincount(shard_ids)
        self.order = np.argsort(shard_ids, kind="stable")
        self.shards = np.flatnonzero(sizes)
        self.bounds = lengths_to_offsets(sizes[self.shards])

    def places(self) -> np.ndarray:
        """Return each entry's position in shard order, which is also its index in the responses."""
        positions = np.empty(len(self.order), np.uint32)
        positions[self.order] = np.arange(len(positions))
        return positions

    def packets(self, int_values: np.ndarray, block_id: int | None = None) -> Columns:
        """Build one packet per non-empty shard, given a row of integers for each entry."""
        return {
            "shard": self.shards,
            "block": [block_id] * len(self.shards),
            "size": np.diff(self.bounds),
            "numbers": encode_varints(int_values.take(self.order, axis=0), self.bounds),
        }


@dataclass(frozen=True)
class Block:
    """Block state retained across a lookup: one row per text and an array of integers."""

    number: int
    texts: pa.Table
    values: np.ndarray

    def row(self) -> Columns:
        """Serialize the block to its state row."""
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, self.texts.schema) as writer:
            writer.write_table(self.texts)
        return {
            "shard": [-1 - self.number],
            "block": [self.number],
            "numbers": encode_varints(
                self.values[:, None], np.array([0, len(self.values)])
            ),
            "payload": [sink.getvalue().to_pybytes()],
        }

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch) -> "Block":
        """Deserialize a block from the state row produced by `Block.row`."""
        texts = pa.ipc.open_stream(row["payload"][0].as_py()).read_all()
        return cls(
            row["block"][0].as_py(), texts, decode_varints(row["numbers"], 1)[:, 0]
        )


def split_table_and_requests(shard: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a shard's rows into lookup table packets and request packets."""
    return shard.filter(pc.is_null(shard["block"])), shard.filter(
        pc.is_valid(shard["block"])
    )


def build_responses(
    requests: pa.Table, int_values: np.ndarray, float_values: np.ndarray | None = None
) -> Columns:
    """Build response packets with a row of integers and an optional double per requested entry."""
    bounds = lengths_to_offsets(requests["size"].to_numpy())
    responses = {name: requests[name] for name in ("shard", "block", "size")}
    responses["numbers"] = encode_varints(int_values, bounds)
    return (
        responses
        if float_values is None
        else responses | {"payload": pack_doubles(float_values, bounds)}
    )


def split_block_and_responses(rows: pa.Table) -> tuple[Block, pa.Table]:
    """Return the deserialized block and its response packets in request order."""
    rows = rows.sort_by("shard")
    return Block.of(rows[:1]), rows[1:]


def encode_varints(rows: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode rows of non-negative integers as base-128 varints, one value per `bounds` range."""
    max_value = int(rows.max(initial=1))
    remaining = rows.ravel().astype(np.min_scalar_type(max_value), copy=False)
    max_bytes = -(-max_value.bit_length() // 7)
    padded = np.empty(len(remaining) * max_bytes, np.uint8)
    for byte_index in range(max_bytes):
        padded[byte_index::max_bytes] = remaining.astype(np.uint8) | (
            remaining > 127
        ).view(np.uint8) * np.uint8(128)
        remaining = remaining >> 7
    is_used = np.roll(padded > 127, 1)
    is_used[::max_bytes] = True
    used_indices = np.flatnonzero(is_used)
    return to_binary_array(
        padded.take(used_indices),
        np.searchsorted(used_indices, bounds * rows.shape[1] * max_bytes),
    )


def decode_varints(encoded: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Decode the output of `encode_varints` into rows of `width` integers."""
    data = from_binary_array(encoded, np.uint8)
    has_continuation, bits = data > 127, data & 127
    # Most varints fit in two bytes, so decode two bytes at a time.
    pairs = bits | (np.roll(bits, -1) * has_continuation).astype(np.uint16) << 7
    positions = np.flatnonzero(~np.roll(has_continuation, 1))
    has_continuation &= np.roll(has_continuation, -1)
    values = pairs.take(positions).astype(np.int64)
    pending = np.flatnonzero(has_continuation.take(positions))
    positions, shift = positions[pending] + 2, 14
    while len(pending):
        values[pending] |= pairs.take(positions).astype(np.int64) << shift
        unfinished = np.flatnonzero(has_continuation.take(positions))
        pending = pending[unfinished]
        positions = positions[unfinished] + 2
        shift = shift + 14
    return values.reshape(-1, width)


def pack_doubles(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack doubles, or rows of doubles, per `bounds` range. Decode with `from_binary_array`."""
    return to_binary_array(values.ravel(), bounds * values[:1].nbytes)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap `data` as an Arrow binary array, split at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(values: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """Read the concatenated binary values as a NumPy array of `dtype`."""
    if not len(values):
        return np.empty(0, dtype)
    combined = (
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    )
    return np.frombuffer(texts_to_bytes(combined)[0], dtype)
