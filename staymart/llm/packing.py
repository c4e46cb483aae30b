"""Pack documents into training sequences, splitting only those that exceed the sequence length.

The scan emits only chunk lengths and checksums, not token ids. Chunks are hash-partitioned into
shards of bounded size, each with a representative length distribution, and every shard is packed
by bin completion. Sharding costs at most one partially filled sequence per shard.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.llm.bin_completion import pack_lengths
from staymart.llm.tokenization import encoder_for, broadcast_tokenizer
from staymart.llm.words import lengths_to_offsets, concat_ranges
from staymart.llm.workers import Columns, select_id_and_text, map_blocks, ship_library
from staymart.operators.skew import Plan, apply_by_group_size
from staymart.sources.scratch import materialize

PIECES_PER_SHARD = 60_000
STEPS_PER_PIECE = 5
# Additional search budget per shard, so that small shards are searched exhaustively.
BASE_STEPS = 400_000


def chunk_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int = 0,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into `capacity`-token chunks plus a remainder.

    Returns the id, `piece` (zero-based chunk index), `start`, `length`, `ids_crc32` (checksum of
    the token ids as little-endian 32-bit integers) and, if `with_ids` is set, `ids`. Null or empty
    text yields one chunk containing only the end token. Duplicate rows and rows with null ids are
    chunked normally. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    texts = select_id_and_text(documents, id_col, text_col).withColumn(
        "text", F.make_valid_utf8("text")
    )
    schema = "id long, piece int, start long, length long, ids_crc32 long"
    chunk_block = partial(
        _tokenize_and_chunk, definition=definition, capacity=capacity, end_id=end_id
    )
    chunks = map_blocks(
        texts, chunk_block, f"{schema}, ids array<int>" if with_ids else schema
    )
    return chunks.withColumnRenamed("id", id_col)


def pack_pieces(
    chunks: DataFrame,
    capacity: int,
    keys: Sequence[str] = ("doc_id", "piece", "ids_crc32"),
    shard_pieces: int = PIECES_PER_SHARD,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`, filling sequences contiguously from 0.

    `length` must be between 1 and `capacity`. The `keys` determine a chunk's shard and break ties,
    so the result is independent of input partitioning, unless thousands of rows share the same
    keys and must be salted by row id. `steps_per_piece` limits the search for a packing with fewer
    sequences than best fit; every chunk is assigned regardless. Duplicate rows are packed
    separately, empty input returns no rows, and existing `sequence_id` and `offset` columns are
    overwritten.
    """
    ship_library(chunks.sparkSession)
    # Until packing, the output columns temporarily hold the key hash and a unique row id.
    temp_columns = {
        "sequence_id": F.xxhash64(*keys),
        "offset": F.monotonically_increasing_id(),
    }
    materialized = materialize(chunks.drop(*temp_columns).withColumns(temp_columns))
    shards = max(1, -(-materialized.count() // shard_pieces))

    def shard_by(*columns: str) -> Plan:
        # The shard id is also the id of the shard's first sequence.
        return lambda df: df.withColumn(
            "sequence_id", F.pmod(F.xxhash64(*columns), shards)
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(key, "ascending") for key in keys])
        max_steps = BASE_STEPS + steps_per_piece * len(shard)
        sequence_indices, offsets = _place(
            shard["length"].to_pylist(), capacity, max_steps
        )
        sequence_ids = pa.array(
            sequence_indices * shards + shard["sequence_id"][0].as_py()
        )
        packed = shard.drop_columns(["sequence_id", "offset"]).append_column(
            "sequence_id", sequence_ids
        )
        return packed.append_column("offset", pa.array(offsets))

    sharded = apply_by_group_size(
        materialized, "sequence_id", shard_by("sequence_id"), shard_by(*temp_columns)
    )
    return sharded.groupBy("sequence_id").applyInArrow(pack_shard, materialized.schema)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Run `chunk_documents` and `pack_pieces` to assign each chunk a sequence and offset."""
    chunks = chunk_documents(
        documents, tokenizer_file, capacity, end_id, False, id_col, text_col
    )
    return pack_pieces(chunks, capacity, [id_col, "piece", "ids_crc32"])


def assemble_sequences(assignments: DataFrame, chunks: DataFrame) -> DataFrame:
    """Build each sequence's `ids` by joining assignments to the same chunks created `with_ids`."""
    join_keys = [name for name in chunks.columns if name != "ids"]
    chunk_tokens = chunks.select(
        F.struct(*join_keys).alias("key"), "ids"
    ).dropDuplicates(["key"])
    positions = assignments.select(
        F.struct(*join_keys).alias("key"), "sequence_id", "offset"
    )
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = positions.join(chunk_tokens, "key")
    return joined.groupBy("sequence_id").agg(
        F.flatten(sorted_chunks["ids"]).alias("ids")
    )


def _tokenize_and_chunk(
    block: pa.RecordBatch, definition: Broadcast, capacity: int, end_id: int
) -> Iterator[Columns]:
    token_ids, bounds = encoder_for(definition.value).encode(block["text"])
    token_ids, token_counts = (
        np.insert(token_ids, bounds[1:], end_id),
        np.diff(bounds) + 1,
    )
    chunk_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(block)), chunk_counts)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    lengths = np.minimum(token_counts[doc_indices] - chunk_indices * capacity, capacity)
    offsets = lengths_to_offsets(lengths)
    yield {
        "id": block["id"].take(doc_indices),
        "piece": chunk_indices,
        "start": chunk_indices * capacity,
        "length": lengths,
        "ids_crc32": [
            zlib.crc32(chunk) for chunk in np.split(token_ids, offsets[1:-1])
        ],
        "ids": pa.ListArray.from_arrays(offsets, token_ids),
    }


def _place(
    lengths: list[int], capacity: int, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack the chunk lengths and return each chunk's sequence index and offset."""
    if None in lengths or not 1 <= min(lengths) <= max(lengths) <= capacity:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    sequence_indices, offsets = np.empty((2, len(lengths)), np.int64)
    for sequence_index, packed_lengths in enumerate(
        pack_lengths(lengths, capacity, max_steps)
    ):
        offset = 0
        for length in packed_lengths:
            row = rows_by_length[length].pop()
            sequence_indices[row], offsets[row] = sequence_index, offset
            offset += length
    return sequence_indices, offsets
