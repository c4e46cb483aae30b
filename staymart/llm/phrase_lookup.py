"""Look up phrases from many blocks in a phrase table, shuffling both sides as packets.

Each table entry has an integer value and an optional float value. A lookup returns the sums over
all matching entries, or 0 if there are none. All phrases are padded to the same length.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staymart.llm import packets
from staymart.llm.packets import PACKET_SCHEMA, Block, ShardPartitioning
from staymart.llm.phrases import distinct_phrases, hash_phrases, unpack_phrases
from staymart.llm.workers import Columns, map_groups


@dataclass(frozen=True)
class LookupResult:
    """A block's id, its pass-through table (`kept`), and its lookup values in request order."""

    block: int
    kept: pa.Table
    numbers: np.ndarray
    reals: np.ndarray | None


def build_lookup_entries(
    phrases: np.ndarray,
    int_values: np.ndarray,
    float_values: np.ndarray | None,
    shards: int,
) -> Columns:
    """Hash-partition phrases and their integer and float values into per-shard packets."""
    sharding = ShardPartitioning(hash_phrases(phrases), shards)
    entries = sharding.packets(np.column_stack([phrases, int_values]))
    if float_values is None:
        return entries
    return entries | {
        "payload": packets.pack_doubles(
            float_values.take(sharding.order, axis=0), sharding.bounds
        )
    }


def build_lookup_requests(
    block_id: int, passthrough: pa.Table, phrases: np.ndarray, shards: int
) -> Iterator[Columns]:
    """Yield request packets for a block's distinct phrases, then the block's pass-through row."""
    distinct, codes = distinct_phrases(phrases)
    sharding = ShardPartitioning(hash_phrases(distinct), shards)
    yield sharding.packets(distinct, block_id)
    yield Block(block_id, passthrough, sharding.places().take(codes)).row()


def map_lookup_results(
    packets_df: DataFrame,
    length: int,
    func: Callable[[LookupResult], Iterable[Columns]],
    schema: str,
    with_reals: bool = True,
) -> DataFrame:
    """Resolve the lookups and return the rows that `func` yields for each block's result.

    `packets_df` must hold all packets from `build_lookup_entries` and `build_lookup_requests`.
    """

    def process_block(rows: pa.Table) -> Iterable[Columns]:
        block, responses = packets.split_block_and_responses(rows)
        int_values = packets.decode_varints(responses["numbers"], 1).take(block.values)
        float_values = None
        if with_reals:
            float_values = packets.from_binary_array(
                responses["payload"], np.float64
            ).take(block.values)
        return func(LookupResult(block.number, block.texts, int_values, float_values))

    resolve = partial(_resolve_requests, length=length, with_reals=with_reals)
    return map_groups(
        map_groups(packets_df, "shard", resolve, PACKET_SCHEMA),
        "block",
        process_block,
        schema,
    )


def _resolve_requests(
    shard: pa.Table, length: int, with_reals: bool
) -> Iterator[Columns]:
    """Yield the summed values for each requested phrase. Block rows pass through unchanged."""
    if shard["shard"][0].as_py() < 0:
        yield dict(zip(shard.column_names, shard.columns))
        return
    table, requests = packets.split_table_and_requests(shard)
    table_phrases, int_values = unpack_phrases(table["numbers"], length, 1)
    (requested_phrases,) = unpack_phrases(requests["numbers"], length, 0)
    distinct, codes = distinct_phrases(
        np.concatenate([table_phrases, requested_phrases])
    )

    def sum_by_phrase(values: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(distinct), values.dtype)
        np.add.at(totals, codes[: len(table_phrases)], values)
        return totals.take(codes[len(table_phrases) :])

    float_sums = (
        sum_by_phrase(packets.from_binary_array(table["payload"], np.float64))
        if with_reals
        else None
    )
    yield packets.build_responses(
        requests, sum_by_phrase(int_values)[:, None], float_sums
    )
