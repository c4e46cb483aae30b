"""Build a probabilistic suffix tree (Ron, Singer and Tishby 1996) as tables of nodes.

Level k holds the significant n-grams of length k + 1. Each n-gram is a transition from the context
formed by its first k symbols, and is itself a context for the next level. Every substring of a
significant n-gram is significant, and every suffix of a retained context is retained. A token's
log probability in its longest context is thus a sum of increments over successively longer ones.

Probabilities depend only on counts, so all levels are estimated together in two lookups: the first
fetches each n-gram's substring counts, and the second whether it and its context are retained.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staymart.llm import packets, phrases
from staymart.llm.packets import PACKET_SCHEMA
from staymart.llm.phrase_lookup import (
    LookupResult,
    build_lookup_entries,
    map_lookup_results,
    build_lookup_requests,
)
from staymart.llm.workers import Columns, map_groups, map_partitions
from staymart.operators.frames import union_by_name
from staymart.sources.scratch import Store

# Marks the end of one text and the start of the next. Words are never empty, so it can't collide.
END_TOKEN = ""

_NODES_SCHEMA = "key binary, uses long, is_state boolean, lift double"

UnigramProbabilityFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Smoothing:
    """Parameters for probability smoothing and context pruning.

    `discount` is subtracted from each transition count, and the shorter context contributes `prior`
    pseudo-counts. A context is retained if its count times its Kullback-Leibler divergence from the
    shorter context reaches `divergence` nats per transition, or if it is a suffix of a retained one.
    """

    discount: float = 1.0
    prior: float = 2.0
    divergence: float = 2.0


def estimate_tree(
    levels: Sequence[DataFrame],
    root: UnigramProbabilityFn,
    smoothing: Smoothing,
    store: Store,
) -> DataFrame:
    """Return all unigrams, retained contexts and their transitions, with per-occurrence scores.

    `levels` use `phrases.LEVEL_SCHEMA`, and `root` maps unigram counts to probabilities.
    The result has `key`, `uses`, `is_state` (true for a retained context) and `lift` (the log10
    score increment). A state's lift includes its back-off weight, which is subtracted from the
    lift of each of its transitions. The result reads from a table materialized in `store`.
    """
    ngram_counts = union_by_name(levels)
    longest = len(levels)
    shards = packets.shard_count(
        ngram_counts.sparkSession, packets.count_entries(ngram_counts) * longest
    )
    sizes = {"longest": longest, "shards": shards}
    count_packets = map_partitions(
        ngram_counts, partial(_request_suffix_counts, **sizes), PACKET_SCHEMA
    )
    estimate = partial(_estimate_transitions, root=root, smoothing=smoothing, **sizes)
    estimated = store(
        map_lookup_results(
            count_packets, longest, estimate, PACKET_SCHEMA, with_reals=False
        )
    )
    evaluate = partial(_evaluate_contexts, smoothing=smoothing, **sizes)
    contexts = map_groups(
        estimated.filter("block IS NULL"), "shard", evaluate, PACKET_SCHEMA
    )
    context_packets = union_by_name([contexts, estimated.filter("block IS NOT NULL")])
    return map_lookup_results(
        context_packets, longest, _select_retained_nodes, _NODES_SCHEMA
    )


def _request_suffix_counts(
    batches: Iterator[pa.RecordBatch], longest: int, shards: int
) -> Iterator[Columns]:
    """Emit each n-gram's count as a lookup entry and request its and its context's suffix counts."""
    for block, (ngrams, counts) in packets.enumerate_blocks(_level_blocks(batches)):
        yield build_lookup_entries(
            phrases.padded([ngrams], longest), counts, None, shards
        )
        depths = range(1, ngrams.shape[1])
        suffixes = [
            tokens[:, -depth:]
            for depth in depths
            for tokens in (ngrams, ngrams[:, :-1])
        ]
        passthrough = pa.table({"key": phrases.to_keys(ngrams), "uses": counts})
        yield from build_lookup_requests(
            block, passthrough, phrases.padded(suffixes, longest), shards
        )


def _level_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield equal-length n-grams and their counts, in blocks whose suffixes fit in task memory."""
    for batch in batches:
        for length in pc.unique(batch["length"]).to_pylist():
            level = batch["numbers"].filter(pc.equal(batch["length"], length))
            ngrams, counts = phrases.unpack_phrases(level, length, 1)
            block_size = -(-packets.ENTRIES_PER_SHARD // (2 * length))
            for start in range(0, len(counts), block_size):
                yield ngrams[start : start + block_size], counts[
                    start : start + block_size
                ]


def _estimate_transitions(
    answered: LookupResult,
    root: UnigramProbabilityFn,
    smoothing: Smoothing,
    longest: int,
    shards: int,
) -> Iterator[Columns]:
    """Estimate the probability of each n-gram's last symbol given its full and shorter contexts.

    Each block pre-aggregates by context, so no single task gets all of a frequent word's transitions.
    """
    keys = answered.kept["key"]
    counts = answered.kept["uses"].to_numpy()
    ngrams = phrases.from_keys(keys, keys.type.byte_width // phrases.WORD_BYTES)
    # Order: the last word's count, then the context count and transition count at each depth.
    suffix_counts = [*answered.numbers.reshape(-1, len(counts)), counts]
    prob = lower_order_prob = root(suffix_counts[0])
    for context_counts, transition_counts in zip(
        suffix_counts[1::2], suffix_counts[2::2]
    ):
        smoothed_counts = (
            transition_counts - smoothing.discount + smoothing.prior * prob
        )
        prob, lower_order_prob = (
            smoothed_counts / (context_counts + smoothing.prior),
            prob,
        )
    if ngrams.shape[1] > 1:
        contexts, group_ids = phrases.distinct_phrases(ngrams[:, :-1])
        context_stats = np.column_stack(
            [_value_per_group(group_ids, suffix_counts[-2]), np.bincount(group_ids)]
        )
        terms = prob, lower_order_prob, prob * np.log(prob / lower_order_prob)
        sums = np.column_stack([np.bincount(group_ids, term) for term in terms])
        yield build_lookup_entries(
            phrases.padded([contexts], longest), context_stats, sums, shards
        )
    passthrough = answered.kept.append_column(
        "gain", [np.log10(prob / lower_order_prob)]
    )
    lookup_keys = phrases.padded([ngrams, ngrams[:, :-1]], longest)
    yield from build_lookup_requests(answered.block, passthrough, lookup_keys, shards)


def _evaluate_contexts(
    shard: pa.Table, smoothing: Smoothing, longest: int, shards: int
) -> Iterator[Columns]:
    """Emit context back-off weights, marking divergent contexts and their suffixes as retained."""
    context_keys, counts, num_transitions = phrases.unpack_phrases(
        shard["numbers"], longest, 2
    )
    contexts, group_ids = phrases.distinct_phrases(context_keys)
    sums = packets.from_binary_array(shard["payload"], np.float64).reshape(
        len(context_keys), -1
    )
    prob_mass, lower_order_mass, explicit_divergence = (
        np.bincount(group_ids, terms) for terms in sums.T
    )
    back_off = (1 - prob_mass) / (1 - lower_order_mass)
    weighted_divergence = _value_per_group(group_ids, counts) * (
        explicit_divergence + (1 - prob_mass) * np.log(back_off)
    )
    is_divergent = weighted_divergence >= smoothing.divergence * np.bincount(
        group_ids, num_transitions
    )
    yield build_lookup_entries(contexts, is_divergent, np.log10(back_off), shards)
    divergent = contexts[is_divergent]
    suffixes = [divergent[divergent[:, -n - 1] > 0, -n:] for n in range(1, longest - 1)]
    retained_suffixes, _ = phrases.distinct_phrases(phrases.padded(suffixes, longest))
    yield build_lookup_entries(
        retained_suffixes,
        np.ones(len(retained_suffixes), bool),
        np.zeros(len(retained_suffixes)),
        shards,
    )


def _select_retained_nodes(answered: LookupResult) -> Iterator[Columns]:
    is_state, context_is_state = answered.numbers.reshape(2, -1) > 0
    back_off, context_back_off = answered.reals.reshape(2, -1)
    keys, counts, gain = answered.kept.columns
    transition_lift = np.where(context_is_state, gain.to_numpy() - context_back_off, 0)
    is_node = is_state | context_is_state | (keys.type.byte_width == phrases.WORD_BYTES)
    yield {
        "key": keys.filter(is_node).cast(pa.binary()),
        "uses": counts.filter(is_node),
        "is_state": is_state[is_node],
        "lift": (transition_lift + np.where(is_state, back_off, 0))[is_node],
    }


def _value_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return one value per group, assuming all rows in a group have the same value."""
    group_values = np.empty(group_ids.max() + 1, values.dtype)
    group_values[group_ids] = values
    return group_values
