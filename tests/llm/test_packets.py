"""Test that varints round-trip exactly and that a block is encoded as one row per shard."""

import numpy as np

from staymart.llm.packets import ShardPartitioning, encode_varints, decode_varints
from staymart.llm.phrases import hash_phrases


def test_varints_round_trip_at_every_bit_width():
    boundary_values = np.array([[(1 << bits) - 1, 1 << bits] for bits in range(63)])
    encoded = encode_varints(boundary_values, np.array([0, 0, 7, 63]))
    assert [len(value.as_py()) for value in encoded[:2]] == [0, 14]
    assert decode_varints(encoded, 2).tolist() == boundary_values.tolist()
    assert decode_varints(encoded[2:], 2).tolist() == boundary_values[7:].tolist()
    assert decode_varints(encoded[:1], 2).shape == (0, 2)


def test_encodes_phrases_as_one_compact_row_per_shard():
    phrases = np.random.default_rng(0).integers(1, 10_000, (50_000, 3), np.uint32)
    partitioning = ShardPartitioning(hash_phrases(phrases), 300)
    packets = partitioning.packets(phrases)
    assert packets["shard"].tolist() == list(range(300))
    assert sum(len(value.as_py()) for value in packets["numbers"]) <= 2 * phrases.size
    assert (
        decode_varints(packets["numbers"], 3)[partitioning.places()] == phrases
    ).all()
