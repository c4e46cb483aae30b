"""Test bin completion against exhaustive search, and packed documents against tokenizer output."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from tokenizers import Tokenizer

from staymart.llm import jobs
from staymart.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_lengths,
)
from staymart.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_documents,
    pack_pieces,
)
from staymart.llm.tokenization import tokenizer_path
from tests.helpers import assert_same_rows, rows
from tests.llm.corpus import make_edge_case_documents, read_sample_documents, table


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokenizer_path(jobs.PACKING_TOKENIZER)


def min_bin_count(lengths, capacity):
    @cache
    def solve(remaining):
        """Return the minimum (bin count, last bin load) for a set of item indices."""
        candidates = []
        for n in remaining:
            num_bins, load = solve(remaining - {n})
            fits = load + lengths[n] <= capacity
            candidates.append(
                (num_bins, load + lengths[n]) if fits else (num_bins + 1, lengths[n])
            )
        return min(candidates, default=(0, capacity))

    return solve(frozenset(range(len(lengths))))[0]


def expected_pieces(documents, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in documents:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), checksum(chunk)


def checksum(token_ids):
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


def loads(placements, capacity):
    """Return the token count per sequence, asserting its chunks are contiguous and fit."""
    token_counts = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    assert max(token_counts.values()) <= capacity
    return token_counts


def test_small_instances_are_solved_exactly():
    rng, num_improved = random.Random(3), 0
    for _ in range(400):
        capacity = rng.randint(10, 60)
        low, high = rng.choice([(1, capacity), (capacity // 6, capacity // 2)])
        lengths = [rng.randint(low, high) for _ in range(rng.randint(0, 10))]
        bins = pack_lengths(lengths, capacity, 100_000)
        assert sorted(sum(bins, ())) == sorted(lengths)
        assert all(sum(items) <= capacity for items in bins)
        assert (
            bin_count_lower_bound(lengths, capacity)
            <= len(bins)
            == min_bin_count(lengths, capacity)
        )
        num_improved += len(bins) < len(best_fit_decreasing(lengths, capacity))
    assert num_improved >= 3


def test_falls_back_to_best_fit_unless_search_finds_fewer_bins():
    lengths = [5, 4, 4, 3, 2, 2]
    assert pack_lengths(lengths, 10, steps=0) == best_fit_decreasing(lengths, 10)
    assert (len(pack_lengths(lengths, 10, 0)), len(pack_lengths(lengths, 10, 100))) == (
        3,
        2,
    )


def test_job_packs_all_tokens_into_fewest_sequences(spark, sample_dir, tokenizer_file):
    placements = jobs.packed_sequences(spark, sample_dir).collect()
    expected = expected_pieces(read_sample_documents(sample_dir), tokenizer_file, 2048)
    assert_same_rows([row[:5] for row in placements], expected)
    assert len(loads(placements, 2048)) == bin_count_lower_bound(
        [row.length for row in placements], 2048
    )


def test_edge_case_documents_round_trip_through_assembled_sequences(
    spark, tokenizer_file
):
    documents = make_edge_case_documents() + [(1, "a " * 63), (2, "a " * 64)]
    df = table(spark, documents)
    placements_df = pack_documents(df, tokenizer_file, 64)
    placements = placements_df.collect()
    assert_same_rows(
        [row[:5] for row in placements], expected_pieces(documents, tokenizer_file, 64)
    )
    sequences = dict(
        rows(
            assemble_sequences(
                placements_df, chunk_documents(df, tokenizer_file, 64, with_ids=True)
            )
        )
    )
    assert {
        sequence_id: len(token_ids) for sequence_id, token_ids in sequences.items()
    } == loads(placements, 64)
    for row in placements:
        assert (
            checksum(sequences[row.sequence_id][row.offset : row.offset + row.length])
            == row.ids_crc32
        )


def test_shards_have_disjoint_sequences_and_ignore_input_partitioning(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id", "1 + id * 7919 % 50 AS length", "0 AS offset"
    )
    placements = pack_pieces(chunks_df, 100, ["id"], shard_pieces=500).collect()
    assert (
        len(loads(placements, 100)) <= sum(row.length for row in placements) / 100 + 6
    )
    assert_same_rows(
        rows(pack_pieces(chunks_df.repartition(5), 100, ["id"], 500)), placements
    )


def test_distributes_heavily_duplicated_chunk_across_all_shards(spark):
    chunks_df = spark.range(12_000).selectExpr("1 AS id", "30 AS length")
    placements = pack_pieces(
        chunks_df, 100, ["id"], shard_pieces=3_000, steps_per_piece=0
    ).collect()
    assert len(placements) == 12_000 and len(loads(placements, 100)) <= 4_000 + 4
    assert max(Counter(row.sequence_id % 4 for row in placements).values()) < 3_300


def test_empty_table_produces_no_chunks(spark, tokenizer_file):
    assert not pack_documents(table(spark, []), tokenizer_file).collect()
