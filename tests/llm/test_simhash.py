"""Tests for the Gray-order SimHash index against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from staymart.llm import jobs
from staymart.llm.simhash import (
    link_similar_fingerprints,
    deduplicate_documents,
    near_duplicates,
)
from tests.helpers import assert_same_rows, least_connected, rows
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    read_sample_documents,
    tokenize_on_whitespace,
    table,
)


def fingerprint(text):
    words = tokenize_on_whitespace(text)
    shingles = [
        " ".join(words[n : n + 3])
        for n in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_fingerprints(fingerprints, max_distance):
    pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a <= b and (a ^ b).bit_count() <= max_distance
    ]
    return least_connected(pairs)


def brute_force_near_duplicates(documents):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in documents]
    clusters = cluster_fingerprints({simhash for _, simhash in fingerprints}, 3)
    min_id_by_cluster = {}
    for doc_id, simhash in sorted(row for row in fingerprints if row[0] is not None):
        min_id_by_cluster.setdefault(clusters[simhash], doc_id)
    return [
        (doc_id, simhash, min_id_by_cluster.get(clusters[simhash]))
        for doc_id, simhash in fingerprints
    ]


def make_documents_with_near_duplicates():
    base_text = generate_text(1, 900)
    return (
        make_edge_case_documents()
        + [(n, f"{base_text} edit {n % 7}") for n in range(30)]
        + [(40, base_text.upper())]
    )


def test_job_matches_brute_force(spark, sample_dir):
    expected = [
        (doc_id, f"{simhash:016x}", cluster_id)
        for doc_id, simhash, cluster_id in brute_force_near_duplicates(
            read_sample_documents(sample_dir)
        )
    ]
    assert_same_rows(rows(jobs.near_duplicate_groups(spark, sample_dir)), expected)


@pytest.mark.parametrize(
    "distance, segment_rows", [(3, 10_000), (3, 37), (6, 100), (0, 50)]
)
def test_clustering_handles_transitive_matches_and_hot_key(
    spark, distance, segment_rows
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1] + [rng.getrandbits(64) for _ in range(150)]
    fingerprints += [0xABCD << 48 | rng.getrandbits(16) * 0x10001 for _ in range(450)]
    for _ in range(700):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    signed_rows = [(simhash - (simhash >> 63 << 64),) for simhash in set(fingerprints)]
    df = spark.createDataFrame(signed_rows, "fingerprint long")
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in rows(link_similar_fingerprints(df, distance, segment_rows))
    ]
    assert least_connected(
        edges + [(simhash,) for simhash in fingerprints]
    ) == cluster_fingerprints(set(fingerprints), distance)


def test_edge_cases_match_brute_force(spark):
    documents = make_documents_with_near_duplicates()
    actual = rows(near_duplicates(table(spark, documents)))
    assert_same_rows(
        [
            (doc_id, simhash % 2**64, cluster_id)
            for doc_id, simhash, cluster_id in actual
        ],
        brute_force_near_duplicates(documents),
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    documents = make_documents_with_near_duplicates()
    df = table(spark, documents)
    deduplicated_df = deduplicate_documents(df)
    clusters = cluster_fingerprints({fingerprint(text) for _, text in documents}, 3)
    expected = {
        (min_id, clusters[simhash])
        for _, simhash, min_id in brute_force_near_duplicates(documents)
    }
    assert deduplicated_df.columns == df.columns
    assert_same_rows(
        [(r.doc_id, clusters[fingerprint(r.text)]) for r in deduplicated_df.collect()],
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert not near_duplicates(table(spark, [])).collect()
