"""Test the prefix-filtered join against a brute-force n-gram search."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from staymart.llm import jobs
from staymart.llm.decontamination import (
    find_contamination,
    remove_contaminated_documents,
)
from tests.helpers import assert_same_rows, read_records, rows
from tests.llm.corpus import (
    lowercase_ascii,
    make_edge_case_documents,
    generate_text,
    read_sample_documents,
    table,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def brute_force_contamination(documents, items, width=10):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - width + 1, 1) if words else 0):
            ngram_index[tuple(words[start : start + width])].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in documents:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids), sorted(
            matched_positions
        )


def outcome(contamination_df):
    return [
        (*row[:4], [position for span in row.spans for position in range(*span)])
        for row in contamination_df.collect()
    ]


def test_job_matches_brute_force(spark, sample_dir):
    items = [
        (row["item_id"], row["text"]) for row in read_records(sample_dir, "benchmark")
    ]
    expected = []
    for doc_id, num_words, num_matched, item_ids, _ in brute_force_contamination(
        read_sample_documents(sample_dir), items
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (doc_id, num_words, num_matched, len(item_ids), digest, num_matched > 0)
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(rows(jobs.benchmark_contamination(spark, sample_dir)), expected)


@pytest.mark.parametrize("shingle_words, bitmap_bits", [(4, 20), (1, 6)])
def test_handles_edge_cases_and_short_items_with_sparse_or_saturated_bitmap(
    spark, shingle_words, bitmap_bits
):
    rng = random.Random(1)

    def make_random_text(max_words):
        return " ".join(rng.choices("a B".split(), k=rng.randint(4, max_words)))

    documents = make_edge_case_documents() + [
        (n, make_random_text(40)) for n in range(40)
    ]
    items = [(n, make_random_text(14)) for n in range(12)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "ONE"),
        (23, "two, words"),
        (23, "two, words"),
    ]
    items += [
        (None, generate_text(10, 40)),
        (24, generate_text(7, 30_000)[-400:]),
        (100, generate_text(9, 40)),
    ]
    contamination_df = find_contamination(
        table(spark, documents),
        table(spark, items, ITEM_SCHEMA),
        10,
        shingle_words,
        bitmap_bits,
    )
    assert_same_rows(
        outcome(contamination_df), brute_force_contamination(documents, items)
    )


def test_preserves_clean_rows_and_columns_when_contaminated_row_shares_id(spark):
    documents = [
        (1, "a b"),
        (2, "c d"),
        (3, "x a b c y"),
        (3, "clean"),
        (None, "A-B-C"),
        (None, None),
    ]
    documents_df = table(spark, documents)
    clean_df = remove_contaminated_documents(
        documents_df, table(spark, [(1, "a b c")], ITEM_SCHEMA)
    )
    assert clean_df.columns == documents_df.columns
    assert_same_rows(
        rows(clean_df.select("doc_id", "text")), [documents[n] for n in (0, 1, 3, 5)]
    )


def test_empty_tables(spark):
    records = [(1, "a b c")]
    assert not find_contamination(
        table(spark, []), table(spark, records, ITEM_SCHEMA)
    ).collect()
    assert outcome(
        find_contamination(table(spark, records), table(spark, [], ITEM_SCHEMA))
    ) == [(1, 3, 0, [], [])]
