"""Tests that phrase deduplication and lookup are exact, even with hash collisions."""

import numpy as np
import pyarrow as pa
import pytest

from staymart.llm import phrases, vocabulary
from staymart.llm.phrases import PhraseCache, distinct_phrases, hash_phrases
from staymart.llm.words import hash_texts


@pytest.mark.parametrize("hash_bits", [0, 8, 64])
@pytest.mark.parametrize("count", [0, 1, 5000])
def test_distinct_phrases_handles_hash_collisions(monkeypatch, hash_bits, count):
    dropped_bits = 64 - hash_bits
    monkeypatch.setattr(
        phrases,
        "hash_phrases",
        lambda rows: hash_phrases(rows) >> dropped_bits << dropped_bits,
    )
    input_phrases = np.random.default_rng(0).integers(0, 9, (count, 3), np.uint32)
    distinct, codes = distinct_phrases(input_phrases)
    assert sorted(distinct.tolist()) == np.unique(input_phrases, axis=0).tolist()
    assert distinct[codes].tolist() == input_phrases.tolist()


def test_cache_has_high_hit_rate_and_no_false_positives():
    input_phrases = np.unique(
        np.random.default_rng(0).integers(1, 99, (3000, 2), np.uint32), axis=0
    )
    indices, misses = PhraseCache(input_phrases[:1000]).find(
        input_phrases, hash_phrases(input_phrases)
    )
    hits = np.flatnonzero(indices >= 0)
    assert indices[hits].tolist() == hits.tolist()
    assert hits[0] == 0 and hits[-1] < 1000 and len(hits) > 800
    assert misses.tolist() == np.flatnonzero(indices < 0).tolist()


def test_word_hash_is_independent_of_array_position():
    words = [
        "",
        "é",
        *["x" * n + infix + "x" * n for n in range(20) for infix in ("a", "b", "a\0")],
    ]
    hashes = vocabulary.hash_words(pa.array(words)).tolist()
    assert len(set(hashes)) == len(words)
    assert vocabulary.hash_words(pa.array(words[::-1])).tolist() == hashes[::-1]
    assert (
        vocabulary.hash_words(pa.array(words, pa.large_string())[5:9]).tolist()
        == hashes[5:9]
    )


def test_only_long_words_are_hashed_individually(monkeypatch):
    hashed_words = []

    def hash_texts_spy(texts):
        hashed_words.extend(texts.to_pylist())
        return hash_texts(texts)

    monkeypatch.setattr(vocabulary, "hash_texts", hash_texts_spy)
    vocabulary.hash_words(pa.array(["x" * n for n in range(18)]))
    assert hashed_words == ["x" * 17]
