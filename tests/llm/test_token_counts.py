"""Tests that chunked and per-word tokenization match full-text tokenization."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from staymart.llm import jobs, tokenization
from staymart.llm.token_counts import count_tokens
from staymart.llm.tokenization import WordEncoder, tokenizer_path
from tests.helpers import assert_same_rows, rows
from tests.llm.corpus import make_edge_case_documents, read_sample_documents, table

TOKENIZERS = [jobs.COUNTING_TOKENIZER, jobs.PACKING_TOKENIZER]
# Tokenizer edge cases: contractions, special tokens, punctuation, combining marks and whitespace.
FRAGMENTS = [
    *"a Zoë 'll 's ' l 12 3 !? <|endoftext|> <| |> 漢字 。 🙂 e\u0301 Σ ß , . : × ÷ ÿ".split(),
    *"    \n\n\t\r\x1c\x00\x7f\u0085\u00a0\u1680\u180e\u2003\u2028\u202f\u205f\u3000",
]


def generate_random_texts(count, max_fragments):
    rng = random.Random(5)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def expected_token_counts(documents, tokenizer_name):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    texts = [(doc_id, text or "") for doc_id, text in documents]
    for doc_id, text in texts:
        yield doc_id, len(text.encode()), len(
            tokenizer.encode(text, add_special_tokens=False)
        )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_word_encoder_matches_full_text_encoding_after_cache_eviction(
    name, monkeypatch
):
    monkeypatch.setattr(tokenization, "REMEMBERED_WORDS", 500)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = WordEncoder(tokenizer.to_str())
    texts = pa.array(generate_random_texts(3000, 30))
    for batch in (texts[:1000], texts[500:2000], texts[1500:]):
        token_ids, offsets = encoder.encode(batch)
        full_encodings = tokenizer.encode_batch(
            batch.to_pylist(), add_special_tokens=False
        )
        assert [
            token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == [e.ids for e in full_encodings]


def test_job_matches_full_text_encoding(spark, sample_dir):
    expected = expected_token_counts(
        read_sample_documents(sample_dir), jobs.COUNTING_TOKENIZER
    )
    actual = rows(jobs.token_counts(spark, sample_dir).drop("n_chunks"))
    assert_same_rows(actual, [(*row, row[2] > 512) for row in expected])


@pytest.mark.parametrize("name", TOKENIZERS)
def test_small_chunks_produce_exact_counts_for_edge_cases(spark, name):
    documents = make_edge_case_documents() + list(
        enumerate(generate_random_texts(300, 300))
    )
    actual = count_tokens(
        table(spark, documents), tokenizer_path(name), 50, 25
    ).collect()
    assert_same_rows(
        [row[:3] for row in actual], expected_token_counts(documents, name)
    )
    assert sum(row.n_chunks > 3 for row in actual) > 50


def test_chunk_overlap_grows_only_until_it_spans_long_word(spark):
    texts = ["word " * 800, "word " * 400 + "q" * 200 + " word" * 360, "q" * 4000]
    documents = list(enumerate(texts))
    actual = count_tokens(
        table(spark, documents), tokenizer_path(TOKENIZERS[0]), 100, 25
    ).collect()
    assert_same_rows(
        [row[:3] for row in actual], expected_token_counts(documents, TOKENIZERS[0])
    )
    assert [row.n_chunks for row in sorted(actual)] == [40, 10, 1]


def test_empty_input_returns_no_rows(spark):
    assert not count_tokens(table(spark, []), tokenizer_path(TOKENIZERS[0])).collect()
