"""Test the suffix tree against a recursive reference, and its unigram baseline on held-out text."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import pytest

from staymart.llm import jobs, language_model, phrases
from staymart.llm.language_model import fit_language_model, score_texts
from staymart.llm.suffix_tree import END_TOKEN, Smoothing
from staymart.sources import scratch
from staymart.sources.scratch import get_checkpoint_dir
from tests.helpers import assert_same_rows, rows, stored_rows
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    read_sample_documents,
    tokenize_on_whitespace,
    table,
)


class ReferenceLanguageModel:
    """Pure-Python reference implementation of the model, backed by n-gram dictionaries."""

    def __init__(self, texts, depth=3, min_count=3, smoothing=Smoothing()):
        self.depth = depth
        self.smoothing = smoothing
        self.counts = Counter()
        for text in texts:
            for context, word in self.steps(text):
                self.counts.update(
                    context[n:] + (word,) for n in range(len(context) + 1)
                )
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(self.counts[word,] for word in self.words)
        self.listed = defaultdict(set)
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= min_count:
                self.listed[ngram[:-1]].add(ngram[-1])
        self.back_off = cache(self.back_off)
        divergent = [context for context in self.listed if self.diverges(context)]
        self.retained = {
            context[n:] for context in divergent for n in range(len(context))
        } | {()}

    def steps(self, text):
        tokens = (END_TOKEN, *tokenize_on_whitespace(text), END_TOKEN)
        return [
            (tokens[max(n - self.depth, 0) : n], tokens[n])
            for n in range(1, len(tokens))
        ]

    def probability(self, context, word):
        if not context:
            return (self.counts[word,] + 0.1) / (
                self.total + 0.1 * (len(self.words) + 1)
            )
        lower_order_prob = self.probability(context[1:], word)
        if word not in self.listed[context]:
            return lower_order_prob * self.back_off(context)
        discounted_count = self.counts[*context, word] - self.smoothing.discount
        prior = self.smoothing.prior
        return (discounted_count + prior * lower_order_prob) / (
            self.counts[context] + prior
        )

    def rest(self, context, listed_context):
        return 1 - sum(
            self.probability(context, word) for word in self.listed[listed_context]
        )

    def back_off(self, context):
        return self.rest(context, context) / self.rest(context[1:], context)

    def diverges(self, context):
        contexts = context, context[1:]
        prob_pairs = [
            [self.probability(c, word) for c in contexts]
            for word in self.listed[context]
        ]
        prob_pairs.append(
            [self.rest(context, context), self.rest(context[1:], context)]
        )
        weighted_kl = self.counts[context] * sum(
            p * math.log(p / q) for p, q in prob_pairs
        )
        return weighted_kl >= self.smoothing.divergence * len(self.listed[context])

    def score(self, text):
        steps = []
        for context, word in self.steps(text):
            while context not in self.retained:
                context = context[1:]
            steps.append((context, word))
        return (
            len(steps),
            sum((word,) in self.counts for _, word in steps),
            sum(math.log10(self.probability((), word)) for _, word in steps),
            sum(math.log10(self.probability(*step)) for step in steps),
            sum(len(context) for context, _ in steps) / len(steps),
        )


def test_job_matches_reference_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    documents = [
        (n, zlib.crc32(b"%d" % n) % 10 == 0, t)
        for n, t in read_sample_documents(sample_dir)
    ]
    reference = ReferenceLanguageModel(
        text for _, is_held_out, text in documents if not is_held_out
    )
    scores = [
        (n, is_held_out, reference.score(text)) for n, is_held_out, text in documents
    ]
    actual = jobs.language_model_scores(spark, sample_dir).collect()
    assert_same_rows(
        actual,
        [
            (n, is_held_out, *s[:2], reference.total, *s[2:])
            for n, is_held_out, s in scores
        ],
    )
    held_out = [row for row in actual if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.05


def test_edge_cases_match_reference_and_probabilities_sum_to_one(spark):
    documents = make_edge_case_documents() + [
        (n, generate_text(n, 30, vocabulary=6) + " the end") for n in range(60)
    ]
    documents += enumerate(["a x y b", "c x y d"] * 20, 100)
    df = table(spark, documents)
    reference = ReferenceLanguageModel([text for _, text in documents])
    actual = rows(score_texts(df, fit_language_model(df)))
    assert_same_rows(
        actual, [(doc_id, *reference.score(text)) for doc_id, text in documents]
    )
    assert {len(context) for context in reference.retained} == {0, 1, 2, 3}
    for context in sorted(reference.retained)[::10]:
        mass = sum(
            reference.probability(context, word)
            for word in [*reference.words, "unseen"]
        )
        assert mass == pytest.approx(1)


def test_retains_longer_context_only_when_informative(spark):
    model = fit_language_model(table(spark, list(enumerate(["a x b", "c x d"] * 50))))
    eval_df = table(spark, [(1, "a x b"), (2, "a x d")])
    seen, unseen = score_texts(eval_df, model).orderBy("doc_id").collect()
    assert seen.base_score == pytest.approx(unseen.base_score)
    assert seen.score > unseen.score + 1
    assert seen.mean_context == (1 + 1 + 2 + 1) / 4


def test_broadcast_is_bounded_and_saturated_filter_preserves_scores(spark, monkeypatch):
    monkeypatch.setattr(phrases, "MAX_FILTER_SLOTS", 1)
    documents = make_edge_case_documents() + [
        (n, f"a {'long' * 100} word") for n in range(3)
    ]
    df = table(spark, documents)
    reference = ReferenceLanguageModel([text for _, text in documents])
    model = fit_language_model(df)
    assert model.distinct_tokens > 1000
    rows_per_level = Counter(
        row.phrase.count(" ") for row in model.head(0.02).collect()
    )
    assert 0 < max(rows_per_level.values()) <= 50
    actual = rows(score_texts(df, model, broadcast_share=0.02))
    assert_same_rows(
        actual, [(doc_id, *reference.score(text)) for doc_id, text in documents]
    )


def test_retains_context_seen_three_times_in_millions_of_tokens(spark):
    texts = ["a x b", "c x d"] * 3 + ["z " * 100_000] * 31
    model = fit_language_model(table(spark, list(enumerate(texts))))
    eval_df = table(spark, [(1, "a x b"), (2, "b x a")])
    seen, unseen = score_texts(eval_df, model).orderBy("doc_id").collect()
    assert model.train_tokens > 3_000_000
    assert seen.mean_context >= 1
    assert seen.score > unseen.score + 10


def test_batched_scoring_is_exact_and_cleans_up_intermediate_tables(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MIN_PART_TOKENS", 1)
    documents = [(n, generate_text(n % 20, 200)) for n in range(60)] + [
        (None, None),
        (60, generate_text(60, 200)),
    ]
    df = table(spark, documents)
    reference = ReferenceLanguageModel([text for _, text in documents])
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.iterdir())
    model = fit_language_model(df)
    scores_df = score_texts(df, model, broadcast_share=1)
    assert_same_rows(
        rows(scores_df),
        [(doc_id, *reference.score(text)) for doc_id, text in documents],
    )
    assert len({Path(name).parent for name in scores_df.inputFiles()}) == 3
    stored_row_count = sum(
        stored_rows(path) for path in set(checkpoint_dir.iterdir()) - existing_paths
    )
    assert stored_row_count <= model.tree.count() + 2 * model.distinct_tokens + len(
        documents
    )


def test_fit_materializes_per_ngram_rows_only_for_tree(spark, monkeypatch):
    original_store, row_counts = scratch._stored, []

    def store_and_count(df, folder):
        stored_df = original_store(df, folder)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(scratch, "_stored", store_and_count)
    texts = [generate_text(n, 2000, vocabulary=200) for n in range(10)] * 3
    node_count = fit_language_model(table(spark, list(enumerate(texts)))).tree.count()
    assert node_count > 10_000
    assert sum(row_counts) < 1.2 * node_count


@pytest.mark.parametrize(("depth", "min_count"), [(0, 3), (1, 1), (4, 2)])
def test_custom_depth_and_smoothing_match_reference(spark, depth, min_count):
    smoothing = Smoothing(discount=0.5, prior=1.5, divergence=1.0)
    texts = [generate_text(n, 30, vocabulary=6) for n in range(40)] + [
        "a x y z b",
        "c x y z d",
    ] * 20
    df = table(spark, list(enumerate(texts)))
    reference = ReferenceLanguageModel(texts, depth, min_count, smoothing)
    actual = rows(score_texts(df, fit_language_model(df, depth, min_count, smoothing)))
    assert_same_rows(
        actual, [(doc_id, *reference.score(text)) for doc_id, text in enumerate(texts)]
    )
    assert max(len(context) for context in reference.retained) == depth


def test_empty_tables(spark):
    model = fit_language_model(table(spark, []))
    assert not score_texts(table(spark, []), model).collect()
    assert rows(score_texts(table(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0, 0.0)
    ]
