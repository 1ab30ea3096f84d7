"""Tests for the Kneser-Ney word model against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from orbitmart.llm import tallies
from orbitmart.llm.perplexity import score_documents, train_word_model
from orbitmart.llm.queries import perplexity_scores
from tests.llm.corpora import (
    assert_preserves_other_columns,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows


def tokens(text):
    return [*text.encode().lower().split(), "end"]


def ngrams(text, order):
    padded = ["start"] * (order - 1) + tokens(text)
    return list(zip(*(padded[offset:] for offset in range(order))))


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order, self.levels = order, []
        counts = Counter(ngram for text in texts for ngram in ngrams(text, order))
        for _ in range(order):
            n = Counter(counts.values())
            discounts = [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                ratio = n[1] / (n[1] + 2 * n[2])
                estimated = [k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3)]
                discounts = [0, *estimated] if min(estimated) > 0 else discounts
            totals = Counter()
            backoff_mass = defaultdict(float)
            for ngram, count in counts.items():
                totals[ngram[:-1]] += count
                backoff_mass[ngram[:-1]] += discounts[min(count, 3)]
            self.levels.insert(0, (counts, discounts, totals, backoff_mass))
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        prob = 1 / (len(self.levels[0][0]) + 1)
        for size, (counts, discounts, totals, backoff_mass) in enumerate(
            self.levels, start=1
        ):
            count = counts[ngram[-size:]]
            context = ngram[-size:-1]
            if totals[context]:
                discounted_count = count - discounts[min(count, 3)]
                prob = (discounted_count + backoff_mass[context] * prob) / totals[
                    context
                ]
        return prob

    def score(self, text):
        return sum(
            math.log10(self.probability(ngram)) for ngram in ngrams(text, self.order)
        )


@pytest.mark.parametrize("order", [1, 2, 5])
def test_sharded_model_matches_reference_for_each_order(spark, sample_texts, order):
    texts = [*list(sample_texts.values())[:80], "", "A a É é a a end start"]
    model = train_word_model(
        make_documents(spark, texts[20:]), order, shard_bytes=30_000
    )
    result = collect_by_id(score_documents(make_documents(spark, texts), model))
    reference = ReferenceNgramModel(texts[20:], order)
    assert model.vocabulary.shards > 3
    scores = [result[doc_id].score for doc_id in range(len(texts))]
    assert scores == pytest.approx(list(map(reference.score, texts)), rel=1e-9)


def test_scores_are_unchanged_when_model_exceeds_fan_out_and_memory_limits(
    spark, sample_texts, monkeypatch
):
    monkeypatch.setattr(tallies, "FAN_OUT", 2)
    texts = list(sample_texts.values())
    model = train_word_model(make_documents(spark, texts[:60]), shard_bytes=25_000)
    df = make_edge_case_documents(spark).unionByName(
        make_documents(spark, texts * 2), allowMissingColumns=True
    )
    sharded_scores_df = score_documents(df, model, mapped_bytes=0)
    assert model.vocabulary.shards > 4 and "CoGroups" in get_physical_plan(
        sharded_scores_df
    )
    assert_rows_equal(
        sharded_scores_df, collect_sorted_rows(score_documents(df, model))
    )
    expected = list(map(ReferenceNgramModel(texts[:60], 3).score, texts[:90]))
    assert model.score(texts[:90])["score"] == pytest.approx(expected, rel=1e-9)


def test_conditional_probabilities_sum_to_one(spark, sample_texts):
    model = train_word_model(make_documents(spark, list(sample_texts.values())[:30]))
    word_ids = range(1, model.n_distinct + 2)
    for context in [(0, 0), (0, 2), (2, 3), (3, 2), (1, 2), (1, 1), (500, 501)]:
        symbols = np.array([(*context, word_id) for word_id in word_ids]).ravel()
        probs = model.ngrams.probabilities(
            symbols, np.arange(2, len(symbols), 3), len(word_ids)
        )
        assert probs.sum() == pytest.approx(1)


def test_sample_corpus_matches_reference(spark, sample_folder, sample_texts):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in sample_texts
    }
    train_texts = [
        text for doc_id, text in sample_texts.items() if not held_out[doc_id]
    ]
    reference = ReferenceNgramModel(train_texts, 3)
    token_counts = Counter(t for text in train_texts for t in tokens(text))
    total, expected = token_counts.total(), []
    for doc_id, text in sample_texts.items():
        counts = [token_counts[token] for token in tokens(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(token_counts) + 1))
            for count in counts
        )
        n_known, score = sum(map(bool, counts)), reference.score(text)
        expected.append(
            (doc_id, held_out[doc_id], len(counts), n_known, total, base_score, score)
        )
    assert_rows_equal(
        perplexity_scores(spark, sample_folder).drop("perplexity"), expected
    )
    assert (
        sum(
            score - base_score
            for _, is_held_out, *_, base_score, score in expected
            if is_held_out
        )
        > 0
    )


def test_handles_edge_case_rows(spark):
    df = make_edge_case_documents(spark)
    empty_df = make_edge_case_documents(spark, [])
    model = train_word_model(df)
    rows = assert_preserves_other_columns(score_documents(df, model), ["score"])
    assert all(
        -math.inf < row.score < 0 and row.n_known == row.n_tokens for row in rows
    )
    assert {row.n_tokens for row in rows if row.doc_id in (1, 2, 3)} == {1}
    assert model.n_tokens == sum(row.n_tokens for row in rows)
    assert score_documents(empty_df, model).count() == 0
    untrained_rows = score_documents(df, train_word_model(empty_df)).collect()
    assert {(row.score, row.base_score, row.n_known) for row in untrained_rows} == {
        (0, 0, 0)
    }
