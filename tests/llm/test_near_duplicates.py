"""Tests for weighted MinHash deduplication against exact weighted Jaccard similarity."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from orbitmart.llm.arrays import mix64
from orbitmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from orbitmart.llm.queries import near_dedup
from orbitmart.llm.weighted_minhash import minhash_signature
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents,
    replace_words,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal


def reference_duplicate_groups(texts, smoothing=0.05):
    counts, inverted_index = {}, defaultdict(list)
    for text in set(texts.values()):
        words = re.findall(r"[^\W_]+", text.lower())
        starts = range(max(len(words) - 4, bool(words)))
        counts[text] = Counter(tuple(words[start : start + 5]) for start in starts)
        for shingle in counts[text]:
            inverted_index[shingle].append(text)

    def tf_idf(shingle, count):
        prior = 1 + smoothing * len(counts)
        inverse_doc_freq = (prior + len(counts)) / (
            prior + len(inverted_index[shingle])
        )
        return (1 + math.log(count)) * (1 + math.log(inverse_doc_freq))

    vectors = {
        text: Counter({s: tf_idf(s, n) for s, n in counts[text].items()})
        for text in counts
    }
    groups = {text: {i for i in texts if texts[i] == text} for text in counts}
    for a, b in {
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    }:
        if (vectors[a] & vectors[b]).total() >= 0.8 * (vectors[a] | vectors[b]).total():
            merged = groups[a] | groups[b]
            groups.update({texts[doc_id]: merged for doc_id in merged})
    return [
        (i, min(groups[t]), len(groups[t]), i != min(groups[t]))
        for i, t in texts.items()
    ]


@pytest.mark.parametrize("spread", [0.1, 1.0, 4.0])
def test_signature_match_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(0)
    hashes = mix64(np.arange(1, 301))
    a = rng.uniform(1, 12, 300).astype(np.float32)
    b = (a * np.exp(rng.normal(0, spread, 300))).astype(np.float32)
    match_rate = np.mean(
        minhash_signature(hashes, a, 4000) == minhash_signature(hashes, b, 4000)
    )
    assert match_rate == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.025
    )


@pytest.mark.parametrize("smoothing", [0, 0.05])
def test_dense_and_transitive_groups_match_reference_with_small_tiles(spark, smoothing):
    rng = random.Random(0)
    base_text = generate_text("cloud", 250)
    texts = [replace_words(base_text, seed, rng.randint(0, 4)) for seed in range(70)]
    texts += [
        replace_words(replace_words(base_text, seed % 9, 3), 100 + seed // 9, 2)
        for seed in range(45)
    ]
    texts.append(generate_text("chain", 250))
    for step in range(25):
        texts.append(replace_words(texts[-1], f"step {step}", 3))
    texts += [
        generate_text(seed, 40) + " " + generate_text("boilerplate", 200)
        for seed in range(20)
    ]
    texts += ["Two words", "two, WORDS!", "words two", "--", "++", "--"]
    texts_by_id = dict(zip(rng.sample(range(1000), len(texts)), texts))
    config = SimilarityConfig(smoothing=smoothing, block_bytes=40_000, tile_vectors=8)
    result_df = find_near_duplicates(
        make_documents(spark, list(texts_by_id.items())), config
    )
    expected = reference_duplicate_groups(texts_by_id, smoothing)
    assert {1, 2, 26} <= {size for _, _, size, _ in expected}
    assert_rows_equal(result_df, expected)


def test_deduplicates_group_spanning_a_third_of_the_corpus(spark):
    duplicate_texts = [
        replace_words(generate_text("popular", 200), seed, 1) for seed in range(1000)
    ]
    unique_texts = [generate_text(seed, 30) for seed in range(2000)]
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, duplicate_texts + unique_texts)
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        *range(1000, 3000),
    ]


def test_shared_boilerplate_does_not_cause_false_positives(spark):
    # Any two of these texts have an unweighted Jaccard similarity of 0.83.
    texts = [
        f"{generate_text(seed, 20)} {generate_text('boilerplate', 200)}"
        for seed in range(100)
    ]
    assert drop_near_duplicates(make_documents(spark, texts)).count() == len(texts)


def test_sample_corpus_matches_reference(spark, sample_folder, sample_texts):
    assert_rows_equal(
        near_dedup(spark, sample_folder), reference_duplicate_groups(sample_texts)
    )


def test_handles_edge_case_rows(spark):
    df = make_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == df.columns and {row[5:] for row in rows} == {
        tuple(CONFLICTING_COLUMNS)
    }
    expected = [1, 3, 4, 5, 6, 7, 7, None, -(1 << 63), 8, 9]
    assert Counter(row.doc_id for row in rows) == Counter(expected)
    duplicate_groups_df = find_near_duplicates(df).where("class_size > 1")
    assert_rows_equal(
        duplicate_groups_df,
        [
            (1, 1, 3, False),
            (2, 1, 3, True),
            (None, 1, 3, True),
            *[(6, 6, 2, False)] * 2,
        ],
    )
    assert find_near_duplicates(make_edge_case_documents(spark, [])).count() == 0
