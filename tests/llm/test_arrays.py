"""Test the NumPy helpers and stored hash arrays against pure-Python reference implementations."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orbitmart.llm.arrays import (
    factorize,
    merge_spans,
    mix64,
    sliding_extreme,
    sort_hashes,
    window_hashes,
)
from orbitmart.llm.hash_arrays import ShardedHashTable, row_hashes, symbol_hashes
from orbitmart.llm.words import between_ascii_spaces, split_words

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1)))
def test_hashes_are_sorted_stably_and_factorized(values):
    hashes = np.array(values, np.uint64)
    (sorted_hashes, sort_order), (first_indices, codes) = sort_hashes(
        hashes
    ), factorize(hashes)
    assert sorted_hashes.tolist() == sorted(values)
    assert hashes[first_indices][codes].tolist() == values and len(
        first_indices
    ) == len(set(values))
    assert sort_order.tolist() == sorted(range(len(values)), key=values.__getitem__)


@hypothesis_settings
@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 20))
def test_sliding_window_hashes_and_minimums_match_reference(symbols, width):
    windows = [
        symbols[start : start + width] for start in range(len(symbols) - width + 1)
    ]
    symbols, columns = (
        np.array(symbols, np.int64),
        np.array(windows, np.int64).reshape(-1, width).T,
    )
    assert (
        window_hashes(symbol_hashes(symbols), width).tolist()
        == row_hashes(columns).tolist()
    )
    assert sliding_extreme(np.minimum, symbols, width).tolist() == list(
        map(min, windows)
    )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_merges_overlapping_and_adjacent_spans(spans):
    coverage = "".join(
        "x" if any(0 <= i - start < length for start, length in spans) else " "
        for i in range(50)
    )
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    assert list(zip(*merge_spans(starts, starts + lengths))) == [
        run.span() for run in re.finditer("x+", coverage)
    ]


@hypothesis_settings
@given(st.lists(st.text("aAbÉé\x00 \n 𝒳", max_size=20)))
def test_word_hashes_match_iff_words_are_equal(texts):
    expected = [[word.lower() for word in text.encode().split()] for text in texts]
    words = split_words(texts, between_ascii_spaces)
    expected_words = sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(expected_words, words.hashes)))
        == len(set(expected_words))
        == len(set(words.hashes))
    )


def test_word_hashes_avoid_polynomial_hash_collision():
    word = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    word_hash, complement_hash = split_words(
        [word, word.translate({97: 98, 98: 97})]
    ).hashes
    assert word_hash != complement_hash


@pytest.mark.parametrize(
    "size, shards, bits", [(0, 1, 32), (3, 5, 64), (50_000, 6, 32)]
)
def test_lookup_returns_stored_values_and_zeros_for_missing_keys(
    tmp_path, size, shards, bits
):
    table = ShardedHashTable(
        f"file:{tmp_path}/my arrays", shards, width=2, fingerprint_bits=bits
    )
    keys = np.arange(1, size + 1)
    for shard in range(shards):
        shard_keys = keys[table.shard_of(mix64(keys)) == shard]
        table.write(shard, mix64(shard_keys), [shard_keys % 7, shard_keys << 30])
    lookup_keys = np.arange(2 * size + 9) % (2 * size + 4)
    rows, index = table.look_up(mix64(lookup_keys))
    expected_keys = lookup_keys * (lookup_keys <= size)
    assert (
        rows[index] == np.column_stack([expected_keys % 7, expected_keys << 30])
    ).all()
