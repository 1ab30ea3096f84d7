"""Tests for suffix sorting and suffix-array deduplication against a brute-force reference."""

import hashlib
import random
import re

import numpy as np
import pytest

from orbitmart.llm.deep_shallow import sort_suffixes
from orbitmart.llm.queries import suffix_dedup
from orbitmart.llm.repeated_bytes import remove_repeated_bytes
from tests.llm.corpora import (
    assert_preserves_other_columns,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, get_physical_plan


def reference_byte_deduplication(texts, width):
    """Return each document's kept bytes and removed spans, deduplicating in ascending ID order."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removal_mask[start : start + width] = b"x" * width
            seen.add(data[start : start + width])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[doc_id] = kept_bytes, [
            run.span() for run in re.finditer(b"x+", removal_mask)
        ]
    return result


@pytest.mark.parametrize("depth", [9, 16, 25, 100])
@pytest.mark.parametrize("rare", [0.5, 0.02, 0.0])
def test_sorts_suffixes_and_returns_tie_boundaries(depth, rare):
    rng = np.random.default_rng(depth)
    data = rng.choice([97, 0, 255], 4000, p=[1 - rare, rare / 2, rare / 2]).astype(
        np.uint8
    )
    starts = rng.permutation(len(data) - depth + 1)[:3000]
    suffixes, tie_boundaries = sort_suffixes(data, starts, depth)
    prefixes = [data[start : start + depth].tobytes() for start in suffixes]
    assert sorted(suffixes) == sorted(starts) and prefixes == sorted(prefixes)
    group_starts = [
        i for i in range(1, len(prefixes)) if prefixes[i] != prefixes[i - 1]
    ]
    assert tie_boundaries.tolist() == [0, *group_starts, len(prefixes)]


@pytest.mark.parametrize("width, hot_anchor", [(100, 2048), (100, 2), (12, 5)])
def test_deduplication_matches_reference_across_blocks(spark, width, hot_anchor):
    rng = random.Random(width)
    shared_passages = [
        generate_text(f"shared {size}", size, "fr") for size in (3, 14, 15, 16, 40, 300)
    ]
    shared_passages += ["ab" * 90, "é" * 51, "z" * 101, "q" * 100]
    texts = {}
    for doc_id in rng.sample(range(-500, 500), 150):
        parts = rng.sample(shared_passages, 2) + [
            generate_text(f"{doc_id} {part}", 9) for part in range(2)
        ]
        texts[doc_id] = "".join(rng.sample(parts, rng.randint(0, 4)))
    df = make_documents(spark, list(texts.items()))
    result_df = remove_repeated_bytes(
        df, width, block_bytes=8000, hot_anchor=hot_anchor
    )
    actual = {row.doc_id: (row.kept_bytes, row.removed) for row in result_df.collect()}
    assert actual == reference_byte_deduplication(texts, width)


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text("split", 30)[:120]
    result = collect_by_id(
        remove_repeated_bytes(
            make_documents(spark, [text[:60], text[60:], text, text[:99]])
        )
    )
    assert [result[doc_id].n_removed for doc_id in range(4)] == [0, 0, 0, 0]


def test_sample_corpus_matches_reference(spark, sample_folder, sample_texts):
    expected = [
        (
            doc_id,
            len(sample_texts[doc_id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (kept_bytes, spans) in reference_byte_deduplication(
            sample_texts, 100
        ).items()
    ]
    assert_rows_equal(suffix_dedup(spark, sample_folder), expected)


def test_reuses_text_shuffle_across_all_three_passes(spark, sample_folder):
    result_df = suffix_dedup(spark, sample_folder)
    result_df.collect()
    assert get_physical_plan(result_df).count("FileScan") == 1


def test_handles_edge_case_rows(spark):
    rows = assert_preserves_other_columns(
        remove_repeated_bytes(make_edge_case_documents(spark)), ["removed"]
    )
    assert sorted(row.n_removed == 0 for row in rows if row.doc_id == 6) == [
        False,
        True,
    ]
    assert [(row.text, row.n_bytes) for row in rows if row.doc_id == 1] == [("", 0)]
    assert [row.text for row in rows if row.doc_id == 9] == ["x"]
    assert not any(row.n_removed for row in rows if row.doc_id not in (6, 9))
    assert remove_repeated_bytes(make_edge_case_documents(spark, [])).count() == 0
