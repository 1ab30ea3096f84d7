"""Tests for tokenization, chunking and sum-of-squares bin packing."""

import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from orbitmart.llm.packing import assemble_sequences, pack_pieces, pack_sum_of_squares
from orbitmart.llm.queries import sequence_packing
from orbitmart.llm.tokenization import (
    tokenize_and_chunk,
    default_tokenizer,
    build_encoder,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def token_bytes():
    tokenizer = Tokenizer.from_file(default_tokenizer())

    def encode(text):
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*token_ids, 0], "<u4").tobytes()

    return encode


def count_gapless_sequences(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(file):
    definition = Path(default_tokenizer()).with_name(file).read_text()
    rng = random.Random(0)
    encode = build_encoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    fragments = [
        *" \n\t\r \x85\x1c\x00'é漢😀1٣",
        "'s",
        "'LL",
        "the",
        "  ",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(500)] + [
        " " * 1_100_000 + "a"
    ]
    for text in texts:
        assert (
            encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_each_bin_assignment_minimises_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    lengths = np.random.default_rng(0).integers(1, 21, 600)
    gaps = {}
    for length, assigned_bin, offset in zip(lengths, *pack_sum_of_squares(lengths, 20)):
        costs = {
            bin_id: (sum_of_squares(gaps | {bin_id: gap - length}), gap)
            for bin_id, gap in gaps.items()
            if gap >= length
        }
        assert (
            costs[assigned_bin] == min(costs.values())
            if costs
            else assigned_bin not in gaps
        )
        assert offset == 20 - gaps.get(assigned_bin, 20)
        gaps[assigned_bin] = 20 - offset - length


def test_document_tokens_round_trip_through_packed_sequences(spark, token_bytes):
    texts = [generate_text(seed, seed % 70) for seed in range(300)]
    pieces_df = tokenize_and_chunk(make_documents(spark, texts), max_tokens=64)
    packed_df = pack_pieces(pieces_df, capacity=64, pieces_per_shard=200)
    rows = packed_df.collect()
    reconstructed = defaultdict(bytes)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in sorted(rows):
        sequence = sequences[row.sequence_id]
        assert row.offset in sequence.offsets and (row.piece == 0 or row.length == 64)
        reconstructed[row.doc_id] += sequence.token_ids[
            4 * row.offset : 4 * (row.offset + row.length)
        ]
    assert reconstructed == dict(enumerate(map(token_bytes, texts)))
    assert (
        count_gapless_sequences(rows, 64) <= 1.04 * sum(row.length for row in rows) / 64
    )


def test_sample_corpus_packing_is_near_optimal(
    spark, sample_folder, sample_texts, token_bytes
):
    rows = sequence_packing(spark, sample_folder).collect()
    expected = []
    for doc_id, text in sample_texts.items():
        encoded = token_bytes(text)
        ends = range(len(encoded) // 4, 0, -2048)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(encoded[4 * start : 4 * end])
            expected.append((doc_id, piece, start, end - start, checksum))
    assert sorted(row[:5] for row in rows) == expected
    min_sequences = math.ceil(sum(row.length for row in rows) / 2048)
    assert count_gapless_sequences(rows, 2048) <= 1.005 * min_sequences


@pytest.mark.parametrize("length", [None, 0, 11])
def test_raises_on_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.createDataFrame([(3,), (length,)], "length int"), capacity=10)


def test_handles_edge_case_rows(spark, token_bytes):
    pieces_df = tokenize_and_chunk(make_edge_case_documents(spark)).selectExpr(
        "*", "'x' AS row", "'y' AS Offset"
    )
    rows = pack_pieces(pieces_df).collect()
    count_gapless_sequences(rows, 2048)
    assert 4 * sum(row.length for row in rows) == sum(
        len(token_bytes(t)) for _, t in EDGE_CASE_ROWS
    )
    assert [row.token_ids for row in rows if row.doc_id in (1, 2)] == [bytes(4)] * 2
    assert {row.row for row in rows} == {"x"}
    assert (
        pack_pieces(tokenize_and_chunk(make_edge_case_documents(spark, []))).count()
        == 0
    )
