"""Tokenize documents with byte-level BPE and split them into chunks that fit a sequence length."""

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from orbitmart.llm.arrays import (
    lengths_to_bounds,
    segment_ids,
    concat_ranges,
    to_binary,
)
from orbitmart.llm.frames import quoted_col, configure_arrow_batch_size, text_or_empty
from orbitmart.llm.words import strings

TOKEN_DTYPE = np.dtype("<u4")

# Regex that byte-level tokenizers use to split text before applying BPE merges.
_PRETOKENIZE_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Bytes that a byte-level vocabulary maps to themselves. The rest map to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def default_tokenizer() -> str:
    """Return the path of the 50,000-token byte-level vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def build_encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """Build a text-to-token-ids encoder from ``tokenizers`` JSON. It adds no special tokens.

    Plain byte-level BPE uses ``tiktoken``, which produces the same ids seven times faster.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_fallback(text: str) -> np.ndarray:
        return np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
        )

    if not _is_plain_byte_bpe(config):
        return encode_fallback
    byte_decoder = dict(
        enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), start=0x100)
    )
    special = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
        if token not in special
    }
    encoding = tiktoken.Encoding(
        "bytes",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special,
    )

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(
                text, allowed_special="all", disallowed_special=()
            )
        except ValueError:
            # tiktoken's regex engine overflows its stack on a million consecutive spaces.
            return encode_fallback(text)

    return encode


def tokenize_and_chunk(
    documents: DataFrame,
    max_tokens: int = 2048,
    eos_id: int = 0,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it exceeds ``max_tokens``.

    Returns one row per chunk: the document id, the zero-based chunk index ``piece``, the token
    offset ``start``, the ``length``, and ``token_ids`` as little-endian unsigned 32-bit integers.
    Only a document's first chunk can be shorter than ``max_tokens``. Null or empty text yields one
    chunk containing just the EOS token. Duplicate rows are not deduplicated.

    The tokenizer file is read once and broadcast, so executors do not need a local copy.
    """
    spark = documents.sparkSession
    configure_arrow_batch_size(spark)
    path = Path(tokenizer_path or default_tokenizer())
    tokenizer_json = spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode, eos = None, np.array([eos_id], TOKEN_DTYPE)
        for batch in batches:
            encode = encode or build_encoder(tokenizer_json.value)
            tokens = [
                np.concatenate((encode(text), eos)) for text in strings(batch["text"])
            ]
            n_tokens = np.array([len(ids) for ids in tokens])
            n_chunks = -(-n_tokens // max_tokens)
            doc_indices = segment_ids(n_chunks)
            chunk_indices = concat_ranges(0, n_chunks)
            ends = (
                n_tokens[doc_indices]
                - (n_chunks[doc_indices] - 1 - chunk_indices) * max_tokens
            )
            lengths = np.minimum(ends, max_tokens)
            yield pa.record_batch(
                {
                    "id": batch["id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "token_ids": to_binary(
                        np.concatenate(tokens), lengths_to_bounds(lengths)
                    ),
                }
            )

    df = documents.select(
        quoted_col(id_column).cast("bigint"), text_or_empty(text_column)
    )
    schema = "id bigint, piece int, start bigint, length bigint, token_ids binary"
    return (
        df.toDF("id", "text")
        .mapInArrow(tokenize_partition, schema)
        .withColumnRenamed("id", id_column)
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check that token ids follow merge ranks and only standard pre-tokenization precedes BPE."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or config["normalizer"]
    ):
        return False
    unsupported = [
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    for token in config["added_tokens"]:
        unsupported += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            not token["special"],
        ]
    if any(unsupported):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(merged_ids)
