"""Score documents with a word n-gram model that is trained on a whole corpus."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitmart.llm.arrays import lengths_to_bounds, factorize, segment_ids
from orbitmart.llm.blocks import Blocks, PrefetchedLookup
from orbitmart.llm.frames import (
    resolve_model_folder,
    configure_arrow_batch_size,
    checkpoint_to_storage,
    text_or_empty,
    map_text_batches,
)
from orbitmart.llm.hash_arrays import ShardedHashTable, row_hashes
from orbitmart.llm.kneser_ney import START_SYMBOL, KneserNeyModel, fit_kneser_ney
from orbitmart.llm.tallies import MESSAGE_SCHEMA, Tally, reduce_by_shard
from orbitmart.llm.words import between_ascii_spaces, split_words, strings

SHARD_BYTES = 6 << 20
MAX_MAPPED_BYTES = 8 << 30

# Hash of the end-of-text token.
_END_HASH = 0
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"


@dataclass(frozen=True)
class WordModel:
    """A vocabulary of token IDs and counts, and a Kneser-Ney model over those IDs.

    Tokenization splits on ASCII whitespace, lowercases A-Z and appends an end-of-text token.
    """

    vocabulary: ShardedHashTable
    ngrams: KneserNeyModel
    n_tokens: int
    n_distinct: int

    @property
    def most_bytes(self) -> int:
        """Upper bound on the size of the arrays, assuming every multi-word n-gram is unique."""
        return 32 * self.n_distinct + 8 * self.n_tokens * (self.ngrams.order - 1)

    def score(self, texts: list[str]) -> dict[str, np.ndarray]:
        """Compute the columns that ``score_documents`` adds."""
        token_hashes, lengths = _hash_tokens(texts)
        entries, inverse = self.vocabulary.look_up(row_hashes([token_hashes]))
        vocab_size = self.n_distinct + 1
        counts = entries[:, 1]
        sequence = _pad_sequences(entries[:, 0][inverse], lengths, self.ngrams.order)
        starts = lengths_to_bounds(lengths)[:-1]
        n_known, base_score, score = (
            np.add.reduceat(values, starts, dtype=np.float64)
            for values in (
                (counts > 0)[inverse],
                np.log10((counts + 1) / (self.n_tokens + vocab_size))[inverse],
                np.log10(self.ngrams.probabilities(*sequence, vocab_size)),
            )
        )
        return {
            "n_tokens": lengths,
            "n_known": n_known.astype(np.int64),
            "base_score": base_score,
            "score": score,
            "perplexity": 10 ** (-score / lengths),
        }


def train_word_model(
    documents: DataFrame,
    order: int = 3,
    text_column: str = "text",
    folder: str | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> WordModel:
    """Count all n-grams in the corpus without pruning and store them for workers to memory-map.

    The arrays are written to a new ``folder``, by default under the checkpoint folder, with one
    shard per ``shard_bytes`` of text. A null or empty text yields only the end-of-text token, and
    duplicate rows are each counted. A model trained on no rows gives every token probability 1.
    """
    spark = documents.sparkSession
    configure_arrow_batch_size(spark)
    folder = resolve_model_folder(spark, folder)
    texts = documents.select(text_or_empty(text_column).alias("text"))
    (total_bytes,) = texts.selectExpr("nvl(sum(octet_length(text) + 1L), 1)").first()
    n_shards = math.ceil(total_bytes / shard_bytes)
    vocabulary = ShardedHashTable(
        f"{folder}/vocabulary", n_shards, 2, fingerprint_bits=64, repetitive=True
    )
    n_tokens, n_distinct = _build_vocabulary(texts, vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]):
        return (
            _encode_texts(strings(batch["text"]), vocabulary, order)
            for batch in batches
        )

    ngrams = fit_kneser_ney(texts, encode_batches, order, n_shards, folder)
    return WordModel(vocabulary, ngrams, n_tokens, n_distinct)


def score_documents(
    documents: DataFrame,
    model: WordModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    mapped_bytes: int = MAX_MAPPED_BYTES,
) -> DataFrame:
    """Add each document's total log10 probability (``score``) and its ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score`` (log10 probability
    under an add-one smoothed unigram model). A null or empty text yields only the end-of-text token.

    A model of at most ``mapped_bytes`` fits in a machine's page cache, so every worker memory-maps
    all of it and no shuffle is needed. For a larger model, n-grams are shuffled to workers that
    each memory-map one shard. Both strategies produce the same scores.
    """
    if model.most_bytes <= mapped_bytes:
        return map_text_batches(documents, text_column, model.score, _SCORE_SCHEMA)

    def get_word_keys(rows: pa.Table):
        return [row_hashes([_hash_tokens(strings(rows["text"]))[0]])]

    def get_ngram_keys(rows: pa.Table, responses: pa.Table):
        vocabulary = PrefetchedLookup(model.vocabulary, responses)
        order = model.ngrams.order
        return model.ngrams.keys(
            *_encode_texts(strings(rows["text"]), vocabulary, order)
        )

    def score_block(rows: pa.Table, responses: pa.Table) -> dict:
        tables = [
            PrefetchedLookup(table, responses)
            for table in (model.vocabulary, *model.ngrams.tables)
        ]
        local_model = replace(
            model, vocabulary=tables[0], ngrams=replace(model.ngrams, tables=tables[1:])
        )
        return {"text": rows["text"], **local_model.score(strings(rows["text"]))}

    blocks = Blocks.of(documents, id_column, text_column)
    words = blocks.look_up(get_word_keys, [model.vocabulary], side=None)
    ngrams = blocks.look_up(get_ngram_keys, model.ngrams.tables, side=words)
    return blocks.rewrite(
        score_block, f"text string, {_SCORE_SCHEMA}", words.union(ngrams), F.col("text")
    )


def _encode_texts(
    texts: list[str], vocabulary: ShardedHashTable | PrefetchedLookup, order: int
):
    token_hashes, lengths = _hash_tokens(texts)
    entries, inverse = vocabulary.look_up(row_hashes([token_hashes]))
    return _pad_sequences(entries[:, 0][inverse], lengths, order)


def _hash_tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes and the token count of each text."""
    words = split_words(texts, between_ascii_spaces)
    return (
        np.insert(words.hashes.view(np.int64), words.bounds[1:], _END_HASH),
        words.counts + 1,
    )


def _pad_sequences(
    token_ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert token IDs (0 if unknown) to symbols and left-pad each text with start symbols.

    Returns the padded symbols and the positions of the tokens within them.
    """
    positions = np.arange(len(token_ids)) + (segment_ids(lengths) + 1) * (order - 1)
    dtype = np.int32 if token_ids.max() < 1 << 30 else np.int64
    symbols = np.full(len(token_ids) + len(lengths) * (order - 1), START_SYMBOL, dtype)
    symbols[positions] = token_ids + (START_SYMBOL + 1)
    return symbols, positions


def _build_vocabulary(
    texts: DataFrame, vocabulary: ShardedHashTable
) -> tuple[int, int]:
    """Store each token's ID and count. Frequent tokens get small IDs, which compress well."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_hashes, _ = _hash_tokens(strings(batch["text"]))
            first_idx, inverse = factorize(token_hashes)
            yield Tally([token_hashes[first_idx]], [np.bincount(inverse)]).messages(
                vocabulary
            )

    def write_shard(shard: int, word_counts: Tally, hashes: np.ndarray):
        sort_order = np.argsort(-word_counts.counts[0], kind="stable")
        token_ids = 1 + shard + vocabulary.shards * np.arange(len(sort_order))
        vocabulary.write(
            shard, hashes[sort_order], [token_ids, word_counts.counts[0][sort_order]]
        )
        return ()

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                entries, _ = vocabulary.tally(shard)
                yield pa.record_batch(
                    {"tokens": [entries[:, 1].sum()], "words": [len(entries)]}
                )

    checkpoint_to_storage(
        reduce_by_shard(
            texts.mapInArrow(count_tokens, MESSAGE_SCHEMA), vocabulary, 1, write_shard
        )
    )
    shard_ids = texts.sparkSession.range(vocabulary.shards)
    return tuple(
        shard_ids.mapInArrow(summarize_shards, "tokens bigint, words bigint")
        .groupBy()
        .sum()
        .first()
    )
