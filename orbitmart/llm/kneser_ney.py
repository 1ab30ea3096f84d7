"""Interpolated modified Kneser-Ney models (Chen and Goodman, 1998) over integer symbols.

The highest-order n-grams are counted from the sequences, and each lower order is derived from the
one above in a single shuffle. N-grams are sharded by their own hash to avoid skew from frequent
contexts, and nothing is pruned. An n-gram's row holds its count and its statistics as a context:
the total count of its continuations, the part of that total from repeated continuations, and how
many occur exactly twice and more than twice. Below the highest order, an n-gram's count is its
number of distinct predecessors.

A sequence consists of ``order - 1`` start symbols, its own symbols, and a reserved end symbol.
Several models can be counted at once by encoding symbols as ``symbol * n_models + model``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitmart.llm.arrays import window_hashes
from orbitmart.llm.frames import checkpoint_to_storage
from orbitmart.llm.hash_arrays import ShardedHashTable, symbol_hashes
from orbitmart.llm.tallies import MESSAGE_SCHEMA, Tally, reduce_by_shard

START_SYMBOL = 0

# Discounts for counts of 0, 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# Maps record batches to pairs of a symbol array and the positions of the symbols to predict.
SequenceEncoder = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]
]


@dataclass(frozen=True)
class KneserNeyModel:
    """A handle to stored models that is small enough to serialize with every task."""

    tables: list[ShardedHashTable]
    discounts: np.ndarray
    empty_contexts: np.ndarray

    @property
    def order(self) -> int:
        return len(self.tables)

    def keys(self, symbols: np.ndarray, targets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per table, the hashes of the n-grams that end at a target or form its context."""
        hashes = symbol_hashes(symbols)
        ends = np.flatnonzero(_target_context_mask(symbols, targets))
        for n in range(1, self.order + 1):
            yield window_hashes(hashes, n)[
                (ends if n < self.order else targets) - (n - 1)
            ]

    def probabilities(
        self, symbols: np.ndarray, targets: np.ndarray, vocab_size: int, model: int = 0
    ) -> np.ndarray:
        """Return the probability of each target symbol given the preceding ``order - 1`` symbols.

        Unigrams are interpolated with a uniform distribution over ``vocab_size`` symbols.
        """
        target_indices = np.cumsum(_target_context_mask(symbols, targets))[targets] - 1
        discounts = self.discounts[model]
        probabilities = np.full(len(targets), 1 / vocab_size)
        backoff_mass, totals = _backoff_mass(self.empty_contexts[model], discounts[0])
        for n, keys in enumerate(self.keys(symbols, targets), start=1):
            if n == self.order:
                target_indices = slice(None)
            rows, row_indices = self.tables[n - 1].look_up(keys)
            discounted_counts = rows[:, 0] - discounts[n - 1].take(
                rows[:, 0], mode="clip"
            )
            probabilities *= backoff_mass
            probabilities += discounted_counts.take(row_indices[target_indices])
            probabilities /= totals
            if n < self.order:
                context_indices = row_indices.take(target_indices - 1)
                weights = _backoff_mass(rows.T[1:5], discounts[n])
                backoff_mass, totals = (
                    column.take(context_indices) for column in weights
                )
        return probabilities


def fit_kneser_ney(
    df: DataFrame,
    encoder: SequenceEncoder,
    order: int,
    n_shards: int,
    folder: str,
    n_models: int = 1,
) -> KneserNeyModel:
    """Estimate models from the n-grams that end at the targets, and store them in ``folder``."""
    if order < 1:
        raise ValueError("The order of a model is at least 1.")
    tables = [
        ShardedHashTable(f"{folder}/order-{n}", n_shards, width, repetitive=n == 1)
        for n, width in enumerate([6] * (order - 1) + [2], start=1)
    ]

    def emit_highest_order(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for symbols, targets in encoder(batches):
            keys = [symbols[targets - lag] for lag in reversed(range(order))]
            yield Tally(keys, [np.ones(len(targets), bool)]).messages(tables[-1])

    messages_df = df.mapInArrow(emit_highest_order, MESSAGE_SCHEMA)
    for n in range(order, 0, -1):
        finalize_shard = partial(
            _store_and_emit_lower_order, tables=tables, n_models=n_models
        )
        messages_df = reduce_by_shard(messages_df, tables[n - 1], n, finalize_shard)
    checkpoint_to_storage(messages_df)

    count_stats = _collect_count_stats(df.sparkSession, tables, n_models)
    discounts = [
        [_estimate_discounts(*counts[1:5]) for counts in model_stats]
        for model_stats in count_stats
    ]
    total, n1, n2 = count_stats[:, 0, :3].T
    empty_contexts = np.column_stack(
        [total, total - n1, n2, count_stats[:, 0, 3:].sum(axis=1)]
    )
    return KneserNeyModel(tables, np.array(discounts), empty_contexts)


def _store_and_emit_lower_order(
    shard: int,
    tally: Tally,
    hashes: np.ndarray,
    tables: list[ShardedHashTable],
    n_models: int,
) -> Iterator[pa.RecordBatch]:
    """Write a shard's n-grams and emit partial counts for their suffixes and contexts."""
    n = len(tally.keys)
    tables[n - 1].write(shard, hashes, [*tally.counts, tally.keys[-1] % n_models])
    if n == 1:
        return
    counts = tally.counts[0]
    zeros = np.zeros(len(hashes), bool)
    suffix_totals, context_totals = zeros, counts
    if n == len(tables):
        # Each occurrence of a suffix is the context of the next symbol, so its total can go in the
        # suffix record. Only the few n-grams that repeat or start a sequence need a second record.
        suffix_totals = counts
        context_totals = counts * (tally.keys[-2] // n_models == START_SYMBOL)
    repeated_counts = counts * (counts > 1)
    suffixes = Tally(tally.keys[1:], [counts > 0, suffix_totals, zeros, zeros, zeros])
    yield suffixes.messages(tables[n - 2])
    contexts = Tally(
        tally.keys[:-1],
        [zeros, context_totals, repeated_counts, counts == 2, counts > 2],
    )
    yield contexts.where(context_totals + repeated_counts > 0).messages(tables[n - 2])


def _target_context_mask(symbols: np.ndarray, targets: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(symbols), bool)
    mask[targets] = mask[targets - 1] = True
    return mask


def _backoff_mass(context_stats: np.ndarray, discounts: np.ndarray) -> list[np.ndarray]:
    """Return the numerator and denominator of each context's backoff weight (1 if unseen)."""
    total, repeated_total, n2, n3_plus = context_stats
    mass = (
        discounts[1] * (total - repeated_total)
        + discounts[2] * n2
        + discounts[3] * n3_plus
    )
    return [mass + (total == 0), np.maximum(total, 1)]


def _collect_count_stats(
    spark: SparkSession, tables: list[ShardedHashTable], n_models: int
) -> np.ndarray:
    """Return, per model and order, the total count and the counts of counts 1, 2, 3, 4 and 5+."""

    def read_shard_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for level, table in enumerate(tables):
                rows, n_ngrams = table.tally(shard)
                columns = [rows[:, -1], np.full(len(rows), level), rows[:, 0], n_ngrams]
                yield pa.record_batch(
                    columns, names=["model", "level", "count", "ngrams"]
                )

    stats_df = (
        spark.range(tables[0].shards)
        .mapInArrow(
            read_shard_counts, "model bigint, level bigint, count bigint, ngrams bigint"
        )
        .where("count > 0")
        .groupBy("model", "level", F.least("count", F.lit(5)))
        .agg(F.sum("ngrams"), F.sum(F.col("count") * F.col("ngrams")))
    )
    count_stats = np.zeros((n_models, len(tables), 6), np.int64)
    for model, level, count, n_ngrams, total in stats_df.collect():
        count_stats[model, level, count] = n_ngrams
        count_stats[model, level, 0] += total
    return count_stats


def _estimate_discounts(*counts_of_counts: int) -> tuple[float, ...]:
    """Estimate discounts in closed form from the numbers of n-grams with counts of 1 to 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    n1, n2 = counts_of_counts[:2]
    ratio = n1 / (n1 + 2 * n2)
    discounts = [
        count
        - (count + 1) * ratio * counts_of_counts[count] / counts_of_counts[count - 1]
        for count in (1, 2, 3)
    ]
    return (0.0, *discounts) if min(discounts) > 0 else FALLBACK_DISCOUNTS
