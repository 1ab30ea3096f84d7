"""Latent Dirichlet allocation using online variational Bayes (Hoffman, Blei and Bach, 2010).

Results match MLlib's ``LDA`` with a subsampling rate of 1, a learning offset of 1 and fixed
priors. MLlib processes one document at a time, with vectors so short that call overhead dominates
the arithmetic. Here each task vectorizes the updates across thousands of documents.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitmart.models.draws import sample_gamma

_LEARNING_DECAY = 0.51
_TOLERANCE = 1e-3
_EPSILON = 1e-100
# MLlib initializes topic inference from this seed, regardless of the training seed.
_INFERENCE_SEED = 1_421_925_485
# Approximate limit on the matrix cells (words times topics) that a task processes at once.
_MAX_BATCH_CELLS = 1 << 22
_DIGAMMA_SERIES = (
    -1 / 12,
    1 / 120,
    -1 / 252,
    1 / 240,
    -1 / 132,
    691 / 32760,
    -1 / 12,
    3617 / 8160,
)


def fit_topics(
    documents: DataFrame, words: int, topics: int, steps: int, seed: int
) -> np.ndarray:
    """Fit LDA and return the topic-word weights for a vocabulary of size ``words``.

    ``documents`` holds checkpointed bag-of-words vectors in ``indices`` and ``values``. Each step
    samples documents with replacement at a fraction of 1 and aggregates their expected topic counts
    by word. Only those aggregates are collected to the driver.
    """
    sc = documents.sparkSession.sparkContext
    indexed_df = documents.selectExpr(
        "indices",
        "values",
        "spark_partition_id() AS part",
        "monotonically_increasing_id() AS row",
    )
    rng = sc._jvm.java.util.Random(seed)
    weights = sample_gamma(rng.nextLong(), topics * words).reshape(topics, words)
    iteration = 0
    for _ in range(steps):
        sampled_df = indexed_df.sample(True, 1.0, rng.nextLong()).coalesce(
            sc.defaultParallelism
        )
        if sampled_df.isEmpty():
            continue
        counts = _expected_counts(
            sampled_df, _exp_expected_log_beta(weights), rng.nextLong()
        )
        iteration += 1
        if counts.any():
            learning_rate = (1 + iteration) ** -_LEARNING_DECAY
            weights = (1 - learning_rate) * weights + learning_rate * (
                counts + 1 / topics
            )
    return weights


def infer_topic_distributions(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return each document's ``id`` and topic distribution (``mix``).

    Each distribution sums to 1 and is uniform for an empty document.
    """
    sc = documents.sparkSession.sparkContext
    shared = sc.broadcast(_exp_expected_log_beta(weights))
    initial_gamma = sample_gamma(_INFERENCE_SEED, len(weights))

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, len(initial_gamma)):
            distributions = _infer_topic_weights(
                batch, shared.value, np.tile(initial_gamma, (len(batch), 1))
            )
            distributions /= distributions.sum(axis=1, keepdims=True)
            offsets = np.arange(
                0, distributions.size + 1, len(initial_gamma), dtype=np.int32
            )
            column = pa.ListArray.from_arrays(offsets, distributions.ravel())
            yield batch.select(["id"]).append_column("mix", column)

    schema = documents.select(
        "id", F.lit(None).cast("array<double>").alias("mix")
    ).schema
    return documents.coalesce(sc.defaultParallelism).mapInArrow(infer, schema)


def _expected_counts(
    sampled_df: DataFrame, exp_elog_beta: np.ndarray, seed: int
) -> np.ndarray:
    """Compute the expected count of each word per topic in the sampled documents."""
    shared = sampled_df.sparkSession.sparkContext.broadcast(exp_elog_beta)
    names = [f"topic_{i}" for i in range(exp_elog_beta.shape[1])]
    schema = ", ".join(["word bigint", *(f"{name} double" for name in names)])
    partial_df = sampled_df.mapInArrow(
        partial(_partial_expected_counts, shared=shared, names=names, seed=seed), schema
    )
    words, *sums = partial_df.groupBy("word").sum(*names).toArrow().columns
    shared.destroy()
    counts = np.zeros(exp_elog_beta.T.shape)
    counts[:, words.to_numpy()] = [column.to_numpy() for column in sums]
    return counts


def _partial_expected_counts(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, names: list[str], seed: int
) -> Iterator[pa.RecordBatch]:
    """Compute ``_expected_counts`` for one partition, deduplicating samples before inference."""
    exp_elog_beta = shared.value
    sums = np.zeros(exp_elog_beta.T.shape)
    for sampled in _split_batches(batches, len(names)):
        _, first_indices, sample_counts = np.unique(
            sampled["row"].to_numpy(), return_index=True, return_counts=True
        )
        batch = sampled.take(first_indices)
        partitions, inverse = np.unique(batch["part"].to_numpy(), return_inverse=True)
        initial_gamma = np.array(
            [sample_gamma(seed + part, len(names)) for part in partitions.tolist()]
        )
        lengths, words, counts = _flatten_bags(batch)
        exp_elog_theta = _exp_digamma(
            _infer_topic_weights(batch, exp_elog_beta, initial_gamma[inverse])
        ).repeat(lengths, axis=0)
        phi_norm = (
            np.einsum("wt,wt->w", exp_elog_beta[words], exp_elog_theta) + _EPSILON
        )
        scale = counts * sample_counts.repeat(lengths) / phi_norm
        for topic_sums, topic_weights in zip(sums, exp_elog_theta.T):
            topic_sums += np.bincount(words, topic_weights * scale, len(exp_elog_beta))
    observed_words = np.flatnonzero(sums.any(axis=0))
    yield pa.record_batch(
        [observed_words, *(sums * exp_elog_beta.T)[:, observed_words]], ["word", *names]
    )


def _infer_topic_weights(
    batch: pa.RecordBatch, exp_elog_beta: np.ndarray, initial_gamma: np.ndarray
) -> np.ndarray:
    """Update each document's topic weights (gamma) from ``initial_gamma`` until convergence."""
    rows, buckets = _bucket_by_length(batch, exp_elog_beta)
    final_gamma = np.empty_like(initial_gamma)
    topics = initial_gamma.shape[1]
    gamma, active = initial_gamma[rows], np.ones(len(rows), bool)
    while buckets:
        ends = np.cumsum([len(counts) for _, counts in buckets]).tolist()
        spans = [slice(*span) for span in zip([0, *ends], ends)]
        # Removing converged documents copies the rest, so defer it until enough have converged.
        while np.count_nonzero(active) > 0.75 * len(rows):
            updated = _exp_digamma(gamma)
            for span, (weights, counts) in zip(spans, buckets):
                scale = counts / (
                    (weights @ updated[span, :, None])[:, :, 0] + _EPSILON
                )
                updated[span] *= (scale[:, None] @ weights)[:, 0]
            updated += 1 / topics
            changed = np.einsum("bt->b", np.abs(updated - gamma)) > _TOLERANCE * topics
            converged = np.flatnonzero(active & ~changed)
            final_gamma[rows[converged]] = updated[converged]
            gamma, active = updated, active & changed
        masks_and_buckets = zip((active[span] for span in spans), buckets)
        buckets = [
            (weights[mask], counts[mask])
            for mask, (weights, counts) in masks_and_buckets
            if mask.any()
        ]
        rows, gamma, active = rows[active], gamma[active], active[active]
    return final_gamma


def _bucket_by_length(
    batch: pa.RecordBatch, exp_elog_beta: np.ndarray
) -> tuple[np.ndarray, list[tuple]]:
    """Group documents into buckets of similar length, shortest first.

    Returns the row indices in bucket order, and each bucket's padded word-topic weights and counts.
    """
    lengths, words, counts = _flatten_bags(batch)
    offsets = np.cumsum(lengths) - lengths
    words = np.append(words, 0)
    counts = np.append(counts, 0)
    bucket_ids = np.ceil(2 * np.log2(np.maximum(lengths, 4)))
    buckets = []
    for bucket_id in np.unique(bucket_ids):
        mask = bucket_ids == bucket_id
        positions = np.arange(lengths[mask].max())
        indices = np.where(
            positions < lengths[mask, None], offsets[mask, None] + positions, -1
        )
        buckets.append((exp_elog_beta[words[indices]], counts[indices]))
    return bucket_ids.argsort(kind="stable"), buckets


def _split_batches(
    batches: Iterator[pa.RecordBatch], topics: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most about ``_MAX_BATCH_CELLS`` cells, accounting for document length."""
    for batch in batches:
        cells = np.cumsum(batch["indices"].value_lengths().to_numpy() + 1) * topics
        _, offsets, sizes = np.unique(
            cells // _MAX_BATCH_CELLS, return_index=True, return_counts=True
        )
        yield from map(batch.slice, offsets, sizes)


def _flatten_bags(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return the bag-of-words vectors' lengths, flattened word indices and flattened counts."""
    words, counts = batch["indices"], batch["values"]
    return [
        col.to_numpy()
        for col in (words.value_lengths(), words.flatten(), counts.flatten())
    ]


def _exp_expected_log_beta(weights: np.ndarray) -> np.ndarray:
    """Return ``exp(E[log beta])``, the geometric mean word probability, by word and topic."""
    exp_elog_beta = _exp_digamma(weights) / _exp_digamma(
        weights.sum(axis=1, keepdims=True)
    )
    return np.ascontiguousarray(exp_elog_beta.T)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute ``exp(digamma(x))`` by asymptotic series, after shifting positive ``x`` above 5."""
    x, exponent, term = x.copy(), np.zeros_like(x), np.empty_like(x)
    for _ in range(5):
        step = (x <= 5).astype(float)
        exponent -= np.divide(step, x, out=term)
        x += step
    inverse = np.reciprocal(x, out=term)
    square = inverse * inverse
    series = np.zeros_like(x)
    for coefficient in reversed(_DIGAMMA_SERIES):
        series += coefficient
        series *= square
    return x * np.exp(exponent + series - 0.5 * inverse)
