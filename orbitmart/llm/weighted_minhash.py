"""TF-IDF shingle vectors, weighted MinHash signatures and weighted Jaccard similarity."""

from dataclasses import dataclass

import numpy as np

from orbitmart.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    segment_ids,
    run_bounds,
    sort_hashes,
    window_hashes,
)
from orbitmart.llm.words import sequence_hashes, split_words, window_starts

# Number of shingles sampled at a time, so that the random variates fit in the CPU cache.
_SHINGLE_CHUNK_SIZE = 128


@dataclass(frozen=True)
class Shingles:
    """Occurrence counts of distinct (shingle hash, text index) pairs, sorted by hash, then text."""

    hashes: np.ndarray
    texts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[str], width: int) -> "Shingles":
        """Count all shingles of ``width`` words. A shorter text with any words is one shingle."""
        words = split_words(texts)
        starts, n_shingles = window_starts(words.bounds, width)
        short_ids = np.flatnonzero((n_shingles == 0) & (words.counts > 0))
        short_texts = split_words([texts[i] for i in short_ids])
        hashes = np.append(
            window_hashes(words.hashes, width)[starts],
            sequence_hashes(short_texts.hashes, short_texts.bounds),
        )
        hashes, order = sort_hashes(hashes)
        text_ids = np.append(segment_ids(n_shingles), short_ids)[order]
        bounds = run_bounds(hashes, text_ids)
        return cls(hashes[bounds[:-1]], text_ids[bounds[:-1]], np.diff(bounds))


def tf_idf(
    counts: np.ndarray, doc_freqs: np.ndarray, n_texts: int, smoothing: float
) -> np.ndarray:
    """Return sublinear term frequency times smoothed inverse document frequency (at least 1)."""
    prior = 1 + smoothing * n_texts
    idf = 1 + np.log((prior + n_texts) / (prior + doc_freqs))
    return ((1 + np.log(counts)) * idf).astype(np.float32)


def minhash_signature(
    hashes: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute a vector's signature hashes by improved consistent weighted sampling (Ioffe, 2010).

    Two vectors collide on a sample with probability equal to their weighted Jaccard similarity.
    Random variates are derived from each shingle's hash, so no vocabulary state is stored.
    """
    multipliers = mix64(np.arange(1, 5 * n_samples + 1)).reshape(5, n_samples, 1) | 1
    min_keys = np.full(n_samples, np.inf)
    samples = np.zeros(n_samples, np.uint64)
    rows = np.arange(n_samples)
    for start in range(0, len(hashes), _SHINGLE_CHUNK_SIZE):
        chunk = slice(start, start + _SHINGLE_CHUNK_SIZE)
        uniform = (
            ((hashes[chunk] * multipliers) >> 41).astype(np.int32).astype(np.float32)
        )
        uniform += 0.5
        uniform *= 2.0**-23
        step = -np.log(uniform[0] * uniform[1])
        scale = -np.log(uniform[2] * uniform[3])
        shift = uniform[4]
        level = np.floor(np.log(weights[chunk]) / step + shift)
        keys = np.log(scale) - step * (level - shift + 1)

        argmin = keys.argmin(axis=1)
        candidates = (
            hashes[chunk][argmin]
            + level[rows, argmin].astype(np.int64).view(np.uint64) * GOLDEN_RATIO_64
        )
        samples = np.where(keys[rows, argmin] < min_keys, candidates, samples)
        min_keys = np.minimum(keys[rows, argmin], min_keys)
    return samples


def band_hashes(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each of a signature's ``n_bands`` equal LSH bands. Different bands never match."""
    return (
        mix64(signature + mix64(np.arange(len(signature))))
        .reshape(n_bands, -1)
        .sum(axis=1)
    )


def weighted_intersections(
    hashes: np.ndarray,
    weights: np.ndarray,
    other_hashes: np.ndarray,
    other_weights: np.ndarray,
    other_starts: np.ndarray,
) -> np.ndarray:
    """Sum the element-wise minimum weights of one sorted vector and each concatenated vector."""
    indices = np.minimum(np.searchsorted(hashes, other_hashes), len(hashes) - 1)
    min_weights = np.minimum(weights[indices], other_weights) * (
        hashes[indices] == other_hashes
    )
    return np.add.reduceat(min_weights, other_starts, dtype=np.float64)


def meets_jaccard_threshold(
    threshold: float, intersection, total, other_total
) -> np.ndarray:
    """Check for weighted Jaccard similarity >= ``threshold``, given intersections and weight sums."""
    return intersection >= threshold * (total + other_total - intersection) * (
        1 - 1e-12
    )
