"""Random initialization that matches MLlib's for a given seed, so both find the same topics."""

import math
from collections.abc import Iterator

import numpy as np

_GAMMA_SHAPE = 100


def sample_gamma(seed: int, n_samples: int) -> np.ndarray:
    """Sample gamma variates with mean 1 and standard deviation 0.1 (Marsaglia and Tsang, 2000)."""
    uniforms = _iter_uniforms(seed)
    normals = _iter_normals(uniforms)
    scale = _GAMMA_SHAPE - 1 / 3
    accepted = []
    while len(accepted) < n_samples:
        normal = next(normals)
        cube = (1 + normal / math.sqrt(9 * scale)) ** 3
        if math.log(next(uniforms)) < normal**2 / 2 + scale * (
            1 - cube + math.log(cube)
        ):
            accepted.append(scale * cube / _GAMMA_SHAPE)
    return np.array(accepted)


def _iter_uniforms(seed: int) -> Iterator[float]:
    rng = np.random.RandomState(divmod(seed % 2**64, 2**32))
    while True:
        high, low = (rng.randint(2**32, size=(256, 2), dtype=np.uint32) >> 6).T
        yield from (high / 2**26 + low / 2.0**52).tolist()


def _iter_normals(uniforms: Iterator[float]) -> Iterator[float]:
    while True:
        angle = math.tau * next(uniforms)
        radius = math.sqrt(-2 * math.log(next(uniforms)))
        yield radius * math.cos(angle)
        yield radius * math.sin(angle)
