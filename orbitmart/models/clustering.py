"""Deterministic k-means clustering whose result is independent of partitioning."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitmart.operators.sampling import uniform_hash_sql
from orbitmart.session import checkpoint

_SEEDING_ROUNDS = 4
_OVERSAMPLING = 10
_NUM_RESTARTS = 24
_SEEDING_STEPS = 40


def k_means(
    rows: DataFrame,
    features: Sequence[str],
    k: int,
    order_by: str,
    tolerance: float = 0.002,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``cluster`` label, ordered by each cluster's mean of feature ``order_by``.

    Runs Lloyd's algorithm on all rows, with one aggregation per iteration, until at most a
    ``tolerance`` fraction of rows would be reassigned. With fewer than ``k`` distinct points, each
    gets its own cluster. Features must not be null.
    """
    rows = checkpoint(rows)
    centers = _starting_centers(rows, features, k, seed)
    if not len(centers):
        return rows.withColumn("cluster", F.lit(0))

    prev_centers = None
    while True:
        nearest = _nearest_center_sql(features, centers)
        reassigned = (
            "true"
            if prev_centers is None
            else f"{nearest} != {_nearest_center_sql(features, prev_centers)}"
        )
        clusters = (
            rows.groupBy(F.expr(f"{nearest} AS cluster"))
            .agg(
                F.expr(
                    f"array({', '.join(f'avg({name})' for name in features)}) AS mean"
                ),
                F.expr(f"count_if({reassigned}) - {tolerance}D * count(*) AS excess"),
            )
            .collect()
        )
        means = [cluster.mean for cluster in sorted(clusters)]
        if (
            prev_centers is not None
            and sum(cluster.excess for cluster in clusters) <= 0
        ):
            break
        if len(means) < len(centers):
            farthest_first = F.expr(
                f"array_min({_squared_distances_sql(features, centers)})"
            ).desc()
            outliers_df = (
                rows.select(*features).distinct().orderBy(farthest_first, *features)
            )
            prev_centers = None
            centers = np.array([*means, *outliers_df.take(len(centers) - len(means))])
        else:
            prev_centers, centers = centers, np.array(means)

    # At this point, centers holds the means of the clusters assigned using prev_centers.
    labels = centers[:, features.index(order_by)].argsort(kind="stable").argsort()
    label_sql = f"array({', '.join(map(str, labels))})[{_nearest_center_sql(features, prev_centers)}]"
    return rows.withColumn("cluster", F.expr(label_sql))


def _squared_distances_sql(features: Sequence[str], centers: np.ndarray) -> str:
    """Build a SQL expression for the array of a row's squared distances to the centers."""
    distances = (
        " + ".join(
            f"pow({name} - ({value}D), 2)" for name, value in zip(features, center)
        )
        for center in centers.tolist()
    )
    return f"array({', '.join(distances)})"


def _nearest_center_sql(features: Sequence[str], centers: np.ndarray) -> str:
    distances = _squared_distances_sql(features, centers)
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def _starting_centers(
    rows: DataFrame, features: Sequence[str], k: int, seed: int
) -> np.ndarray:
    """Initialize centers with k-means|| (Bahmani et al., 2012), using hashes as random numbers.

    Each round samples a few candidates from all rows, weighted by squared distance to the existing
    candidates. The candidates are then clustered, each weighted by the number of rows nearest to it.
    """
    points_df = checkpoint(rows.groupBy(*features).count())
    candidates, sampling_weight = np.empty((0, len(features))), F.col("count")
    for round_index in range(_SEEDING_ROUNDS):
        priority = sampling_weight / -F.ln(
            F.expr(uniform_hash_sql(f"{seed}L", str(round_index), *features))
        )
        scored_df = points_df.select(priority.alias("_priority"), *features)
        sampled = scored_df.orderBy(F.desc("_priority"), *features).take(
            _OVERSAMPLING * k
        )
        candidates = np.array(
            [*candidates, *(row[1:] for row in sampled if row[0] > 0)]
        )
        if not len(candidates):
            return candidates
        sampling_weight = (
            F.col("count") * _nearest_center_column(features, candidates)["distance"]
        )

    assigned_df = points_df.select(
        _nearest_center_column(features, candidates)["place"].alias("place"), "count"
    )
    indices, weights = np.array(
        sorted(assigned_df.groupBy("place").sum("count").collect())
    ).T
    rng = np.random.default_rng(seed)
    k = min(k, len(indices))
    fits = (
        _fit_weighted(candidates[indices], weights, k, rng)
        for _ in range(_NUM_RESTARTS)
    )
    return min(fits, key=lambda fit: fit[0])[1]


def _nearest_center_column(features: Sequence[str], centers: np.ndarray) -> Column:
    """Return a struct column with the nearest center's index (``place``) and squared ``distance``.

    Uses a UDF to support more centers than a SQL expression could hold.
    """

    @F.arrow_udf("struct<place: bigint, distance: double>")
    def find_nearest(*columns: pa.Array) -> pa.Array:
        distances = sum(
            (col.to_numpy()[:, None] - coords) ** 2
            for col, coords in zip(columns, centers.T)
        )
        fields = [distances.argmin(axis=1), distances.min(axis=1)]
        return pa.StructArray.from_arrays(fields, ["place", "distance"])

    return find_nearest(*features)


def _fit_weighted(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once and return the sum of squared distances and the centers."""

    def squared_distances(centers: np.ndarray) -> np.ndarray:
        differences = points - centers[:, None]
        return np.einsum("cpf,cpf->cp", differences, differences)

    centers, sampling_weights = points[:0], weights
    for _ in range(k):
        centers = np.vstack(
            [centers, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centers).min(axis=0)
    for _ in range(_SEEDING_STEPS):
        membership = (
            squared_distances(centers).argmin(axis=0) == np.arange(k)[:, None]
        ) * weights
        cluster_weights = membership.sum(axis=1, keepdims=True)
        if not cluster_weights.all() or np.array_equal(
            means := membership @ points / cluster_weights, centers
        ):
            break
        centers = means
    return weights @ squared_distances(centers).min(axis=0), centers
