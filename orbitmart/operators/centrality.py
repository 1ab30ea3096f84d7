"""PageRank on an undirected, weighted graph."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitmart.operators.joins import splittable
from orbitmart.session import checkpoint, get_shuffle_partitions

# Broadcast the scores for up to this many nodes (about 32 MB) to avoid shuffling the edges.
MAX_BROADCAST_NODES = 500_000
_MIN_NODES_PER_TASK = 2_000
_STEPS_PER_CHECKPOINT = 4


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return each ``node`` of the edges ``a``-``b`` with its total edge ``weight`` and ``score``.

    Scores average 1 and each is within the relative ``tolerance`` of the exact solution. This
    holds once no node's residual exceeds ``tolerance * (1 - damping)``, because the inverse of
    the system matrix has no negative entries.
    """
    directed_edges = checkpoint(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, other)", "weight")
    )
    nodes = checkpoint(
        directed_edges.groupBy("node").agg(F.sum("weight").alias("weight"))
    )
    node_count, mean_weight = nodes.agg(F.count("*"), F.avg("weight")).first()
    initial_score = f"{1 - damping}D + {damping}D * weight / {mean_weight or 1}D"
    state = nodes.selectExpr(
        "node",
        "weight AS total",
        f"{initial_score} AS score",
        f"{initial_score} AS old",
    )

    # Zero-weight self-loops propagate each node's own state, so an iteration reads it only once.
    directed_edges = directed_edges.unionByName(
        nodes.selectExpr("node", "node AS other", "0 AS weight")
    )
    apply_join_hint = splittable
    if node_count <= broadcast_nodes:
        # A node's degree is bounded by the node count, so it is safe to partition by node.
        num_partitions = min(
            get_shuffle_partitions(directed_edges),
            1 + node_count // _MIN_NODES_PER_TASK,
        )
        directed_edges = directed_edges.repartition(num_partitions, "other").persist()
        apply_join_hint = F.broadcast
    try:
        while True:
            for _ in range(_STEPS_PER_CHECKPOINT):
                state = _update_scores(
                    directed_edges.join(apply_join_hint(state), "node"), damping
                )
            state = checkpoint(state)
            if state.where(
                f"abs(pulled - old) > {tolerance * (1 - damping)}D"
            ).isEmpty():
                return state.selectExpr("node", "total AS weight", "pulled AS score")
    finally:
        directed_edges.unpersist()


def _update_scores(scored_edges: DataFrame, damping: float) -> DataFrame:
    """Run one PageRank iteration with momentum, extrapolating from the score two iterations back.

    An undirected graph has a real spectrum, for which this momentum halves the iteration count.
    """
    momentum = 2 / (1 + math.sqrt(1 - damping**2))
    return (
        scored_edges.groupBy(F.expr("other AS node"))
        .agg(
            F.expr("sum(weight) AS total"),
            F.expr(
                f"{1 - damping}D + {damping}D * sum(score * weight / total) AS pulled"
            ),
            F.expr("max(if(node = other, score, NULL)) AS old"),
            F.expr("max(if(node = other, old, NULL)) AS older"),
        )
        .selectExpr("*", f"older + {momentum}D * (pulled - older) AS score")
    )
