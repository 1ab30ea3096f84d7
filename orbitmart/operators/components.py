"""Connected components: groups of transitively linked rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitmart.operators.joins import salted_join, add_group_aggregates
from orbitmart.session import materialize


def group_linked_rows(df: DataFrame, match_keys: Sequence[Column]) -> DataFrame:
    """Return each row's ``id``, its group's minimum id as ``group_id``, and the ``group_size``.

    Two rows are linked if they share a non-null value for any of the ``match_keys``. To avoid a
    pairwise self-join, each value is represented by its minimum id, and only rows whose values
    have different representatives produce edges.
    """
    key_columns = [f"_value_{i}" for i in range(len(match_keys))]
    linked_df = df.select("id", *match_keys).toDF("id", *key_columns)
    for column in key_columns:
        with_leader_df = add_group_aggregates(
            linked_df, [column], [F.min("id").alias("_leader")], spread_by="id"
        )
        linked_df = materialize(
            with_leader_df.withColumn(column, F.col("_leader")).drop("_leader")
        )
    leaders = F.array_compact(F.array(*key_columns))
    linked_df = linked_df.select(
        "id",
        leaders.alias("leaders"),
        F.coalesce(F.array_min(leaders), "id").alias("node"),
    )

    labels = connected_components(
        linked_df.selectExpr("node AS a", "explode(leaders) AS b")
    )
    members = salted_join(linked_df.drop("leaders"), labels, ["node"], spread_by="id")
    members = materialize(members.selectExpr("id", "nvl(component, node) AS component"))
    aggregates = [F.min("id").alias("group_id"), F.count("*").alias("group_size")]
    return add_group_aggregates(
        members, ["component"], aggregates, spread_by="id"
    ).drop("component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` of the edges ``a``-``b`` with a node of its ``component``.

    Applies randomised contraction (Boegeholz, Brand and Todor, 2020) until no edges remain: every
    node merges into the member of its neighbourhood with the smallest hash. Each iteration removes
    a constant fraction of the nodes on average, even on a path graph. A node's edges are never
    collected in one task, so its degree can be arbitrarily large.
    """
    edges = _deduplicate_edges(edges)
    contractions = []
    while not edges.isEmpty():
        directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        node_hash, other_hash = (
            F.xxhash64(column, F.lit(len(contractions))) for column in ("node", "other")
        )
        min_hash_node = F.when(node_hash < other_hash, directed_edges.node).otherwise(
            directed_edges.other
        )
        leader = F.min_by(min_hash_node, F.least(node_hash, other_hash)).alias("leader")
        directed_edges = materialize(
            add_group_aggregates(directed_edges, ["node"], [leader], spread_by="other")
        )
        contractions.append(directed_edges.select("node", "leader").distinct())
        edges = _deduplicate_edges(
            directed_edges.groupBy(
                F.least("node", "other"), F.greatest("node", "other")
            ).agg(F.min("leader").alias("a"), F.max("leader").alias("b"))
        )

    labels = edges.toDF("node", "component")
    for contraction in reversed(contractions):
        labelled_df = salted_join(
            contraction, labels.toDF("leader", "component"), ["leader"], "node"
        )
        labels = labelled_df.selectExpr("node", "nvl(component, leader) AS component")
    return materialize(labels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    return materialize(canonical_edges.where("a != b").distinct())
