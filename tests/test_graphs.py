"""Tests of the graph operators against brute-force reference implementations."""

import random

import numpy as np
import pytest

from orbitmart.operators.centrality import page_rank
from orbitmart.operators.components import connected_components
from orbitmart.queries.search import keyword_rank
from orbitmart.queries.star import related_event_groups
from tests.support import assert_rows_equal, select


def reference_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in component_by_node.values()}


def assert_exact_ranks(ranks_df, edges):
    nodes = sorted({node for a, b, _ in edges for node in (a, b)})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        adjacency[nodes.index(a), nodes.index(b)] += weight
    adjacency += adjacency.T
    weighted_degrees = adjacency.sum(axis=0)
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / weighted_degrees
    expected_scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15))
    actual = sorted(ranks_df.collect())
    assert [row[:2] for row in actual] == list(zip(nodes, weighted_degrees))
    assert [row.score for row in actual] == pytest.approx(expected_scores, rel=1e-3)


def test_connected_components_on_long_chain_star_and_random_graph(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(-2500, 500)]
    edges += [(1000, node) for node in range(1001, 1200)]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    actual = {}
    edges_df = spark.createDataFrame(edges + edges[:9], "a int, b int")
    for node, component in connected_components(edges_df).collect():
        actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, reference_connected_components(edges))
    )


def test_events_are_grouped_by_shared_request_or_description(spark, awkward_folder):
    edges_sql = """
        SELECT a.id, b.id FROM stored_events a, stored_events b
        WHERE a.id = b.id OR a.request_id = b.request_id
            OR (a.description = b.description AND trim(a.description, ' ') <> '')"""
    groups = reference_connected_components(select(awkward_folder, edges_sql))
    assert len(groups) > 10
    assert_rows_equal(
        related_event_groups(spark, awkward_folder),
        [(event_id, min(group), len(group)) for group in groups for event_id in group],
    )


@pytest.mark.parametrize("broadcast_nodes", [0, 1000])
def test_page_rank_on_skewed_bipartite_graph(spark, broadcast_nodes):
    edges = [(0, leaf, leaf**3) for leaf in range(1, 200)]
    edges += [(node, node + 1, 1) for node in range(199, 230)] + [(500, 501, 1)]
    edges_df = spark.createDataFrame(edges, "a int, b int, weight bigint")
    assert_exact_ranks(page_rank(edges_df, broadcast_nodes=broadcast_nodes), edges)


def test_keyword_rank_matches_page_rank_of_token_adjacency_graph(spark, awkward_folder):
    edges_sql = """
        SELECT a.token, b.token, 1 FROM event_tokens a JOIN event_tokens b USING (id)
        WHERE b.place = a.place + 1 AND a.token <> b.token"""
    assert_exact_ranks(
        keyword_rank(spark, awkward_folder), select(awkward_folder, edges_sql)
    )
