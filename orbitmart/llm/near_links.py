"""Verify LSH candidates without enumerating all pairs in a bucket.

Each vector is first compared with one *hub*, the most representative vector in any of its buckets.
Vectors that match take the hub as their label, which resolves a large near-duplicate cluster in
linear time. Only buckets that still have multiple labels are then split into tiles of bounded
size to compare the remaining candidates, so no edge between two clusters is missed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitmart.llm.arrays import lengths_to_bounds, from_binary, concat_ranges
from orbitmart.llm.frames import checkpoint_to_storage
from orbitmart.llm.weighted_minhash import (
    weighted_intersections,
    meets_jaccard_threshold,
)
from orbitmart.operators.components import connected_components
from orbitmart.operators.joins import salted_join, add_group_aggregates

# A vector stores only shingles shared with other texts; ``total`` is the weight of all shingles.
VECTOR_SCHEMA = (
    "node binary, total double, shared double, commonness double, n_shared bigint,"
    " bands array<bigint>, shingles binary, weights binary"
)
TILE_VECTORS = 128

# A vector with more shingles than this counts as multiple vectors when sizing tiles.
_SHINGLES_PER_VECTOR = 1024
_TILE_KEYS = ["bucket", "band", "row", "column"]


def with_components(
    nodes: DataFrame, vectors: DataFrame, threshold: float, tile_vectors: int
) -> DataFrame:
    """Add the connected ``component`` of each ``node``, using verified candidate pairs as edges.

    The graph contains only labels, and other nodes inherit their label's component. The number of
    contraction iterations therefore does not grow with the number of duplicates per hub.
    """
    labels = checkpoint_to_storage(_assign_hub_labels(vectors, threshold))
    hubs = labels.selectExpr("label AS node").distinct()
    hub_edges = labels.join(hubs, "node", "left_semi").toDF("a", "b")
    edges = checkpoint_to_storage(
        hub_edges.union(_find_tile_edges(vectors, labels, threshold, tile_vectors))
    )
    labelled = nodes.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    joined = salted_join(
        labelled,
        connected_components(edges).toDF("label", "component"),
        ["label"],
        "node",
    )
    return checkpoint_to_storage(
        joined.withColumn("component", F.coalesce("component", "label")).drop("label")
    )


def _find_tile_edges(
    vectors: DataFrame, labels: DataFrame, threshold: float, tile_vectors: int
) -> DataFrame:
    """Return edges ``a``-``b`` between the labels of similar candidates not connected by a hub."""
    members = _assign_tiles(vectors, labels, tile_vectors)
    candidates = members.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: _filter_candidates(tile, threshold), members.schema
    )
    return (
        candidates.join(vectors.select("node", "shingles", "weights"), "node")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            lambda tile: _spanning_edges(tile, threshold), "a binary, b binary"
        )
    )


def _assign_hub_labels(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return each ``node`` that matches its hub at ``threshold``, with the hub as ``label``."""
    hub_score = F.struct(F.col("shared") / F.col("total"), "commonness", "node")
    members = vectors.select(
        "node", hub_score.alias("own"), F.explode("bands").alias("bucket")
    )
    hubs = checkpoint_to_storage(
        add_group_aggregates(
            members, ["bucket"], [F.max("own").alias("hub")], spread_by="node"
        )
        .groupBy("node")
        .agg(F.max("hub")["node"].alias("label"))
        .where("label != node")
    )
    vector_columns = ["total", "shingles", "weights"]
    hub_vectors = vectors.selectExpr(
        "node AS label", *(f"{name} AS hub_{name}" for name in vector_columns)
    )
    pairs = salted_join(hubs, hub_vectors, ["label"], spread_by="node", how="inner")
    return pairs.join(vectors.select("node", *vector_columns), "node").mapInArrow(
        partial(_filter_similar_to_hub, threshold=threshold),
        "node binary, label binary",
    )


def _filter_similar_to_hub(batches, threshold: float):
    def decode_vector(pair: dict, prefix: str):
        hashes = pair[f"{prefix}shingles"]
        weights = pair[f"{prefix}weights"]
        return np.frombuffer(hashes, np.uint64), np.frombuffer(weights, np.float32)

    def is_similar(pair: dict) -> bool:
        (overlap,) = weighted_intersections(
            *decode_vector(pair, ""), *decode_vector(pair, "hub_"), [0]
        )
        return bool(
            meets_jaccard_threshold(
                threshold, overlap, pair["total"], pair["hub_total"]
            )
        )

    for batch in batches:
        yield batch.select(["node", "label"]).filter(
            list(map(is_similar, batch.to_pylist()))
        )


def _assign_tiles(
    vectors: DataFrame, labels: DataFrame, tile_vectors: int
) -> DataFrame:
    """Split buckets with multiple labels into a tile grid of outliers by all members.

    An outlier (the ``stray`` column) is a member without the bucket's dominant label. Every
    unresolved pair contains at least one.
    """
    members = vectors.join(labels, "node", "left").select(
        "node",
        F.coalesce("label", "node").alias("label"),
        "total",
        "shared",
        "bands",
        F.ceil(F.col("n_shared") / _SHINGLES_PER_VECTOR).alias("load"),
        F.posexplode("bands").alias("band", "bucket"),
    )
    grids = (
        members.groupBy("bucket", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("load", "label"))["label"].alias("leading"),
            F.ceil((F.sum("load") - F.max("load")) / tile_vectors).alias("n_rows"),
            F.ceil(F.sum("load") / tile_vectors).alias("n_columns"),
        )
        .where("n_rows > 0")
    )
    is_outlier = F.col("label") != F.col("leading")
    node_row, node_column = (
        F.pmod(F.xxhash64("node"), count) for count in ("n_rows", "n_columns")
    )

    def make_tile(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    column_tiles = F.transform(
        F.expr("sequence(0, n_rows - 1)"), lambda row: make_tile(row, node_column)
    )
    row_tiles = F.transform(
        F.expr("sequence(0, n_columns - 1)"), lambda column: make_tile(node_row, column)
    )
    return (
        salted_join(members, grids, ["bucket"], spread_by="node", how="inner")
        .select(
            "*",
            F.inline(
                F.when(is_outlier, F.array_union(column_tiles, row_tiles)).otherwise(
                    column_tiles
                )
            ),
        )
        .select(
            *_TILE_KEYS,
            "node",
            "label",
            "total",
            "shared",
            "bands",
            is_outlier.alias("stray"),
            (is_outlier & (F.col("row") == node_row)).alias("in_row"),
            (F.col("column") == node_column).alias("in_column"),
        )
    )


def _candidate_pairs(tile: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return a boolean matrix of the tile's candidate pairs and each member's integer label.

    A pair is compared only in the first band it collides in, and is pruned if its maximum
    possible overlap cannot reach the threshold.
    """
    total_weight, shared_weight, is_outlier, in_row, in_column = (
        tile[name].to_numpy()
        for name in ("total", "shared", "stray", "in_row", "in_column")
    )
    _, labels = np.unique(tile["label"].to_numpy(), return_inverse=True)
    pair_mask = in_row[:, None] & in_column & (~is_outlier | (labels[:, None] < labels))
    left, right = np.nonzero(pair_mask)
    max_overlap = np.minimum(shared_weight[left], shared_weight[right])
    is_candidate = meets_jaccard_threshold(
        threshold, max_overlap, total_weight[left], total_weight[right]
    )
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    for earlier_band in bands.T[: tile["band"][0].as_py()]:
        is_candidate &= earlier_band[left] != earlier_band[right]
    pair_mask[left, right] = is_candidate
    return pair_mask, labels


def _filter_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    pair_mask, _ = _candidate_pairs(tile, threshold)
    return tile.filter(pair_mask.any(axis=0) | pair_mask.any(axis=1))


def _spanning_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return edges between the tile's labels, skipping pairs that are already connected."""
    pair_mask, components = _candidate_pairs(tile, threshold)
    hashes, bounds = from_binary(tile["shingles"], np.uint64)
    weights, _ = from_binary(tile["weights"], np.float32)
    total_weight = tile["total"].to_numpy()
    lengths = np.diff(bounds)
    edges = []
    for member in np.flatnonzero(pair_mask.any(axis=1)):
        candidates = np.flatnonzero(
            pair_mask[member] & (components != components[member])
        )
        span = slice(*bounds[member : member + 2])
        candidate_spans = concat_ranges(bounds[candidates], lengths[candidates])
        starts = lengths_to_bounds(lengths[candidates])[:-1]
        overlap = weighted_intersections(
            hashes[span],
            weights[span],
            hashes[candidate_spans],
            weights[candidate_spans],
            starts,
        )
        matches = candidates[
            meets_jaccard_threshold(
                threshold, overlap, total_weight[member], total_weight[candidates]
            )
        ]
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        edges += [(member, match) for match in matches[first_indices]]
        components[np.isin(components, matched_components)] = components[member]
    endpoints = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        {"a": tile["label"].take(endpoints[0]), "b": tile["label"].take(endpoints[1])}
    )
