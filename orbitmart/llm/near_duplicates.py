"""Near-duplicate clustering with weighted MinHash over TF-IDF shingles."""

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitmart.llm.arrays import lengths_to_bounds, run_bounds, to_binary
from orbitmart.llm.blocks import BLOCK_BYTES, Blocks, decode_responses
from orbitmart.llm.frames import (
    digest,
    quoted_col,
    nulls_last_key,
    checkpoint_to_storage,
    text_or_empty,
)
from orbitmart.llm.near_links import TILE_VECTORS, VECTOR_SCHEMA, with_components
from orbitmart.llm.weighted_minhash import (
    Shingles,
    band_hashes,
    meets_jaccard_threshold,
    tf_idf,
    minhash_signature,
)
from orbitmart.operators.joins import salted_join, add_group_aggregates


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and task sizing for near-duplicate detection.

    Each text is a vector of shingles of ``shingle_words`` words, ignoring case and punctuation.
    Shingle weights are ``(1 + ln tf) * (1 + ln((k + N) / (k + df)))``, with exact counts over all
    ``N`` distinct texts. Two texts match if their weighted Jaccard index is at least ``threshold``
    and they collide in one of ``bands`` LSH bands of ``band_samples`` samples. With the defaults,
    a pair exactly at the threshold collides with probability 0.9999.

    The prior ``k`` is ``1 + smoothing * N``. Near duplicates inflate the document frequency of
    their shared shingles while their edits stay rare, so without smoothing their similarity drops
    as the cluster grows. For any ``N``, the default matches texts with an unweighted Jaccard index
    of 0.9 even in a cluster that is a third of the corpus, and still gives a rare shingle four
    times the weight of boilerplate.

    ``block_bytes`` and ``tile_vectors`` limit per-task memory and do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_samples: int = 5
    smoothing: float = 0.05
    block_bytes: int = BLOCK_BYTES
    tile_vectors: int = TILE_VECTORS


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``class_id``, ``class_size`` and ``is_duplicate`` flag.

    A cluster is a connected component of identical or matching texts. Its smallest id is the
    ``class_id``, and all other members are duplicates. Null and empty texts are treated as equal;
    other texts without words match only exact duplicates. Rows with the same id and text get the
    same result.
    """
    keys, clusters = _cluster_documents(documents, similarity, id_column, text_column)
    return salted_join(keys, clusters, ["node"], spread_by="row").select(
        F.col("id").alias(id_column),
        F.col("keeper.id").alias("class_id"),
        "class_size",
        F.expr("rank != keeper.rank OR node != keeper.node").alias("is_duplicate"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one unchanged row per ``find_near_duplicates`` cluster, choosing the smallest id."""
    _, clusters = _cluster_documents(documents, similarity, id_column, text_column)
    representatives = clusters.where("node = keeper.node").select("keeper.rank", "node")
    temp_columns = [f"column_{index}" for index in range(len(documents.columns))]
    keyed = documents.select(
        nulls_last_key(id_column), digest(text_or_empty(text_column)), "*"
    )
    row_number = F.row_number().over(Window.partitionBy("rank", "node").orderBy("rank"))
    return (
        keyed.toDF("rank", "node", *temp_columns)
        .withColumn("repetition", row_number)
        .where("repetition = 1")
        .join(representatives, ["rank", "node"])
        .select(*temp_columns)
        .toDF(*documents.columns)
    )


def _cluster_documents(
    documents: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's text digest as ``node``, and each node's ``keeper`` and ``class_size``."""
    texts = documents.select(quoted_col(id_column), text_or_empty(text_column)).toDF(
        "id", "text"
    )
    blocks = Blocks.of(texts, "id", "text", similarity.block_bytes)
    keys = checkpoint_to_storage(
        blocks.rows.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("other.column_0").alias("id"),
            "rank",
            "block",
            digest(F.col("text")).alias("node"),
        )
    )
    nodes = checkpoint_to_storage(
        keys.groupBy("node").agg(
            *(F.min(name).alias(name) for name in ("id", "rank", "block")),
            F.count("*").alias("copies"),
        )
    )
    vectors = checkpoint_to_storage(
        _build_vectors(blocks, nodes.select("block", "node"), similarity)
    )
    members = with_components(
        nodes, vectors, similarity.threshold, similarity.tile_vectors
    )
    aggregates = [
        F.min(F.struct("rank", "node", "id")).alias("keeper"),
        F.sum("copies").alias("class_size"),
    ]
    clusters = add_group_aggregates(
        members, ["component"], aggregates, spread_by="node"
    )
    return keys, clusters.select("node", "keeper", "class_size")


def _build_vectors(
    blocks: Blocks, assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build a vector and LSH bands per distinct text, in the block given by ``assignments``."""

    def count_doc_freqs(rows: pa.Table, side: pa.Table):
        shingles = Shingles.of(
            list(_assigned_texts(rows, side).values()), similarity.shingle_words
        )
        bounds = run_bounds(shingles.hashes)
        return shingles.hashes[bounds[:-1]], np.diff(bounds)

    doc_freqs = blocks.totals(count_doc_freqs, assignments)
    vectorize = partial(
        _vectorize_block, n_texts=assignments.count(), similarity=similarity
    )
    side_input = doc_freqs.unionByName(assignments, allowMissingColumns=True)
    return blocks.apply(vectorize, VECTOR_SCHEMA, side_input)


def _assigned_texts(rows: pa.Table, side: pa.Table) -> dict[bytes, str]:
    assigned_nodes = set(side["node"].to_pylist())
    texts = rows["text"].cast(pa.binary()).to_pylist()
    text_by_node = {hashlib.sha256(text).digest()[:16]: text for text in texts}
    return {
        node: text_by_node[node].decode(errors="replace")
        for node in text_by_node
        if node in assigned_nodes
    }


def _vectorize_block(
    rows: pa.Table, side: pa.Table, n_texts: int, similarity: SimilarityConfig
) -> pa.Table:
    """Build a block's vectors, pruning texts with too little shared weight to match any other."""
    texts = _assigned_texts(rows, side)
    shingles = Shingles.of(list(texts.values()), similarity.shingle_words)
    doc_freqs = np.repeat(decode_responses(side), np.diff(run_bounds(shingles.hashes)))
    weights = tf_idf(shingles.counts, doc_freqs, n_texts, similarity.smoothing)
    is_shared = doc_freqs > 1
    n_shingles, n_shared, total_weight, shared_weight, log_freq_sum = (
        np.bincount(shingles.texts, values, len(texts))
        for values in (None, is_shared, weights, weights * is_shared, np.log(doc_freqs))
    )
    is_candidate = (n_shared > 0) & meets_jaccard_threshold(
        similarity.threshold, shared_weight, total_weight, shared_weight
    )

    indices = np.flatnonzero(is_candidate[shingles.texts])
    indices = indices[np.argsort(shingles.texts[indices], kind="stable")]
    hashes, weights, is_shared = (
        shingles.hashes[indices],
        weights[indices],
        is_shared[indices],
    )
    bounds = lengths_to_bounds(n_shingles[is_candidate])
    n_shared = n_shared[is_candidate].astype(np.int64)
    n_samples = similarity.bands * similarity.band_samples
    bands = [
        band_hashes(
            minhash_signature(hashes[span], weights[span], n_samples), similarity.bands
        )
        for span in map(slice, bounds[:-1], bounds[1:])
    ]
    return pa.table(
        {
            "node": pa.array(list(texts), pa.binary()).filter(is_candidate),
            "total": pa.array(total_weight[is_candidate], pa.float64()),
            "shared": pa.array(shared_weight[is_candidate], pa.float64()),
            "commonness": log_freq_sum[is_candidate] / n_shingles[is_candidate],
            "n_shared": n_shared,
            "bands": pa.array(
                [text_bands.view(np.int64) for text_bands in bands],
                pa.list_(pa.int64()),
            ),
            "shingles": to_binary(hashes[is_shared], lengths_to_bounds(n_shared)),
            "weights": to_binary(weights[is_shared], lengths_to_bounds(n_shared)),
        }
    )
