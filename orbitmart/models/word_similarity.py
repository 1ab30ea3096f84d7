"""Distributional word similarity from co-occurrence counts.

Each lexeme is represented by its positive pointwise mutual information (PPMI) with its context
words (Levy, Goldberg and Dagan, 2015). Feature hashing maps these values to a fixed-size vector.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitmart.operators.joins import join_lookup
from orbitmart.operators.numbering import add_row_numbers
from orbitmart.search.analysis import Analyzer
from orbitmart.session import materialize

_VECTOR_SIZE = 2_048
_SMOOTHING = 0.75
_SAMPLES_PER_SIGNATURE = 3
_TABLES_PER_ROOT = 6


def related_terms(
    documents: DataFrame,
    analyzer: Analyzer,
    top: int = 5,
    window: int = 6,
    tables: int = 24,
    group: int = 128,
) -> DataFrame:
    """Return the ``top`` neighbours of each ``term`` as ``rank``, ``related`` and ``similarity``.

    Terms are compared within groups of size ``group`` in at least ``tables`` hash tables. A table
    with more groups is more likely to separate two neighbours, so the number of tables grows with
    the square root of the number of groups. The search is approximate; the similarities are exact.
    """
    vectors = context_vectors(documents, analyzer, window)
    required_tables = math.ceil(_TABLES_PER_ROOT * math.sqrt(vectors.count() / group))
    return nearest_terms(vectors, top, max(tables, required_tables), group)


def context_vectors(documents: DataFrame, analyzer: Analyzer, window: int) -> DataFrame:
    """Build a sparse PPMI vector (``slots``, ``values``) for each ``term`` with context words."""
    pairs_sql = (
        "inline(arrays_zip(lexemes, slice(lexemes, gap + 1, size(lexemes)))) AS (a, b)"
    )
    pair_counts = materialize(
        documents.select(analyzer.lexemes("text").alias("lexemes"))
        .selectExpr("lexemes", f"explode(sequence(1, {window})) AS gap")
        .selectExpr(pairs_sql)
        .where("a != b")
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .count()
        .selectExpr("stack(2, a, b, b, a) AS (term, context)", "count")
    )
    term_totals = materialize(
        pair_counts.groupBy("term").agg(F.sum("count").alias("total"))
    )
    (smoothed_total,) = term_totals.selectExpr(
        f"nvl(sum(pow(total, {_SMOOTHING})), 1)"
    ).first()
    joined_df = join_lookup(pair_counts, term_totals, ["term"])
    joined_df = join_lookup(
        joined_df,
        term_totals.toDF("context", "context_total"),
        ["context"],
        pair_counts,
    )

    pmi_sql = (
        f"ln(count * {smoothed_total}D / (total * pow(context_total, {_SMOOTHING})))"
    )
    return materialize(
        joined_df.where(f"{pmi_sql} > 0")
        .groupBy(
            "term", F.expr(f"smallint(pmod(xxhash64(context), {_VECTOR_SIZE})) AS slot")
        )
        .agg(F.expr(f"float(sum(signum(xxhash64(context)) * {pmi_sql})) AS value"))
        .groupBy("term")
        .agg(F.expr("collect_list(struct(slot, value)) AS entries"))
        .selectExpr("term", "entries.slot AS slots", "entries.value AS values")
    )


def candidate_groups(vectors: DataFrame, tables: int, group: int) -> DataFrame:
    """Assign each ``term`` to one candidate ``group`` per table by locality-sensitive hashing.

    Each table sorts terms by a signature of weighted random samples, which similar vectors often
    share (Bawa, Condie and Ganesan, 2005). Oversized buckets are thus split by subsequent samples
    and then chunked into fixed-size groups, so no term is dropped.
    """
    signatures_df = vectors.select(
        "term", F.posexplode_outer(_signatures(tables)).alias("table", "draws")
    )
    sort_keys = ["table", "draws", F.xxhash64("term", "table"), "term"]
    numbered_df = add_row_numbers(materialize(signatures_df), sort_keys)
    return numbered_df.selectExpr("term", f"id div {group} AS group").distinct()


def nearest_terms(vectors: DataFrame, top: int, tables: int, group: int) -> DataFrame:
    """Return the ``top`` candidates for each vector, ranked by exact cosine similarity.

    Each task computes a group's similarity matrix and emits only the top matches per term.
    """
    rank_window = Window.partitionBy("term").orderBy(F.desc("similarity"), "related")
    return (
        vectors.join(candidate_groups(vectors, tables, group), "term")
        .groupBy("group")
        .applyInArrow(
            lambda candidates: _top_neighbours_in_group(candidates, top + 1),
            "term string, related string, similarity double",
        )
        .where("term != related AND similarity > 0")
        .groupBy("term", "related")
        .agg(F.max("similarity").alias("similarity"))
        .select(
            "term",
            F.row_number().over(rank_window).alias("rank"),
            "related",
            "similarity",
        )
        .where(F.col("rank") <= top)
    )


def _signatures(tables: int) -> Column:
    """Sample signed indices, weighted by squared value, and pack them into an integer per table."""

    def hash_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        exp_noise = np.random.default_rng(0).standard_exponential(
            (2 * _VECTOR_SIZE, tables, _SAMPLES_PER_SIGNATURE), "f"
        )
        radix_powers = (2 * _VECTOR_SIZE) ** np.arange(_SAMPLES_PER_SIGNATURE)[::-1]

        def hash_vector(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
            signed_indices = 2 * indices + (values < 0)
            return (
                signed_indices[
                    (values[:, None, None] ** 2 / exp_noise[signed_indices]).argmax(
                        axis=0
                    )
                ]
                @ radix_powers
            )

        for columns in batches:
            signatures = map(
                hash_vector, *(column.to_numpy(False) for column in columns)
            )
            yield pa.array(signatures, pa.list_(pa.int64()))

    return F.arrow_udf(hash_batches, "array<bigint>")("slots", "values")


def _top_neighbours_in_group(candidates: pa.Table, top: int) -> pa.Table:
    candidates = candidates.sort_by("term")
    indices = candidates["slots"].combine_chunks()
    values = candidates["values"].combine_chunks()
    matrix = np.zeros((len(candidates), _VECTOR_SIZE))
    matrix[indices.value_parent_indices().to_numpy(), indices.flatten().to_numpy()] = (
        values.flatten()
    )
    dot_products = matrix @ matrix.T
    norms = np.maximum(np.sqrt(dot_products.diagonal()), 1e-12)
    similarities = (dot_products / np.outer(norms, norms)).round(6)
    top_indices = np.argsort(-similarities, axis=1, kind="stable")[:, :top]
    row_indices = np.repeat(np.arange(len(candidates)), top_indices.shape[1])
    return pa.table(
        {
            "term": candidates["term"].take(row_indices),
            "related": candidates["term"].take(top_indices.ravel()),
            "similarity": similarities[row_indices, top_indices.ravel()],
        }
    )
