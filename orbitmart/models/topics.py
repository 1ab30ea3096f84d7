"""Topic modelling with latent Dirichlet allocation (LDA)."""

import numpy as np
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitmart.models.dirichlet import fit_topics, infer_topic_distributions
from orbitmart.search.analysis import Analyzer
from orbitmart.session import checkpoint, get_shuffle_partitions

_LABEL_WORDS = 8


def compute_topic_distributions(
    documents: DataFrame,
    analyzer: Analyzer,
    topics: int = 12,
    steps: int = 20,
    num_buckets: int = 1 << 17,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document and ``topic``, with its ``weight`` and the topic's ``top_terms``.

    Lexemes are hashed into ``num_buckets`` buckets, which bounds the model size without capping
    the vocabulary. Variational Bayes runs for ``steps`` iterations, each on a corpus-sized sample
    drawn with replacement. A document's weights sum to 1 and are uniform if it has no terms.
    A corpus with no terms yields a single unlabelled topic.
    """
    analyzed_df = documents.select("id", analyzer.lexemes("text").alias("lexemes"))
    corpus = checkpoint(
        analyzed_df.repartition(get_shuffle_partitions(documents), "id")
    )
    term_by_bucket = _bucket_terms(corpus, num_buckets)
    if not term_by_bucket:
        return corpus.selectExpr("id", "0 AS topic", "1D AS weight", "'' AS top_terms")

    # Exclude empty buckets, because their prior mass would dilute the topics.
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(term_by_bucket), "slots", "features"
    )
    buckets = F.transform("lexemes", lambda lexeme: _hash_bucket(lexeme, num_buckets))
    features_df = vectorizer.transform(corpus.select("id", buckets.alias("slots")))
    sparse_df = features_df.select("id", F.unwrap_udt("features").alias("bag"))
    term_counts = checkpoint(sparse_df.select("id", "bag.indices", "bag.values"))
    topic_term_weights = fit_topics(
        term_counts, len(term_by_bucket), topics, steps, seed
    )

    labels = F.lit(_topic_labels(topic_term_weights, list(term_by_bucket.values())))
    return (
        infer_topic_distributions(term_counts, topic_term_weights)
        .selectExpr("id", "posexplode_outer(mix) AS (topic, weight)")
        .withColumn("top_terms", labels[F.col("topic")])
    )


def _hash_bucket(lexeme: Column | str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(lexeme), F.lit(num_buckets)).cast("string")


def _bucket_terms(corpus: DataFrame, num_buckets: int) -> dict[str, str]:
    """Map each non-empty hash bucket to its most frequent lexeme."""
    counts_df = (
        corpus.selectExpr("explode(lexemes) AS lexeme").groupBy("lexeme").count()
    )
    top_lexeme = F.expr("min_by(lexeme, struct(-count, lexeme))")
    return dict(
        sorted(
            counts_df.groupBy(_hash_bucket("lexeme", num_buckets))
            .agg(top_lexeme)
            .collect()
        )
    )


def _topic_labels(topic_term_weights: np.ndarray, names: list[str]) -> list[str]:
    """Label each topic with the terms that are frequent in it and rare in other topics."""
    relevance = topic_term_weights**2 / topic_term_weights.sum(axis=0)
    top_indices = (-relevance).argsort(axis=1)[:, :_LABEL_WORDS]
    return [" ".join(names[i] for i in indices) for indices in top_indices]
