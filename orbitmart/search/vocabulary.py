"""Corpus vocabulary analysis: stems, word frequencies, keyword ranking and spelling suggestions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitmart.operators.centrality import page_rank
from orbitmart.search.analysis import Analyzer
from orbitmart.session import checkpoint


def count_words(documents: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Count the ``occurrences`` of each ``token``, excluding stop words."""
    return (
        analyzer.words(documents)
        .groupBy("token")
        .agg(F.count("*").alias("occurrences"))
    )


def build_lexeme_dictionary(documents: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return the output of ``count_words`` with each token's ``lexeme``."""
    lexeme = F.get(analyzer.lexemes("token"), 0).alias("lexeme")
    return count_words(documents, analyzer).select("token", lexeme, "occurrences")


def find_frequent_words(
    documents: DataFrame, analyzer: Analyzer, min_share: float
) -> DataFrame:
    """Return counts for words that account for at least ``min_share`` of ``total`` occurrences.

    Map-side aggregation makes exact counts cheap enough that no approximate sketch is needed.
    """
    counts = checkpoint(count_words(documents, analyzer))
    with_total = counts.withColumn("total", counts.agg(F.sum("occurrences")).scalar())
    return with_total.where(F.col("occurrences") >= min_share * F.col("total"))


def rank_keywords(documents: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Score keywords with TextRank (Mihalcea, Tarau 2004).

    Returns each ``token`` in the co-occurrence graph with its edge ``weight`` and ``score``. Two
    distinct words co-occur each time they are adjacent, unless either is a stop word.
    """
    bigrams_sql = (
        "inline(arrays_zip(tokens, slice(tokens, 2, size(tokens)))) AS (left, right)"
    )
    edges = (
        documents.select(analyzer.tokens("text").alias("tokens"))
        .selectExpr(bigrams_sql)
        .where("left != right")
        .where(~analyzer.is_stop_word("left") & ~analyzer.is_stop_word("right"))
        .groupBy(
            F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b")
        )
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges).withColumnRenamed("node", "token")


def suggest_spellings(
    searches: DataFrame, documents: DataFrame, analyzer: Analyzer, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest corpus word for each out-of-vocabulary search ``token``.

    Returns ``suggestion``, its edit ``distance`` and its ``document_count``, or nulls if no word is
    within ``max_distance``. Ties are broken by highest document count, then lexicographically.

    To avoid an all-pairs comparison, each corpus word is split into ``max_distance + 1`` segments.
    Any token within that distance must contain one segment unchanged, near its original position.
    """
    num_segments = max_distance + 1
    segment_start = f"(piece * size div {num_segments})"
    segment_length = f"((piece + 1) * size div {num_segments} - {segment_start})"
    segments_sql = f"explode(sequence(0, {max_distance})) AS piece"
    offsets_sql = f"explode(sequence({-max_distance}, {max_distance}))"

    corpus_segments = (
        analyzer.words(documents, distinct=True)
        .groupBy(F.col("token").alias("suggestion"))
        .agg(F.count("*").alias("document_count"))
        .selectExpr("*", "length(suggestion) AS size", segments_sql)
        .selectExpr(
            "*", f"substr(suggestion, {segment_start} + 1, {segment_length}) AS letters"
        )
    )
    query_tokens = analyzer.words(
        searches.selectExpr("search_id", "terms AS text"), distinct=True
    )
    query_segments = (
        query_tokens.selectExpr("token", f"{offsets_sql} AS growth")
        .selectExpr("token", "length(token) + growth AS size", segments_sql)
        .selectExpr("*", f"{offsets_sql} AS shift")
        .where(f"size > 0 AND {segment_start} + shift >= 0")
        .selectExpr(
            "* EXCEPT (shift)",
            f"substr(token, {segment_start} + shift + 1, {segment_length}) AS letters",
        )
        .distinct()
    )
    best_matches = (
        corpus_segments.join(query_segments, ["size", "piece", "letters"])
        .withColumn("distance", F.levenshtein("token", "suggestion", max_distance))
        .where("distance >= 0")
        .groupBy("token")
        .agg(
            F.expr(
                "min(struct(distance, -document_count, suggestion, document_count)) AS best"
            )
        )
    )
    # Exclude in-vocabulary tokens, which match themselves at distance 0.
    return (
        query_tokens.join(best_matches, "token", "left")
        .where("best.distance IS DISTINCT FROM 0")
        .select(
            "search_id",
            "token",
            "best.suggestion",
            "best.distance",
            "best.document_count",
        )
    )
