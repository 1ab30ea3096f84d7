"""Evaluate searches in bulk by joining their terms to postings.

Hits are grouped by search and document, so group size is bounded by the number of terms in a
search and common lexemes do not skew the aggregation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitmart.operators.joins import join_aggregate
from orbitmart.operators.rows import union_all
from orbitmart.search.analysis import Analyzer
from orbitmart.session import checkpoint

MAX_BROADCAST_SEARCHES = 200_000


def extract_search_terms(searches: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return one row per search and distinct ``lexeme`` in its ``terms``.

    ``term_positions`` holds the lexeme's positions in the search, and ``term_count`` is the number
    of lexemes in the search. A search with no lexemes produces no rows and so matches nothing.
    """
    return (
        searches.withColumn("search", analyzer.vector("terms"))
        .selectExpr(
            "search_id",
            "match_mode",
            "size(search) AS term_count",
            "inline_outer(search) AS (lexeme, term_positions)",
        )
        .where("lexeme IS NOT NULL")
    )


def find_term_hits(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Return hits for searches in ``all`` or ``any`` mode, with the ``matched`` lexeme count."""
    return (
        postings.join(terms.where("match_mode IN ('all', 'any')"), "lexeme")
        .groupBy("search_id", "id")
        .agg(
            F.expr("int(count(*)) AS matched"),
            F.expr("max(if(match_mode = 'all', term_count, 1)) AS needed"),
        )
        .where("matched >= needed")
        .drop("needed")
    )


def match_documents(
    documents: DataFrame,
    terms: DataFrame,
    analyzer: Analyzer,
    max_broadcast_searches: int = MAX_BROADCAST_SEARCHES,
) -> DataFrame:
    """Return one row per document and matching ``all``-mode search, with its ``search_id``.

    Intended for unindexed text, such as a stream. Documents are joined on one lexeme per search
    and then filtered on the rest, so they need neither an id nor a shuffle. Searches that exceed
    the broadcast limit are split into batches and matched in multiple passes.
    """
    searches = checkpoint(
        terms.where("match_mode = 'all'")
        .groupBy("search_id")
        .agg(F.collect_list("lexeme").alias("wanted"), F.max("lexeme").alias("lexeme"))
    )
    passes = 1 + searches.count() // max_broadcast_searches
    batches = (
        searches.where(f"pmod(hash(search_id), {passes}) = {n}") for n in range(passes)
    )
    doc_lexemes = documents.withColumn(
        "held", F.array_distinct(analyzer.lexemes("text"))
    ).selectExpr("*", "explode_outer(held) AS lexeme")
    return (
        union_all(doc_lexemes.join(F.broadcast(batch), "lexeme") for batch in batches)
        .where("size(array_except(wanted, held)) = 0")
        .select("search_id", *documents.drop("text").columns)
    )


def find_phrase_hits(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Return hits for searches in ``phrase`` mode, with ``occurrences`` and ``first_position``.

    Lexemes must have the same relative positions as in the search, and a stop word matches any
    single token. Each word yields a set of candidate offsets; their intersection is the matches.
    """
    offsets_sql = """flatten(transform(found, term ->
        transform(term.term_positions, own -> transform(term.positions, place -> place - own))))"""
    return (
        _match_all_terms(postings, terms.where("match_mode = 'phrase'"))
        .selectExpr("*", f"{offsets_sql} AS shifts")
        .selectExpr(
            "*", "reduce(shifts, shifts[0], (a, b) -> array_intersect(a, b)) AS shared"
        )
        .selectExpr(
            "* EXCEPT (found, shifts, shared)",
            "size(shared) AS occurrences",
            "array_min(shared) + array_min(flatten(found.term_positions)) AS first_position",
        )
        .where("occurrences > 0")
    )


def find_shortest_passages(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Find the shortest passage containing every lexeme for each hit in ``all`` mode.

    Returns ``first_position`` and ``last_position``, breaking ties by earliest passage. A single
    scan tracks the latest position of each lexeme; the shortest passage ending at the current
    position starts at the minimum of those.
    """
    shortest_passage_sql = """reduce(
        sort_array(flatten(transform(found, (term, number) ->
            transform(term.positions, place -> named_struct('place', place, 'number', number))))),
        named_struct('seen', transform(found, term -> 0), 'first', 0, 'last', 2147483647),
        (state, step) -> transform(
            array(transform(state.seen, (place, number) ->
                if(number = step.number, step.place, place))),
            seen -> if(
                array_min(seen) > 0 AND step.place - array_min(seen) < state.last - state.first,
                named_struct('seen', seen, 'first', array_min(seen), 'last', step.place),
                named_struct('seen', seen, 'first', state.first, 'last', state.last)))[0])"""
    return (
        _match_all_terms(postings, terms.where("match_mode = 'all'"))
        .selectExpr("* EXCEPT (found)", f"{shortest_passage_sql} AS best")
        .selectExpr(
            "* EXCEPT (best)",
            "best.first AS first_position",
            "best.last AS last_position",
        )
    )


def add_excerpts(
    passages: DataFrame, documents: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Add each passage's tokens, stop words included, as ``excerpt``."""
    length = F.col("last_position") - F.col("first_position") + 1
    excerpt = F.array_join(
        F.slice(analyzer.tokens("text"), "first_position", length), " "
    )
    return passages.join(documents, "id").select(
        *passages.columns, excerpt.alias("excerpt")
    )


def rank_hits_by_bm25(
    vectors: DataFrame,
    terms: DataFrame,
    top_k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return the ``top_k`` documents per search by BM25 ``score``, with their ``rank``.

    The match mode is ignored. Scores equal to six decimal places are ordered by id. Each task
    emits only its local top hits.
    """
    entries = vectors.selectExpr(
        "id",
        "aggregate(search, 0, (total, entry) -> total + size(entry.positions)) AS length",
        "search",
    ).selectExpr("id", "length", "posexplode_outer(search) AS (place, entry)")
    # Scan the text once, keeping the query terms' postings and one row per document for its length.
    query_lexemes = terms.selectExpr("lexeme", "true AS wanted").distinct()
    postings = entries.selectExpr(
        "id",
        "length",
        "entry.lexeme",
        "size(entry.positions) AS tf",
        "nvl(place, 0) = 0 AS leads",
    )
    filtered = checkpoint(
        join_aggregate(postings, query_lexemes, ["lexeme"]).where("wanted OR leads")
    )

    corpus_stats = filtered.where("leads").selectExpr(
        "struct(count(*) AS size, avg(length) AS length)"
    )
    matches = filtered.where("wanted")
    term_stats = (
        matches.groupBy("lexeme")
        .agg(F.count("*").alias("df"))
        .withColumn("corpus", corpus_stats.scalar())
        .join(terms.select("search_id", "lexeme"), "lexeme")
    )
    idf = "ln(1 + (corpus.size - df + 0.5D) / (df + 0.5D))"
    tf_saturation = (
        f"{k1 + 1}D * tf / (tf + {k1}D * ({1 - b}D + {b}D * length / corpus.length))"
    )
    rank_window = Window.partitionBy("search_id").orderBy(
        F.round("score", 6).desc(), "id"
    )
    return (
        join_aggregate(matches, term_stats, ["lexeme"], "inner")
        .groupBy("search_id", "id")
        .agg(F.expr(f"sum({idf} * {tf_saturation}) AS score"))
        .select(
            "search_id", F.row_number().over(rank_window).alias("rank"), "id", "score"
        )
        .where(F.col("rank") <= top_k)
    )


def _match_all_terms(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Return documents containing every lexeme of a search, with the positions in ``found``."""
    return (
        postings.join(terms, "lexeme")
        .groupBy("search_id", "id")
        .agg(
            F.expr("collect_list(struct(positions, term_positions)) AS found"),
            F.expr("count(*) = max(term_count) AS complete"),
        )
        .where("complete")
        .drop("complete")
    )
