"""Indexing, full-text search and text mining queries over event text."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitmart.models import topics, word_similarity
from orbitmart.operators.rows import union_with_source
from orbitmart.plans import star, timeline
from orbitmart.queries.inputs import english, read_event_documents, read_stored_members
from orbitmart.search import matching, vocabulary
from orbitmart.search.analysis import Analyzer, format_vector
from orbitmart.search.index import SearchIndex, build_postings, build_search_vectors
from orbitmart.session import checkpoint, run_concurrently
from orbitmart.sources.tables import read_table
from orbitmart.sources.warehouse import Snapshot, Warehouse

EVENT_INDEX = SearchIndex("event_index")
LATER_BATCH_START = datetime(2011, 1, 1, tzinfo=UTC)
TEST_SPLIT_START = datetime(2014, 1, 1, tzinfo=UTC)


def searchable_timeline(
    spark: SparkSession, folder: str, target: str = timeline.TARGET
) -> DataFrame:
    """Store, index and return one target's planned events with date, type and search vector."""
    plan = read_table(spark, folder, "master_plan")
    with Warehouse.scratch(spark).load() as load:
        events = timeline.store_timeline_from_plan(
            load, plan, english(spark, folder), target
        )
    return events.withColumn("search", format_vector("search"))


def lexeme_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each word in the event text with its stem and count, excluding stop words."""
    return vocabulary.build_lexeme_dictionary(
        read_event_documents(spark, folder), english(spark, folder)
    )


def text_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's search vector formatted as a string."""
    return _build_formatted_vectors(
        read_event_documents(spark, folder), english(spark, folder)
    )


def compound_text_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Return event search vectors that preserve hyphenated words, decimals, addresses and paths."""
    analyzer = english(spark, folder, compounds=True)
    return _build_formatted_vectors(read_event_documents(spark, folder), analyzer)


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the inverted index mapping each lexeme to its events and positions."""
    snapshot = _index_events(spark, folder, english(spark, folder))
    return EVENT_INDEX.read(snapshot).selectExpr(
        "lexeme",
        "id",
        "size(positions) AS occurrences",
        "array_join(positions, ',') AS positions",
    )


def extend_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-lexeme counts before and after indexing the same incremental batch twice."""
    warehouse = Warehouse.scratch(spark)
    analyzer = english(spark, folder)
    events = read_table(spark, folder, "stored_events")
    is_later_batch = F.col("time_stamp") >= LATER_BATCH_START
    with warehouse.load() as load:
        initial_batch = events.where(~is_later_batch).select("id", star.event_text())
        EVENT_INDEX.build(load, build_search_vectors(initial_batch, analyzer), analyzer)
    postings_before = EVENT_INDEX.read(warehouse.snapshot())
    for _ in range(2):
        with warehouse.load() as load:
            later_batch = events.where(is_later_batch).select("id", star.event_text())
            EVENT_INDEX.extend(load, later_batch)
    postings_after = EVENT_INDEX.read(warehouse.snapshot())
    return (
        union_with_source({"before": postings_before, "after": postings_after}, "state")
        .groupBy("lexeme")
        .agg(
            F.expr("count_if(state = 'before') AS events_before"),
            F.expr("count_if(state = 'after') AS events_after"),
            F.expr("sum(if(state = 'after', size(positions), 0)) AS occurrences"),
        )
    )


def text_search(spark: SparkSession, folder: str) -> DataFrame:
    """Use a stored index to find the events matching all, or any, of a saved search's terms."""
    analyzer = english(spark, folder)
    snapshot, terms = run_concurrently(
        spark,
        lambda: _index_events(spark, folder, analyzer),
        lambda: checkpoint(_read_saved_search_terms(spark, folder, analyzer)),
    )
    return matching.find_term_hits(EVENT_INDEX.read_for(snapshot, terms), terms)


def phrase_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the events that contain a saved search phrase."""
    analyzer = english(spark, folder)
    vectors = build_search_vectors(read_event_documents(spark, folder), analyzer)
    return matching.find_phrase_hits(
        build_postings(vectors), _read_saved_search_terms(spark, folder, analyzer)
    )


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten events for each saved search, ranked by BM25."""
    analyzer = english(spark, folder)
    vectors = build_search_vectors(read_event_documents(spark, folder), analyzer)
    return matching.rank_hits_by_bm25(
        vectors, _read_saved_search_terms(spark, folder, analyzer)
    )


def search_excerpts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shortest passage containing all search terms for each saved search hit."""
    analyzer = english(spark, folder)
    documents = read_event_documents(spark, folder)
    terms = _read_saved_search_terms(spark, folder, analyzer)
    passages = matching.find_shortest_passages(
        build_postings(build_search_vectors(documents, analyzer)), terms
    )
    return matching.add_excerpts(passages, documents, analyzer)


def search_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Count each saved search's hits by target, team and year."""
    return timeline.count_hits_by_facet(
        read_table(spark, folder, "stored_events"),
        read_stored_members(spark, folder, [star.TARGETS, star.TEAMS]),
        read_table(spark, folder, "saved_searches"),
        english(spark, folder),
    )


def search_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a spelling correction for each search word missing from the event vocabulary."""
    searches = read_table(spark, folder, "saved_searches")
    suggestions = vocabulary.suggest_spellings(
        searches, read_event_documents(spark, folder), english(spark, folder)
    )
    return suggestions.withColumnRenamed("document_count", "event_count")


def frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find words frequent enough to bloat the index: at least 0.15% of all word occurrences."""
    documents = read_event_documents(spark, folder)
    frequent_words = vocabulary.find_frequent_words(
        documents, english(spark, folder), min_share=0.0015
    )
    return frequent_words.withColumnRenamed("occurrences", "estimate")


def keyword_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score the words in the event text by their centrality in the co-occurrence graph."""
    return vocabulary.rank_keywords(
        read_event_documents(spark, folder), english(spark, folder)
    )


def predict_event_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each event's type with a model trained on labeled events from before 2014."""
    return (
        _predict_types(spark, folder)
        .read(timeline.PREDICTED_TYPES_TABLE)
        .drop("event_type_id")
    )


def event_type_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Return event type prediction accuracy on the training split and the later test split."""
    return _predict_types(spark, folder).read(timeline.PREDICTION_ACCURACY_TABLE)


def event_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's distribution over twelve topics learned from the event text."""
    return topics.compute_topic_distributions(
        read_event_documents(spark, folder), english(spark, folder)
    )


def related_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most similar lexemes for each lexeme with at least one context word."""
    return word_similarity.related_terms(
        read_event_documents(spark, folder), english(spark, folder)
    )


def _build_formatted_vectors(documents: DataFrame, analyzer: Analyzer) -> DataFrame:
    return build_search_vectors(documents, analyzer).select(
        "id",
        format_vector("search").alias("search"),
        F.size("search").alias("lexeme_count"),
    )


def _read_saved_search_terms(
    spark: SparkSession, folder: str, analyzer: Analyzer
) -> DataFrame:
    return matching.extract_search_terms(
        read_table(spark, folder, "saved_searches"), analyzer
    )


def _index_events(spark: SparkSession, folder: str, analyzer: Analyzer) -> Snapshot:
    vectors = build_search_vectors(read_event_documents(spark, folder), analyzer)
    with Warehouse.scratch(spark).load() as load:
        EVENT_INDEX.build(load, vectors, analyzer)
    return load


def _predict_types(spark: SparkSession, folder: str) -> Snapshot:
    events = read_table(spark, folder, "stored_events")
    event_types = read_table(spark, folder, "stored_event_types")
    with Warehouse.scratch(spark).load() as load:
        timeline.store_predicted_types(load, events, event_types, TEST_SPLIT_START)
    return load
