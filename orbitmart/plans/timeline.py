"""Text processing for planned events: searchable timelines, facets and event type prediction."""

import re
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitmart.models.naive_bayes import NaiveBayes
from orbitmart.operators.conversion import get_valid_rows
from orbitmart.operators.dimensions import Members, decode, filter_by_member
from orbitmart.operators.numbering import range_partition_and_sort
from orbitmart.plans.star import (
    EVENT_FIELDS,
    EVENT_TYPES,
    EVENTS_TABLE,
    TARGETS,
    TEAMS,
    event_text,
    assign_event_ids,
)
from orbitmart.search.analysis import Analyzer
from orbitmart.search.index import SearchIndex
from orbitmart.search.matching import (
    match_documents,
    find_phrase_hits,
    extract_search_terms,
    find_term_hits,
)
from orbitmart.session import materialize
from orbitmart.sources.warehouse import Load, MissingTableError, Snapshot

# The mission's main target, as spelled in the plan feed.
TARGET = "Enceladus"

PREDICTED_TYPES_TABLE = "proposed_event_types"
PREDICTION_ACCURACY_TABLE = "proposed_event_types_accuracy"

_COLUMNS = ["id", "title", "description", "time_stamp"]
_COLUMNS += ["date(time_stamp) AS date", "event_type AS event"]


def get_timeline_table_name(target: str = TARGET) -> str:
    """Return the default table name for a target's timeline."""
    return re.sub(r"\W", "_", f"{target.lower()}_events")


def get_timeline_index(table: str) -> SearchIndex:
    return SearchIndex(f"{table}_index")


def list_timelines(snapshot: Snapshot) -> dict[str, str]:
    """Map each stored timeline's table name to its target."""
    targets = {
        name: snapshot.properties(name).get("timeline_of") for name in snapshot.names()
    }
    return {table: target for table, target in targets.items() if target is not None}


def store_timeline(
    load: Load, analyzer: Analyzer, target: str = TARGET, table: str | None = None
) -> DataFrame:
    """Store a target's events from the star schema in time order, with search vectors and an index.

    Events without a type are excluded. Only an existing timeline for the same target is
    overwritten. If any other table has the same name, pass a different name as ``table``.
    """
    table = _resolve_table_name(load, target, table)
    events = range_partition_and_sort(
        _select_timeline_events(load, load.read(EVENTS_TABLE), target),
        ["time_stamp", "id"],
    )
    timeline = _write_timeline(load, table, events, analyzer, target)
    index = get_timeline_index(table)
    dependent_tables = {
        *load.properties(EVENTS_TABLE).get("keyed_tables", []),
        table,
        index.table,
        index.ids_table,
    }
    load.set_properties(EVENTS_TABLE, keyed_tables=sorted(dependent_tables))
    return timeline


def store_timeline_from_plan(
    load: Load,
    plan: DataFrame,
    analyzer: Analyzer,
    target: str = TARGET,
    table: str | None = None,
) -> DataFrame:
    """Like ``store_timeline``, but read only the target's plan rows and assign independent ids."""
    table = _resolve_table_name(load, target, table)
    target_rows = plan.where(
        (F.col(TARGETS.source) == target) & F.col(EVENT_TYPES.source).isNotNull()
    )
    valid_rows = get_valid_rows(
        target_rows, EVENT_FIELDS, keep=["description", EVENT_TYPES.source]
    )
    events = assign_event_ids(
        valid_rows.withColumnRenamed(EVENT_TYPES.source, EVENT_TYPES.label)
    )
    return _write_timeline(load, table, events.selectExpr(_COLUMNS), analyzer, target)


def extend_timelines(load: Load, new_events: DataFrame) -> None:
    """Append new events to the timelines derived from the star schema and update their indexes."""
    for table, target in list_timelines(load).items():
        if table in load.properties(EVENTS_TABLE).get("keyed_tables", []):
            index = get_timeline_index(table)
            events = range_partition_and_sort(
                _select_timeline_events(load, new_events, target), ["time_stamp", "id"]
            )
            search_vector = index.analyzer(load).vector(event_text())
            index.add(
                load, load.append(table, events.withColumn("search", search_vector))
            )


def search_timeline(
    snapshot: Snapshot, searches: DataFrame, target: str = TARGET
) -> DataFrame:
    """Use the index to find the timeline events matching each search, in any of the three modes."""
    table = {target: table for table, target in list_timelines(snapshot).items()}.get(
        target
    )
    if table is None:
        raise MissingTableError(f"There is no timeline of {target}.")
    index = get_timeline_index(table)
    terms = materialize(extract_search_terms(searches, index.analyzer(snapshot)))
    postings = index.read_for(snapshot, terms)
    hits = find_term_hits(postings, terms).unionByName(
        find_phrase_hits(postings, terms), allowMissingColumns=True
    )
    events = snapshot.read(table).drop("search")
    return hits.join(events, "id").select("search_id", *events.columns)


def count_hits_by_facet(
    events: DataFrame, members: Members, searches: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Count ``hits`` per target, team and year facet ``value`` for each search in mode ``all``."""
    year = F.expr("string(year(time_stamp)) AS year")
    documents = events.select("target_id", "team_id", year, event_text())
    hits = match_documents(
        documents, extract_search_terms(searches, analyzer), analyzer
    )
    facets = {dim: members[dim] for dim in (TARGETS, TEAMS)}
    return (
        decode(hits.groupBy(hits.columns).count(), facets)
        .unpivot(["search_id", "count"], ["target", "team", "year"], "facet", "value")
        .groupBy("search_id", "facet", "value")
        .agg(F.sum("count").alias("hits"))
    )


def store_predicted_types(
    load: Load, events: DataFrame, event_types: DataFrame, test_start: datetime
) -> DataFrame:
    """Train a naive Bayes text classifier on earlier events and store each event's predicted type.

    An event's ``role`` is ``untyped`` if it has no matching type, ``train`` before ``test_start``
    and ``test`` otherwise. Accuracy per role is stored in a separate table.
    """
    labels = event_types.selectExpr("id AS event_type_id", "id AS label")
    role = (
        F.when(F.col("label").isNull(), "untyped")
        .when(F.col("time_stamp") < test_start, "train")
        .otherwise("test")
    )
    documents = events.join(labels, "event_type_id", "left").select(
        "id", role.alias("role"), "label", event_text()
    )
    model = NaiveBayes.fit(documents.where("role = 'train'"))
    predictions = load.replace(
        PREDICTED_TYPES_TABLE,
        model.predict(documents).toDF(
            "id", "role", "event_type_id", "predicted_type_id"
        ),
    )
    accuracy = predictions.groupBy("role").agg(
        F.count("*").alias("events"),
        F.expr("avg(int(predicted_type_id = event_type_id)) AS accuracy"),
    )
    load.replace(PREDICTION_ACCURACY_TABLE, accuracy)
    return predictions


def _select_timeline_events(
    snapshot: Snapshot, events: DataFrame, target: str
) -> DataFrame:
    target_events = filter_by_member(
        events, TARGETS.key, snapshot.read(TARGETS.table), target
    )
    event_types = {EVENT_TYPES: snapshot.read(EVENT_TYPES.table)}
    return decode(target_events, event_types, required=event_types).selectExpr(_COLUMNS)


def _resolve_table_name(snapshot: Snapshot, target: str, table: str | None) -> str:
    table = table or get_timeline_table_name(target)
    index = get_timeline_index(table)
    required_names = {name.lower() for name in (table, index.table, index.ids_table)}
    conflicts = required_names.intersection(
        map(str.lower, [EVENTS_TABLE, *snapshot.names()])
    )
    if conflicts and list_timelines(snapshot).get(table) != target:
        raise ValueError(
            f"The timeline of {target} needs another name: {min(conflicts)} is taken."
        )
    return table


def _write_timeline(
    load: Load, table: str, events: DataFrame, analyzer: Analyzer, target: str
) -> DataFrame:
    timeline = load.replace(
        table, events.withColumn("search", analyzer.vector(event_text()))
    )
    load.set_properties(table, timeline_of=target)
    get_timeline_index(table).build(load, timeline, analyzer)
    return timeline
