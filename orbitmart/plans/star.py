"""Star schema for the mission plan: five dimensions and a fact table of planned events."""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from orbitmart.functions.text import concat_skip_nulls, digest
from orbitmart.operators.checks import (
    find_orphan_keys,
    find_key_violations,
    assert_no_violations,
)
from orbitmart.operators.components import group_linked_rows
from orbitmart.operators.conversion import Field, Requirement, get_valid_rows, convert
from orbitmart.operators.dimensions import (
    Dimension,
    Members,
    decode,
    distinct_labels,
    encode,
    deduplicate_members,
    assign_surrogate_keys,
    union_members,
)
from orbitmart.operators.joins import null_safe_semi_join, null_safe_anti_join
from orbitmart.operators.numbering import add_row_numbers
from orbitmart.operators.statistics import approx_distinct
from orbitmart.plans.quarantine import store_with_quarantine
from orbitmart.plans.staging import drop_table_and_load_state
from orbitmart.session import run_concurrently, materialize
from orbitmart.sources.warehouse import Load, Snapshot

EVENTS_TABLE = "plan_events"
MAX_TITLE_LENGTH = 500

EVENT_TYPES = Dimension(
    "event_types", "library_definition", "event_type_id", "event_type"
)
SPASS_TYPES = Dimension("spass_types", "spass_type", "spass_type_id", "spass_type")
TARGETS = Dimension("targets", "target", "target_id", "target")
TEAMS = Dimension("teams", "team", "team_id", "team")
REQUESTS = Dimension("requests", "request_name", "request_id", "request")
DIMENSIONS = (EVENT_TYPES, SPASS_TYPES, TARGETS, TEAMS, REQUESTS)

DIMENSION_TABLES = tuple(dimension.table for dimension in DIMENSIONS)
SOURCE_COLUMNS = tuple(dimension.source for dimension in DIMENSIONS)
KEY_COLUMNS = tuple(dimension.key for dimension in DIMENSIONS)
LABEL_COLUMNS = tuple(dimension.label for dimension in DIMENSIONS)

START = Field("time_stamp", "timestamp", "start_time_utc", Requirement.VALUE)
EVENT_FIELDS = (START, Field("title", f"varchar({MAX_TITLE_LENGTH})", "title"))


def event_text() -> Column:
    """Build the searchable ``text`` of an event or plan row: description, a space, then title."""
    return concat_skip_nulls("description", F.lit(" "), "title").alias("text")


def read_dimensions(snapshot: Snapshot) -> Members:
    """Read the dimension tables that exist in the snapshot."""
    return {
        dim: snapshot.read(dim.table) for dim in DIMENSIONS if dim.table in snapshot
    }


def store_star(load: Load, plan: DataFrame, strict: bool = False) -> None:
    """Rebuild the dimensions and the fact table from a plan.

    Dimension labels come from all rows. Rows with a missing or invalid start time or an overlong
    title are rejected; the rest become events with ids from 1 in time order. Because ids are
    reassigned, tables derived from the previous events are also dropped.
    """
    _drop_star(load)
    extend_star(load, plan, strict)


def extend_star(load: Load, plan: DataFrame, strict: bool = False) -> DataFrame:
    """Incrementally load a plan's new dimension labels and events, and return the added events.

    Existing events are not read, and only the dimension members that the plan references are used.
    """
    members, (valid_rows, rejected_rows) = run_concurrently(
        load.spark, lambda: _add_members(load, plan), lambda: convert_plan(plan)
    )

    def store_events() -> DataFrame:
        events = _assign_next_event_ids(load, encode(valid_rows, members))
        inserted, *_ = run_concurrently(
            load.spark,
            lambda: _append_keyed(load, EVENTS_TABLE, events),
            lambda: assert_no_violations(_build_dimension_checks(members)),
            lambda: assert_no_violations(_build_event_checks(events, events, members)),
        )
        return inserted

    return store_with_quarantine(
        load, EVENTS_TABLE, store_events, rejected_rows, strict
    )


def store_dimensions(load: Load, plan: DataFrame) -> Members:
    """Rebuild the dimensions from the plan's labels with ids from 1, dropping dependent events."""
    _drop_star(load)
    return extend_dimensions(load, plan)


def extend_dimensions(load: Load, plan: DataFrame) -> Members:
    """Insert new labels into the dimensions. Existing surrogate keys never change."""
    assert_no_violations(_build_dimension_checks(_add_members(load, plan)))
    return read_dimensions(load)


def append_events(
    load: Load, plan: DataFrame, delivery: str, strict: bool = False
) -> None:
    """Append a plan's events, assigning ids in time order after the current maximum.

    Labels missing from the dimensions get null foreign keys. The job is idempotent: a plan already
    appended under the same ``delivery`` name is skipped.
    """
    deliveries = load.properties(EVENTS_TABLE).get("deliveries", [])
    if delivery in deliveries:
        return
    load.set_properties(EVENTS_TABLE, deliveries=[*deliveries, delivery])
    valid_rows, rejected_rows = convert_plan(plan)

    def store_events() -> DataFrame:
        members = read_dimensions(load)
        inserted = insert_events(load, encode(valid_rows, members))
        assert_no_violations(
            _build_dimension_checks(members)
            | _build_event_checks(load.read(EVENTS_TABLE), inserted, members)
        )
        return inserted

    store_with_quarantine(load, EVENTS_TABLE, store_events, rejected_rows, strict)


def convert_plan(plan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast the plan's event fields and return the valid rows, with labels, and the rejected rows."""
    return convert(plan, EVENT_FIELDS, keep=["description", *SOURCE_COLUMNS])


def insert_events(load: Load, events: DataFrame) -> DataFrame:
    """Insert events by column name, generating ``id``. Requires all five foreign key columns."""
    return _append_keyed(load, EVENTS_TABLE, _assign_next_event_ids(load, events))


def assign_event_ids(events: DataFrame, after: int = 0) -> DataFrame:
    """Assign each event a deterministic ``id`` in time order.

    Text columns are hashed for tie-breaking, because Spark collects a sample of the sort keys.
    """
    text_columns = ["title", "description"]
    hashes = {f"_{column}_hash": F.md5(column) for column in text_columns}
    sort_keys = [
        "time_stamp",
        *hashes,
        *events.drop("time_stamp", *text_columns).columns,
    ]
    return add_row_numbers(events.withColumns(hashes), sort_keys, after=after).drop(
        *hashes
    )


def count_unknown_labels(plan: DataFrame, members: Members) -> DataFrame:
    """Look up each plan row's dimension keys and count the failed lookups in ``unknown_labels``."""
    unmatched_flags = (
        f"int({dim.source} IS NOT NULL AND {dim.key} IS NULL)" for dim in members
    )
    plan_with_keys = encode(
        plan, {dim: deduplicate_members(table) for dim, table in members.items()}
    )
    return plan_with_keys.withColumn(
        "unknown_labels", F.expr(" + ".join(unmatched_flags))
    )


def rollup(events: DataFrame, members: Members) -> DataFrame:
    """Count events and distinct requests by target, team and year, with subtotals and grand total.

    ``level`` is the number of grouping columns, which distinguishes a subtotal from a null label.
    """
    per_request = events.groupBy(
        "target_id", "team_id", F.year("time_stamp").alias("year"), "request_id"
    ).agg(
        F.count("*").alias("event_count"),
        F.min("time_stamp").alias("first_time"),
        F.max("time_stamp").alias("last_time"),
    )
    return (
        decode(per_request, {dim: members[dim] for dim in (TARGETS, TEAMS)})
        .rollup("target", "team", "year")
        .agg(
            F.expr("3 - bit_count(grouping_id()) AS level"),
            F.sum("event_count").alias("event_count"),
            F.count_distinct("request_id").alias("request_count"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def group_into_campaigns(events: DataFrame) -> DataFrame:
    """Group events into connected components linked by a shared request or description."""
    description_hash = F.when(F.trim("description") != "", digest("description"))
    return group_linked_rows(events, [F.col(REQUESTS.key), description_hash])


def estimate_dimension_sizes(plan: DataFrame) -> DataFrame:
    """Estimate the cardinality of each dimension, per year and overall."""
    plan_with_year = get_valid_rows(plan, [START], keep=SOURCE_COLUMNS).withColumn(
        "year", F.year("time_stamp")
    )
    return approx_distinct(plan_with_year, SOURCE_COLUMNS, "year")


def _drop_star(load: Load) -> None:
    if EVENTS_TABLE in load:
        load.drop(*load.properties(EVENTS_TABLE).get("keyed_tables", []))
    drop_table_and_load_state(load, EVENTS_TABLE)
    load.drop(*DIMENSION_TABLES)


def _add_members(load: Load, plan: DataFrame) -> Members:
    """Insert the plan's new labels and return all members it references, existing and new."""
    labels, existing_members = distinct_labels(plan, DIMENSIONS), None
    if stored_dimensions := read_dimensions(load):
        # Materialize so Spark knows the batch's size, broadcasts it and only scans the dimensions.
        labels = materialize(labels)
        existing_members = materialize(
            null_safe_semi_join(
                union_members(stored_dimensions), labels, labels.columns
            )
        )
        labels = null_safe_anti_join(labels, existing_members, labels.columns)
    new_members = assign_surrogate_keys(
        labels, {dim: _get_max_id(load, dim.table) for dim in DIMENSIONS}
    )
    append_jobs = (
        partial(_append_keyed, load, dim.table, new_members[dim]) for dim in DIMENSIONS
    )
    inserted = dict(zip(DIMENSIONS, run_concurrently(load.spark, *append_jobs)))
    if existing_members is None:
        return inserted
    return {
        dim: rows.unionByName(
            existing_members.where(existing_members.dimension == dim.table).drop(
                "dimension"
            )
        )
        for dim, rows in inserted.items()
    }


def _assign_next_event_ids(load: Load, events: DataFrame) -> DataFrame:
    facts = events.select("time_stamp", "title", "description", *KEY_COLUMNS)
    return assign_event_ids(facts, after=_get_max_id(load, EVENTS_TABLE))


def _get_max_id(load: Load, table: str) -> int:
    """Return a table's maximum id. Only tables written by other jobs need a one-time scan."""
    if table not in load:
        return 0
    if "last_id" not in load.properties(table):
        load.set_properties(
            table, last_id=load.read(table).agg(F.max("id")).first()[0] or 0
        )
    return load.properties(table)["last_id"]


def _append_keyed(load: Load, table: str, rows: DataFrame) -> DataFrame:
    last_id = _get_max_id(load, table)
    write_metrics = Observation()
    inserted = load.append(
        table, rows.observe(write_metrics, F.count("*").alias("rows"))
    )
    load.set_properties(table, last_id=last_id + write_metrics.get["rows"])
    return inserted


def _build_dimension_checks(members: Members) -> dict[str, DataFrame]:
    """Build the id and label uniqueness check. As in SQL, multiple null labels are allowed."""
    keys = union_members(members).selectExpr(
        "explode(array(dimension || ' id ' || id,"
        " dimension || nvl(' label ' || description, ' unlabelled ' || id))) AS member"
    )
    return {"dimension id or label is not unique": find_key_violations(keys, "member")}


def _build_event_checks(
    pk_events: DataFrame, fk_events: DataFrame, members: Members
) -> dict[str, DataFrame]:
    parent_tables = {dim.key: table for dim, table in members.items()}
    return {
        "event id is not a key": find_key_violations(pk_events, "id"),
        "event names no member": find_orphan_keys(fk_events, parent_tables),
    }
