"""Build, extend and read the star schema of the mission plan."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orbitmart.operators import dimensions
from orbitmart.operators.numbering import add_row_numbers
from orbitmart.plans import star
from orbitmart.plans.timeline import TARGET
from orbitmart.queries.inputs import read_stored_members
from orbitmart.session import run_concurrently
from orbitmart.sources.tables import read_table, table_path
from orbitmart.sources.warehouse import Warehouse


def build_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the five dimensions from the plan and return the union of their rows."""
    with Warehouse.scratch(spark).load() as load:
        members = star.store_dimensions(load, read_table(spark, folder, "master_plan"))
    return dimensions.union_members(members)


def normalize_star(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Build the star schema from the plan and return its events with their dimension labels."""
    with Warehouse.scratch(spark).load() as load:
        star.store_star(load, read_table(spark, folder, "master_plan"), strict)
    events = load.read(star.EVENTS_TABLE)
    decoded = dimensions.decode(events, star.read_dimensions(load))
    return decoded.select(*events.columns, *star.LABEL_COLUMNS)


def lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each plan row's keys in the stored dimensions and count its unmatched labels."""
    plan = read_table(spark, folder, "master_plan")
    plan_with_keys = star.count_unknown_labels(plan, read_stored_members(spark, folder))
    return plan_with_keys.select(
        "start_time_utc", "title", *star.KEY_COLUMNS, "unknown_labels"
    )


def decode_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored events that have a type, replacing dimension keys with labels."""
    events = read_table(spark, folder, "stored_events")
    decoded = dimensions.decode(
        events, read_stored_members(spark, folder), required=[star.EVENT_TYPES]
    )
    return decoded.select("id", "time_stamp", "title", *star.LABEL_COLUMNS)


def filter_by_member(
    spark: SparkSession, folder: str, label: str = TARGET
) -> DataFrame:
    """Filter the stored events by target label and number them in timestamp order."""
    events = read_table(spark, folder, "stored_events")
    targets = read_table(spark, folder, "stored_targets")
    target_events = dimensions.filter_by_member(
        events, star.TARGETS.key, targets, label
    )
    event_details = target_events.select("id", "time_stamp", "title", "description")
    return add_row_numbers(event_details, ["time_stamp", "id"], name="position")


def unused_members(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored dimension rows that no stored event references, as candidates for removal."""
    events = read_table(spark, folder, "stored_events")
    return dimensions.find_unused_members(events, read_stored_members(spark, folder))


def merge_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the plan's new labels into a copy of the stored dimensions and flag the new rows."""
    stored_members = read_stored_members(spark, folder)
    with Warehouse.scratch(spark).load() as load:
        copy_tasks = (
            partial(load.replace, dimension.table, df)
            for dimension, df in stored_members.items()
        )
        run_concurrently(spark, *copy_tasks)
        merged_members = star.extend_dimensions(
            load, read_table(spark, folder, "master_plan")
        )
    existing_keys = dimensions.union_members(stored_members).selectExpr(
        "dimension", "id", "id AS stored_id"
    )
    return (
        dimensions.union_members(merged_members)
        .join(existing_keys, ["dimension", "id"], "left")
        .selectExpr(
            "dimension", "description", "id", "stored_id", "stored_id IS NULL AS is_new"
        )
    )


def append_plan_events(spark: SparkSession, folder: str) -> DataFrame:
    """Append the plan to a copy of the stored events and flag the new rows."""
    with Warehouse.scratch(spark).load() as load:
        for dimension, df in read_stored_members(spark, folder).items():
            load.adopt(
                dimension.table,
                table_path(folder, f"stored_{dimension.table}"),
                df.schema,
            )
        existing_events = load.replace(
            star.EVENTS_TABLE, read_table(spark, folder, "stored_events")
        )
        star.append_events(
            load, read_table(spark, folder, "master_plan"), delivery="master_plan"
        )
    return (
        load.read(star.EVENTS_TABLE)
        .withColumn("last_id", existing_events.selectExpr("max(id)").scalar())
        .selectExpr(
            "id", "if(id <= last_id, id, NULL) AS stored_id", "* EXCEPT (id, last_id)"
        )
        .selectExpr("*", "stored_id IS NULL AS is_new")
    )


def plan_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the stored events by target, team and year, with subtotals and a grand total."""
    members = read_stored_members(spark, folder, [star.TARGETS, star.TEAMS])
    return star.rollup(read_table(spark, folder, "stored_events"), members)


def related_event_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored event's campaign, identified by its minimum event id, and its size."""
    return star.group_into_campaigns(read_table(spark, folder, "stored_events"))


def approx_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of each plan dimension, per year and overall."""
    return star.estimate_dimension_sizes(read_table(spark, folder, "master_plan"))
