"""Individual pipeline steps, each run in isolation to inspect its effect on a feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orbitmart.functions.parsing import parse
from orbitmart.functions.times import year_week_columns
from orbitmart.operators import dimensions, extremes, rows
from orbitmart.operators.conversion import get_valid_rows
from orbitmart.operators.numbering import add_row_numbers
from orbitmart.plans import flybys, impacts, star, telemetry
from orbitmart.plans.sql_names import publish_to_sql
from orbitmart.queries.inputs import (
    read_event_documents,
    read_default_series,
    read_stored_members,
)
from orbitmart.sources.feeds import DUST
from orbitmart.sources.tables import SCHEMAS, read_table
from orbitmart.sources.warehouse import Warehouse


def staged_dust(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dust feed into its all-string staging table, preserving the raw values."""
    with Warehouse.scratch(spark).load() as load:
        return load.replace(DUST.staging_table, read_table(spark, folder, DUST.name))


def stored_query_result(spark: SparkSession, folder: str) -> DataFrame:
    """Store the plan's distinct requests in a new table that takes its schema from the query."""
    requests = read_table(spark, folder, "master_plan").selectExpr(
        "request_name AS description"
    )
    with Warehouse.scratch(spark).load() as load:
        return load.replace("request_names", requests.distinct())


def events_inserted_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the plan's events into a declared fact table by column name, with generated ids."""
    plan = read_table(spark, folder, "master_plan")
    valid_events = get_valid_rows(
        plan, star.EVENT_FIELDS, keep=["description", *star.SOURCE_COLUMNS]
    )
    with Warehouse.scratch(spark).load() as load:
        members = star.store_dimensions(load, plan)
        load.declare(star.EVENTS_TABLE, StructType.fromDDL(SCHEMAS["stored_events"]))
        return star.insert_events(load, dimensions.encode(valid_events, members))


def impacts_by_qualified_name(spark: SparkSession, folder: str) -> DataFrame:
    """Store the impacts and read them back through SQL as ``cda.impacts``."""
    with Warehouse.scratch(spark).load() as load:
        impacts.store_impacts(load, read_table(spark, folder, "cda"))
    return publish_to_sql(load)[impacts.IMPACTS_TABLE]


def renamed_dust_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rename the dust feed's raw string columns to match the impacts table."""
    renamed_columns = (
        F.col(field.source).alias(field.name) for field in impacts.IMPACT_FIELDS
    )
    return read_table(spark, folder, "cda").select(*renamed_columns)


def measured_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default target's readings that have an altitude, whether or not it is valid."""
    readings = read_table(spark, folder, "inms").select("sclk", "target", "alt_t")
    return rows.filter_category_measurements(
        readings, "target", telemetry.TARGET, "alt_t"
    )


def readings_without_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Drop repeated header lines and blank rows from the telemetry."""
    return rows.drop_header_and_blank_rows(read_table(spark, folder, "inms"), "sclk")


def impact_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid impact class with its raw string, parsing the missing marker as null."""
    dust = read_table(spark, folder, "cda")
    return get_valid_rows(dust, [impacts.COUNTER], keep=["counter_number", "event_id"])


def unnamed_flybys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly nadirs with typed null columns for later steps to populate."""
    nadirs = flybys.compute_weekly_minima(read_default_series(spark, folder)).select(
        "nadir", "altitude"
    )
    placeholder_columns = {
        "name": "string",
        "start_time": "timestamp",
        "end_time": "timestamp",
    }
    return rows.add_null_columns(nadirs, placeholder_columns)


def retitled_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored events with null or empty titles backfilled from the event id."""
    events = read_table(spark, folder, "stored_events")
    title = F.expr("nvl(nullif(title, ''), 'Event ' || id)")
    with Warehouse.scratch(spark).load() as load:
        return load.replace(star.EVENTS_TABLE, events.withColumn("title", title))


def events_with_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the id and type label of each stored event that references an event type."""
    members = read_stored_members(spark, folder, [star.EVENT_TYPES])
    events = read_table(spark, folder, "stored_events")
    return dimensions.decode(events, members, required=members).select(
        "id", "event_type"
    )


def distinct_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct values of the plan's label columns, including null."""
    return dimensions.distinct_labels(
        read_table(spark, folder, "master_plan"), star.DIMENSIONS
    )


def request_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the request dimension, assigning surrogate keys in code point order, nulls last."""
    labels = dimensions.distinct_labels(
        read_table(spark, folder, "master_plan"), [star.REQUESTS]
    )
    return dimensions.assign_surrogate_keys(labels, {star.REQUESTS: 0})[star.REQUESTS]


def weekly_minima(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum altitude per week."""
    return extremes.group_min(
        read_default_series(spark, folder), flybys.WEEK_KEYS, "altitude"
    )


def altitude_midpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first, last and midpoint timestamps for each altitude in the series."""
    return extremes.time_bounds(
        read_default_series(spark, folder), ["altitude"], "time_stamp"
    )


def weekly_nadirs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time bounds and midpoint of the samples at each week's minimum altitude."""
    nadir_samples = extremes.rows_at_group_min(
        read_default_series(spark, folder), flybys.WEEK_KEYS, "altitude"
    )
    return extremes.time_bounds(
        nadir_samples, [*flybys.WEEK_KEYS, "altitude"], "time_stamp"
    )


def request_midpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first, last and midpoint start times of each request's stored events."""
    events = read_table(spark, folder, "stored_events")
    return extremes.time_bounds(events, ["request_id"], "time_stamp")


def impacts_in_time_order(spark: SparkSession, folder: str) -> DataFrame:
    """Number the dust rows in timestamp order, nulls last."""
    impact_time = parse("impact_event_time", "timestamp").alias("instant")
    parsed_impacts = read_table(spark, folder, "cda").select(impact_time, "event_id")
    return add_row_numbers(
        parsed_impacts, order=parsed_impacts.columns, name="position"
    )


def plan_instants(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw plan start time with its parsed timestamp."""
    return _select_raw_and_parsed(
        read_table(spark, folder, "master_plan"), "start_time_utc", "timestamp"
    )


def plan_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw plan start time with its UTC date, which a time zone offset can shift."""
    return plan_instants(spark, folder).withColumn("value", F.to_date("value"))


def reading_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw telemetry time with its parsed, timezone-naive timestamp."""
    return _select_raw_and_parsed(
        read_table(spark, folder, "inms"), "sclk", "timestamp_ntz"
    )


def reading_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw telemetry time with its calendar year."""
    return reading_times(spark, folder).withColumn(
        "value", year_week_columns("value")["year"]
    )


def reading_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw telemetry time with its ISO week number."""
    return reading_times(spark, folder).withColumn(
        "value", year_week_columns("value")["week"]
    )


def reading_altitudes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw altitude with its parsed value, rounded to the nearest metre."""
    return _select_raw_and_parsed(
        read_table(spark, folder, "inms"), "alt_t", telemetry.ALTITUDE.data_type
    )


def impact_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw impact time with its parsed date, ignoring any time zone offset."""
    return _select_raw_and_parsed(
        read_table(spark, folder, "cda"), "impact_event_time", "date"
    )


def impact_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw impact event id with its parsed integer value."""
    return _select_raw_and_parsed(
        read_table(spark, folder, "cda"), "event_id", "bigint"
    )


def event_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored event's searchable text, treating null fields as empty strings."""
    return read_event_documents(spark, folder)


def flyby_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flyby's id, the zero-based name derived from it, and its timestamp."""
    return flybys.closest_approaches(read_default_series(spark, folder)).select(
        "id", "name", "time_stamp"
    )


def _select_raw_and_parsed(feed: DataFrame, column: str, data_type: str) -> DataFrame:
    return feed.select(
        F.col(column).alias("text"), parse(column, data_type).alias("value")
    )
