"""Queries for schedule conflicts, team utilization, telemetry coverage and plan revisions."""

from pyspark.sql import DataFrame, SparkSession

from orbitmart.plans import history, schedule
from orbitmart.sources.deliveries import parse_delivered_records
from orbitmart.sources.feeds import PLAN
from orbitmart.sources.tables import read_table
from orbitmart.sources.warehouse import Warehouse


def schedule_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """For each activity, count the same team's other activities that overlap it."""
    return schedule.count_conflicts(read_table(spark, folder, "master_plan"))


def team_busy_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return booked time, busy time and peak concurrency per team and day."""
    return schedule.compute_team_utilization(read_table(spark, folder, "master_plan"))


def activity_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the telemetry coverage and minimum altitude for each activity's target."""
    plan = read_table(spark, folder, "master_plan")
    return schedule.compute_telemetry_coverage(plan, read_table(spark, folder, "inms"))


def planned_versus_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days on which each target was planned, observed or both."""
    plan = read_table(spark, folder, "master_plan")
    return schedule.compare_planned_and_observed(
        plan, read_table(spark, folder, "inms")
    )


def plan_revision_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each delivered plan record as unchanged, revised or new against the staged plan."""
    records = parse_delivered_records(read_table(spark, folder, "feed_files"), PLAN)
    return schedule.classify_revisions(
        read_table(spark, folder, "master_plan"), records
    ).select(
        "file_id", "start_time_utc", "request_name", "title", "counterparts", "status"
    )


def plan_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each planned activity with its validity period (SCD Type 2)."""
    plan = read_table(spark, folder, "master_plan")
    files = read_table(spark, folder, "feed_files")
    with Warehouse.scratch(spark).load() as load:
        return history.store_history(load, plan, files)
