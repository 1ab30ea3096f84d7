"""Data quality checks and profiling for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from orbitmart.operators.checks import find_orphan_keys, find_overlong_values
from orbitmart.operators.profiling import profile_text
from orbitmart.operators.rows import union_with_source
from orbitmart.plans import quality
from orbitmart.plans.star import MAX_TITLE_LENGTH
from orbitmart.queries.inputs import read_staged_feeds, read_stored_members
from orbitmart.sources.feeds import FEEDS
from orbitmart.sources.tables import read_table


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate and missing impact numbers that would violate a primary key constraint."""
    return quality.find_impact_number_violations(read_table(spark, folder, "cda"))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys in the stored events that have no matching dimension row."""
    parent_tables = {
        dim.key: table for dim, table in read_stored_members(spark, folder).items()
    }
    return find_orphan_keys(read_table(spark, folder, "stored_events"), parent_tables)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find plan rows that cannot be loaded as events because the start time is missing."""
    return quality.find_missing_start_times(read_table(spark, folder, "master_plan"))


def check_max_length(spark: SparkSession, folder: str) -> DataFrame:
    """Find plan titles over the length limit, distinguishing padding from excess content."""
    overlong = find_overlong_values(
        read_table(spark, folder, "master_plan"), "title", MAX_TITLE_LENGTH
    )
    return overlong.select(
        "start_time_utc", "request_name", "title_length", "verdict", "stored_title"
    )


def check_plan_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Find plan rows whose manually entered date does not match the start time the build uses."""
    return quality.find_date_mismatches(read_table(spark, folder, "master_plan"))


def check_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Find all staged values that would fail to cast in a strict build."""
    return quality.find_cast_failures(*read_staged_feeds(spark, folder))


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find files that duplicate an earlier delivery and would be staged twice."""
    return quality.find_duplicate_files(read_table(spark, folder, "feed_files"))


def feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every string column in the three feeds."""
    profiles = {
        feed.name: profile_text(read_table(spark, folder, feed.name)) for feed in FEEDS
    }
    return union_with_source(profiles, "feed")


def target_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """List each target's spelling variants in the plan and telemetry, with the canonical form."""
    plan, telemetry, _ = read_staged_feeds(spark, folder)
    return quality.find_target_spellings(plan, telemetry)


def time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest, latest and midpoint timestamps of each feed and the altitude series."""
    return quality.compute_feed_time_bounds(*read_staged_feeds(spark, folder))
