"""Analyze the plan's schedule: overlaps, team utilization, revisions and telemetry coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitmart.functions.parsing import parse
from orbitmart.functions.text import digest, normalize_label
from orbitmart.operators.conversion import Field, Requirement, get_valid_rows
from orbitmart.operators.joins import join_aggregate
from orbitmart.operators.periods import (
    count_overlaps,
    compute_daily_utilization,
    aggregate_samples_in_periods,
)
from orbitmart.operators.rows import count_by_source
from orbitmart.plans.star import START
from orbitmart.plans.telemetry import TIME, parse_samples
from orbitmart.sources.feeds import PLAN

DURATION = Field("duration", "interval", "duration", Requirement.VALUE)


def parse_activities(plan: DataFrame, *keep: str) -> DataFrame:
    """Return ``keep``, ``start_time`` and ``end_time`` for rows with a valid start and duration."""
    return get_valid_rows(plan, [START, DURATION], keep).selectExpr(
        *keep, "time_stamp AS start_time", "time_stamp + duration AS end_time"
    )


def count_conflicts(plan: DataFrame) -> DataFrame:
    """For each activity, count the same team's other activities that overlap it."""
    return count_overlaps(
        parse_activities(plan, "team", "request_name"), ["team"], "conflicts"
    )


def compute_team_utilization(plan: DataFrame) -> DataFrame:
    """Return booked time, busy time and peak concurrent activities per team and UTC date."""
    utilization = compute_daily_utilization(parse_activities(plan, "team"), ["team"])
    return utilization.withColumnRenamed("peak", "peak_activities")


def compute_telemetry_coverage(plan: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Return the target's sample count and minimum altitude during each activity."""
    normalized_target = normalize_label("target")
    activities = parse_activities(plan, "target", "request_name").withColumn(
        "body", normalized_target
    )
    samples = parse_samples(telemetry).withColumn("body", normalized_target)
    return aggregate_samples_in_periods(
        activities, samples, ["body"], "time_stamp", "altitude"
    ).selectExpr(
        "start_time",
        "end_time",
        "target",
        "request_name",
        "sample_count",
        "lowest AS lowest_altitude",
    )


def compare_planned_and_observed(plan: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Count plan and telemetry rows per normalized target and date, flagging which feeds have data."""

    def get_target_dates(df: DataFrame, time_field: Field) -> DataFrame:
        valid = get_valid_rows(
            df.where("target IS NOT NULL"), [time_field], keep=["target"]
        )
        return valid.select(normalize_label("target"), F.to_date("time_stamp")).toDF(
            "target", "date"
        )

    status_expr = """CASE WHEN observed = 0 THEN 'planned_only' WHEN planned = 0 THEN 'observed_only'
        ELSE 'both' END AS status"""
    counts = count_by_source(
        {
            "planned": get_target_dates(plan, START),
            "observed": get_target_dates(telemetry, TIME),
        }
    )
    return counts.selectExpr("*", status_expr)


def classify_revisions(plan: DataFrame, records: DataFrame) -> DataFrame:
    """Add a ``counterparts`` count and a ``status`` to delivered plan records.

    ``counterparts`` counts plan rows with the same request name and start instant. A record is
    ``unchanged`` if it exactly matches a plan row, ``revised`` if it only has counterparts, and
    ``new`` otherwise.
    """
    match_columns = {
        "instant": parse(START.source, START.data_type),
        "digest": digest(*PLAN.columns),
    }
    plan = plan.withColumns(match_columns)
    join_keys = ["request_name", "instant"]
    key_counts = plan.groupBy(*join_keys).agg(F.count("*").alias("counterparts"))
    row_hashes = plan.selectExpr("digest", "true AS is_known").distinct()
    joined = join_aggregate(
        join_aggregate(records.withColumns(match_columns), key_counts, join_keys),
        row_hashes,
        ["digest"],
    )
    return joined.selectExpr(
        *records.columns,
        "nvl(counterparts, 0) AS counterparts",
        """CASE WHEN is_known THEN 'unchanged' WHEN counterparts > 0 THEN 'revised' ELSE 'new' END
            AS status""",
    )
