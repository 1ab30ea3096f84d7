"""Data quality reports on the staged feeds, for catching problems before they break a build."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitmart.functions.parsing import parse
from orbitmart.functions.text import digest, normalize_label
from orbitmart.operators.checks import find_key_violations
from orbitmart.operators.conversion import (
    Field,
    Requirement,
    get_valid_rows,
    summarize_invalid_values,
    get_rejected_rows,
)
from orbitmart.operators.extremes import time_bounds
from orbitmart.operators.joins import join_aggregate
from orbitmart.operators.rows import (
    count_by_source,
    drop_header_and_blank_rows,
    union_with_source,
)
from orbitmart.plans.impacts import ID, IMPACT_FIELDS, get_timestamped_impacts
from orbitmart.plans.star import START
from orbitmart.plans.telemetry import ALTITUDE, TIME, build_altitude_series
from orbitmart.session import checkpoint

# Format of the dates that planners enter manually, e.g. 07-Sep-14.
MANUAL_DATE_FORMAT = "dd-MMM-yy"


def find_impact_number_violations(dust: DataFrame) -> DataFrame:
    """Report duplicate and missing impact IDs, and whether the affected rows are exact duplicates."""
    parsed = dust.withColumn("id", parse(ID.source, ID.data_type))
    return find_key_violations(parsed, "id", compare=dust.columns)


def find_missing_start_times(plan: DataFrame) -> DataFrame:
    """Return plan rows without a valid start time, with a ``reason`` of ``null`` or ``invalid``."""
    reason_expr = f"if({START.source} IS NULL, 'null', 'invalid') AS reason"
    return get_rejected_rows(plan, [START]).selectExpr(reason_expr, *plan.columns)


def find_date_mismatches(plan: DataFrame) -> DataFrame:
    """Return plan rows whose manual date differs from the start date both as written and in UTC.

    ``days_off`` is relative to the UTC date. It is null if the manual date cannot be parsed.
    """
    date_fields = [
        START,
        Field("written_date", "date", START.source),
        Field(
            "typed_date",
            "date",
            "date",
            Requirement.NOTHING,
            layouts=(MANUAL_DATE_FORMAT,),
        ),
    ]
    output_columns = [START.source, "date", "request_name"]
    return (
        get_valid_rows(plan.where("date IS NOT NULL"), date_fields, keep=output_columns)
        .where(
            "typed_date IS NULL OR typed_date NOT IN (written_date, date(time_stamp))"
        )
        .selectExpr(*output_columns, "datediff(typed_date, time_stamp) AS days_off")
    )


def find_cast_failures(
    plan: DataFrame, telemetry: DataFrame, dust: DataFrame
) -> DataFrame:
    """Return the distinct non-null values per ``feed`` that would fail the build's type conversions."""
    failures = {
        "master_plan": summarize_invalid_values(plan, [START]),
        "inms": summarize_invalid_values(
            drop_header_and_blank_rows(telemetry, "sclk"), [TIME, ALTITUDE]
        ),
        "cda": summarize_invalid_values(dust, IMPACT_FIELDS),
    }
    return union_with_source(failures, "feed").where("value IS NOT NULL")


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file in the same feed, identified by ``first_file_id``.

    Staging loads these files again, which causes duplicate rows. Empty files are ignored.
    """
    file_hashes = checkpoint(
        files.where("content != ''").select(
            "file_id", "feed", "received_at", digest("feed", "content").alias("digest")
        )
    )
    first_file_id = F.min_by("file_id", F.struct("received_at", "file_id")).alias(
        "first_file_id"
    )
    matched = join_aggregate(
        file_hashes, file_hashes.groupBy("digest").agg(first_file_id), ["digest"]
    )
    return matched.where("file_id != first_file_id").select(
        "file_id", "feed", "first_file_id"
    )


def compute_feed_time_bounds(
    plan: DataFrame, telemetry: DataFrame, dust: DataFrame
) -> DataFrame:
    """Return the count, minimum, maximum and mid-range of valid timestamps per ``relation``."""
    relations = {
        "master_plan": get_valid_rows(plan, [START]).selectExpr(
            "CAST(time_stamp AS timestamp_ntz)"
        ),
        "inms": get_valid_rows(telemetry, [TIME]),
        "cda": get_timestamped_impacts(dust),
        "flyby_altitudes": build_altitude_series(telemetry),
    }
    bounds = {name: time_bounds(df, [], "time_stamp") for name, df in relations.items()}
    return union_with_source(bounds, "relation")


def find_target_spellings(plan: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Return each target ``spelling`` with its row counts and its ``preferred`` variant.

    Spellings with the same normalized form are ranked by frequency in the plan, then by frequency
    in the telemetry, then lexicographically.
    """
    feeds = {
        "plan_rows": plan,
        "telemetry_rows": drop_header_and_blank_rows(telemetry, "sclk"),
    }
    targets_by_feed = {
        name: df.selectExpr("target AS spelling").dropna() for name, df in feeds.items()
    }
    spellings = checkpoint(
        count_by_source(targets_by_feed).withColumn(
            "folded", normalize_label("spelling")
        )
    )
    preferred = spellings.groupBy("folded").agg(
        F.expr(
            "min(struct(-plan_rows, -telemetry_rows, spelling)).spelling AS preferred"
        )
    )
    return spellings.join(preferred, "folded").select(
        "spelling", "folded", "preferred", *feeds
    )
