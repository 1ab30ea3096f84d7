"""Track every version of each planned activity with its validity period (SCD Type 2)."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitmart.operators.conversion import Field, Requirement, convert
from orbitmart.operators.sequences import add_sequence_numbers, add_previous_point
from orbitmart.plans.quarantine import quarantine_rows, store_with_quarantine
from orbitmart.plans.staging import (
    drop_table_and_load_state,
    get_file_log_name,
    claim_unapplied_files,
)
from orbitmart.plans.star import START
from orbitmart.session import materialize
from orbitmart.sources.deliveries import parse_delivered_records, get_rejected_files
from orbitmart.sources.feeds import PLAN
from orbitmart.sources.warehouse import Load, Snapshot

HISTORY_TABLE = "plan_history"
# Log of all received activity records. A late-arriving file can turn any of them into a version.
STATEMENTS_TABLE = "plan_statements"

ACTIVITY_KEYS = ["request_name", "time_stamp"]
ATTRIBUTES = (
    "duration team spass_type target library_definition title description".split()
)

_ACTIVITY_KEY_FIELDS = (
    Field("request_name", "string", "request_name", Requirement.VALUE),
    START,
)
_LINEAGE_COLUMNS = ["received_at", "file_id", "record_number"]
_MIN_TIMESTAMP_SQL = "TIMESTAMP '1900-01-01 00:00:00Z'"


def store_history(load: Load, plan: DataFrame, files: DataFrame) -> DataFrame:
    """Rebuild the history from a baseline plan and the files delivered after it.

    Activities are keyed by request name and start time. Plan rows are deduplicated by keeping the
    first per activity when sorted by ``ATTRIBUTES``, nulls last.
    """
    drop_table_and_load_state(load, HISTORY_TABLE)
    valid, rejected = convert(plan, _ACTIVITY_KEY_FIELDS, keep=ATTRIBUTES)
    nulls_last = ", ".join(f"isnull({name}), {name}" for name in ATTRIBUTES)
    min_attributes = F.min_by(
        F.struct(*ATTRIBUTES), F.expr(f"struct({nulls_last})")
    ).alias("attributes")
    baseline = valid.groupBy(*ACTIVITY_KEYS).agg(min_attributes)
    baseline = baseline.selectExpr(
        "*",
        f"{_MIN_TIMESTAMP_SQL} AS received_at",
        "bigint(NULL) AS file_id",
        "0 AS record_number",
    )
    store_with_quarantine(
        load, HISTORY_TABLE, lambda: load.replace(STATEMENTS_TABLE, baseline), rejected
    )
    return extend_history(load, files)


def extend_history(load: Load, files: DataFrame) -> DataFrame:
    """Apply delivered plan files idempotently, in any order, and return the full history.

    Records with the same activity and ``received_at`` are deduplicated by highest ``file_id``, then
    highest ``record_number``. A record starts a new ``version`` if its attributes differ from the
    previous record's. ``valid_from`` is null for the baseline plan, and ``valid_to`` is null for
    the current version.
    """
    files = claim_unapplied_files(load, HISTORY_TABLE, files, PLAN)
    quarantine_rows(
        load, get_file_log_name(HISTORY_TABLE), get_rejected_files(files, PLAN)
    )
    records = parse_delivered_records(files, PLAN, keep=_LINEAGE_COLUMNS)
    valid, rejected = convert(
        records, _ACTIVITY_KEY_FIELDS, keep=[*_LINEAGE_COLUMNS, *ATTRIBUTES]
    )
    updates = valid.select(
        *ACTIVITY_KEYS, F.struct(*ATTRIBUTES).alias("attributes"), *_LINEAGE_COLUMNS
    )
    store_with_quarantine(
        load, HISTORY_TABLE, lambda: load.append(STATEMENTS_TABLE, updates), rejected
    )
    return load.replace(
        HISTORY_TABLE, _build_version_history(load.read(STATEMENTS_TABLE))
    )


def get_plan_as_of(snapshot: Snapshot, as_of: datetime) -> DataFrame:
    """Return each activity's version in effect at ``as_of``, including deliveries at that instant."""
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of)
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
    return snapshot.read(HISTORY_TABLE).where(has_started & not_expired)


def _build_version_history(records: DataFrame) -> DataFrame:
    """Build the versions without sending all of an activity's records to one task, even under skew."""
    latest_attributes = F.max_by(
        "attributes", F.struct("file_id", "record_number")
    ).alias("attributes")
    deduplicated = records.groupBy(*ACTIVITY_KEYS, "received_at").agg(latest_attributes)
    changes = add_previous_point(deduplicated, ACTIVITY_KEYS, "received_at")
    changes = changes.where("NOT attributes <=> previous.attributes").drop("previous")
    versions = materialize(
        add_sequence_numbers(changes, ACTIVITY_KEYS, "received_at", "version")
    )
    end_times = versions.selectExpr(
        *ACTIVITY_KEYS, "version - 1 AS version", "received_at AS valid_to"
    )
    return versions.join(
        end_times.where("version > 0"), [*ACTIVITY_KEYS, "version"], "left"
    ).selectExpr(
        *ACTIVITY_KEYS,
        "int(version)",
        f"nullif(received_at, {_MIN_TIMESTAMP_SQL}) AS valid_from",
        "valid_to",
        "attributes.*",
    )
