"""Streaming ingestion jobs for feed files, the star schema, distinct impacts and search alerts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orbitmart.functions.times import to_micros
from orbitmart.operators.conversion import convert
from orbitmart.operators.joins import null_safe_anti_join
from orbitmart.plans import star
from orbitmart.plans.impacts import IMPACT_FIELDS
from orbitmart.plans.quarantine import store_with_quarantine
from orbitmart.plans.staging import receive_files
from orbitmart.search.analysis import Analyzer
from orbitmart.search.matching import match_documents, extract_search_terms
from orbitmart.session import materialize
from orbitmart.sources.warehouse import Load, Warehouse
from orbitmart.streaming.partitions import (
    PERIOD_COLUMN,
    PERIOD_DAYS,
    collect_partition_values,
    period_start_day,
)
from orbitmart.streaming.runner import with_cached_batch, start_stream

DISTINCT_IMPACTS_TABLE = "distinct_impacts"
ALERTS_TABLE = "search_alerts"


def ingest_files(
    files: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Stage records from well-formed files, quarantine malformed files and log every file."""
    return start_stream(
        files, warehouse, "ingest_files", with_cached_batch(receive_files), interval
    )


def load_star(
    plan: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Atomically append each batch's new dimension values and events to the star schema."""
    return start_stream(
        plan, warehouse, "load_star", with_cached_batch(star.extend_star), interval
    )


def store_distinct_impacts(
    dust: DataFrame,
    warehouse: Warehouse,
    days: int = PERIOD_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Cast, deduplicate and store dust records, regardless of how late a duplicate arrives.

    The table is partitioned into periods of ``days`` days. Each batch is compared only with
    existing rows in the same partitions that have a matching row hash.
    """

    def append_new_impacts(load: Load, typed_df: DataFrame) -> DataFrame:
        derived_columns = {
            "hash": F.xxhash64("*"),
            PERIOD_COLUMN: period_start_day(to_micros("time_stamp"), days),
        }
        impacts = typed_df.distinct().withColumns(derived_columns)
        if DISTINCT_IMPACTS_TABLE in load:
            impacts = materialize(impacts)
            existing_df = load.read(
                DISTINCT_IMPACTS_TABLE, collect_partition_values(impacts)
            )
            hash_matches = existing_df.join(impacts.select("hash"), "hash", "left_semi")
            impacts = null_safe_anti_join(impacts, hash_matches, typed_df.columns)
        return load.append(
            DISTINCT_IMPACTS_TABLE,
            impacts.hint("rebalance", PERIOD_COLUMN),
            PERIOD_COLUMN,
        )

    def apply_batch(load: Load, batch_df: DataFrame) -> None:
        typed_df, rejected_df = convert(batch_df, IMPACT_FIELDS)
        store_with_quarantine(
            load,
            DISTINCT_IMPACTS_TABLE,
            partial(append_new_impacts, load, typed_df),
            rejected_df,
        )

    return start_stream(
        dust, warehouse, "store_distinct_impacts", apply_batch, interval, days=days
    )


def raise_alerts(
    plan: DataFrame,
    searches: DataFrame,
    analyzer: Analyzer,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append an alert for each plan row that contains every lexeme of a search in mode ``all``."""
    documents = plan.select(
        "start_time_utc", "request_name", "title", star.event_text()
    )
    alerts = match_documents(
        documents, extract_search_terms(searches, analyzer), analyzer
    )
    return start_stream(
        alerts,
        warehouse,
        "raise_alerts",
        lambda load, batch_df: load.append(ALERTS_TABLE, batch_df),
        interval,
    )
