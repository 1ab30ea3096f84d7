"""Apply each micro-batch to a warehouse exactly once.

Rows can arrive months late and must not be dropped, so a watermark could never evict entries from
Spark's state store. The jobs therefore keep their state in the warehouse tables they maintain.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orbitmart.operators.checks import IntegrityError
from orbitmart.session import temporary_tables
from orbitmart.sources.warehouse import Load, Warehouse

ApplyBatch = Callable[[Load, DataFrame], object]


def with_cached_batch(apply_batch: ApplyBatch) -> ApplyBatch:
    """Wrap a batch handler to cache its input, so multiple actions do not re-read the source."""

    def apply_cached(load: Load, batch_df: DataFrame) -> None:
        try:
            apply_batch(load, batch_df.persist())
        finally:
            batch_df.unpersist()

    return apply_cached


def start_stream(
    rows: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: ApplyBatch,
    interval: str | None = None,
    **settings,
) -> StreamingQuery:
    """Start a streaming query, resuming from any checkpoint for this name and warehouse.

    The query stops after processing all available rows, or keeps polling if given an ``interval``
    such as ``"1 minute"``. The batch ID is committed atomically with the batch's changes, so a
    batch that Spark replays after a restart is detected and skipped.

    Batch IDs are valid only for their checkpoint, and stored state only for its ``settings``.
    If either changes, the query fails rather than losing or duplicating rows.
    """

    def apply_exactly_once(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        identity = {"query": query_id, **settings}
        progress = warehouse.snapshot().streams.get(
            name, {"identity": identity, "batch": -1}
        )
        if progress["identity"] != identity:
            raise IntegrityError(
                f"The tables of {name} belong to another checkpoint or other settings:"
                f" {progress['identity']}, not {identity}."
            )
        if batch_id > progress["batch"]:
            with temporary_tables(warehouse.spark), warehouse.load() as load:
                apply_batch(load, batch_df)
                load.streams[name] = {"identity": identity, "batch": batch_id}

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        rows.writeStream.foreachBatch(apply_exactly_once)
        .option("checkpointLocation", f"{warehouse.location}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
