"""Time-partitioned state, so batch cost scales with the affected partitions, not the history."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitmart.functions.times import DAY, floor_to
from orbitmart.session import checkpoint
from orbitmart.sources.warehouse import Load

PERIOD_COLUMN = "period"
# Use shorter periods for high-volume feeds. A partition should hold at most a few gigabytes.
PERIOD_DAYS = 32
# Sentinel partition value for rows that do not belong to a single period.
NO_PERIOD = -(1 << 30)


def period_start_day(micros: Column, days: int) -> Column:
    """Return the first epoch day of the ``days``-day period that contains a timestamp."""
    return F.coalesce(
        (floor_to(micros, days * DAY) / DAY).cast("int"), F.lit(NO_PERIOD)
    )


def collect_partition_values(
    df: DataFrame, partition_column: str = PERIOD_COLUMN
) -> set[int]:
    """Collect the distinct partition values. Their cardinality is bounded by the date range."""
    return {value for (value,) in df.select(partition_column).distinct().collect()}


def merge_into_partitions(
    load: Load,
    table: str,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    partition_column: str = PERIOD_COLUMN,
    also: Collection[int] = (),
) -> set[int] | None:
    """Rewrite the partitions found in ``updates_df`` or listed in ``also``, and return their values.

    ``merge_fn`` receives the union of the updates and the existing rows of those partitions, and
    returns the rows to write. If the table does not exist, it is created and ``None`` is returned.
    """
    affected_partitions = None
    if table in load:
        updates_df = checkpoint(updates_df)
        affected_partitions = collect_partition_values(
            updates_df, partition_column
        ).union(also)
        updates_df = load.read(table, affected_partitions).unionByName(updates_df)
    load.append(
        table,
        merge_fn(updates_df).hint("rebalance", partition_column),
        partition_column,
        replacing=affected_partitions or (),
    )
    return affected_partitions
