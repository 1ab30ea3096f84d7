"""Distributed sorting and row numbering without a single-partition window."""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitmart.session import checkpoint

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_MAX_ROWS_PER_PARTITION = 1 << 33


def range_partition_and_sort(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort ascending with nulls last, so that output files cover consecutive key ranges.

    The input partition id breaks ties. This spreads duplicate keys over several range partitions
    and, unlike a random salt, is deterministic across task retries.
    """
    sort_keys = [F.asc_nulls_last(key) for key in order]
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_keys)
    )


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], name: str = "id", after: int = 0
) -> DataFrame:
    """Sort the rows and prepend a column ``name`` of consecutive numbers starting at ``after + 1``.

    The sorted partitions are checkpointed, so the numbers are stable across repeated reads and
    executor loss. Only one count per partition is collected. Numbering is deterministic as long
    as only identical rows tie on ``order``.
    """
    indexed_df = checkpoint(
        _add_partition_positions(range_partition_and_sort(df, order))
    )
    return _assign_global_row_numbers(
        indexed_df, _count_rows_per_range(indexed_df), name, after
    )


def assign_ids_per_group(
    df: DataFrame, group_col: str, order: Sequence[Column | str], after: dict[str, int]
) -> dict[str, DataFrame]:
    """Number a few named groups in one sort. Each group's ``id`` starts at ``after[name] + 1``."""
    filtered_df = df.where(F.col(group_col).isin(*after))
    indexed_df = checkpoint(
        _add_partition_positions(
            range_partition_and_sort(filtered_df, [group_col, *order])
        )
    )
    partition_sizes = Counter()
    group_sizes = Counter()
    for partition_id, name, count in (
        indexed_df.groupBy("_range", group_col).count().collect()
    ):
        partition_sizes[partition_id] += count
        group_sizes[name] += count

    def assign_group_ids(name: str) -> DataFrame:
        group_offset = sum(
            count for other_name, count in group_sizes.items() if other_name < name
        )
        group_df = indexed_df.where(F.col(group_col) == name).drop(group_col)
        return _assign_global_row_numbers(
            group_df, partition_sizes, "id", after[name] - group_offset
        )

    return {name: assign_group_ids(name) for name in after}


def _add_partition_positions(sorted_df: DataFrame) -> DataFrame:
    return sorted_df.selectExpr(
        "*",
        "spark_partition_id() AS _range",
        f"monotonically_increasing_id() % {_MAX_ROWS_PER_PARTITION} AS _place",
    )


def _count_rows_per_range(df: DataFrame) -> Counter:
    return Counter(dict(df.groupBy("_range").count().collect()))


def _assign_global_row_numbers(
    indexed_df: DataFrame, partition_sizes: Counter, name: str, after: int
) -> DataFrame:
    offsets = accumulate(
        (partition_sizes[i] for i in range(max(partition_sizes, default=0))),
        initial=after + 1,
    )
    row_number_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range] + _place"
    )
    return indexed_df.selectExpr(
        f"{row_number_sql} AS `{name}`", "* EXCEPT (_range, _place)"
    )
