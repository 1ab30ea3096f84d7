"""Deduplicate versions of wide rows, keeping task size independent of input size.

An aggregation would sort each entire input split before its shuffle. Splits are sized by compressed
bytes, and rows with many short strings are about thirty times larger in memory, so one split can
take gigabytes. Instead, rows are counted, repartitioned across enough tasks, and only then sorted.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROWS_PER_TASK = 100_000
_MAX_ROWS_PER_TASK = 500_000
_BUCKETS = 4096
# Maximum fraction of a partition that one group of co-located rows may occupy.
_MAX_GROUP_SHARE = 0.05


def deduplicate_by_preference(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    together: Column | None = None,
) -> DataFrame:
    """Keep each key's first row by ``order_cols``, nulls last, with its row count as ``copies``.

    Null keys compare equal. A key-only scan counts the rows per hash bucket. Skewed buckets that
    would overload a task are first deduplicated in slices, so a key may have any number of rows.

    ``together`` must be derived from the keys alone, such as a timestamp truncated to the second.
    Rows that share its value are co-located in one partition, so similar rows stay adjacent and
    compress well in the shuffle. Groups that would cause skew are partitioned by key instead.
    """
    group_cols = keys if together is None else [together]
    key_bucket, group_bucket = (
        F.pmod(F.xxhash64(*cols), F.lit(_BUCKETS)) for cols in (keys, group_cols)
    )
    key_bucket_sizes, group_bucket_sizes = _count_rows_per_bucket(
        df, key_bucket, group_bucket
    )
    total_rows = sum(key_bucket_sizes.values())
    skew_threshold = _ROWS_PER_TASK + 2 * total_rows / _BUCKETS
    skewed_buckets = {
        bucket_id: size
        for bucket_id, size in key_bucket_sizes.items()
        if size > skew_threshold
    }

    versions = df.select(*keys, *df.drop(*keys).columns, F.expr("1L AS copies"))
    if skewed_buckets:
        is_skewed = key_bucket.isin(*skewed_buckets)
        # Use several salt values per task to balance the hash partitioning.
        salt = F.expr(f"monotonically_increasing_id() div {_ROWS_PER_TASK // 10}")
        salted = versions.where(is_skewed).withColumn("_slice", salt)
        salted_keys = [*keys, "_slice"]
        deduplicated = _select_first_per_key(
            salted,
            salted_keys,
            order_cols,
            sum(skewed_buckets.values()),
            F.hash(*salted_keys),
        )
        versions = versions.where(~is_skewed).unionByName(deduplicated.drop("_slice"))

    group_skew_threshold = (
        total_rows / _BUCKETS
        + _MAX_GROUP_SHARE * total_rows / _choose_partition_count(df, total_rows)
    )
    skewed_group_buckets = [
        bucket_id
        for bucket_id, size in group_bucket_sizes.items()
        if size > group_skew_threshold
    ]
    partition_hash = F.when(
        group_bucket.isin(skewed_group_buckets), F.hash(*keys)
    ).otherwise(F.hash(*group_cols))
    return _select_first_per_key(versions, keys, order_cols, total_rows, partition_hash)


def _count_rows_per_bucket(
    df: DataFrame, *bucket_exprs: Column
) -> list[dict[int, int]]:
    """Count the rows per bucket for each bucketing expression in a single scan."""
    sizes = [{} for _ in bucket_exprs]
    exploded = df.select(F.posexplode(F.array(*bucket_exprs)))
    for expr_index, bucket_id, size in (
        exploded.groupBy(exploded.columns).count().collect()
    ):
        sizes[expr_index][bucket_id] = size
    return sizes


def _select_first_per_key(
    versions: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    row_count: int,
    partition_hash: Column,
) -> DataFrame:
    # Repartitioning by the keys themselves would cause a second shuffle if a key is a constant.
    rank_window = Window.partitionBy(*keys, "_hash").orderBy(
        *map(F.asc_nulls_last, order_cols)
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        versions.withColumn("_hash", partition_hash)
        .repartition(_choose_partition_count(versions, row_count), "_hash")
        .withColumns(
            {
                "_rank": F.row_number().over(rank_window),
                "copies": F.sum("copies").over(unbounded_window),
            }
        )
        .where("_rank = 1")
        .drop("_rank", "_hash")
    )


def _choose_partition_count(df: DataFrame, row_count: int) -> int:
    """Choose a partition count that uses all cores and limits the rows per task.

    Up to the bypass merge threshold, Spark streams rows into a shuffle; above it, it buffers the
    input split. Partitions may therefore grow to their maximum size before it is exceeded.
    """
    sc = df.sparkSession.sparkContext
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    target_partitions = min(math.ceil(row_count / _ROWS_PER_TASK), bypass_threshold)
    return max(
        sc.defaultParallelism,
        target_partitions,
        math.ceil(row_count / _MAX_ROWS_PER_TASK),
    )
