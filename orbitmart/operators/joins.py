"""Equi-joins that handle skewed join keys.

Adaptive query execution also splits hot keys, but it detects skew by compressed size, and rows
with the same key compress well. ``join_lookup``, ``add_group_aggregates`` and ``salted_join``
therefore split them explicitly.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitmart.session import get_shuffle_partitions


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join a wide ``df`` to a materialized ``lookup_df`` with at most one row per key.

    A lookup table under ``spark.sql.autoBroadcastJoinThreshold`` is broadcast. Otherwise only the
    most frequent keys are broadcast, a few per shuffle partition, so no remaining key can overload
    a task. Rows with hot or null keys are salted by their input partition. Pass ``key_source`` to
    count key frequencies in a DataFrame that has the same keys and is cheaper to read.
    """
    on = list(on)
    if _can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), on, "left")
    values_df = lookup_df.select(
        *on, F.struct(*lookup_df.drop(*on).columns).alias("_values")
    )
    key_counts = (
        (df if key_source is None else key_source)
        .groupBy(on)
        .agg(F.count("*").alias("_n"))
    )
    hot_keys = key_counts.orderBy(F.desc("_n"), *on).limit(
        4 * get_shuffle_partitions(df)
    )
    hot_values_df = hot_keys.join(
        values_df.join(F.broadcast(hot_keys), on, "left_semi"), on, "left"
    )
    is_cold_key = " AND ".join(["_n IS NULL", *(f"`{key}` IS NOT NULL" for key in on)])
    return (
        df.join(
            F.broadcast(hot_values_df.withColumnRenamed("_values", "_hot_values")),
            on,
            "left",
        )
        .withColumn("_route", F.expr(f"if({is_cold_key}, -1, spark_partition_id())"))
        .join(
            values_df.withColumn("_route", F.explode(F.lit([-1]))),
            [*on, "_route"],
            "left",
        )
        .withColumn("_values", F.coalesce("_hot_values", "_values"))
        .select(*on, *df.drop(*on).columns, "_values.*")
    )


def add_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column], spread_by: str
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows. Rows with a null key get nulls.

    Unlike a window, this never moves a whole group to one partition. Rows are salted by the column
    ``spread_by``, and each group's aggregate row is replicated for every salt in the group.
    """
    salted_df = _add_salt(df, spread_by)
    summary = salted_df.groupBy(*keys).agg(
        *aggregates, F.collect_set("_salt").alias("_salt")
    )
    summary = summary.withColumn("_salt", F.explode("_salt"))
    return salted_df.join(summary, [*keys, "_salt"], "left").drop("_salt")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    Rows are salted by the column ``spread_by``, and lookup rows are replicated for every salt that
    occurs with their key. This scans the keys of ``df`` a second time.
    """
    salted_df = _add_salt(df, spread_by)
    salts_per_key = salted_df.groupBy(*on).agg(F.collect_set("_salt").alias("_salt"))
    replicated_df = salts_per_key.join(lookup_df, list(on)).withColumn(
        "_salt", F.explode("_salt")
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def splittable(summary: DataFrame) -> DataFrame:
    """Rebalance an aggregate to allow skew join optimization on its grouping key.

    Spark splits skewed partitions only if both join sides read directly from a shuffle, which an
    aggregate on the join key does not. Rebalancing it, the small side, restores that plan shape.
    """
    return summary.hint("rebalance")


def join_aggregate(
    df: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large DataFrame to an aggregate grouped by the join keys."""
    return df.join(splittable(summary), list(on), how)


def null_safe_semi_join(
    df: DataFrame, other_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows with a matching key in ``other_df``, using null-safe equality."""
    return _null_safe_filter_join(df, other_df, on, "left_semi")


def null_safe_anti_join(
    df: DataFrame, other_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows with no matching key in ``other_df``, using null-safe equality."""
    return _null_safe_filter_join(df, other_df, on, "left_anti")


def _can_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _add_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(df)))
    )


def _null_safe_filter_join(
    df: DataFrame, other_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    other_keys = other_df.selectExpr(*(f"`{key}` AS `_other_{key}`" for key in on))
    return df.join(
        other_keys,
        reduce(and_, (F.expr(f"`{key}` <=> `_other_{key}`") for key in on)),
        how,
    )
