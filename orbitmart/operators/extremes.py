"""Per-group minimum, maximum and top-N operators. All reduce each group before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitmart.functions.times import midpoint
from orbitmart.session import materialize


def time_bounds(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return each group's ``row_count``, ``first_time``, ``last_time`` and midpoint ``mid_time``.

    Null times are ignored. With no keys, the result always has one row, even for empty input.
    """
    return (
        df.groupBy(*keys)
        .agg(
            F.count(time_col).alias("row_count"),
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
        )
        .withColumn("mid_time", midpoint("first_time", "last_time"))
    )


def group_min(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Return the minimum of ``measure`` for each group."""
    return df.groupBy(*keys).agg(F.min(measure).alias(measure))


def rows_at_group_min(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Return all rows tied at their group's minimum, excluding those with a null key or measure.

    The minima are materialized first, so Spark knows their size and can avoid shuffling ``df``.
    """
    minima_df = materialize(group_min(df, keys, measure))
    return df.join(minima_df, [*keys, measure], "left_semi").select(df.columns)


def group_min_with_times(
    df: DataFrame, keys: Sequence[str], measure: str, time_col: str
) -> DataFrame:
    """Return each group's minimum, its ``first_time`` and ``last_time``, and midpoint ``nadir``.

    Takes one scan and shuffles one row per group and task. Measures must not be null.
    """
    return (
        df.groupBy(*keys)
        .agg(
            F.expr(f"min(struct({measure}, {time_col})) AS earliest"),
            F.expr(f"max(struct(-{measure}, {time_col})) AS latest"),
        )
        .selectExpr(
            *keys,
            f"earliest.{measure}",
            f"earliest.{time_col} AS first_time",
            f"latest.{time_col} AS last_time",
        )
        .withColumn("nadir", midpoint("first_time", "last_time"))
    )


def group_min_with_counts(
    df: DataFrame, keys: Sequence[str], measure: str, time_col: str
) -> DataFrame:
    """Return ``group_min_with_times`` plus ``sample_count`` and ``tied_count`` at the minimum."""
    partials_df = df.selectExpr(
        *keys,
        measure,
        f"{time_col} AS first_time",
        f"{time_col} AS last_time",
        "1L AS sample_count",
        "1L AS tied_count",
    )
    return merge_lows(partials_df, keys, measure)


def merge_lows(lows: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Merge ``group_min_with_counts`` results from separate batches into one row per group."""
    value_stats = lows.groupBy(*keys, measure).agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("sample_count").alias("sample_count"),
        F.sum("tied_count").alias("tied_count"),
    )
    return (
        value_stats.groupBy(*keys)
        .agg(
            F.expr(
                f"min(struct({measure}, first_time, last_time, tied_count)) AS lowest"
            ),
            F.sum("sample_count").alias("sample_count"),
        )
        .select(*keys, "lowest.*", "sample_count")
        .withColumn("nadir", midpoint("first_time", "last_time"))
    )


def top_with_ties(
    df: DataFrame, keys: Sequence[str], measure: str, top_n: int
) -> DataFrame:
    """Return the rows whose ``rank`` by descending measure is at most ``top_n`` in their group.

    Only ``top_n`` values per group and task are shuffled to compute the ranks. The rows are then
    selected with a join, so a large number of ties never has to pass through one task.
    """
    rank_window = Window.partitionBy(*keys).orderBy(F.desc(measure))
    ranks_df = (
        df.select(*keys, measure, F.row_number().over(rank_window).alias("rank"))
        .where(F.col("rank") <= top_n)
        .groupBy(*keys, measure)
        .agg(F.min("rank").alias("rank"))
    )
    return df.join(materialize(ranks_df), [*keys, measure])
