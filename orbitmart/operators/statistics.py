"""Grouped statistics computed without collecting all of a group's rows in a single task."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitmart.operators.joins import salted_join, add_group_aggregates
from orbitmart.operators.rows import union_all
from orbitmart.session import checkpoint, materialize

_MEDIAN_BUCKETS = 64
# Whether ``count`` values ending at ``_rank`` lie below or above the median of ``_size`` values.
_BELOW_MEDIAN = "(_rank < (_size + 1) div 2)"
_ABOVE_MEDIAN = "(_rank - count > _size div 2)"


def aggregate_with_exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *agg_exprs: Column,
    accuracy: int = 10_000,
) -> DataFrame:
    """Aggregate ``agg_exprs`` by non-null keys, and add the exact ``median`` of a double column.

    A quantile sketch bounds the median within a guaranteed rank error. In a second scan, values
    outside the bounds are only counted. The candidates inside, about ``6 / accuracy`` of the group,
    are narrowed to at most ``accuracy`` distinct values, and only these are ranked in one task.
    """
    margin = min(3 / accuracy, 0.5)
    # Small groups are sketched exactly, but their two middle values can be far apart in rank.
    probabilities = [0.0, 0.5 - margin, 0.5 + margin, 1.0]
    group_stats = materialize(
        df.groupBy(*keys).agg(
            *agg_exprs,
            F.count(value_col).alias("_size"),
            F.percentile_approx(value_col, probabilities, accuracy).alias("_sketch"),
        )
    )
    bounds = group_stats.selectExpr(
        *keys,
        "_size",
        f"_sketch[if(_size > {accuracy}, 1, 0)] AS _low",
        f"_sketch[if(_size > {accuracy}, 2, 3)] AS _high",
    )
    value_counts = materialize(
        df.join(bounds, list(keys))
        .where(f"{value_col} <= _high")
        .groupBy(
            *keys,
            "_size",
            F.expr(f"if({value_col} < _low, NULL, {value_col}) AS _value"),
        )
        .count()
    )
    while (
        not value_counts.groupBy(*keys)
        .count()
        .where(f"count > {max(accuracy, 8)}")
        .isEmpty()
    ):
        value_counts = materialize(_narrow_median_candidates(value_counts, keys))
    middle_values = _add_cumulative_rank(value_counts, keys, "_value").where(
        f"NOT {_BELOW_MEDIAN} AND NOT {_ABOVE_MEDIAN}"
    )
    medians = middle_values.groupBy(*keys).agg(F.avg("_value").alias("median"))
    return group_stats.drop("_size", "_sketch").join(medians, list(keys), "left")


def _add_cumulative_rank(
    counts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_first(order_col))
    return counts.withColumn("_rank", F.sum("count").over(window))


def _narrow_median_candidates(
    value_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Bucket each group's distinct values by quantile and keep the buckets containing the median.

    A null ``_value`` represents all values below the remaining candidates.
    """
    probabilities = [i / _MEDIAN_BUCKETS for i in range(1, _MEDIAN_BUCKETS)]
    splits = F.percentile_approx("_value", probabilities).alias("_cuts")
    bucket_sql = "size(filter(_cuts, cut -> cut < _value)) AS _part"
    bucketed = materialize(
        add_group_aggregates(value_counts, keys, [splits], "_value").select(
            *value_counts.columns, F.expr(bucket_sql)
        )
    )
    bucket_sizes = bucketed.groupBy(*keys, "_size", "_part").agg(
        F.sum("count").alias("count")
    )
    retained_buckets = _add_cumulative_rank(bucket_sizes, keys, "_part").where(
        f"NOT {_ABOVE_MEDIAN}"
    )
    retained_buckets = retained_buckets.select(
        *keys, "_part", F.expr(_BELOW_MEDIAN).alias("_below")
    )
    return (
        salted_join(
            bucketed,
            retained_buckets,
            [*keys, "_part"],
            spread_by="_value",
            how="inner",
        )
        .groupBy(*keys, "_size", F.expr("if(_below, NULL, _value) AS _value"))
        .agg(F.sum("count").alias("count"))
    )


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    error: float,
) -> DataFrame:
    """Estimate each ``percentile`` per group, with a relative rank error of at most ``error``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    group_stats = df.groupBy(*keys).agg(
        F.count(value_col).alias("sample_count"),
        F.percentile_approx(value_col, probabilities, math.ceil(1 / error)).alias(
            "values"
        ),
    )
    pairs = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "values"))
    exploded = group_stats.select("*", pairs.alias("percentile", value_col))
    return exploded.select(*keys, "percentile", "sample_count", value_col)


def approx_distinct(
    df: DataFrame, columns: Sequence[str], period_col: str
) -> DataFrame:
    """Estimate distinct counts per ``column_name`` and period, to within about 1%.

    Returns the non-null count ``filled_rows`` and the distinct count ``estimate``. A row with a
    null period is the total across all periods, computed by merging their HyperLogLog sketches.
    """
    # Values are hashed first, because the sketch would skip the empty string.
    hashed = F.when(F.col("value").isNotNull(), F.xxhash64("value"))
    return (
        df.unpivot(period_col, list(columns), "column_name", "value")
        .groupBy("column_name", period_col)
        .agg(
            F.count("value").alias("filled"),
            F.hll_sketch_agg(hashed, 14).alias("sketch"),
        )
        .groupingSets(
            [["column_name", period_col], ["column_name"]], "column_name", period_col
        )
        .agg(
            F.sum("filled").alias("filled_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"),
        )
    )


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sigmas: int = 3,
    exact_bits: int = 16,
) -> DataFrame:
    """Iteratively remove each group's outliers until convergence, using exact integer arithmetic.

    An outlier lies more than ``sigmas`` population standard deviations from the mean of the
    remaining values. Returns the input count (``readings``), the retained count (``kept``), and
    the final mean (``level``) and standard deviation (``deviation``).

    Spark pre-aggregates the int values into blocks that share their leading ``exact_bits`` bits,
    which caps a group at about a million blocks. A task then clips whole blocks. If a bound falls
    inside a block, the group is filtered to the current bounds and aggregated again.
    """
    bit_length_sql = "length(bin(abs(bigint(value))))"
    block_key_sql = f"{bit_length_sql}, shiftright(value, greatest(0, {bit_length_sql} - {exact_bits}))"
    value_counts = df.groupBy(
        F.struct(*keys).alias("group"), F.col(value_col).alias("value")
    ).count()
    schema = (
        f"group {value_counts.schema['group'].dataType.simpleString()}, readings bigint, kept bigint,"
        " level double, deviation double, low bigint, high bigint, settled boolean"
    )

    def clip_group(blocks: pa.Table) -> pa.Table:
        result = _clip_blocks(
            blocks.drop_columns("group").sort_by("low").to_pydict(), sigmas
        )
        return pa.Table.from_pylist([result]).add_column(
            0, "group", blocks["group"][:1]
        )

    results = []
    while True:
        blocks = value_counts.groupBy(
            "group", F.expr(f"struct({block_key_sql}) AS block")
        ).agg(
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr("sum(count) AS count"),
            F.expr("string(sum(decimal(value) * count)) AS total"),
            F.expr(
                "string(sum(CAST(bigint(value) * value AS decimal(19)) * count)) AS squares"
            ),
        )
        result = checkpoint(
            blocks.drop("block").groupBy("group").applyInArrow(clip_group, schema)
        )
        results.append(result)
        unconverged_bounds = result.where("NOT settled").select("group", "low", "high")
        if unconverged_bounds.isEmpty():
            break
        inliers = value_counts.join(unconverged_bounds, "group").where(
            "value BETWEEN low AND high"
        )
        value_counts = checkpoint(inliers.select("group", "value", "count"))

    final_stats = (
        F.max_by(name, "settled").alias(name) for name in ("kept", "level", "deviation")
    )
    merged = (
        union_all(results)
        .groupBy("group")
        .agg(F.max("readings").alias("readings"), *final_stats)
    )
    return merged.selectExpr("group.*", "* EXCEPT (group)")


def _clip_blocks(blocks: dict[str, list], sigmas: int) -> dict:
    """Sigma-clip one group's ascending blocks until convergence or a bound falls inside a block."""
    lows, highs = blocks["low"], blocks["high"]
    prefix_sums = [
        [0, *accumulate(map(int, blocks[name]))]
        for name in ("count", "total", "squares")
    ]
    start, end = 0, len(lows)
    while True:
        count, total, sum_squares = (sums[end] - sums[start] for sums in prefix_sums)
        scaled_variance = count * sum_squares - total**2
        scaled_margin = math.isqrt(sigmas**2 * scaled_variance)
        low = max(-((scaled_margin - total) // count), lows[start])
        high = min((total + scaled_margin) // count, highs[end - 1])
        converged = (low, high) == (lows[start], highs[end - 1])
        start, end = bisect_left(highs, low), bisect_right(lows, high)
        if converged or lows[start] < low or highs[end - 1] > high:
            return {
                "readings": prefix_sums[0][-1],
                "kept": count,
                "level": total / count,
                "deviation": math.sqrt(scaled_variance) / count,
                "low": low,
                "high": high,
                "settled": converged,
            }
