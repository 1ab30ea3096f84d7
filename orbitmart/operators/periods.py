"""Operators over half-open time intervals ``[start_time, end_time)``, called periods.

None of them self-joins periods or range-joins them to the rows they cover, so the cost does not
depend on how much the periods overlap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitmart.functions.times import DAY, SECOND, floor_to, to_micros
from orbitmart.operators.joins import join_lookup, join_aggregate
from orbitmart.operators.ranges import add_range_ids
from orbitmart.session import checkpoint, materialize

# Bucket widths in microseconds, from fine to coarse. Each divides the next.
_TIME_BUCKET_WIDTHS = (1, 100, 10_000, *(SECOND * 20**level for level in range(7)))


def count_overlaps(
    periods: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add to each period the number of other periods with the same key that overlap it.

    The count is the number of periods that start before it ends, minus those that have ended by
    its start, minus one for itself. Empty periods and periods with a null key are dropped.
    """
    periods = _filter_valid_periods(periods, keys)
    endpoints = materialize(_build_sweep_line(periods, keys))
    time_sql = "timestamp_micros(at)"
    ends = endpoints.selectExpr(
        *keys, f"{time_sql} AS end_time", "started - starting AS _started_earlier"
    )
    starts = endpoints.selectExpr(*keys, f"{time_sql} AS start_time", "ended AS _ended")
    joined = join_lookup(periods, starts, [*keys, "start_time"])
    joined = join_lookup(joined, ends, [*keys, "end_time"], key_source=periods)
    return joined.select(
        *periods.columns, F.expr("_started_earlier - _ended - 1").alias(output_col)
    )


def compute_daily_utilization(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute utilization per key and UTC ``date``.

    Returns the summed duration of the periods (``booked_micros``), the duration of their union
    (``busy_micros``) and the maximum concurrency (``peak``).
    """
    active_segments = _build_sweep_line(
        _filter_valid_periods(periods, keys), keys
    ).where("started > ended")
    days = F.sequence(floor_to(F.col("at"), DAY), F.col("next_at") - 1, F.lit(DAY))
    return (
        active_segments.withColumn("day", F.explode(days))
        .selectExpr(
            *keys,
            "date(timestamp_micros(day)) AS date",
            "started - ended AS running",
            f"least(next_at, day + {DAY}) - greatest(at, day) AS length",
        )
        .groupBy(*keys, "date")
        .agg(
            F.expr("sum(running * length) AS booked_micros"),
            F.sum("length").alias("busy_micros"),
            F.max("running").alias("peak"),
        )
    )


def aggregate_samples_in_periods(
    periods: DataFrame,
    samples: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measure: str,
) -> DataFrame:
    """Add to each period the ``sample_count`` and ``lowest`` measure of same-key samples in it.

    Samples are pre-aggregated into time buckets of several widths. Each period is decomposed
    exactly into the widest buckets that fit, a few dozen per width, and joined to those instead of
    the raw samples.
    """
    period_keys = [*keys, "start_time", "end_time"]
    bucket_ranges = checkpoint(
        _split_into_bucket_ranges(
            _filter_valid_periods(periods, keys).select(*period_keys).distinct()
        )
    )
    widths = sorted(
        width for (width,) in bucket_ranges.select("width").distinct().collect()
    )

    partials = samples.select(
        *keys,
        to_micros(time_col).alias("cell"),
        F.expr("1L AS sample_count"),
        F.col(measure).alias("lowest"),
    )
    buckets = _aggregate_time_buckets(
        partials, keys, [width for width in widths if width >= SECOND] or [SECOND]
    )
    if subsecond_widths := [width for width in widths if width < SECOND]:
        # Sub-second buckets barely reduce the data, so build them only at period boundaries.
        boundaries = bucket_ranges.where(F.col("width") < SECOND)
        boundaries = boundaries.select(
            *keys, floor_to(F.col("parent"), SECOND).alias("second")
        ).distinct()
        boundary_samples = partials.withColumn(
            "second", floor_to(F.col("cell"), SECOND)
        )
        boundary_samples = join_aggregate(
            boundary_samples, boundaries, boundaries.columns, "left_semi"
        )
        buckets = buckets.unionByName(
            _aggregate_time_buckets(boundary_samples, keys, subsecond_widths)
        )

    joined = bucket_ranges.join(buckets, [*keys, "width", "parent"])
    totals = _merge_partial_aggregates(
        joined.where("cell >= tile_start AND cell < tile_end"), *period_keys
    )
    return join_aggregate(periods, totals, period_keys).fillna(0, "sample_count")


def _merge_partial_aggregates(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.sum("sample_count").alias("sample_count"), F.min("lowest").alias("lowest")
    )


def _aggregate_time_buckets(
    partials: DataFrame, keys: Sequence[str], widths: Sequence[int]
) -> DataFrame:
    """Aggregate samples per time bucket (``cell``) at each ``width``, adding its ``parent``."""
    bucket = F.col("cell")
    finest_buckets = _merge_partial_aggregates(
        partials, *keys, floor_to(bucket, widths[0]).alias("cell")
    )
    return _merge_partial_aggregates(
        finest_buckets.selectExpr("*", _bucket_levels_sql(widths)),
        *keys,
        "width",
        floor_to(bucket, F.col("wider")).alias("parent"),
        floor_to(bucket, F.col("width")).alias("cell"),
    )


def _filter_valid_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    return periods.where("start_time < end_time").dropna(subset=list(keys))


def _build_sweep_line(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and period endpoint ``at``, in microseconds.

    Each row has the number of periods ``starting`` there, the cumulative ``started`` and ``ended``
    counts, and the key's next endpoint ``next_at``. Running totals are computed per time range and
    offset by the totals of earlier ranges, so no window spans all endpoints of a key.
    """
    endpoints_sql = """inline(array(
        struct(unix_micros(start_time) AS at, 1 AS starting, 0 AS ending),
        struct(unix_micros(end_time) AS at, 0 AS starting, 1 AS ending)))"""
    sums = [F.sum("starting").alias("starting"), F.sum("ending").alias("ending")]
    endpoints = periods.selectExpr(*keys, endpoints_sql).groupBy(*keys, "at").agg(*sums)
    endpoints = add_range_ids(checkpoint(endpoints), F.col("at"))

    key_window = Window.partitionBy(*keys).orderBy("_range")
    range_offsets = (
        endpoints.groupBy(*keys, "_range")
        .agg(*sums, F.min("at").alias("at"))
        .select(
            *keys,
            "_range",
            (F.sum("starting").over(key_window) - F.col("starting")).alias("started"),
            (F.sum("ending").over(key_window) - F.col("ending")).alias("ended"),
            F.lead("at").over(key_window).alias("next_at"),
        )
    )
    range_window = Window.partitionBy("_range", *keys).orderBy("at")
    return endpoints.join(range_offsets, ["_range", *keys]).select(
        *keys,
        "at",
        "starting",
        (F.col("started") + F.sum("starting").over(range_window)).alias("started"),
        (F.col("ended") + F.sum("ending").over(range_window)).alias("ended"),
        F.coalesce(F.lead("at").over(range_window), "next_at").alias("next_at"),
    )


def _bucket_levels_sql(widths: Sequence[int]) -> str:
    """Build a SQL generator of each ``width`` and the next ``wider`` one (itself if widest)."""
    parent_widths = dict(zip(_TIME_BUCKET_WIDTHS, _TIME_BUCKET_WIDTHS[1:]))
    pairs = (
        f"struct({width}L AS width, {parent_widths.get(width, width)}L AS wider)"
        for width in widths
    )
    return f"inline(array({', '.join(pairs)}))"


def _split_into_bucket_ranges(periods: DataFrame) -> DataFrame:
    """Split periods into ranges of contiguous buckets that share a ``width`` and ``parent``.

    At each width, the buckets fully inside a period lie between ``low`` and ``high``. Those not
    covered by wider buckets form at most two ranges, one at either end.
    """
    bounds = periods.selectExpr(
        "*", _bucket_levels_sql(_TIME_BUCKET_WIDTHS)
    ).selectExpr(
        "*",
        "unix_micros(start_time) + pmod(-unix_micros(start_time), width) AS low",
        "unix_micros(end_time) - pmod(unix_micros(end_time), width) AS high",
    )
    parents_sql = """explode(CASE WHEN width = wider THEN sequence(low, high - 1, width)
        ELSE array_distinct(array(low - pmod(low, wider), high - 1 - pmod(high - 1, wider))) END)"""
    return (
        bounds.where("low < high")
        .selectExpr("*", f"{parents_sql} AS parent")
        .selectExpr(
            "*",
            "greatest(low, parent) AS tile_start",
            "least(high, parent + wider) AS tile_end",
        )
        .where("tile_end - tile_start < wider OR width = wider")
        .drop("low", "high", "wider")
    )
