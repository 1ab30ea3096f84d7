"""Time series operators: lag, as-of joins, sessionization into runs, and resampling.

A window partitioned by key alone, or by a fixed time interval, would put a hot key or a hot minute
into one task. Instead, rows are first deduplicated to one point per timestamp. Windows are then
partitioned by quantile-based time ranges, and one summary row per range carries state across range
boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orbitmart.functions.times import (
    DAY,
    ceil_to,
    floor_to,
    to_micros,
    to_timestamp_ntz,
)
from orbitmart.operators.joins import join_lookup
from orbitmart.operators.ranges import add_range_ids
from orbitmart.session import checkpoint, materialize


def add_previous_point(
    points: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add ``previous``, a struct of the preceding point with the same key, or null for the first.

    Timestamps must be unique per key.
    """
    value_cols = [column for column in points.columns if column not in keys]
    packed = points.select(
        *keys, to_micros(time_col).alias("_at"), F.struct(*value_cols).alias("_point")
    )
    return _forward_fill_previous_point(packed, keys).select(
        *keys, "_point.*", "previous"
    )


def add_sequence_numbers(
    points: DataFrame, keys: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Number each key's points from 1 in time order. Timestamps must be unique per key."""
    with_ranges = add_range_ids(checkpoint(points), to_micros(time_col))
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_range"))
    counts = with_ranges.groupBy(*keys, "_range").count()
    range_offsets = counts.select(
        *keys, "_range", (running_count - F.col("count")).alias("_earlier")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keys, "_range").orderBy(time_col)
    )
    numbered = with_ranges.join(range_offsets, [*keys, "_range"]).withColumn(
        output_col, F.col("_earlier") + row_number
    )
    return numbered.drop("_range", "_earlier")


def join_as_of(
    df: DataFrame, time_col: str, points: DataFrame, point_time_col: str, tolerance: int
) -> DataFrame:
    """Join each row to the latest point at or before it, within ``tolerance`` microseconds.

    The point's columns are null for unmatched rows. Point timestamps must be unique.
    """
    df = checkpoint(df.withColumn("_at", to_micros(time_col)))
    # Days are matched independently, so points near midnight are replicated into the next day.
    micros, width = F.col("_at"), max(DAY, tolerance)
    days = F.array_distinct(
        F.array(floor_to(micros, width), floor_to(micros + tolerance, width))
    )
    packed = points.select(
        to_micros(point_time_col).alias("_at"), F.struct("*").alias("_point")
    )
    lookup_times = (
        df.select(micros, floor_to(micros, width).alias("_day")).dropna().distinct()
    )
    packed = packed.withColumn("_day", F.explode(days))
    timeline = packed.unionByName(lookup_times, allowMissingColumns=True)

    age = micros - to_micros(f"previous.{point_time_col}")
    matches = (
        _forward_fill_previous_point(timeline, ["_day"])
        .where(F.col("_point").isNull() & (age <= tolerance))
        .select("_at", "previous.*")
    )
    return join_lookup(df, materialize(matches), ["_at"]).drop("_at")


def aggregate_spans_by_bucket(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bucket_width: int,
    *agg_exprs: Column,
) -> DataFrame:
    """Compute ``start_time``, ``end_time`` and ``agg_exprs`` per key and time bucket."""
    return df.groupBy(
        *keys, floor_to(to_micros(time_col), bucket_width).alias("cell")
    ).agg(
        F.min(time_col).alias("start_time"),
        F.max(time_col).alias("end_time"),
        *agg_exprs,
    )


def assign_run_ids(spans: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Add a ``run`` ID, starting at 1 per key, shared by spans at most ``max_gap`` apart.

    Also adds ``gap_micros`` since the previous span, null at the start of a run. Spans may overlap.
    Each key must have few spans, such as the output of ``aggregate_spans_by_bucket`` with buckets
    no wider than ``max_gap``.
    """
    key_window = Window.partitionBy(*keys).orderBy("start_time")
    max_previous_end = F.max("end_time").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = to_micros("start_time") - to_micros(max_previous_end)
    return spans.withColumn("gap_micros", F.when(gap <= max_gap, gap)).withColumn(
        "run", F.count_if(F.col("gap_micros").isNull()).over(key_window)
    )


def summarize_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, measure: str, max_gap: int
) -> DataFrame:
    """Split each key's rows into runs at gaps over ``max_gap`` microseconds and summarize them.

    Returns ``run``, ``start_time``, ``end_time``, ``sample_count``, the ``lowest`` measure, its
    first occurrence ``lowest_time``, and ``longest_gap_micros``.
    """
    points = df.groupBy(*keys, time_col).agg(
        F.min(measure).alias(measure), F.count("*").alias("copies")
    )
    micros = to_micros(time_col)
    bucket_keys = ["_range", "cell", *keys]
    spans = (
        add_range_ids(checkpoint(points), micros)
        .withColumn("cell", floor_to(micros, max_gap + 1))
        .withColumn(
            "step",
            micros
            - F.lag(micros).over(Window.partitionBy(bucket_keys).orderBy(time_col)),
        )
        .groupBy(bucket_keys)
        .agg(
            F.min(time_col).alias("start_time"),
            F.max(time_col).alias("end_time"),
            F.sum("copies").alias("copies"),
            F.max("step").alias("step"),
            F.expr(
                f"min(struct({measure} AS lowest, {time_col} AS lowest_time)) AS low"
            ),
        )
    )
    return (
        assign_run_ids(spans, keys, max_gap)
        .groupBy(*keys, "run")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("copies").alias("sample_count"),
            F.min("low").alias("low"),
            F.expr("max(greatest(step, gap_micros, 0L)) AS longest_gap_micros"),
        )
        .selectExpr("* EXCEPT (low)", "low.*")
    )


def resample(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measure: str,
    step: int,
    max_gap: int,
) -> DataFrame:
    """Resample a measure at multiples of ``step`` microseconds, filling gaps up to ``max_gap``.

    Duplicate timestamps use the minimum value. Values between points are linearly interpolated and
    flagged as ``interpolated``. Only the first and last point in each grid interval affect the
    result, so the rest are dropped before the shuffle.
    """
    buckets = (
        df.select(*keys, to_micros(time_col).alias("at"), F.col(measure).alias("value"))
        .groupBy(*keys, F.timestamp_micros(floor_to(F.col("at"), step)).alias("cell"))
        .agg(
            F.expr("min(struct(at, value)) AS head"),
            F.expr("min(struct(-at AS back, at, value)) AS tail"),
        )
    )
    pairs = add_previous_point(buckets, keys, "cell").selectExpr(
        *keys,
        "head",
        f"if(head.at - previous.tail.at <= {max_gap}, previous.tail, NULL) AS tail",
    )
    start = ceil_to(F.expr("coalesce(tail.at + 1, head.at)"), step)
    end = F.col("head.at")
    grid = F.explode(
        F.when(start <= end, F.sequence(start, end, F.lit(step).cast("long")))
    )
    interpolation_sql = "tail.value + double(head.value - tail.value) * (at - tail.at) / (head.at - tail.at)"
    return pairs.withColumn("at", grid).select(
        *keys,
        to_timestamp_ntz("at").alias(time_col),
        F.expr(f"if(at = head.at, double(head.value), {interpolation_sql})").alias(
            measure
        ),
        F.expr("at != head.at AS interpolated"),
    )


def _forward_fill_previous_point(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``previous``, the key's last non-null ``_point`` before each row, ordered by ``_at``.

    On equal timestamps, rows with a null ``_point`` sort last.
    """
    with_ranges = add_range_ids(checkpoint(df), F.col("_at"))

    def get_previous_point(window: WindowSpec) -> Column:
        return F.last("_point", True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    # Seed each range with the last point before it. The seed's null timestamp sorts first.
    seed_rows = (
        with_ranges.groupBy("_range", *keys)
        .agg(F.expr("max_by(_point, if(_point IS NULL, NULL, _at)) AS _point"))
        .withColumn(
            "_point", get_previous_point(Window.partitionBy(*keys).orderBy("_range"))
        )
    )
    range_window = Window.partitionBy("_range", *keys).orderBy(
        "_at", F.isnull("_point")
    )
    return (
        with_ranges.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn("previous", get_previous_point(range_window))
        .where("_at IS NOT NULL")
    )
