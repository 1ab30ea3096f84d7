"""Compute flybys (each week's closest approach to a target) and related metrics.

Valid timestamps fall in 1900-2099, so a target has at most 200 x 53 flybys regardless of the size
of its series. This bound makes the unpartitioned window and broadcast joins in this module safe.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitmart.functions.text import sequence_label
from orbitmart.functions.times import (
    DAY,
    MINUTE,
    floor_to,
    to_micros,
    year_week_columns,
)
from orbitmart.operators.checks import find_key_violations, assert_no_violations
from orbitmart.operators.conversion import Field, Requirement, get_valid_rows
from orbitmart.operators.extremes import (
    group_min_with_counts,
    group_min_with_times,
    rows_at_group_min,
    time_bounds,
)
from orbitmart.operators.rows import add_null_columns
from orbitmart.operators.sequences import assign_run_ids, aggregate_spans_by_bucket
from orbitmart.plans.star import START
from orbitmart.plans.telemetry import (
    COUNTS,
    MASS,
    MAX_PASS_GAP,
    TARGET,
    build_altitude_series,
    extend_series,
    parse_samples,
)
from orbitmart.session import checkpoint
from orbitmart.sources.warehouse import Load

FLYBYS = "flybys"
NAME_PREFIX = "E-"
WEEK_KEYS = ["year", "week"]

# Leading columns of the flybys table. The week keys and minimum-altitude timestamps follow them.
FLYBY_COLUMNS = ["time_stamp", "altitude", "name", "start_time", "end_time", "id"]


def compute_weekly_minima(series: DataFrame) -> DataFrame:
    """Return each week's minimum ``altitude`` with its ``first_time``, ``last_time`` and ``nadir``."""
    return group_min_with_times(series, WEEK_KEYS, "altitude", "time_stamp")


def closest_approaches(series: DataFrame, prefix: str = NAME_PREFIX) -> DataFrame:
    """Return the flybys, numbered and named chronologically. ``time_stamp`` is the nadir."""
    time_window = Window.orderBy("time_stamp", "altitude", *WEEK_KEYS)
    flybys = (
        compute_weekly_minima(series)
        .withColumnRenamed("nadir", "time_stamp")
        .withColumn("id", F.row_number().over(time_window).cast("bigint"))
        .withColumn("name", sequence_label(prefix, "id"))
    )
    flybys = add_null_columns(
        flybys, {"start_time": "timestamp", "end_time": "timestamp"}
    )
    return flybys.select(*FLYBY_COLUMNS, *WEEK_KEYS, "first_time", "last_time")


def store_flybys(load: Load, series: DataFrame, prefix: str = NAME_PREFIX) -> DataFrame:
    """Overwrite the flybys table with the closest approaches in a series."""
    return _write_flybys(load, closest_approaches(series, prefix), prefix)


def refresh_flybys(load: Load, files: DataFrame) -> DataFrame:
    """Merge delivered telemetry into the stored series and flybys; return each week's ``change``.

    Each file is applied once. Historical telemetry is not rescanned, because the first and last
    samples at each week's minimum altitude are enough to represent it. Flybys are renumbered.
    Those with an unchanged ``first_time`` keep their pass window; ``update_pass_windows`` fills in
    the rest and extends the windows of passes that have grown.
    """
    existing = load.read(FLYBYS)
    prefix = load.properties(FLYBYS)["prefix"]
    combined_samples = _get_boundary_samples(existing).unionByName(
        extend_series(load, files)
    )
    join_keys = [*WEEK_KEYS, "first_time"]
    window_columns = ["start_time", "end_time"]
    flybys = closest_approaches(combined_samples, prefix).drop(*window_columns)
    flybys = flybys.join(
        existing.select(*join_keys, *window_columns), join_keys, "left"
    )
    updated = _write_flybys(load, flybys.select(existing.columns), prefix)
    old = existing.selectExpr(
        *WEEK_KEYS, "altitude AS old_altitude", "time_stamp AS old_nadir"
    )
    change_expr = """CASE WHEN old_altitude IS NULL THEN 'new' WHEN altitude < old_altitude THEN 'lower'
        WHEN nadir != old_nadir THEN 'moved' ELSE 'same' END AS change"""
    joined = updated.selectExpr(*WEEK_KEYS, "altitude", "time_stamp AS nadir").join(
        old, WEEK_KEYS, "left"
    )
    return joined.selectExpr("*", change_expr)


def update_pass_windows(
    load: Load, series: DataFrame, max_gap: int = MAX_PASS_GAP
) -> DataFrame:
    """Set each stored flyby's start and end times from the first pass at its minimum altitude."""
    flybys = load.read(FLYBYS)
    # Pre-aggregate so the window functions process one row per non-empty ``max_gap`` time bucket.
    buckets = assign_run_ids(
        aggregate_spans_by_bucket(series, [], "time_stamp", max_gap), [], max_gap
    )
    run_window = Window.partitionBy("run")
    pass_bounds = buckets.select(
        "cell",
        F.min("start_time").over(run_window).cast("timestamp").alias("start_time"),
        F.max("end_time").over(run_window).cast("timestamp").alias("end_time"),
    )
    bucketed_flybys = flybys.withColumn(
        "cell", floor_to(to_micros("first_time"), max_gap)
    )
    updated = bucketed_flybys.drop("start_time", "end_time").join(
        pass_bounds, "cell", "left"
    )
    return _write_flybys(
        load, updated.select(flybys.columns), load.properties(FLYBYS)["prefix"]
    )


def compute_nadirs_by_altitude(series: DataFrame) -> DataFrame:
    """Return one ``nadir`` per distinct weekly minimum ``altitude``; tied weeks share a row."""
    bounds = time_bounds(
        _get_boundary_samples(compute_weekly_minima(series)), ["altitude"], "time_stamp"
    )
    return bounds.selectExpr("mid_time AS nadir", "altitude").orderBy(
        "nadir", "altitude"
    )


def register_low_time_function(series: DataFrame, name: str = "low_time") -> None:
    """Create or replace the SQL function ``low_time(altitude, year, week)``.

    It returns the mid-range timestamp of that week's samples at exactly that altitude, or null.
    Catalyst rewrites the calls as a single join, which avoids scanning the series once per call.
    """
    bounds = time_bounds(series, ["altitude", *WEEK_KEYS], "time_stamp")
    # Doubles keep all altitudes and weeks distinct and accept any numeric argument without rounding.
    bounds.selectExpr(
        "double(altitude) AS altitude",
        "double(year) AS year",
        "double(week) AS week",
        "mid_time",
    ).createOrReplaceTempView(f"{name}_levels")
    series.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION
            {name}(at_altitude DOUBLE, in_year DOUBLE, in_week DOUBLE)
        RETURNS TIMESTAMP_NTZ
        RETURN SELECT max(mid_time) FROM {name}_levels
               WHERE altitude = at_altitude AND year = in_year AND week = in_week
        """)


def add_weekly_summary(events: DataFrame, series: DataFrame) -> DataFrame:
    """Enrich each event with its week's ``lowest_altitude``, ``first_time`` and ``last_time``."""
    summary = series.groupBy(*WEEK_KEYS).agg(
        F.min("altitude").alias("lowest_altitude"),
        F.min("time_stamp").alias("first_time"),
        F.max("time_stamp").alias("last_time"),
    )
    return events.withColumns(year_week_columns("time_stamp")).join(
        F.broadcast(summary), WEEK_KEYS, "left"
    )


def find_all_closest_approaches(telemetry: DataFrame) -> DataFrame:
    """Return the closest approach per target and ISO week, numbered from 0 within each target."""
    samples = parse_samples(telemetry).withColumns(
        year_week_columns("time_stamp", iso_year=True)
    )
    flyby_number = (
        F.row_number().over(Window.partitionBy("target").orderBy(*WEEK_KEYS)) - 1
    )
    return group_min_with_counts(
        samples, ["target", *WEEK_KEYS], "altitude", "time_stamp"
    ).select(
        "target",
        F.col("year").alias("iso_year"),
        "week",
        flyby_number.alias("flyby_number"),
        "altitude",
        "nadir",
        "sample_count",
        "tied_count",
    )


def compute_flyby_speeds(telemetry: DataFrame, target: str = TARGET) -> DataFrame:
    """Return the mean ``speed`` relative to the target at each week's minimum altitude.

    ``readings`` counts the samples at that altitude with a non-null speed.
    """
    velocity_fields = [
        Field(axis, "double", f"sc_vel_t_{axis}", Requirement.NOTHING) for axis in "xyz"
    ]
    series = build_altitude_series(
        telemetry, target, keep=[field.source for field in velocity_fields]
    )
    min_altitude_samples = rows_at_group_min(series, WEEK_KEYS, "altitude")
    return (
        get_valid_rows(
            min_altitude_samples, velocity_fields, keep=[*WEEK_KEYS, "altitude"]
        )
        .selectExpr("*", "sqrt(x * x + y * y + z * z) AS speed")
        .groupBy(*WEEK_KEYS, "altitude")
        .agg(F.count("speed").alias("readings"), F.avg("speed").alias("speed"))
    )


def compute_mass_spectra(telemetry: DataFrame, target: str = TARGET) -> DataFrame:
    """Return total and peak detector counts per flyby and mass channel, with the channel's ``share``."""
    return (
        build_altitude_series(telemetry, target, fields=[MASS, COUNTS])
        .groupBy(*WEEK_KEYS, "mass")
        .agg(
            F.count("*").alias("readings"),
            F.sum("counts").alias("total_counts"),
            F.expr("max(struct(counts, -altitude AS depth)) AS peak"),
        )
        .selectExpr(
            "* EXCEPT (peak)",
            "peak.counts AS peak_counts",
            "-peak.depth AS peak_altitude",
            "try_divide(total_counts, sum(total_counts) OVER (PARTITION BY year, week)) AS share",
        )
    )


def join_nearby_plan_rows(
    series: DataFrame, plan: DataFrame, target: str, max_offset: int = DAY
) -> DataFrame:
    """Join each flyby to the plan rows for ``target`` that start within ``max_offset`` of its nadir.

    An unmatched flyby produces one row with null plan columns.
    """
    flybys = checkpoint(compute_weekly_minima(series).select(*WEEK_KEYS, "nadir"))
    activities = get_valid_rows(
        plan.where(F.col("target") == target), [START], keep=["team", "title"]
    )
    matched = checkpoint(_range_join_nadirs(activities, flybys, max_offset))
    unmatched = flybys.join(
        matched.select(WEEK_KEYS).distinct(), WEEK_KEYS, "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def count_nearby_impacts(
    series: DataFrame,
    impacts: DataFrame,
    approach_offset: int = 30 * MINUTE,
    max_offset: int = DAY,
) -> DataFrame:
    """Count the impacts around each flyby's nadir.

    ``inbound`` and ``outbound`` cover ``approach_offset`` before and after the nadir, respectively.
    ``surrounding`` covers ``max_offset`` on both sides.
    """
    flybys = checkpoint(
        compute_weekly_minima(series).select(*WEEK_KEYS, "nadir", "altitude")
    )
    intervals = {
        "inbound": (-approach_offset, 0),
        "outbound": (0, approach_offset),
        "surrounding": (-max_offset, max_offset),
    }
    count_exprs = (
        F.expr(
            f"count_if(offset_micros >= {start} AND offset_micros < {end}) AS {name}"
        )
        for name, (start, end) in intervals.items()
    )
    impact_counts = (
        _range_join_nadirs(impacts, flybys, max_offset)
        .groupBy(*WEEK_KEYS)
        .agg(*count_exprs)
    )
    return flybys.join(F.broadcast(impact_counts), WEEK_KEYS, "left").fillna(
        0, list(intervals)
    )


def _write_flybys(load: Load, flybys: DataFrame, prefix: str) -> DataFrame:
    stored = load.replace(FLYBYS, flybys)
    load.set_properties(FLYBYS, prefix=prefix)
    assert_no_violations({"flyby id is not a key": find_key_violations(stored, "id")})
    return stored


def _get_boundary_samples(minima: DataFrame) -> DataFrame:
    return minima.selectExpr(
        *WEEK_KEYS, "altitude", "explode(array(first_time, last_time)) AS time_stamp"
    )


def _range_join_nadirs(df: DataFrame, flybys: DataFrame, max_offset: int) -> DataFrame:
    """Range-join rows to flybys within ``max_offset`` of the nadir, using time buckets as the join key."""
    nadir_micros = to_micros("nadir")
    event_micros = to_micros("time_stamp")
    bucket = floor_to(nadir_micros, max_offset)
    bucketed_flybys = flybys.withColumn(
        "cell", F.explode(F.array(bucket - max_offset, bucket, bucket + max_offset))
    )
    return (
        df.withColumn("cell", floor_to(event_micros, max_offset))
        .join(F.broadcast(bucketed_flybys), "cell")
        .select(
            *flybys.columns,
            *df.columns,
            (event_micros - nadir_micros).alias("offset_micros"),
        )
        .where(F.abs("offset_micros") <= max_offset)
    )
