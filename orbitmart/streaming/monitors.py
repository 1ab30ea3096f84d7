"""Streaming aggregations: closest approaches, dust bursts and dust impacts joined with altitude.

Each micro-batch is pre-aggregated and then merged into the affected partitions. The merges are
associative and commutative, so results do not depend on arrival order or batch boundaries.
"""

import hashlib
import re
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orbitmart.functions.times import MINUTE, floor_to, to_micros, to_timestamp_ntz
from orbitmart.operators.conversion import Requirement
from orbitmart.operators.extremes import group_min_with_counts, merge_lows
from orbitmart.operators.sequences import assign_run_ids, aggregate_spans_by_bucket
from orbitmart.plans.flybys import WEEK_KEYS
from orbitmart.plans.impacts import COUNTER, get_timestamped_impacts
from orbitmart.plans.telemetry import TARGET, build_altitude_series, parse_samples
from orbitmart.sources.warehouse import Load, Warehouse
from orbitmart.streaming.partitions import (
    NO_PERIOD,
    PERIOD_COLUMN,
    PERIOD_DAYS,
    merge_into_partitions,
    period_start_day,
)
from orbitmart.streaming.runner import start_stream

IMPACT_RUNS_TABLE = "impact_runs"
IMPACT_BURSTS_TABLE = "impact_bursts"
MINUTE_TOTALS_TABLE = "minute_totals"
MATCHED_MINUTES_TABLE = "matched_minutes"


def weekly_lows_table_name(target: str = TARGET) -> str:
    """Return a unique table name per target, even if targets differ only in case or whitespace."""
    slug = re.sub("[^a-z0-9]", "", target.lower())
    return f"weekly_lows_{slug}_{hashlib.sha256(target.encode()).hexdigest()[:8]}"


def track_closest_approaches(
    telemetry: DataFrame,
    warehouse: Warehouse,
    target: str = TARGET,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update each week's minimum altitude, nadir, sample count and tie count."""
    table = weekly_lows_table_name(target)

    def apply_batch(load: Load, batch_df: DataFrame) -> None:
        weekly_lows = group_min_with_counts(
            batch_df, WEEK_KEYS, "altitude", "time_stamp"
        )
        merge_into_partitions(
            load,
            table,
            weekly_lows,
            partial(merge_lows, keys=WEEK_KEYS, measure="altitude"),
            "year",
        )

    altitude_series = build_altitude_series(telemetry, target)
    return start_stream(
        altitude_series, warehouse, table, apply_batch, interval, target=target
    )


def detect_bursts(
    dust: DataFrame,
    warehouse: Warehouse,
    max_gap: int = 10 * MINUTE,
    min_impacts: int = 3,
    days: int = PERIOD_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Detect runs of at least ``min_impacts`` same-class impacts with gaps of at most ``max_gap``.

    Shorter runs are also stored, because a late impact can extend a run or merge two. Impacts are
    sessionized per class and period of ``days`` days. The few runs near a period boundary are
    merged in one shared partition, so a batch reads only that partition and its own periods.
    """
    start_micros = to_micros("start_time")
    end_micros = to_micros("end_time")

    def merge_runs(spans: DataFrame) -> DataFrame:
        runs = assign_run_ids(spans, ["counter", PERIOD_COLUMN], max_gap).groupBy(
            "counter", PERIOD_COLUMN, "run"
        )
        return runs.agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("impacts").alias("impacts"),
        ).drop("run")

    def merge_runs_within_periods(spans: DataFrame) -> DataFrame:
        runs = merge_runs(
            spans.withColumn(PERIOD_COLUMN, period_start_day(start_micros, days))
        )
        is_interior = period_start_day(
            start_micros - max_gap, days
        ) == period_start_day(end_micros + max_gap, days)
        return runs.withColumn(
            PERIOD_COLUMN,
            F.when(is_interior, F.col(PERIOD_COLUMN)).otherwise(NO_PERIOD),
        )

    def apply_batch(load: Load, batch_df: DataFrame) -> None:
        impacts = batch_df.withColumn(
            PERIOD_COLUMN, period_start_day(to_micros("time_stamp"), days)
        )
        impact_count = F.count("*").alias("impacts")
        spans = aggregate_spans_by_bucket(
            impacts, ["counter", PERIOD_COLUMN], "time_stamp", max_gap, impact_count
        )
        spans = spans.drop("cell")
        affected_partitions = merge_into_partitions(
            load, IMPACT_RUNS_TABLE, spans, merge_runs_within_periods, also=[NO_PERIOD]
        )
        bursts = merge_runs(load.read(IMPACT_RUNS_TABLE, affected_partitions)).where(
            F.col("impacts") >= min_impacts
        )
        load.append(
            IMPACT_BURSTS_TABLE,
            bursts.hint("rebalance", PERIOD_COLUMN),
            PERIOD_COLUMN,
            affected_partitions or (),
        )

    timestamped_impacts = get_timestamped_impacts(
        dust, replace(COUNTER, need=Requirement.NOTHING)
    )
    settings = {"max_gap": max_gap, "min_impacts": min_impacts, "days": days}
    return start_stream(
        timestamped_impacts,
        warehouse,
        "detect_bursts",
        apply_batch,
        interval,
        **settings,
    )


def match_dust_with_altitude(
    telemetry: DataFrame,
    dust: DataFrame,
    warehouse: Warehouse,
    days: int = PERIOD_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the minimum altitude and impact count for each target and minute with samples.

    Impacts are counted for every minute, so either feed may lag the other by any amount.
    Both tables are partitioned into periods of ``days`` days.
    """
    minute_keys = [PERIOD_COLUMN, "minute_start"]

    def aggregate_by_minute(df: DataFrame) -> DataFrame:
        return df.groupBy("target", *minute_keys).agg(
            F.sum("sample_count").alias("sample_count"),
            F.min("lowest_altitude").alias("lowest_altitude"),
        )

    def apply_batch(load: Load, batch_df: DataFrame) -> None:
        affected_partitions = merge_into_partitions(
            load,
            MINUTE_TOTALS_TABLE,
            aggregate_by_minute(batch_df),
            aggregate_by_minute,
        )
        totals = load.read(MINUTE_TOTALS_TABLE, affected_partitions)
        # Impact rows are identified by a null target.
        impacts = totals.where("target IS NULL").selectExpr(
            *minute_keys, "sample_count AS impacts"
        )
        matched_df = totals.where("target IS NOT NULL").join(
            impacts, minute_keys, "left"
        )
        matched_df = matched_df.fillna(0, "impacts").hint("rebalance", PERIOD_COLUMN)
        load.append(
            MATCHED_MINUTES_TABLE, matched_df, PERIOD_COLUMN, affected_partitions or ()
        )

    combined_df = parse_samples(telemetry).unionByName(
        get_timestamped_impacts(dust), allowMissingColumns=True
    )
    combined_df = combined_df.select(
        "target",
        period_start_day(to_micros("time_stamp"), days).alias(PERIOD_COLUMN),
        to_timestamp_ntz(floor_to(to_micros("time_stamp"), MINUTE)).alias(
            "minute_start"
        ),
        F.lit(1).alias("sample_count"),
        F.col("altitude").alias("lowest_altitude"),
    )
    return start_stream(
        combined_df,
        warehouse,
        "match_dust_with_altitude",
        apply_batch,
        interval,
        days=days,
    )
