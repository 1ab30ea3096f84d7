"""Queries for weekly closest approaches and related flyby metrics."""

from pyspark.sql import DataFrame, SparkSession

from orbitmart.operators import extremes
from orbitmart.plans import flybys, telemetry, timeline
from orbitmart.plans.flybys import WEEK_KEYS
from orbitmart.plans.impacts import get_timestamped_impacts
from orbitmart.queries.inputs import read_default_series
from orbitmart.sources.tables import read_table
from orbitmart.sources.warehouse import Warehouse


def closest_approaches(
    spark: SparkSession, folder: str, target: str = telemetry.TARGET
) -> DataFrame:
    """Store and return each week's closest approach with its id, name, time and altitude."""
    series = telemetry.build_altitude_series(read_table(spark, folder, "inms"), target)
    with Warehouse.scratch(spark).load() as load:
        return flybys.store_flybys(load, series).select(flybys.FLYBY_COLUMNS)


def closest_approaches_all_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the closest approach per target and ISO week."""
    return flybys.find_all_closest_approaches(read_table(spark, folder, "inms"))


def nadirs_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Return the midpoint timestamp for each distinct weekly minimum altitude, in time order."""
    return flybys.compute_nadirs_by_altitude(read_default_series(spark, folder))


def rows_at_group_min(spark: SparkSession, folder: str) -> DataFrame:
    """Return all readings at their week's minimum altitude."""
    detail_columns = ["mass_per_charge", "c1counts"]
    series = telemetry.build_altitude_series(
        read_table(spark, folder, "inms"), keep=detail_columns
    )
    min_altitude_rows = extremes.rows_at_group_min(series, WEEK_KEYS, "altitude")
    return min_altitude_rows.select(
        *WEEK_KEYS, "time_stamp", "altitude", *detail_columns
    )


def low_time_function(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the SQL function ``low_time`` for each distinct altitude and week in the series."""
    series = read_default_series(spark, folder)
    flybys.register_low_time_function(series)
    weekly_altitudes = series.select("altitude", *WEEK_KEYS).distinct()
    return weekly_altitudes.selectExpr(
        "*", "low_time(altitude, year, week) AS low_time"
    )


def correlated_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the series' minimum altitude and time bounds for the week of each stored event."""
    events = read_table(spark, folder, "stored_events")
    enriched_events = flybys.add_weekly_summary(
        events, read_default_series(spark, folder)
    )
    return enriched_events.select(
        "id", *WEEK_KEYS, "lowest_altitude", "first_time", "last_time"
    )


def refresh_flybys(spark: SparkSession, folder: str) -> DataFrame:
    """Apply late-arriving telemetry and return the stored flybys with each week's change status."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.load() as load:
        flybys.store_flybys(
            load, telemetry.store_series(load, read_table(spark, folder, "inms"))
        )
    with warehouse.load() as load:
        return flybys.refresh_flybys(load, read_table(spark, folder, "feed_files"))


def fill_flyby_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Update stored flybys with the start and end of the pass containing each closest approach."""
    warehouse = Warehouse.scratch(spark)
    series = read_default_series(spark, folder)
    with warehouse.load() as load:
        flybys.store_flybys(load, series)
    with warehouse.load() as load:
        updated_flybys = flybys.update_pass_windows(load, series)
    return updated_flybys.select(
        *WEEK_KEYS, "time_stamp", "altitude", "start_time", "end_time"
    )


def flyby_plan_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the target's planned events within a day of each closest approach."""
    plan = read_table(spark, folder, "master_plan")
    return flybys.join_nearby_plan_rows(
        read_default_series(spark, folder), plan, timeline.TARGET
    )


def flyby_dust(spark: SparkSession, folder: str) -> DataFrame:
    """Count dust impacts just before and after each closest approach, and in a two-day window."""
    impacts = get_timestamped_impacts(read_table(spark, folder, "cda"))
    return flybys.count_nearby_impacts(read_default_series(spark, folder), impacts)


def flyby_mass_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """Return detector counts per flyby and mass channel."""
    return flybys.compute_mass_spectra(read_table(spark, folder, "inms"))


def flyby_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spacecraft's speed relative to the target at each closest approach."""
    return flybys.compute_flyby_speeds(read_table(spark, folder, "inms"))
