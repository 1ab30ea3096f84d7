"""Queries that clean the telemetry, assign surrogate keys and compute summaries."""

from pyspark.sql import DataFrame, SparkSession

from orbitmart.operators.statistics import approx_percentiles
from orbitmart.plans import telemetry
from orbitmart.sources.tables import read_table
from orbitmart.sources.warehouse import Warehouse


def measurement_series(
    spark: SparkSession,
    folder: str,
    target: str = telemetry.TARGET,
    strict: bool = False,
) -> DataFrame:
    """Store and return one target's parsed altitude series, bucketed by week."""
    with Warehouse.scratch(spark).load() as load:
        return telemetry.store_series(
            load, read_table(spark, folder, "inms"), target, strict
        )


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Store all readings with time-ordered surrogate keys and return id, timestamp and target."""
    with Warehouse.scratch(spark).load() as load:
        readings = telemetry.store_keyed_readings(
            load, read_table(spark, folder, "inms")
        )
    return readings.select("id", "time_stamp", "target")


def dedupe_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and store the readings, returning the best version of each and its copy count."""
    with Warehouse.scratch(spark).load() as load:
        readings = telemetry.store_deduplicated_readings(
            load, read_table(spark, folder, "inms")
        )
    return readings.select(
        "time_stamp",
        "target",
        "mass_per_charge",
        "reliability",
        "alt_t",
        "c1counts",
        "copies",
    )


def telemetry_passes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each target's readings into passes, with minimum altitude and longest time gap."""
    return telemetry.detect_passes(read_table(spark, folder, "inms"))


def altitude_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the climb or descent rate between consecutive timestamps for each target."""
    return telemetry.compute_climb_rates(read_table(spark, folder, "inms"))


def altitude_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each target's altitude every ten seconds, filling gaps of up to five minutes."""
    return telemetry.resample_altitudes(read_table(spark, folder, "inms"))


def approx_altitude_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute five approximate altitude percentiles for each target."""
    samples = telemetry.parse_samples(read_table(spark, folder, "inms"))
    return approx_percentiles(
        samples, ["target"], "altitude", [1, 25, 50, 75, 99], error=0.001
    )


def telemetry_quicklook_sample(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Draw a weighted random sample of twenty rows per target and week for quick-look plots."""
    return telemetry.draw_quicklook_sample(read_table(spark, folder, "inms"), seed=seed)


def detector_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the baseline detector count per inlet and mass channel, excluding spikes."""
    return telemetry.compute_detector_baselines(read_table(spark, folder, "inms"))


def density_falloff(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the rate at which counts decrease with altitude, per target and mass channel."""
    return telemetry.fit_density_falloff(read_table(spark, folder, "inms"))
