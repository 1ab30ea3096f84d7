"""Queries that cast, upsert and analyze dust impact records."""

from pyspark.sql import DataFrame, SparkSession

from orbitmart.plans import impacts
from orbitmart.sources.tables import read_table
from orbitmart.sources.warehouse import Warehouse


def typed_impacts(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Cast the dust feed to exact types, assign keys in time order and return the stored rows."""
    with Warehouse.scratch(spark).load() as load:
        return impacts.store_impacts(load, read_table(spark, folder, "cda"), strict)


def upsert_impacts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert delivered records and return the stored impacts with each retained record's file."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.load() as load:
        impacts.store_impacts(load, read_table(spark, folder, "cda"))
    with warehouse.load() as load:
        corrected = impacts.apply_corrections(
            load, read_table(spark, folder, "feed_files")
        )
    return corrected.drop("impact_key")


def impact_altitudes(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join impacts to the target and altitude of the latest sample in the preceding minute."""
    dust = read_table(spark, folder, "cda")
    return impacts.join_latest_altitudes(dust, read_table(spark, folder, "inms"))


def daily_impact_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily impact counts with a trailing 7-day mean and a running total."""
    return impacts.compute_daily_rates(read_table(spark, folder, "cda"))


def dust_radial_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate impacts and particle masses by distance from the planet."""
    return impacts.compute_radial_profile(read_table(spark, folder, "cda"))


def top_impacts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five impacts per month by ion signal, including ties."""
    return impacts.get_strongest_impacts(read_table(spark, folder, "cda"))


def estimate_particle_mass(spark: SparkSession, folder: str) -> DataFrame:
    """Return each impact's measured mass and the mass estimated from its charge signals."""
    with Warehouse.scratch(spark).load() as load:
        return impacts.estimate_masses(load, read_table(spark, folder, "cda"))


def impact_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group the impacts into four clusters by their charge signals."""
    return impacts.cluster_impacts(read_table(spark, folder, "cda"))
