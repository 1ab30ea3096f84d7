"""Input readers shared by several queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orbitmart.operators.dimensions import Dimension, Members
from orbitmart.plans.star import DIMENSIONS, event_text
from orbitmart.plans.telemetry import build_altitude_series
from orbitmart.search.analysis import Analyzer
from orbitmart.sources.feeds import FEEDS
from orbitmart.sources.tables import read_table


def read_staged_feeds(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the plan, telemetry and dust feeds, in that order."""
    return [read_table(spark, folder, feed.name) for feed in FEEDS]


def read_stored_members(
    spark: SparkSession, folder: str, dimensions: Sequence[Dimension] = DIMENSIONS
) -> Members:
    return {dim: read_table(spark, folder, f"stored_{dim.table}") for dim in dimensions}


def read_default_series(spark: SparkSession, folder: str) -> DataFrame:
    return build_altitude_series(read_table(spark, folder, "inms"))


def read_event_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_events").select("id", event_text())


def english(spark: SparkSession, folder: str, compounds: bool = False) -> Analyzer:
    return Analyzer.english(read_table(spark, folder, "stop_words"), compounds)
