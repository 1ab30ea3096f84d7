"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from orbitmart.operators.dimensions import decode
from orbitmart.operators.rows import count_by_source, union_with_source
from orbitmart.plans import staging, star
from orbitmart.queries.inputs import english
from orbitmart.sources.feeds import FEEDS
from orbitmart.sources.tables import read_table, stream_table
from orbitmart.sources.warehouse import Warehouse
from orbitmart.streaming import ingest, monitors
from orbitmart.streaming.partitions import PERIOD_COLUMN


def stream_file_ingest(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest files and count loaded files, rejected files and staged rows by feed and date received."""
    warehouse = warehouse or Warehouse.scratch(spark)
    ingest.ingest_files(
        stream_table(spark, folder, "feed_files"), warehouse
    ).awaitTermination()
    snapshot = warehouse.snapshot()
    files = snapshot.read(staging.RECEIVED_FILES_TABLE)
    metric_sources = {
        "files_loaded": files.where("status = 'ok'"),
        "files_rejected": files.where("status != 'ok'"),
        "rows_staged": union_with_source(
            {
                feed.name: snapshot.read(feed.staging_table).select("received_at")
                for feed in FEEDS
            },
            "feed",
        ),
    }
    group_exprs = ["feed", "date(received_at) AS date"]
    return count_by_source(
        {metric: df.selectExpr(group_exprs) for metric, df in metric_sources.items()}
    )


def stream_star_load(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the plan into the star schema and return its events with their dimension labels."""
    warehouse = warehouse or Warehouse.scratch(spark)
    ingest.load_star(
        stream_table(spark, folder, "master_plan"), warehouse
    ).awaitTermination()
    snapshot = warehouse.snapshot()
    events = decode(snapshot.read(star.EVENTS_TABLE), star.read_dimensions(snapshot))
    return events.select("id", "time_stamp", "title", *star.LABEL_COLUMNS)


def stream_closest_approaches(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each week's closest approach after processing the telemetry stream."""
    warehouse = warehouse or Warehouse.scratch(spark)
    telemetry = stream_table(spark, folder, "inms")
    monitors.track_closest_approaches(telemetry, warehouse).awaitTermination()
    return warehouse.read(monitors.weekly_lows_table_name()).select(
        "year", "week", "altitude", "nadir", "sample_count", "tied_count"
    )


def stream_impact_dedupe(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the parsed, deduplicated impacts from the dust stream."""
    warehouse = warehouse or Warehouse.scratch(spark)
    ingest.store_distinct_impacts(
        stream_table(spark, folder, "cda"), warehouse
    ).awaitTermination()
    return warehouse.read(ingest.DISTINCT_IMPACTS_TABLE).drop("hash", PERIOD_COLUMN)


def stream_impact_bursts(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Detect bursts of three or more impacts of the same class in the dust stream."""
    warehouse = warehouse or Warehouse.scratch(spark)
    monitors.detect_bursts(
        stream_table(spark, folder, "cda"), warehouse
    ).awaitTermination()
    return warehouse.read(monitors.IMPACT_BURSTS_TABLE).drop(PERIOD_COLUMN)


def stream_dust_with_altitude(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join the telemetry and dust streams, returning results per target and minute."""
    warehouse = warehouse or Warehouse.scratch(spark)
    telemetry = stream_table(spark, folder, "inms")
    dust = stream_table(spark, folder, "cda")
    monitors.match_dust_with_altitude(telemetry, dust, warehouse).awaitTermination()
    return warehouse.read(monitors.MATCHED_MINUTES_TABLE).select(
        "target", "minute_start", "sample_count", "lowest_altitude", "impacts"
    )


def stream_search_alerts(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return an alert for each streamed plan row that matches a saved search."""
    warehouse = warehouse or Warehouse.scratch(spark)
    plan = stream_table(spark, folder, "master_plan")
    searches = read_table(spark, folder, "saved_searches")
    ingest.raise_alerts(
        plan, searches, english(spark, folder), warehouse
    ).awaitTermination()
    return warehouse.read(ingest.ALERTS_TABLE)
