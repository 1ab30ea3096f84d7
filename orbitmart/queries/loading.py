"""Load delivered CSV files and rebuild the downstream layers."""

from pyspark.sql import DataFrame, SparkSession

from orbitmart.operators.rows import count_by_source, union_with_source
from orbitmart.plans.build import (
    build_from_rows,
    rebuild_plan_layers,
    refresh_warehouse,
    list_relations,
)
from orbitmart.plans.flybys import FLYBY_COLUMNS, FLYBYS
from orbitmart.plans.sql_names import count_rows_and_nulls, publish_to_sql, get_sql_name
from orbitmart.plans.staging import stage_deliveries
from orbitmart.plans.telemetry import SERIES_TABLE, build_altitude_series
from orbitmart.queries.inputs import english, read_staged_feeds
from orbitmart.sources.deliveries import parse_delivered_records, build_load_report
from orbitmart.sources.feeds import DUST, FEEDS, PLAN, TELEMETRY
from orbitmart.sources.tables import read_table, table_path
from orbitmart.sources.warehouse import Warehouse


def load_plan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the well-formed plan files and return their records."""
    with Warehouse.scratch(spark).load() as load:
        return stage_deliveries(load, read_table(spark, folder, "feed_files"), PLAN)


def load_telemetry_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the well-formed telemetry files and return their records."""
    with Warehouse.scratch(spark).load() as load:
        return stage_deliveries(
            load, read_table(spark, folder, "feed_files"), TELEMETRY
        )


def load_impacts_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the well-formed dust files and return their records."""
    with Warehouse.scratch(spark).load() as load:
        return stage_deliveries(load, read_table(spark, folder, "feed_files"), DUST)


def csv_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the record count or rejection reason for each delivered file."""
    return build_load_report(read_table(spark, folder, "feed_files"))


def idempotent_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts after building from the staged plan, then twice from the delivered plan."""
    warehouse = Warehouse.scratch(spark)
    delivered_plan = parse_delivered_records(
        read_table(spark, folder, "feed_files"), PLAN, keep=()
    )
    plans = {
        "rows_first": read_table(spark, folder, "master_plan"),
        "rows_rebuilt": delivered_plan,
        "rows_rerun": delivered_plan,
    }
    counts = {
        build: rebuild_plan_layers(warehouse, plan) for build, plan in plans.items()
    }
    return (
        union_with_source(counts, "build")
        .groupBy("relation")
        .pivot("build", list(plans))
        .sum("row_count")
    )


def materialized_view(spark: SparkSession, folder: str) -> DataFrame:
    """Append to staging, then compare the series' weekly row counts before and after a refresh."""
    warehouse = Warehouse.scratch(spark)
    staging_table = TELEMETRY.staging_table
    with warehouse.load() as load:
        load.adopt(staging_table, table_path(folder, "inms"), TELEMETRY.schema)
        load.replace(SERIES_TABLE, build_altitude_series(load.read(staging_table)))
    with warehouse.load() as load:
        files = read_table(spark, folder, "feed_files")
        load.append(staging_table, parse_delivered_records(files, TELEMETRY, keep=()))
    stale = warehouse.read(SERIES_TABLE)
    with warehouse.load() as load:
        load.replace(SERIES_TABLE, build_altitude_series(load.read(staging_table)))
    fresh = warehouse.read(SERIES_TABLE)
    return count_by_source(
        {
            "stale_rows": stale.select("year", "week"),
            "fresh_rows": fresh.select("year", "week"),
        }
    )


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse, apply the delivered files and report the changes to each relation."""
    return refresh_warehouse(
        _build_staged_warehouse(spark, folder), read_table(spark, folder, "feed_files")
    )


def warehouse_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse and list each relation's columns with row and null counts, by SQL name."""
    snapshot = _build_staged_warehouse(spark, folder).snapshot()
    tables = publish_to_sql(snapshot)
    tables[FLYBYS] = tables[FLYBYS].select(FLYBY_COLUMNS)
    return count_rows_and_nulls(
        {get_sql_name(table): tables[table] for table in list_relations(snapshot)}
    )


def _build_staged_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    feeds = dict(zip(FEEDS, read_staged_feeds(spark, folder)))
    build_from_rows(warehouse, feeds, english(spark, folder))
    return warehouse
