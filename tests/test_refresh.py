"""Tests for corrections, late telemetry, refresh and SQL publishing on an existing warehouse."""

import pytest

from orbitmart.operators.dimensions import decode, union_members
from orbitmart.plans import flybys, impacts, star, telemetry, timeline
from orbitmart.plans.build import build_from_rows, refresh_warehouse
from orbitmart.plans.sql_names import publish_to_sql
from orbitmart.queries import expected
from orbitmart.queries.inputs import english, read_staged_feeds
from orbitmart.search.index import build_postings
from orbitmart.sources.deliveries import parse_delivered_records
from orbitmart.sources.feeds import FEEDS
from orbitmart.sources.tables import read_table
from orbitmart.sources.warehouse import MissingTableError, Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    select,
)


@pytest.fixture(scope="module")
def feeds(spark, awkward_folder):
    return dict(zip(FEEDS, read_staged_feeds(spark, awkward_folder)))


@pytest.fixture(scope="module")
def files(spark, awkward_folder):
    return read_table(spark, awkward_folder, "feed_files")


def collect_without_surrogate_keys(warehouse):
    """Collect the tables that must match between a refresh and a full build, without surrogate keys."""
    tables = publish_to_sql(snapshot := warehouse.snapshot())
    events_df = decode(tables[star.EVENTS_TABLE], star.read_dimensions(snapshot)).drop(
        *star.KEY_COLUMNS
    )
    table_names = [*(feed.staging_table for feed in FEEDS), *star.DIMENSION_TABLES]
    table_names += ["enceladus_events", telemetry.SERIES_TABLE, flybys.FLYBYS]
    return [
        collect_sorted_rows(df.drop("id"))
        for df in (events_df, *map(tables.get, table_names))
    ]


def test_corrections_and_late_telemetry_update_existing_tables(
    spark, warehouse, awkward_folder, feeds, files
):
    build_from_rows(warehouse, feeds, english(spark, awkward_folder))
    original_keys_df = (
        warehouse.read(impacts.IMPACTS_TABLE).groupBy("id").min("impact_key")
    )
    with warehouse.load() as load:
        impacts.apply_corrections(load, files)
        flybys.refresh_flybys(load, files)
        updated_flybys = collect_sorted_rows(
            flybys.update_pass_windows(load, load.read(telemetry.SERIES_TABLE))
        )
    with warehouse.load() as load:
        assert {row.change for row in flybys.refresh_flybys(load, files).collect()} == {
            "same"
        }

    corrected_df = warehouse.read(impacts.IMPACTS_TABLE)
    actual_df = corrected_df.select(*impacts.IMPACT_COLUMNS[1:], "file_id")
    assert_matches_sql(
        actual_df, awkward_folder, expected.get_expected_sql("upsert_impacts")
    )
    assert set(collect_sorted_rows(original_keys_df)) <= set(
        collect_sorted_rows(corrected_df.select("id", "impact_key"))
    )
    assert corrected_df.select("impact_key").distinct().count() == corrected_df.count()

    flybys_df = warehouse.read(flybys.FLYBYS)
    series_df = warehouse.read(telemetry.SERIES_TABLE)
    assert (
        collect_sorted_rows(flybys_df) == updated_flybys
        and flybys_df.where("start_time IS NULL").isEmpty()
    )
    series_sql = "SELECT time_stamp, year, week, altitude FROM grown_series"
    assert_rows_equal(series_df, select(awkward_folder, series_sql))
    flybys.register_low_time_function(series_df)
    assert flybys_df.where(
        "NOT low_time(altitude, year, week) <=> time_stamp"
    ).isEmpty()


def test_refresh_with_overlapping_batches_matches_full_build(
    spark, warehouse, awkward_folder, feeds, files
):
    analyzer = english(spark, awkward_folder)
    full_warehouse = Warehouse.scratch(spark)
    combined_feeds = {
        feed: df.union(parse_delivered_records(files, feed, ()))
        for feed, df in feeds.items()
    }
    build_from_rows(full_warehouse, combined_feeds, analyzer)
    build_from_rows(warehouse, feeds, analyzer)
    before = warehouse.snapshot()
    for batch_filter in ("file_id >= 50", "file_id < 70"):
        refresh_warehouse(warehouse, files.where(batch_filter))
    after = warehouse.snapshot()

    assert (
        spark.table("import.cda").count() == full_warehouse.read("import_cda").count()
    )
    assert collect_without_surrogate_keys(warehouse) == collect_without_surrogate_keys(
        full_warehouse
    )
    for read_keyed_rows in (
        lambda s: s.read(star.EVENTS_TABLE),
        lambda s: union_members(star.read_dimensions(s)),
    ):
        assert set(collect_sorted_rows(read_keyed_rows(before))) <= set(
            collect_sorted_rows(read_keyed_rows(after))
        )
    index_df = timeline.get_timeline_index("enceladus_events").read(after)
    assert_rows_equal(
        index_df, collect_sorted_rows(build_postings(after.read("enceladus_events")))
    )
    rejected_files_sql = "SELECT file_id, status FROM judged_files WHERE status <> 'ok'"
    rejected_files_df = after.read("received_files_refused").select("file_id", "reason")
    assert_rows_equal(rejected_files_df, select(awkward_folder, rejected_files_sql))
    for reject_table in ("plan_events_refused", "flyby_altitudes_refused"):
        assert_rows_equal(
            after.read(reject_table).drop("file_id"),
            collect_sorted_rows(full_warehouse.read(reject_table)),
        )


def test_refresh_jobs_fail_on_unbuilt_warehouse(warehouse, files):
    with pytest.raises(MissingTableError):
        refresh_warehouse(warehouse, files)
    for job in (impacts.apply_corrections, flybys.refresh_flybys):
        with pytest.raises(MissingTableError), warehouse.load() as load:
            job(load, files)
    assert warehouse.snapshot().names() == []


def test_publish_replaces_schemas_without_deleting_data(spark, warehouse, feeds):
    with warehouse.load() as load:
        impacts.store_impacts(load, feeds[FEEDS[2]])
    publish_to_sql(load)
    spark.sql("CREATE VIEW import.stale AS SELECT 1 AS one")
    publish_to_sql(load)
    assert not spark.catalog.tableExists("import.stale")
    spark.sql("CREATE TABLE cda.notes USING parquet AS SELECT 1 AS one")
    try:
        with pytest.raises(ValueError, match="notes"):
            publish_to_sql(load)
        assert_rows_equal(spark.table("cda.notes"), [(1,)])
    finally:
        spark.sql("DROP TABLE cda.notes")
