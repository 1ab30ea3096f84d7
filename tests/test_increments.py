"""Tests that incremental loads are idempotent and independent of batch order."""

import pytest

from orbitmart.operators.checks import IntegrityError
from orbitmart.operators.dimensions import union_members
from orbitmart.plans import flybys, history, impacts, star, telemetry, timeline
from orbitmart.queries import expected
from orbitmart.search.analysis import Analyzer
from orbitmart.sources.feeds import DUST, TELEMETRY
from orbitmart.sources.tables import SCHEMAS, read_table
from tests.awkward_tables import csv_record
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    parse_datetime,
    collect_sorted_rows,
    select,
)


def make_delivery(spark, feed, content):
    row = (1, feed.name, "late.csv", parse_datetime("2016-01-01"), content)
    return spark.createDataFrame([row], SCHEMAS["feed_files"])


def test_star_schema_append_is_idempotent_and_preserves_existing_data(
    spark, warehouse, awkward_folder
):
    plan_df = read_table(spark, awkward_folder, "master_plan")
    with warehouse.load() as load:
        star.store_star(load, plan_df.where("team = 'A'"))
    old_members = collect_sorted_rows(union_members(star.read_dimensions(load)))
    old_events_df = warehouse.read(star.EVENTS_TABLE)

    snapshots = []
    for _ in range(2):
        with warehouse.load() as load:
            star.extend_dimensions(load, plan_df)
            star.append_events(load, plan_df, delivery="second plan")
        snapshots.append(
            [collect_sorted_rows(load.read(name)) for name in load.names()]
        )

    assert snapshots[0] == snapshots[1]
    assert set(old_members) < set(
        collect_sorted_rows(union_members(star.read_dimensions(load)))
    )
    events_df = warehouse.read(star.EVENTS_TABLE)
    assert set(old_events_df.inputFiles()) < set(events_df.inputFiles())
    assert_rows_equal(
        events_df.select("id"), [(i + 1,) for i in range(events_df.count())]
    )


def test_star_schema_rebuild_clears_timelines_and_delivery_history(
    spark, warehouse, awkward_folder
):
    plan_df = read_table(spark, awkward_folder, "master_plan")
    with warehouse.load() as load:
        star.store_star(load, plan_df)
        star_tables = load.names()
        event_count = load.read(star.EVENTS_TABLE).count()
        star.append_events(load, plan_df, delivery="second plan")
        timeline.store_timeline(load, Analyzer(), "Titan")
    with warehouse.load() as load:
        star.store_star(load, plan_df)
        star.append_events(load, plan_df, delivery="second plan")
    assert warehouse.snapshot().names() == star_tables
    assert warehouse.read(star.EVENTS_TABLE).count() == 2 * event_count


def test_append_fails_if_fact_table_has_duplicate_ids(spark, warehouse, awkward_folder):
    plan_df = read_table(spark, awkward_folder, "master_plan")
    with pytest.raises(IntegrityError, match="event id"), warehouse.load() as load:
        star.store_star(load, plan_df)
        load.append(star.EVENTS_TABLE, load.read(star.EVENTS_TABLE).where("id = 1"))
        star.append_events(load, plan_df, delivery="second plan")


def test_corrections_are_idempotent_and_order_independent(
    spark, warehouse, awkward_folder
):
    files_df = read_table(spark, awkward_folder, "feed_files")
    with warehouse.load() as load:
        impacts.store_impacts(
            load, read_table(spark, awkward_folder, "cda"), keys_per_partition=99
        )
    quarantine_counts = []
    for batch_filter in ("file_id >= 60", "file_id < 60", "file_id BETWEEN 30 AND 90"):
        with warehouse.load() as load:
            impacts_df = impacts.apply_corrections(
                load, files_df.where(batch_filter)
            ).drop("impact_key")
        quarantine_counts.append(
            [load.read(name).count() for name in load.names() if "refused" in name]
        )

    assert_matches_sql(
        impacts_df, awkward_folder, expected.get_expected_sql("upsert_impacts")
    )
    assert quarantine_counts[0] < quarantine_counts[1] == quarantine_counts[2]


def test_correction_rewrites_only_affected_partition(spark, warehouse):
    dust_rows = [(str(i), f"2005-01-0{i} 00:00:00", *[None] * 13) for i in range(1, 9)]
    files_df = make_delivery(spark, DUST, "header\n4,,,,,,,,,,,,7,,\n99,,,,,,,,,,,,8,,")
    with warehouse.load() as load:
        impacts.store_impacts(
            load, spark.createDataFrame(dust_rows, DUST.schema), keys_per_partition=3
        )
        first, second, third = load.folders(impacts.IMPACTS_TABLE)
        impacts_df = impacts.apply_corrections(load, files_df)
    assert {first, second, third} & set(load.folders(impacts.IMPACTS_TABLE)) == {
        first,
        third,
    }
    assert impacts_df.count() == 9
    upserted_df = impacts_df.where("file_id = 1").select("impact_key", "id", "counter")
    assert_rows_equal(upserted_df, [(4, 4, 7), (9, 99, 8)])


def test_flyby_refresh_matches_full_rebuild_and_is_idempotent(
    spark, warehouse, awkward_folder
):
    readings_df = read_table(spark, awkward_folder, "inms")
    is_late = "xxhash64(sclk) % 4 != 0"
    records = map(
        csv_record, [TELEMETRY.columns, *readings_df.where(is_late).collect()]
    )
    files_df = make_delivery(spark, TELEMETRY, "\n".join(records))
    with warehouse.load() as load:
        flybys.store_flybys(
            load, telemetry.store_series(load, readings_df.where(f"NOT ({is_late})"))
        )
        first_refresh_df = flybys.refresh_flybys(load, files_df)
        second_refresh_df = flybys.refresh_flybys(load, files_df)
    assert {row.change for row in first_refresh_df.collect()} != {"same"}
    assert {row.change for row in second_refresh_df.collect()} == {"same"}
    rebuilt_df = flybys.closest_approaches(telemetry.build_altitude_series(readings_df))
    assert_rows_equal(warehouse.read(flybys.FLYBYS), collect_sorted_rows(rebuilt_df))


def test_store_timeline_rejects_table_name_collisions(spark, warehouse, awkward_folder):
    with warehouse.load() as load:
        star.store_star(load, read_table(spark, awkward_folder, "master_plan"))
        timeline.store_timeline(load, Analyzer(), "Enceladus")
        for target, table in [("ENCELADUS", None), ("Plan", None), ("Titan", "Teams")]:
            with pytest.raises(ValueError, match="taken"):
                timeline.store_timeline(load, Analyzer(), target, table)
        timeline.store_timeline(load, Analyzer(), "ENCELADUS", "loud_events")
    assert timeline.list_timelines(load) == {
        "enceladus_events": "Enceladus",
        "loud_events": "ENCELADUS",
    }


def test_plan_history_supports_out_of_order_files_and_point_in_time_reads(
    spark, warehouse, awkward_folder
):
    plan_df = read_table(spark, awkward_folder, "master_plan")
    files_df = read_table(spark, awkward_folder, "feed_files")
    with warehouse.load() as load:
        history.store_history(load, plan_df, files_df.where("file_id >= 50"))
        versions_df = history.extend_history(load, files_df.where("file_id < 70"))
    assert_matches_sql(
        versions_df, awkward_folder, expected.get_expected_sql("plan_history")
    )
    rejected_count_sql = "SELECT count(*) FROM plan_records WHERE request_name IS NULL OR time_stamp IS NULL"
    assert [(load.read("plan_history_refused").count(),)] == select(
        awkward_folder, rejected_count_sql
    )

    (as_of,) = versions_df.selectExpr("percentile_approx(valid_from, 0.5)").first()
    with warehouse.load() as as_of_load:
        as_of_df = history.store_history(
            as_of_load, plan_df, files_df.where(files_df.received_at <= as_of)
        )
    expected_rows = collect_sorted_rows(
        as_of_df.where("valid_to IS NULL").drop("valid_to")
    )
    assert_rows_equal(
        history.get_plan_as_of(load, as_of).drop("valid_to"), expected_rows
    )
