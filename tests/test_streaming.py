"""Each stream gets its input in shuffled deliveries, and is stopped at the worst moments."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orbitmart.queries import expected, streams
from orbitmart.sources.folders import Folder
from orbitmart.sources.tables import stream_table
from orbitmart.streaming import monitors
from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    select,
)

STREAMED_TABLES = {
    streams.stream_file_ingest: ["feed_files"],
    streams.stream_star_load: ["master_plan"],
    streams.stream_closest_approaches: ["inms"],
    streams.stream_impact_dedupe: ["cda"],
    streams.stream_impact_bursts: ["cda"],
    streams.stream_dust_with_altitude: ["inms", "cda"],
    streams.stream_search_alerts: ["master_plan"],
}
NUM_PARTS = 3

# The quarantine that a stream fills, and how many rows belong there.
REJECTION_CHECKS = {
    streams.stream_file_ingest: (
        "received_files_refused",
        "SELECT count(*) FROM judged_files WHERE status <> 'ok'",
    ),
    streams.stream_star_load: (
        "plan_events_refused",
        "SELECT count(*) - (SELECT count(*) FROM accepted_plan) FROM master_plan",
    ),
    streams.stream_impact_dedupe: (
        "distinct_impacts_refused",
        "SELECT count(*) - (SELECT count(*) FROM typed_dust WHERE file_id IS NULL) FROM cda",
    ),
}


def stop_before_publishing(folder, name, text):
    raise OSError("stopped for the test")


def stop_after_publishing(folder, name, text, publish=Folder.create_text):
    publish(folder, name, text)
    raise OSError("stopped for the test")


def split_into_deliveries(tables, names):
    """Parts of the tables in random row order; of two tables, each runs ahead of the other once."""
    orders = {
        name: np.random.default_rng(0).permutation(len(tables[name])) for name in names
    }
    for part in range(NUM_PARTS):
        for name in names[:: -1 if part % 2 else 1]:
            rows = tables[name].take(orders[name][part::NUM_PARTS])
            yield f"{name}.parquet/part-{part}.parquet", rows


@pytest.mark.parametrize("query", STREAMED_TABLES, ids=lambda query: query.__name__)
def test_batches_and_stops_change_nothing(
    spark, query, warehouse, awkward_folder, tmp_path, monkeypatch
):
    tables = make_edge_case_tables(seed=1)
    streamed = STREAMED_TABLES[query]
    folder = write_tables(
        tmp_path, {name: tables[name] for name in tables.keys() - set(streamed)}
    )
    for name in streamed:
        (tmp_path / f"{name}.parquet").mkdir()

    stops = {1: stop_before_publishing, 2: stop_after_publishing}
    results = []
    for number, (path, rows) in enumerate(split_into_deliveries(tables, streamed)):
        pq.write_table(rows, tmp_path / path)
        if number in stops:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Folder, "create_text", stops[number])
                query(spark, folder, warehouse)
        results.append(query(spark, folder, warehouse))

    final = results[-1]
    sql = expected.get_expected_sql(query.__name__)
    if query is streams.stream_star_load:
        # Ids follow the order of arrival, but must be unique and must never change.
        assert final.select("id").distinct().count() == final.count()
        assert set(collect_sorted_rows(results[0])) < set(collect_sorted_rows(final))
        final = final.drop("id")
        sql = f"SELECT * EXCLUDE (id) FROM ({sql})"
    assert_matches_sql(final, awkward_folder, sql)
    if query in REJECTION_CHECKS:
        table, count = REJECTION_CHECKS[query]
        explained = warehouse.read(table).selectExpr("count(reason)")
        assert_rows_equal(explained, select(awkward_folder, count))


def write_delivery(folder, part, tables):
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir(exist_ok=True)
        pq.write_table(rows, folder / f"{name}.parquet/part-{part}.parquet")


def make_readings_and_dust(*times):
    """Three readings of the main target and three impacts at each of the times."""
    tables = make_edge_case_tables(seed=1)
    rows = [
        {"sclk": time, "target": "ENCELADUS", "alt_t": "5", "impact_event_time": time}
        for time in times * 3
    ]
    return {
        name: pa.Table.from_pylist(rows, tables[name].schema)
        for name in ("inms", "cda")
    }


@pytest.mark.parametrize(
    "query", list(STREAMED_TABLES)[2:6], ids=lambda query: query.__name__
)
def test_a_small_batch_leaves_other_periods_unread_and_unwritten(
    spark, query, warehouse, tmp_path, recorded
):
    def partitions():
        tables = warehouse.snapshot()
        folders = (
            folder for table in tables.names() for folder in tables.folders(table)
        )
        return set(re.findall(partition, " ".join(folders)))

    partition = r"load=\w+/(?:period|year)=-?\d+"
    write_delivery(
        tmp_path,
        0,
        make_readings_and_dust("2005-03-09 09:00:00", "2010-03-09 09:00:00"),
    )
    query(spark, str(tmp_path), warehouse)
    before = partitions()
    of_2005 = {name for name in before if name.endswith(("year=2005", "period=12832"))}
    write_delivery(
        tmp_path,
        1,
        make_readings_and_dust("2010-03-09 09:00:00", "2010-03-09 09:00:30"),
    )
    with recorded() as ran:
        query(spark, str(tmp_path), warehouse)
    assert of_2005 and of_2005 < partitions() != before
    assert set(re.findall(partition, " ".join(ran.scanned_locations()))) & before
    assert not set(re.findall(partition, " ".join(ran.scanned_locations()))) & of_2005


def test_a_later_plan_batch_reads_no_earlier_event(
    spark, warehouse, tmp_path, recorded
):
    plan = make_edge_case_tables(seed=1)["master_plan"]
    write_delivery(tmp_path, 0, {"master_plan": plan[20:]})
    streams.stream_star_load(spark, str(tmp_path), warehouse)
    (events,) = warehouse.snapshot().folders("plan_events")
    write_delivery(tmp_path, 1, {"master_plan": plan[:20]})
    with recorded() as ran:
        streams.stream_star_load(spark, str(tmp_path), warehouse)
    assert ran.scanned_locations() and Path(events).name not in " ".join(
        ran.scanned_locations()
    )
    assert not ran.nodes("SortMergeJoin")


def test_a_new_checkpoint_fails_instead_of_skipping_batches(spark, warehouse, tmp_path):
    write_delivery(tmp_path, 0, make_readings_and_dust("2005-03-09 09:00:00"))
    stored = collect_sorted_rows(
        streams.stream_closest_approaches(spark, str(tmp_path), warehouse)
    )
    root = Path(warehouse.location.removeprefix("file:"))
    (root / "_streams").rename(root / "_lost")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        streams.stream_closest_approaches(spark, str(tmp_path), warehouse)
    assert (
        warehouse.read(monitors.weekly_lows_table_name()).first().sample_count
        == stored[0][4]
        == 3
    )


def test_each_target_is_tracked_on_its_own(spark, warehouse, awkward_folder):
    lows = """
        SELECT year, week, min(altitude), count(*) FROM samples WHERE target = '{}' GROUP BY ALL"""
    targets = ["ENCELADUS", "ENCELADUS "]
    readings = stream_table(spark, awkward_folder, "inms")
    for running in [
        monitors.track_closest_approaches(readings, warehouse, t) for t in targets
    ]:
        running.awaitTermination()
    for target in targets:
        stored = warehouse.read(monitors.weekly_lows_table_name(target))
        assert not stored.isEmpty()
        weeks = stored.select("year", "week", "altitude", "sample_count")
        assert_rows_equal(weeks, select(awkward_folder, lows.format(target)))


def test_a_polling_stream_takes_one_delivery_per_batch(
    spark, warehouse, awkward_folder, tmp_path
):
    (tmp_path / "cda.parquet").mkdir()
    for path, rows in split_into_deliveries(make_edge_case_tables(seed=1), ["cda"]):
        pq.write_table(rows, tmp_path / path)
    dust = stream_table(spark, str(tmp_path), "cda", batch_bytes=1)
    running = monitors.detect_bursts(dust, warehouse, interval="100 milliseconds")
    try:
        running.processAllAvailable()
    finally:
        running.stop()
    assert warehouse.snapshot().streams["detect_bursts"]["batch"] == NUM_PARTS - 1
    bursts = warehouse.read(monitors.IMPACT_BURSTS_TABLE).drop("period")
    assert_matches_sql(
        bursts, awkward_folder, expected.get_expected_sql("stream_impact_bursts")
    )
