"""Tests for query plan properties that determine scalability on a cluster."""

import re
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orbitmart import session
from orbitmart.operators.checks import find_orphan_keys
from orbitmart.operators.dimensions import decode, encode
from orbitmart.operators.joins import join_aggregate, salted_join, add_group_aggregates
from orbitmart.plans import flybys
from orbitmart.plans.impacts import store_impacts
from orbitmart.plans.star import REQUESTS, store_star
from orbitmart.plans.telemetry import (
    store_deduplicated_readings,
    store_keyed_readings,
    store_series,
)
from orbitmart.plans.timeline import store_timeline
from orbitmart.queries import impacts, schedule, search, telemetry
from orbitmart.queries.inputs import read_default_series, read_staged_feeds
from orbitmart.search.analysis import Analyzer
from tests.event_log import find_plan_nodes
from tests.support import get_physical_plan, collect_sorted_rows

SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}
PLAIN_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
}


def test_closest_approaches_scans_once_with_column_pruning_and_filter_pushdown(
    spark, sample_folder
):
    plan = get_physical_plan(
        flybys.closest_approaches(read_default_series(spark, sample_folder))
    )
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<sclk:string,target:string,alt_t:string>" in plan
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(target,ENCELADUS\)", plan)


@pytest.mark.parametrize(
    "query",
    [
        impacts.impact_altitudes,
        schedule.activity_coverage,
        schedule.team_busy_time,
        search.phrase_search,
        search.ranked_search,
        search.search_suggestions,
        telemetry.altitude_rates,
        telemetry.altitude_resample,
        telemetry.telemetry_passes,
        telemetry.telemetry_quicklook_sample,
    ],
    ids=lambda query: query.__name__,
)
def test_query_avoids_cross_joins_global_windows_and_telemetry_rescans(
    spark, sample_folder, query, recorded
):
    with recorded() as execution:
        query(spark, sample_folder).collect()
    assert not execution.nodes("CartesianProduct") and not execution.nodes(
        "BroadcastNestedLoopJoin"
    )
    for window in execution.nodes("Window"):
        assert (
            "SinglePartition"
            not in next(find_plan_nodes(window, "Exchange"))["simpleString"]
        )
    scan_count = sum(
        "inms.parquet" in location for location in execution.scanned_locations()
    )
    assert scan_count == (
        query.__module__ != search.__name__ and query is not schedule.team_busy_time
    )


def test_each_feed_is_converted_in_one_pass(spark, warehouse, sample_folder, recorded):
    plan_df, readings_df, dust_df = read_staged_feeds(spark, sample_folder)
    with recorded() as execution, warehouse.load() as load:
        store_star(load, plan_df)
        store_series(load, readings_df)
        store_impacts(load, dust_df)
    scans = [node["metadata"] for node in execution.nodes("Scan parquet")]
    read_schemas = [
        scan["ReadSchema"] for scan in scans if sample_folder in scan["Location"]
    ]
    for time_column in ("start_time_utc", "sclk", "impact_event_time"):
        assert sum(time_column in schema for schema in read_schemas) == 1


def test_standalone_timeline_pushes_down_target_filter(spark, sample_folder, recorded):
    with recorded() as execution:
        search.searchable_timeline(spark, sample_folder)
    scans = [node["metadata"] for node in execution.nodes("Scan parquet")]
    (pushed_filters,) = [
        scan["PushedFilters"] for scan in scans if "master_plan" in scan["Location"]
    ]
    assert "EqualTo(target,Enceladus)" in pushed_filters


def test_adaptive_execution_splits_skewed_lookup_join(spark, settings):
    df = spark.range(0, 200_000, numPartitions=16).selectExpr(
        "if(id % 4 > 0, 'hot', string(id % 5000)) AS team", "xxhash64(id) AS payload"
    )
    joined_df = join_aggregate(df, df.groupBy("team").count(), ["team"])
    with settings(SKEW_JOIN_SETTINGS):
        assert joined_df.toArrow().num_rows == 200_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("through", ["encode", "decode", "check", "salted", "grouped"])
def test_hot_and_null_join_keys_do_not_skew_tasks(spark, settings, recorded, through):
    facts_df = spark.range(0, 120_000, numPartitions=16).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS request_id",
        "string(request_id) AS name",
    )
    requests_df = spark.range(119_000).selectExpr("string(id) AS description", "id")
    joins = {
        "encode": lambda: encode(
            facts_df.selectExpr("name AS request_name"), {REQUESTS: requests_df}
        ),
        "decode": lambda: decode(facts_df, {REQUESTS: requests_df}),
        "check": lambda: find_orphan_keys(
            facts_df, {"request_id": requests_df.where("id != 7")}
        ),
        "salted": lambda: salted_join(
            facts_df, requests_df.toDF("name", "found"), ["name"], "id"
        ),
        "grouped": lambda: add_group_aggregates(
            facts_df, ["name"], [F.count("*")], "id"
        ),
    }
    with settings(PLAIN_SHUFFLE_SETTINGS), recorded() as execution:
        non_null_values = joins[through]().toArrow().columns[-1].drop_null()
    assert len(non_null_values) == {"check": 40_334, "grouped": 80_000}.get(
        through, 79_667
    )
    assert 5_000 < max(map(max, execution.shuffled_rows.values())) < 35_000


def test_keyed_tables_are_stored_in_time_order(spark, warehouse, sample_folder):
    plan_df, readings_df, dust_df = read_staged_feeds(spark, sample_folder)
    with warehouse.load() as load:
        store_star(load, plan_df)
        tables = [
            store_keyed_readings(load, readings_df),
            store_impacts(load, dust_df),
            store_timeline(load, Analyzer()),
        ]
    for table in tables:
        paths = [unquote(urlparse(file).path) for file in sorted(table.inputFiles())]
        keys = [
            key for path in paths for key in pq.ParquetFile(path).read()[0].to_pylist()
        ]
        assert len(keys) > 100 and keys == sorted(keys)
    assert set(readings_df.columns) < set(tables[0].columns)


def test_deduplicated_readings_keep_all_columns(spark, warehouse, awkward_folder):
    _, readings_df, _ = read_staged_feeds(spark, awkward_folder)
    with warehouse.load() as load:
        stored_df = store_deduplicated_readings(load, readings_df).select(
            readings_df.columns
        )
    assert len(stored_df.columns) == 76 and set() < set(
        collect_sorted_rows(stored_df)
    ) < set(collect_sorted_rows(readings_df))


@pytest.mark.parametrize("resent", [0, 1_000_000])
def test_deduplication_bounds_task_size_for_large_splits_and_hot_keys(
    spark, warehouse, settings, recorded, resent
):
    # Synthetic readings in one input split. The first is resent with different reliability grades.
    readings_df = spark.range(0, 1_200_000, numPartitions=1).selectExpr(
        "'2008-03-12T19:06:12' AS sclk",
        "string(NULL) AS target",
        f"string(greatest(id - {resent}, 0)) AS mass_per_charge",
        "CASE WHEN id = 654321 THEN '9' WHEN id % 2 = 0 THEN '10' END AS data_reliability",
        "string(id) AS alt_t",
        "repeat('7', 200) AS c1counts",
    )
    with settings({"spark.sql.shuffle.partitions": "2"}), recorded() as execution:
        with warehouse.load() as load:
            stored_df = store_deduplicated_readings(load, readings_df)
    assert max(execution.peak_memory) < 250 << 20
    assert max(map(max, execution.shuffled_rows.values())) < 250_000
    assert collect_sorted_rows(stored_df.agg(F.count("*"), F.sum("copies"))) == [
        (1_200_000 - resent, 1_200_000)
    ]
    first_reading_df = stored_df.where("mass_per_charge = '0'").select(
        "alt_t", "copies"
    )
    assert collect_sorted_rows(first_reading_df) == [
        ("654321" if resent else "0", resent + 1)
    ]


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert session.new_scratch_path(cluster_session, "table").startswith(
        "hdfs:///shared/table-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_path(make_fake_cluster_session({}), "table")
