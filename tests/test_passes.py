"""Tests for how many passes each load makes over its data. All rows and files are synthetic."""

import pytest

from orbitmart.operators.checks import IntegrityError
from orbitmart.plans import impacts
from orbitmart.plans.build import build_from_rows, refresh_warehouse, get_row_counts
from orbitmart.search.analysis import Analyzer
from orbitmart.sources.csv_files import read_csv
from orbitmart.sources.feeds import DUST, FEEDS, Feed
from orbitmart.sources.tables import SCHEMAS
from tests.awkward_tables import csv_record
from tests.support import assert_rows_equal, parse_datetime


def impact(number, mass=None):
    values = {
        "event_id": None if number is None else str(number),
        "particle_mass": mass,
    }
    return tuple(map(values.get, DUST.columns))


def make_dust_file(spark, file_id, day, records):
    content = "\n".join(map(csv_record, [DUST.columns, *records]))
    row = (
        file_id,
        DUST.name,
        "late.csv",
        parse_datetime(f"2016-01-{day:02d}"),
        content,
    )
    return spark.createDataFrame([row], SCHEMAS["feed_files"])


def test_row_counts_avoid_full_table_scans(spark, warehouse, recorded):
    df = spark.range(0, 5000, numPartitions=2).selectExpr(
        "nullif(id % 3, 0) AS value", "int(id % 2) AS part"
    )
    with warehouse.load() as load:
        for _ in range(2):
            load.append("plain", df)
            load.append("parted", df, "part", replacing=[1])
        load.replace("empty", df.limit(0))
        load.replace("empty_parted", df.limit(0), "part")
        load.declare("declared", df.schema)
    original_conf = spark.conf.getAll
    counts_df = get_row_counts(load, load.names())
    expected = {
        "plain": 10_000,
        "parted": 7500,
        "empty": 0,
        "empty_parted": 0,
        "declared": 0,
    }
    with recorded() as execution:
        assert_rows_equal(counts_df, expected.items())
    assert counts_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert execution.rows_read < 50


def test_multiline_records_are_reassembled_once(spark, tmp_path, recorded):
    feed = Feed("pairs", ("a", "b"))
    rows = [*[("1", None)] * 1000, *[("", "two\nlines")] * 2, (None, None)]
    (tmp_path / "one.csv").write_text("\n".join(map(csv_record, [feed.columns, *rows])))
    with recorded() as execution:
        assert_rows_equal(read_csv(spark, str(tmp_path), feed), rows)
    aggregates = [
        node["simpleString"] for node in execution.nodes("ObjectHashAggregate")
    ]
    assert sum("partial_collect_list" in aggregate for aggregate in aggregates) == 1


@pytest.mark.parametrize("numbers", [[], [7, 7, None, 3]])
def test_sorted_impacts_are_scanned_only_for_numbering_and_writing(
    spark, warehouse, recorded, numbers
):
    with warehouse.load() as load:
        dust_df = load.replace(
            "dust", spark.createDataFrame(map(impact, numbers), DUST.schema)
        )
        with recorded() as execution:
            impacts.store_impacts(load, dust_df)
    assert load.properties(impacts.IMPACTS_TABLE)["last_key"] == len(numbers)
    assert len(execution.nodes("Scan ExistingRDD")) <= 2


def test_duplicate_impact_key_is_never_published(spark, warehouse):
    with warehouse.load() as load:
        impacts.store_impacts(
            load, spark.createDataFrame([impact(1), impact(2)], DUST.schema)
        )
    with pytest.raises(IntegrityError, match="impact_key"), warehouse.load() as load:
        load.set_properties(impacts.IMPACTS_TABLE, last_key=1)
        impacts.apply_corrections(
            load, make_dust_file(spark, 1, 1, [impact(1), impact(3)])
        )
    assert_rows_equal(
        warehouse.read(impacts.IMPACTS_TABLE).select("id", "file_id"),
        [(1, None), (2, None)],
    )


def test_refresh_report_scans_impacts_once(spark, warehouse, recorded):
    dust_rows = [impact(event_id, "1") for event_id in [*range(1000), 1, 1, None, None]]
    feeds = {feed: spark.createDataFrame([], feed.schema) for feed in FEEDS}
    build_from_rows(
        warehouse,
        feeds | {DUST: spark.createDataFrame(dust_rows, DUST.schema)},
        Analyzer(),
    )
    first_file_df = make_dust_file(
        spark, 1, 5, [impact(1, "5"), impact(2), impact(2), impact(2000, "7")]
    )
    older_file_df = make_dust_file(
        spark, 2, 4, [impact(1, "9"), impact(3, "2"), impact(None, "9")]
    )
    newer_file_df = make_dust_file(spark, 3, 6, [impact(2, "4")])

    for files_df, expected_staging_stats, expected_impact_stats in [
        (first_file_df, (1004, 1008, 0, None), (1004, 1003, 4, 1012)),
        (
            first_file_df.union(older_file_df).union(newer_file_df),
            (1008, 1012, 0, None),
            (1003, 1003, 2, 1017),
        ),
    ]:
        report_df = refresh_warehouse(warehouse, files_df)
        with recorded() as execution:
            stats_by_table = {row.relation: row[1:] for row in report_df.collect()}
        assert stats_by_table.pop(impacts.IMPACTS_TABLE) == expected_impact_stats
        assert stats_by_table.pop(DUST.staging_table) == expected_staging_stats
        assert list(stats_by_table.values()) == [(0, 0, 0, None)] * 11
        assert execution.rows_read < 1500
        assert sum(map(sum, execution.shuffled_rows.values())) < 500
