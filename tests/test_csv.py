"""Tests of the CSV dialect for files on disk and feed deliveries. Malformed files are synthetic."""

import gzip
import random

import pytest

from orbitmart.operators.checks import IntegrityError
from orbitmart.plans.quarantine import get_quarantine_table_name
from orbitmart.plans.staging import stage_deliveries
from orbitmart.sources.csv_files import read_csv, write_csv
from orbitmart.sources.deliveries import parse_delivered_records, build_load_report
from orbitmart.sources.feeds import Feed
from tests.awkward_tables import csv_record
from tests.support import assert_rows_equal

FEED = Feed("pairs", ("a", "b"))

WELL_FORMED = {
    "": [],
    "\n": [],
    "a,b": [],
    "b,a\n1,2": [("1", "2")],
    "any header\r\n1,2\r\n": [("1", "2")],
    '"two\nlines"\n1,2\n': [("1", "2")],
    'a,b\n,""\n': [(None, "")],
    "a,b\r\n,\r\na,b\r\n": [(None, None), ("a", "b")],
    "a,b\n** , 007\n#x,\\\n": [("** ", " 007"), ("#x", "\\")],
    'a,b\n"x,""y""","""\\"\n': [('x,"y"', '"\\')],
    'a,b\n"1\r\n\n2","\r"\n"\n",""""\n': [("1\r\n\n2", "\r"), ("\n", '"')],
    'a,b\n"x\ry", \x00\n': [("x\ry", " \x00")],
}
RAGGED = {
    "a,b\n1\n": 1,
    "a,b\n1,2\n1,2,3": 2,
    'a,b\n"1\n,",2\n\n': 2,
    "a,b\n\r\n1,2": 1,
}
BAD_QUOTING = [
    'a,b\n1,"2',
    'a,b\n1,"2"x\n',
    'a,b\n1,2"3"\n',
    "a,b\n1,2\r",
    'a"\n1,2\n',
    "a,b\n1\r2,3\n",
    'a,b\n1,"2\n3,4\n5,"6\n',
]


def make_deliveries(spark, contents):
    rows = [(file_id, FEED.name, content) for file_id, content in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id int, feed string, content string")


def make_edge_case_rows(num_rows):
    rng = random.Random(0)
    fragments = ["x", "é", " ", ",", '"', "\n", "\r\n", "\r", "\\", "#"]

    def generate_value():
        random_text = "".join(rng.choices(fragments, k=rng.randint(0, 6)))
        return rng.choice([None, random_text, "plain"])

    return [(generate_value(), generate_value()) for _ in range(num_rows)]


def test_each_delivered_file_loads_atomically(spark):
    files_df = make_deliveries(spark, [*WELL_FORMED, *RAGGED, *BAD_QUOTING, None])
    assert_rows_equal(
        parse_delivered_records(files_df, FEED, keep=["file_id", "record_number"]),
        [
            (file_id, record_number, *record)
            for file_id, records in enumerate(WELL_FORMED.values())
            for record_number, record in enumerate(records, start=1)
        ],
    )


def test_load_report_identifies_each_error_type(spark):
    expected = {
        **{
            content: ("ok", len(records), None)
            for content, records in WELL_FORMED.items()
        },
        **{
            content: ("ragged", None, record_number)
            for content, record_number in RAGGED.items()
        },
        **{content: ("bad_quoting", None, None) for content in BAD_QUOTING},
        None: ("no_content", None, None),
    }
    report_df = build_load_report(make_deliveries(spark, expected), [FEED]).drop("feed")
    assert_rows_equal(
        report_df,
        [(file_id, *fields) for file_id, fields in enumerate(expected.values())],
    )


def test_large_delivery_does_not_cause_stack_overflow(spark):
    content = "a,b\n" + '"x",y\n' * 200_000 + '"' + '""' * 200_000 + '",z'
    files_df = make_deliveries(spark, [content])
    assert (
        parse_delivered_records(files_df, FEED).where("a IS NOT NULL").count()
        == 200_001
    )
    assert build_load_report(files_df, [FEED]).first().record_count == 200_001


def test_rejected_deliveries_are_quarantined(spark, warehouse):
    files_df = make_deliveries(spark, ["a,b\n1,2", "a,b\n1", '"', None])
    with warehouse.load() as load:
        stage_deliveries(load, files_df, FEED)
    assert_rows_equal(warehouse.read(FEED.staging_table), [(0, "1", "2")])
    assert_rows_equal(
        warehouse.read(get_quarantine_table_name(FEED.staging_table)).select(
            "file_id", "reason"
        ),
        [(1, "ragged"), (2, "bad_quoting"), (3, "no_content")],
    )


def test_files_on_disk_use_same_dialect_as_deliveries(spark, tmp_path):
    for i, content in enumerate(WELL_FORMED):
        (tmp_path / f"file {i}.csv").write_bytes(content.encode())
    assert_rows_equal(
        read_csv(spark, str(tmp_path), FEED), sum(WELL_FORMED.values(), [])
    )


@pytest.mark.parametrize("content", [*RAGGED, *BAD_QUOTING])
def test_read_csv_raises_on_malformed_file(spark, tmp_path, content):
    (tmp_path / "good.csv").write_text("a,b\n1,2\n")
    (tmp_path / "broken.csv").write_bytes(content.encode())
    with pytest.raises(IntegrityError, match="broken.csv"):
        read_csv(spark, str(tmp_path), FEED)


def test_reads_multiline_records_across_input_splits(spark, tmp_path, settings):
    rows = [
        *make_edge_case_rows(400),
        ("line\n" * 300, "spans several splits"),
        *make_edge_case_rows(50),
    ]
    path = tmp_path / "one.csv"
    path.write_bytes(
        "".join(csv_record(row) + "\n" for row in [FEED.columns, *rows]).encode()
    )
    with settings({"spark.sql.files.maxPartitionBytes": "400"}):
        assert_rows_equal(read_csv(spark, str(path), FEED), rows)


def test_reads_gzip_compressed_file(spark, tmp_path):
    (tmp_path / "one.csv.gz").write_bytes(gzip.compress(b'a,b\r\n1,"x\ny"\r\n'))
    assert_rows_equal(read_csv(spark, str(tmp_path), FEED), [("1", "x\ny")])


def test_csv_round_trip_preserves_rows(spark, tmp_path):
    rows = make_edge_case_rows(1000)
    path = str(tmp_path / "export")
    write_csv(spark.createDataFrame(rows, FEED.schema), path)
    assert_rows_equal(read_csv(spark, path, FEED), rows)
