"""End-to-end tests of the warehouse build on small synthetic CSV files, via the API and the CLI."""

from datetime import date
from decimal import Decimal

import pytest

from orbitmart import cli
from orbitmart.operators.checks import IntegrityError
from orbitmart.plans import flybys, star, telemetry
from orbitmart.plans.build import build_warehouse
from orbitmart.plans.sql_names import publish_to_sql
from orbitmart.queries import steps
from orbitmart.search.analysis import Analyzer
from orbitmart.sources.feeds import DUST, PLAN, TELEMETRY
from orbitmart.sources.warehouse import Warehouse
from tests.awkward_tables import csv_record
from tests.support import assert_rows_equal, parse_datetime, collect_sorted_rows

ANALYZER = Analyzer(frozenset({"the", "in"}), stems=True)

PLAN_RECORDS = """\
2005-068T09:00:00,,,INMS,Prime,Enceladus,REQ_B,Flyby,Plume pass,"Sampling the plumes, ""close"" in"
2005-02-17T03:00:00,,,CIRS,Prime,Enceladus,REQ_A,Scan,Thermal scan,
2005-07-14T19:00:00,,,CIRS,Rider,Enceladus,REQ_C,,No type,Not on the timeline
2005-04-01T00:00:00,,,INMS,Rider,Titan,REQ_D,Flyby,Other moon,""
2005-05-01T00:00:00,,,,Prime,ENCELADUS,REQ_A,Scan,Upper case,"two
lines"
"""
READINGS = [
    ("2005-02-17 03:30:10", "ENCELADUS", "1300.000"),
    ("2005-02-17 03:30:12", "ENCELADUS", "1250.1254"),
    ("2005-02-17 03:30:13", "ENCELADUS", "1250.125"),
    ("2005-02-17 03:30:20", "ENCELADUS", "1250.1245"),
    ("sclk", "target", "alt_t"),
    (None, None, None),
    ("2005-02-17 03:30:30", "TITAN", "1.0"),
    ("2005-02-17 03:30:40", "ENCELADUS", None),
    ("2005-03-09 09:00:00", "ENCELADUS", "500"),
    ("2005-03-19 09:00:00", "ENCELADUS", "500"),
    ("2009-12-31 23:59:58", "ENCELADUS", "90"),
    ("2010-01-01 00:00:02", "ENCELADUS", "80"),
    ("2012-01-02 00:00:00", "ENCELADUS", "70"),
    ("2012-12-31 00:00:00", "ENCELADUS", "75"),
]
DUST_RECORDS = """\
11,2005-01-02 10:00:00,,,,,,9.05005,59.995,-4.625,1.2,0,** ,1.5E-14,0.25
12,2005-01-01 23:59:59,,,,,,9.0501,60,4.624,-1.2,0.005, 7 ,12.34,
"""


def make_telemetry_record(reading):
    return csv_record(
        map(dict(zip(("sclk", "target", "alt_t"), reading)).get, TELEMETRY.columns)
    )


# Per feed: a valid CSV record that fails type conversion, its quarantine table and the reason.
REJECTION_CASES = {
    PLAN: ("TBD,,,,,,,,,", "plan_events_refused", "start_time_utc: malformed"),
    TELEMETRY: (
        make_telemetry_record(("2005-02-17 03:30:10", "ENCELADUS", "1E7")),
        "flyby_altitudes_refused",
        "alt_t: overflow",
    ),
    DUST: ("13,,,,,,,,,,,,**,,", "impacts_refused", "counter_number: malformed"),
}


def write_feeds(data_dir, extra_records=None):
    records = {
        PLAN: PLAN_RECORDS,
        TELEMETRY: "".join(
            make_telemetry_record(reading) + "\n" for reading in READINGS
        ),
        DUST: DUST_RECORDS,
    }
    for feed, text in records.items():
        header = ",".join(feed.columns)
        (data_dir / f"{feed.name}.csv").write_text(
            f"{header}\n{text}{(extra_records or {}).get(feed, '')}"
        )
    return [str(data_dir / f"{feed.name}.csv") for feed in records]


def collect_tables(warehouse):
    return {
        name: collect_sorted_rows(warehouse.read(name))
        for name in warehouse.snapshot().names()
    }


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("build")
    plan_path, telemetry_path, dust_path = write_feeds(data_dir)
    (data_dir / "stop_words.txt").write_text("the\nin\n")
    feed_args = [
        "--plan",
        plan_path,
        "--telemetry",
        telemetry_path,
        "--dust",
        dust_path,
    ]
    options = ["--stop-words", f"{data_dir}/stop_words.txt", "--strict"]
    assert cli.main(["build", f"{data_dir}/warehouse", *feed_args, *options]) == 0
    return Warehouse(spark, f"{data_dir}/warehouse")


def test_flybys_use_midpoint_time_of_weekly_minimum_altitude(built):
    expected = [
        ("2005-02-17 03:30:16", "1250.125"),
        ("2005-03-09 09:00:00", "500"),
        ("2005-03-19 09:00:00", "500"),
        ("2009-12-31 23:59:58", "90"),
        ("2010-01-01 00:00:02", "80"),
        ("2012-01-02 00:00:00", "70"),
    ]
    assert_rows_equal(
        built.read("flybys").select(flybys.FLYBY_COLUMNS),
        [
            (parse_datetime(timestamp), Decimal(altitude), f"E-{i}", None, None, i + 1)
            for i, (timestamp, altitude) in enumerate(expected)
        ],
    )


def test_nadirs_by_altitude_merge_weeks_with_equal_minima(built):
    nadirs = flybys.compute_nadirs_by_altitude(
        built.read(telemetry.SERIES_TABLE)
    ).collect()
    assert [row.altitude for row in nadirs] == [Decimal("1250.125"), 500, 90, 80, 70]
    assert nadirs[1].nadir == parse_datetime("2005-03-14 09:00:00")


def test_iso_year_does_not_split_week_at_year_boundary(built):
    series_df = telemetry.build_altitude_series(
        built.read("import_inms"), iso_year=True
    )
    minima_df = flybys.compute_weekly_minima(series_df).where("year > 2005")
    assert_rows_equal(minima_df.select("altitude"), [(80,), (70,), (75,)])


def test_timeline_contains_only_target_events_with_event_type(built):
    assert_rows_equal(
        built.read("enceladus_events").select("id", "date", "event", "search.lexeme"),
        [
            (1, date(2005, 2, 17), "Scan", ["scan", "thermal"]),
            (2, date(2005, 3, 9), "Flyby", ["close", "pass", "plume", "sampl"]),
        ],
    )


def test_null_label_has_dimension_row_but_null_foreign_key(built):
    assert_rows_equal(built.read("teams"), [("CIRS", 1), ("INMS", 2), (None, 3)])
    assert_rows_equal(
        built.read(star.EVENTS_TABLE).where("team_id IS NULL").select("title"),
        [("Upper case",)],
    )


def test_impacts_are_cast_and_assigned_surrogate_keys_in_time_order(built):
    assert_rows_equal(
        built.read("impacts").select(
            "impact_key", "id", "counter", "x_velocity", "particle_mass"
        ),
        [
            (1, 12, 7, Decimal("4.62"), Decimal("12.3")),
            (2, 11, None, Decimal("-4.63"), 0),
        ],
    )


def test_rejected_rows_are_quarantined_and_cleared_on_rebuild(
    spark, built, warehouse, tmp_path
):
    invalid_records = {feed: record for feed, (record, _, _) in REJECTION_CASES.items()}
    counts_df = build_warehouse(
        warehouse, *write_feeds(tmp_path, invalid_records), ANALYZER
    )
    assert dict(counts_df.collect()) == {
        **{"import_master_plan": 6, "import_inms": 13, "import_cda": 3},
        **{"event_types": 3, "requests": 5, "spass_types": 3, "targets": 4, "teams": 3},
        **{"plan_events": 5, "enceladus_events": 2},
        **{"flyby_altitudes": 10, "flybys": 6, "impacts": 2},
    }
    for record, table, reason in REJECTION_CASES.values():
        raw_fields = [field or None for field in record.split(",")]
        assert_rows_equal(warehouse.read(table), [(*raw_fields, reason)])
    assert spark.table("import.inms").count() == 13

    build_warehouse(warehouse, *write_feeds(tmp_path), ANALYZER)
    assert collect_tables(warehouse) == collect_tables(built)
    assert spark.table("import.inms").count() == 12


def test_new_session_can_join_tables_by_qualified_name(spark, built):
    new_session = spark.newSession()
    publish_to_sql(Warehouse(new_session, built.location).snapshot())
    statement = """
        SELECT impact_key, raw.counter_number, flybys.name
        FROM cda.impacts JOIN import.cda raw ON raw.event_id = impacts.id
        JOIN flybys ON flybys.id = impact_key"""
    assert_rows_equal(
        new_session.sql(statement), [(1, " 7 ", "E-0"), (2, "** ", "E-1")]
    )


def test_individual_steps_preserve_all_columns(spark, built, tmp_path):
    data_dir = str(tmp_path)
    built.read("import_master_plan").write.parquet(f"{data_dir}/master_plan.parquet")
    inserted_df = steps.events_inserted_by_name(spark, data_dir)
    assert collect_sorted_rows(inserted_df)[0] == (
        1,
        parse_datetime("2005-02-17 03:00"),
        "Thermal scan",
        None,
        2,
        1,
        2,
        1,
        1,
    )

    inserted_df.replace("Thermal scan", "").write.parquet(
        f"{data_dir}/stored_events.parquet"
    )
    retitled_rows = collect_sorted_rows(steps.retitled_events(spark, data_dir))
    assert retitled_rows[0] == (
        1,
        parse_datetime("2005-02-17 03:00"),
        "Event 1",
        None,
        2,
        1,
        2,
        1,
        1,
    )
    assert retitled_rows[1:] == collect_sorted_rows(inserted_df)[1:]

    reading = tuple(map(str, range(76)))
    readings_df = spark.createDataFrame(
        [TELEMETRY.columns, reading, [None] * 76], TELEMETRY.schema
    )
    readings_df.write.parquet(f"{data_dir}/inms.parquet")
    assert_rows_equal(steps.readings_without_headers(spark, data_dir), [reading])


@pytest.mark.parametrize("feed", REJECTION_CASES, ids=lambda feed: feed.name)
def test_strict_build_commits_nothing_if_any_row_is_rejected(warehouse, tmp_path, feed):
    record, _, reason = REJECTION_CASES[feed]
    with pytest.raises(IntegrityError, match=reason):
        build_warehouse(
            warehouse, *write_feeds(tmp_path, {feed: record}), ANALYZER, strict=True
        )
    assert warehouse.snapshot().names() == []


def test_malformed_file_leaves_previous_build_unchanged(built, tmp_path, capsys):
    files_before = built.read(star.EVENTS_TABLE).inputFiles()
    plan_path, telemetry_path, dust_path = write_feeds(
        tmp_path, {DUST: "too,few,fields"}
    )
    feed_args = [
        "--plan",
        plan_path,
        "--telemetry",
        telemetry_path,
        "--dust",
        dust_path,
    ]
    assert cli.main(["build", built.location, *feed_args]) == 1
    assert "too,few,fields" in capsys.readouterr().err
    assert built.read(star.EVENTS_TABLE).inputFiles() == files_before


@pytest.mark.parametrize(
    ("terms", "mode", "titles"),
    [
        ("PLUME samples", "all", {"Plume pass"}),
        ("plume scans", "all", set()),
        ("plume scans", "any", {"Plume pass", "Thermal scan"}),
        ("sample in plume", "phrase", {"Plume pass"}),
        ("sample plume", "phrase", set()),
    ],
)
def test_cli_searches_timeline(built, capsys, terms, mode, titles):
    assert cli.main(["search", built.location, terms, "--mode", mode]) == 0
    stdout = capsys.readouterr().out
    assert {
        title for title in ("Plume pass", "Thermal scan") if title in stdout
    } == titles


def test_low_time_sql_function_handles_edge_case_arguments(spark, built, tmp_path):
    statement = """
        SELECT low_time(1250.125, 2005, 7) AS exact, low_time(1250.1254, 2005, 7) AS finer,
            low_time(1e30, 2005.5, 7) AS beyond, low_time(NULL, 2005, 7) AS missing,
            low_time(altitude, year, week) = time_stamp AS agrees
        FROM flybys"""
    assert (
        cli.main(["sql", built.location, statement, "--output", f"{tmp_path}/result"])
        == 0
    )
    result = spark.read.parquet(f"{tmp_path}/result")
    assert_rows_equal(
        result, [(parse_datetime("2005-02-17 03:30:16"), None, None, None, True)] * 6
    )


def test_cli_lists_and_runs_queries(spark, awkward_folder, capsys):
    assert cli.main(["list"]) == 0
    assert "closest_approaches" in capsys.readouterr().out
    assert cli.main(["run", "closest_approaches", awkward_folder]) == 0
    assert "E-0" in capsys.readouterr().out
