from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from orbitmart.plans.sql_names import publish_to_sql
from orbitmart.session import run_concurrently, materialize, temporary_tables
from orbitmart.sources.warehouse import MissingTableError, Warehouse
from tests.support import assert_rows_equal


@pytest.fixture
def counts(spark):
    def make_df(*rows):
        return spark.createDataFrame(rows, "name string, count bigint").coalesce(1)

    return make_df


def list_data_files(warehouse):
    return set(Path(warehouse.location.removeprefix("file:")).rglob("*.parquet"))


def test_tables_are_committed_atomically_and_visible_to_new_reader(
    spark, warehouse, counts
):
    with warehouse.load() as load:
        load.replace("one", counts(("a", 1)))
        load.replace("two", counts())
        assert warehouse.snapshot().names() == []
    publish_to_sql(Warehouse(spark, warehouse.location).snapshot())
    assert_rows_equal(
        spark.sql("SELECT * FROM one UNION ALL SELECT * FROM two"), [("a", 1)]
    )


def test_failed_load_is_rolled_back(warehouse, counts):
    with warehouse.load() as load:
        load.replace("one", counts(("a", 1)))
    files_before = list_data_files(warehouse)
    with pytest.raises(ZeroDivisionError), warehouse.load() as load:
        load.replace("one", counts(("b", 2)))
        load.replace("two", counts(("b", 2)))
        raise ZeroDivisionError
    assert_rows_equal(warehouse.read("one"), [("a", 1)])
    assert list_data_files(warehouse) == files_before
    with pytest.raises(MissingTableError):
        warehouse.read("two")


def test_reader_keeps_snapshot_when_table_is_replaced(warehouse, counts):
    with warehouse.load() as load:
        original_df = load.replace("one", counts(("a", 1)))
    with warehouse.load() as load:
        load.replace("one", counts(("b", 2)))
    assert_rows_equal(original_df, [("a", 1)])
    assert_rows_equal(warehouse.read("one"), [("b", 2)])
    assert len(warehouse.unused_folders()) == 1


def test_append_matches_columns_by_name(spark, warehouse, counts):
    with warehouse.load() as load:
        load.append("one", counts(("a", 1)))
        load.append("one", spark.sql("SELECT 2 AS count, 'b' AS name"))
        load.append("one", spark.sql("SELECT 'c' AS name"))
        with pytest.raises(ValueError, match="note"):
            load.append("one", spark.sql("SELECT 'x' AS note"))
        load.append("one", spark.sql("SELECT 'x' AS note"), add_columns=True)
    assert_rows_equal(
        warehouse.read("one"),
        [("a", 1, None), ("b", 2, None), ("c", None, None), (None, None, "x")],
    )


def test_drop_removes_table_from_snapshot(warehouse, counts):
    with warehouse.load() as load:
        load.replace("one", counts(("a", 1)))
    with warehouse.load() as load:
        load.drop("one", "never_there")
    assert warehouse.snapshot().names() == []
    assert len(warehouse.unused_folders()) == 1


def test_reads_and_overwrites_only_specified_partitions(warehouse, counts):
    with warehouse.load() as load:
        load.replace("one", counts(("a", 1), ("b", -2), ("c", 3)), partition_by="count")
        load.set_properties("one", unit="km")
        unchanged_files = load.read("one", [1]).inputFiles()
    with warehouse.load() as load:
        load.append("one", counts(("d", -2), ("e", 4)), replacing={-2, 3})
    assert_rows_equal(warehouse.read("one"), [("a", 1), ("d", -2), ("e", 4)])
    assert_rows_equal(load.read("one", [3, 4]), [("e", 4)])
    assert_rows_equal(load.read("one", []), [])
    assert load.read("one", [1]).inputFiles() == unchanged_files
    assert warehouse.snapshot().properties("one") == {"unit": "km"}


def test_append_does_not_modify_external_files(spark, warehouse, counts, tmp_path):
    external_path = str(tmp_path / "given table")
    counts(("a", 1)).write.parquet(external_path)
    with warehouse.load() as load:
        load.adopt("one", external_path, counts().schema)
        load.append("one", counts(("b", 1)))
    assert_rows_equal(warehouse.read("one"), [("a", 1), ("b", 1)])
    assert_rows_equal(spark.read.parquet(external_path), [("a", 1)])


def test_concurrent_loads_are_serialized_without_lost_updates(spark, warehouse, counts):
    def append_row(value):
        with Warehouse(spark, warehouse.location).load() as load:
            load.append("one", counts(("a", value)))

    run_concurrently(spark, *(partial(append_row, value) for value in range(3)))
    assert_rows_equal(warehouse.read("one"), [("a", 0), ("a", 1), ("a", 2)])


def test_temporary_tables_cleans_up_only_tables_created_in_scope(spark, counts):
    outer_df = materialize(counts(("a", 1)))
    with temporary_tables(spark):
        (temp_df,) = run_concurrently(spark, lambda: materialize(outer_df))
    exists = [
        Path(urlparse(df.inputFiles()[0]).path).exists() for df in (outer_df, temp_df)
    ]
    assert exists == [True, False]


def test_rejects_path_traversal_in_table_name(warehouse, counts):
    with pytest.raises(ValueError), warehouse.load() as load:
        load.replace("../elsewhere", counts())
