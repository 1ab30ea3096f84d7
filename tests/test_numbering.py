import pytest
from pyspark.sql import functions as F

from orbitmart.operators.checks import (
    IntegrityError,
    find_key_violations,
    assert_no_violations,
)
from orbitmart.operators.dimensions import (
    Dimension,
    encode,
    filter_by_member,
    deduplicate_members,
)
from orbitmart.operators.numbering import assign_ids_per_group, add_row_numbers
from tests.support import assert_rows_equal, collect_sorted_rows

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_row_numbers(df, after=0):
    sorted_rows = sorted(
        collect_sorted_rows(df),
        key=lambda row: [(value is None, value) for value in row],
    )
    return [
        (row_number, *row)
        for row_number, row in enumerate(sorted_rows, start=after + 1)
    ]


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_consecutive_and_ordered_with_nulls_last(
    spark, settings, partitions
):
    df = spark.range(0, 3000, numPartitions=partitions).selectExpr(
        "nullif(id * 7919 % 101, 5) AS a", "string(id % 3) AS b"
    )
    with settings(NO_COALESCE_SETTINGS):
        assert_rows_equal(
            add_row_numbers(df, ["a", "b"], after=2**32),
            reference_row_numbers(df, 2**32),
        )


def test_duplicate_rows_are_spread_across_range_partitions(spark, settings):
    df = spark.range(0, 8000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 4000, id) AS a"
    )
    with settings(NO_COALESCE_SETTINGS):
        numbered_df = add_row_numbers(df, ["a"])
    assert_rows_equal(numbered_df, reference_row_numbers(df))
    assert max_partition_rows(numbered_df) < 2000


@pytest.mark.parametrize(
    "seconds", ["id * 7919 % 1009 - 500", "if(id % 2 = 0, 77, id)"]
)
def test_range_partitions_are_balanced_with_or_without_timestamp_skew(
    spark, settings, seconds
):
    df = spark.range(0, 8000, numPartitions=32).selectExpr(
        f"timestamp_seconds({seconds}) AS time", "nullif(id % 3, 1) AS tie"
    )
    with settings(NO_COALESCE_SETTINGS):
        numbered_df = add_row_numbers(df, ["time", "tie"])
        assert_rows_equal(numbered_df, reference_row_numbers(df))
        assert max_partition_rows(numbered_df) <= 2000


def test_ids_continue_from_last_id_of_each_group(spark, settings):
    df = spark.range(900).selectExpr("if(id < 5, 'few', 'many') AS kind", "id AS value")
    with settings(NO_COALESCE_SETTINGS):
        groups = assign_ids_per_group(
            df, "kind", ["value"], {"many": 1000, "none": 7, "few": 0}
        )
    assert_rows_equal(groups["few"], [(value + 1, value) for value in range(5)])
    assert_rows_equal(groups["many"], [(value + 996, value) for value in range(5, 900)])
    assert_rows_equal(groups["none"], [])


def test_key_violations_raise_with_example_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id int")
    assert_rows_equal(
        find_key_violations(df, "id"), [("repeated", 1, 2), ("missing", None, 1)]
    )
    with pytest.raises(IntegrityError, match='id is no key: .*"repeated","id":1'):
        assert_no_violations(
            {"fine": df.limit(0), "id is no key": find_key_violations(df, "id")}
        )


def test_duplicate_dimension_label_does_not_fan_out_and_fails_member_filter(spark):
    teams_df = spark.createDataFrame(
        [("A", 2), ("A", 1), (None, 3)], "description string, id int"
    )
    facts_df = spark.createDataFrame([("A",), ("a",), (None,)], "team string")
    encoded_df = encode(
        facts_df,
        {Dimension("teams", "team", "team_id", "team"): deduplicate_members(teams_df)},
    )
    assert_rows_equal(encoded_df, [("A", 1), ("a", None), (None, None)])
    assert_rows_equal(filter_by_member(encoded_df, "team_id", teams_df, "unknown"), [])
    with pytest.raises(IntegrityError):
        filter_by_member(encoded_df, "team_id", teams_df, "A")
