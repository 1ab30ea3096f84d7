"""Test deduplicating readings to their preferred version. All test data is synthetic."""

import pytest

from orbitmart.operators.conversion import get_valid_rows
from orbitmart.operators.versions import deduplicate_by_preference
from orbitmart.plans.telemetry import RELIABILITY, TIME, store_deduplicated_readings
from tests.support import assert_rows_equal, parse_datetime, collect_sorted_rows

KEY_COLUMNS = ["time_stamp", "target", "mass_per_charge"]
RANKING_COLUMNS = ["reliability", "alt_t", "c1counts"]


def test_colocating_readings_by_second_reduces_shuffle_size(spark, warehouse, recorded):
    readings_df = spark.range(0, 20_000, numPartitions=2).selectExpr(
        "string(timestamp_millis(1200000000000 + id div 2 * 100)) AS sclk",
        "'TITAN' AS target",
        "string(id % 7 div 4) AS mass_per_charge",
        "string(id % 3) AS data_reliability",
        "string(id) AS alt_t",
        "string(NULL) AS c1counts",
        *(f"md5(string(id div 20 * 10 + {n})) AS position_{n}" for n in range(10)),
    )
    valid_df = get_valid_rows(
        readings_df, [TIME, RELIABILITY], keep=readings_df.columns
    )
    with recorded() as baseline:
        expected = collect_sorted_rows(
            deduplicate_by_preference(valid_df, KEY_COLUMNS, RANKING_COLUMNS)
        )
    with recorded() as execution, warehouse.load() as load:
        stored_df = store_deduplicated_readings(load, readings_df)
    assert_rows_equal(stored_df, expected)
    assert execution.shuffled_bytes < 0.75 * baseline.shuffled_bytes
    assert not execution.nodes("BroadcastExchange")


@pytest.mark.parametrize("seconds", [0, 1, 1000])
def test_deduplicates_with_mixed_timestamp_formats_and_null_keys(
    spark, warehouse, seconds
):
    rows, expected = [], []
    for second in range(seconds):
        time_str = f"00:{second // 60:02d}:{second % 60:02d}"
        rows += [
            (f"1969-01-01T{time_str}.5", None, None, "x", "1", None),
            (f" 1969-001T{time_str}.500+02:00", None, None, "2", None, "7"),
            *[(f"1969-01-01 {time_str}.5", "", None, None, None, None)] * 2,
            (None,) * 6,
        ]
        ts = parse_datetime(f"1969-01-01 {time_str}.5")
        expected += [
            (ts, None, None, 2, None, "7", 2),
            (ts, "", None, None, None, None, 2),
        ]
    columns = [
        "sclk",
        "target",
        "mass_per_charge",
        "data_reliability",
        "alt_t",
        "c1counts",
    ]
    readings_df = spark.createDataFrame(
        rows, ", ".join(f"{name} string" for name in columns)
    )
    with warehouse.load() as load:
        stored_df = store_deduplicated_readings(load, readings_df)
    assert_rows_equal(
        stored_df.select(*KEY_COLUMNS, *RANKING_COLUMNS, "copies"), expected
    )
