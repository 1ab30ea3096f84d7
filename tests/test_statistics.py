"""Compare exact, approximate and sampled statistics with brute-force reference results."""

import random
import statistics
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from orbitmart.operators.sampling import sample_per_group
from orbitmart.operators.statistics import (
    approx_distinct,
    sigma_clip,
    aggregate_with_exact_median,
)
from orbitmart.queries import star, telemetry
from tests.support import assert_rows_equal, collect_sorted_rows, select


def reference_sigma_clip(values):
    remaining = [Fraction(value) for value in values]
    while True:
        mean, variance = statistics.mean(remaining), statistics.pvariance(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            return len(values), len(remaining), float(mean), float(variance) ** 0.5
        remaining = inliers


@pytest.mark.parametrize("exact_bits", [2, 16])
def test_sigma_clipping_is_exact_regardless_of_bucket_width(spark, exact_bits):
    rng = random.Random(0)
    groups = {
        "exactly three deviations": [0] * 9 + [10],
        "just beyond": [0] * 10 + [10],
        "one per step": [0] * 100 + [3**power for power in range(19)],
        "both tails": [round(rng.gauss(-40, 30)) for _ in range(600)] + [-900, 900],
        "extremes": [2**31 - 1] * 12 + [2**31 - 2] * 3 + [-(2**31)],
        None: [7],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "name string, counts int")
    assert_rows_equal(
        sigma_clip(df, ["name"], "counts", exact_bits=exact_bits),
        [(name, *reference_sigma_clip(values)) for name, values in groups.items()],
    )


def test_detector_baselines(spark, awkward_folder):
    readings_sql = """
        SELECT source, mass, list(counts) FROM timed_readings
        WHERE mass IS NOT NULL AND counts IS NOT NULL GROUP BY ALL"""
    assert_rows_equal(
        telemetry.detector_baseline(spark, awkward_folder),
        [
            (*group, *reference_sigma_clip(counts))
            for *group, counts in select(awkward_folder, readings_sql)
        ],
    )


@pytest.mark.parametrize("accuracy", [10, 100, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(0)
    groups = [
        [rng.lognormvariate(0, 5) for _ in range(size)]
        for size in (1, 2, 11, 102, 5000)
    ]
    groups += [
        [1.0] * 500 + [3.0] * 500,
        [float(rng.randint(-2, 2)) for _ in range(999)],
    ]
    rows = [
        (key, value) for key, values in enumerate(groups) for value in [*values, None]
    ]
    df = spark.createDataFrame(
        [*rows, (-1, None)], "key int, value double"
    ).repartition(17)
    assert_rows_equal(
        aggregate_with_exact_median(
            df, ["key"], "value", F.count("value"), accuracy=accuracy
        ),
        [
            (key, len(values), statistics.median(values))
            for key, values in enumerate(groups)
        ]
        + [(-1, 0, None)],
    )


def test_approx_distinct_is_within_tolerance_at_high_cardinality(spark):
    df = spark.range(300_000).selectExpr(
        "int(id % 2) AS year", "string(id div 3) AS label"
    )
    for row in approx_distinct(df, ["label"], "year").collect():
        assert row.estimate == pytest.approx(100_000, rel=0.03)


def test_approx_distinct_is_exact_for_low_cardinality_dimensions(spark, awkward_folder):
    exact_counts_sql = """
        SELECT column_name, year(time_stamp) AS year, count(value), count(DISTINCT value)
        FROM timed_plan UNPIVOT INCLUDE NULLS (
            value FOR column_name IN (library_definition, request_name, spass_type, target, team))
        WHERE time_stamp IS NOT NULL GROUP BY column_name, ROLLUP (year)"""
    assert_rows_equal(
        star.approx_distinct_values(spark, awkward_folder),
        select(awkward_folder, exact_counts_sql),
    )


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_altitude_percentiles_are_within_rank_tolerance(spark, request, tables):
    folder = request.getfixturevalue(tables)
    sorted_altitudes_sql = (
        "SELECT target, list(altitude ORDER BY altitude) FROM samples GROUP BY target"
    )
    altitudes = dict(select(folder, sorted_altitudes_sql))
    rows = telemetry.approx_altitude_quantiles(spark, folder).collect()
    assert len(rows) == 5 * len(altitudes)
    for target, percentile, size, altitude in rows:
        ranks = [
            rank for rank, value in enumerate(altitudes[target], 1) if value == altitude
        ]
        assert size == len(altitudes[target])
        assert (
            min(abs(rank - percentile * size / 100) for rank in ranks)
            <= 0.005 * size + 1
        )


def test_sampling_is_uniform_over_rows_including_duplicates(spark):
    # Each of 500 groups has 60 copies of one value, 3 of another, and 37 unique values.
    df = spark.range(50_000).selectExpr(
        "id div 100 AS key",
        "CASE WHEN id % 100 < 60 THEN 0 WHEN id % 100 < 63 THEN 1 ELSE id END AS value",
    )
    sampled_rows = collect_sorted_rows(sample_per_group(df, ["key"], size=20, seed=5))
    value_counts = Counter(min(value, 2) for _, value, _ in sampled_rows)
    assert len(sampled_rows) == 10_000 and {weight for *_, weight in sampled_rows} == {
        5.0
    }
    assert value_counts[0] == pytest.approx(6000, abs=150) and value_counts[
        1
    ] == pytest.approx(300, abs=55)
    assert sampled_rows == collect_sorted_rows(
        sample_per_group(df.repartition(3), ["key"], size=20, seed=5)
    )
    assert sampled_rows != collect_sorted_rows(
        sample_per_group(df, ["key"], size=20, seed=6)
    )


def test_quicklook_sample_is_drawn_without_replacement(spark, awkward_folder):
    population = select(
        awkward_folder, "SELECT target, year, week, time_stamp, altitude FROM samples"
    )
    sampled_rows = collect_sorted_rows(
        telemetry.telemetry_quicklook_sample(spark, awkward_folder)
    )
    assert Counter(row[:3] + row[4:6] for row in sampled_rows) <= Counter(population)
    for group_key, group_size in Counter(row[:3] for row in population).items():
        draw_numbers, timestamps, _, weights = zip(
            *(row[3:] for row in sampled_rows if row[:3] == group_key)
        )
        assert list(draw_numbers) == list(range(1, min(group_size, 20) + 1))
        assert list(timestamps) == sorted(timestamps)
        assert sum(weights) == pytest.approx(group_size)
