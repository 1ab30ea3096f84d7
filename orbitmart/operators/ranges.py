"""Partition a timeline into ranges with roughly equal row counts."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame

from orbitmart.session import get_shuffle_partitions


def add_range_ids(
    df: DataFrame, micros: Column, num_ranges: int | None = None
) -> DataFrame:
    """Add ``_range``, an ID below ``num_ranges`` that is non-decreasing in the time ``micros``.

    Boundaries are approximate quantiles from one scan, so ranges are narrow where data is dense.
    A row's range then depends only on its timestamp and is deterministic on recomputation.
    The default is a few ranges per shuffle partition, which balances the hash partitioning.
    """
    num_ranges = num_ranges or 4 * get_shuffle_partitions(df)
    with_time = df.withColumn("_time", micros.cast("double"))
    probabilities = [i / num_ranges for i in range(num_ranges)]
    quantiles = with_time.approxQuantile(
        "_time", probabilities, relativeError=0.1 / num_ranges
    )
    # Bucketizer requires at least one inner split; fall back to a sentinel above any timestamp.
    splits = sorted(set(quantiles[1:])) or [2.0**64]
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol="_time", outputCol="_cut"
    )
    return bucketizer.transform(with_time).selectExpr(
        "* EXCEPT (_time, _cut)", "int(_cut) AS _range"
    )
