"""Seeded random sampling that is deterministic regardless of partitioning and row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def uniform_hash_sql(*exprs: str) -> str:
    """Build a SQL expression that hashes ``exprs`` to a number strictly between 0 and 1."""
    return f"((shiftrightunsigned(xxhash64({', '.join(exprs)}), 12) + 0.5D) / {2**52})"


def sample_per_group(
    df: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per group without replacement, keeping smaller groups in full.

    Adds ``weight``, the number of input rows each sampled row represents. Keys must not be null.

    Every row, including duplicates, gets an exponential arrival time, and the earliest are
    selected. The first order statistics of a row's duplicates are generated directly, as a
    cumulative sum of exponentials with decreasing rates, so a row that occurs a billion times
    costs no more than one that occurs ``size`` times.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    uniform_sql = uniform_hash_sql(
        f"{seed}L", *(f"`{column}`" for column in df.columns), "turn"
    )
    arrivals_sql = f"""explode(aggregate(
        sequence(0, least(_copies, {size}) - 1),
        CAST(array() AS array<double>),
        (times, turn) -> array_append(
            times, nvl(try_element_at(times, -1), 0) - ln({uniform_sql}) / (_copies - turn))
    )) AS _arrival"""
    arrival_window = Window.partitionBy(*keys).orderBy("_arrival")
    sampled = (
        row_counts.selectExpr("*", arrivals_sql)
        .withColumn("_place", F.row_number().over(arrival_window))
        .where(F.col("_place") <= size)
    )
    weights = row_counts.groupBy(*keys).agg(
        F.expr(f"greatest(sum(_copies) / {size}, 1) AS weight")
    )
    return sampled.join(weights, list(keys)).select(*df.columns, "weight")
