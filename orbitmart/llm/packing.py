"""Pack document pieces into training sequences with sum-of-squares bin packing."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitmart.llm.frames import quoted_col, checkpoint_to_storage

PIECES_PER_SHARD = 50_000


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in input order and return their bins and offsets (Csirik et al., 2006).

    With ``N(g)`` open bins of remaining capacity ``g``, each item goes into the bin that minimises
    the sum of ``N(g)²``, breaking ties by best fit. This keeps all gap sizes available, so later
    items can fill bins exactly. A new bin is opened only if the item fits in no open bin.
    """
    gap_counts = np.zeros(capacity + 1)
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, n_bins = [], [], 0
    for length in lengths.tolist():
        # Half the change in the sum of squares for each gap that fits. Full bins are excluded.
        cost_delta = gap_counts[: capacity + 1 - length] - gap_counts[length:] + 1
        cost_delta[0] -= 0.5
        cost_delta[gap_counts[length:] == 0] = np.inf
        gap = length + int(cost_delta.argmin())
        if gap_counts[gap]:
            gap_counts[gap] -= 1
            bin_id = bins_by_gap[gap].pop()
        else:
            gap, bin_id, n_bins = capacity, n_bins, n_bins + 1
        if gap > length:
            gap_counts[gap - length] += 1
            bins_by_gap[gap - length].append(bin_id)
        bins.append(bin_id)
        offsets.append(capacity - gap)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    length_column: str = "length",
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Pieces are hash-partitioned into shards with similar length distributions, then packed longest
    first. This wastes about one sequence per shard. Only lengths are sent to the packer. Every row
    is packed, including duplicates. A length that is null or outside 1 to ``capacity`` raises
    ``ValueError``.
    """
    indexed = checkpoint_to_storage(
        pieces.select(
            F.monotonically_increasing_id().alias("row"),
            quoted_col(length_column).cast("bigint").alias("length"),
            *(
                quoted_col(name).alias(f"column_{index}")
                for index, name in enumerate(pieces.columns)
            ),
        )
    )
    has_valid_length = F.col("length").between(1, capacity)
    n_pieces, n_valid = indexed.agg(F.count("*"), F.count_if(has_valid_length)).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length between 1 and {capacity}."
        )
    n_shards = max(1, math.ceil(n_pieces / pieces_per_shard))

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("row", "ascending")])
        bins, offsets = pack_sum_of_squares(shard["length"].to_numpy(), capacity)
        sequence_ids = bins * n_shards + key[0].as_py()
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        indexed.select(
            "row", "length", F.pmod(F.xxhash64("row"), F.lit(n_shards)).alias("shard")
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, "row bigint, sequence_id bigint, offset bigint")
    )
    passthrough_columns = [
        F.col(f"column_{index}").alias(name)
        for index, name in enumerate(pieces.columns)
        if name.lower() not in ("sequence_id", "offset")
    ]
    return indexed.join(assignments.hint("shuffle_hash"), "row").select(
        *passthrough_columns, "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``.

    Each row has the ``token_ids`` and the start ``offsets`` of its pieces, for attention masks.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias("parts")
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
