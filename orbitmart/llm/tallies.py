"""Aggregate counts by integer keys, shuffling compressed batches instead of individual rows.

A corpus has about one n-gram per word, and as Spark rows they would take several times the size
of the corpus. Each task therefore pre-aggregates its data and sends one compressed batch to each
shard, so a hot key costs only one entry per batch. When there are so many shards that the batches
would be tiny, they are routed through intermediate reducers that each serve a range of shards.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitmart.llm.arrays import lengths_to_bounds, run_bounds, sort_hashes
from orbitmart.llm.hash_arrays import ShardedHashTable, row_hashes

MESSAGE_SCHEMA = "shard int, widths binary, planes binary"

# Maximum number of destinations per task.
FAN_OUT = 1024
# Sort key bits left for the hash, after 10 destination bits and one key byte.
_HASH_BITS = 46

# A shard merges its buffered entries whenever their number exceeds this limit.
_MAX_BUFFERED_ENTRIES = 1 << 21


@dataclass(frozen=True)
class Tally:
    """Equal-length integer columns: grouping ``keys`` and additive ``counts``."""

    keys: list[np.ndarray]
    counts: list[np.ndarray]

    def where(self, wanted: np.ndarray) -> "Tally":
        return Tally(
            [col[wanted] for col in self.keys], [col[wanted] for col in self.counts]
        )

    def summed(self, sort_keys: np.ndarray) -> tuple["Tally", np.ndarray]:
        """Sum counts by sort key. Return the tally and the distinct sort keys, ascending."""
        sort_keys, order = sort_hashes(sort_keys)
        bounds = run_bounds(sort_keys)

        def sum_by_key(column: np.ndarray) -> np.ndarray:
            if not column.any():
                return np.zeros(len(bounds) - 1, np.int64)
            if (column == 1).all():
                return np.diff(bounds)
            return np.diff(lengths_to_bounds(column.take(order)).take(bounds))

        first_indices = order.take(bounds[:-1])
        keys = [column.take(first_indices) for column in self.keys]
        return Tally(keys, list(map(sum_by_key, self.counts))), sort_keys.take(
            bounds[:-1]
        )

    def messages(
        self, table: ShardedHashTable, span: int | None = None
    ) -> pa.RecordBatch:
        """Aggregate and serialize the entries as one ``MESSAGE_SCHEMA`` row per ``span`` shards."""
        hashes = row_hashes(self.keys)
        # Sorting by one key byte lets that byte compress to almost nothing.
        sort_keys = (
            table.shard_of(hashes) // (span or _shard_group_sizes(table)[0]) << 8
        )
        sort_keys |= self.keys[0].astype(np.uint8)
        sort_keys <<= _HASH_BITS
        sort_keys |= hashes & (1 << _HASH_BITS) - 1
        tally, sort_keys = self.summed(sort_keys)
        shards = sort_keys >> _HASH_BITS + 8

        columns = [col.view(f"u{col.itemsize}") for col in tally.keys + tally.counts]
        widths = bytes(
            (int(col.max(initial=0)).bit_length() + 7) // 8 for col in columns
        )
        planes = [
            np.ascontiguousarray(column.view(np.uint8)[byte :: column.itemsize])
            for column, width in zip(columns, widths)
            for byte in range(width)
        ]
        bounds = run_bounds(shards).tolist()
        compressor = zstandard.ZstdCompressor(level=1)
        payloads = [
            _compress(compressor, planes, start, end)
            for start, end in zip(bounds, bounds[1:])
        ]
        return pa.record_batch(
            {
                "shard": shards[bounds[:-1]].astype(np.int32),
                "widths": pa.array([widths] * len(payloads), pa.binary()),
                "planes": pa.array(payloads, pa.binary()),
            }
        )


ShardFinalizer = Callable[[int, Tally, np.ndarray], Iterable[pa.RecordBatch]]


def reduce_by_shard(
    messages: DataFrame, table: ShardedHashTable, n_keys: int, finalize: ShardFinalizer
) -> DataFrame:
    """Aggregate messages by shard and return the new messages that ``finalize`` produces.

    ``finalize`` is called once per shard with its aggregated tally and key hashes. Tallies must
    have ``table.width - 1`` count columns.
    """

    def forward(_: int, tally: Tally, hashes: np.ndarray, span: int):
        return [tally.messages(table, span)]

    for span, next_span in pairwise(_shard_group_sizes(table)):
        salted_df = messages.withColumn(
            "lane", F.pmod(F.xxhash64("planes"), F.lit(span))
        )
        reducer = _make_reducer(
            n_keys, table.width - 1, partial(forward, span=next_span)
        )
        messages = salted_df.groupBy("shard", "lane").applyInArrow(
            reducer, MESSAGE_SCHEMA
        )
    all_shards_df = messages.sparkSession.range(table.shards).selectExpr(
        "int(id) AS shard"
    )
    grouped = messages.unionByName(all_shards_df, allowMissingColumns=True).groupBy(
        "shard"
    )
    return grouped.applyInArrow(
        _make_reducer(n_keys, table.width - 1, finalize), MESSAGE_SCHEMA
    )


def _shard_group_sizes(table: ShardedHashTable) -> list[int]:
    """Return the number of shards per destination at each shuffle stage, ending with 1."""
    spans = [1]
    while spans[0] * FAN_OUT < table.shards:
        spans.insert(0, spans[0] * FAN_OUT)
    return spans


def _make_reducer(n_keys: int, n_counts: int, finalize: ShardFinalizer) -> Callable:
    def reduce(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        columns = list(np.zeros((n_keys + n_counts, 0), np.int64))
        total = Tally(columns[:n_keys], columns[n_keys:])
        buffered = []
        n_buffered = 0
        for batch in batches:
            for message in batch.drop_null().to_pylist():
                planes = np.frombuffer(
                    decompressor.decompress(message["planes"]), np.uint8
                )
                buffered.append(
                    (message["widths"], planes.reshape(sum(message["widths"]), -1))
                )
                n_buffered += buffered[-1][1].shape[1]
                if n_buffered > _MAX_BUFFERED_ENTRIES:
                    (total, _), buffered, n_buffered = (
                        _merge_tallies(total, buffered),
                        [],
                        0,
                    )
        yield from finalize(key[0].as_py(), *_merge_tallies(total, buffered))

    return reduce


def _compress(compressor, planes: list[np.ndarray], start: int, end: int) -> bytes:
    """Compress each byte plane (one byte of every value) as a separately entropy-coded block."""
    stream = compressor.compressobj(size=len(planes) * (end - start))
    parts = []
    for plane in planes:
        parts.append(stream.compress(plane[start:end]))
        parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join(parts) + stream.flush()


def _merge_tallies(
    total: Tally, buffered: list[tuple[bytes, np.ndarray]]
) -> tuple[Tally, np.ndarray]:
    existing = total.keys + total.counts
    start = len(total.keys[0])
    size = start + sum(planes.shape[1] for _, planes in buffered)
    fits_int32 = not start and all(max(widths) < 4 for widths, _ in buffered)
    columns = np.zeros((len(existing), size), np.int32 if fits_int32 else np.int64)
    columns[:, :start] = existing
    as_bytes = columns.view(np.uint8).reshape(len(existing), size, columns.itemsize)
    for widths, planes in buffered:
        end, first_plane = start + planes.shape[1], 0
        for column, width in enumerate(widths):
            for byte in range(width):
                as_bytes[column, start:end, byte] = planes[first_plane + byte]
            first_plane += width
        start = end
    keys = list(columns[: len(total.keys)])
    counts = list(columns[len(total.keys) :])
    return Tally(keys, counts).summed(row_hashes(keys))
