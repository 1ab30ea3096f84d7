"""Corpus-wide aggregations and lookups for the hashed segments of each document.

Documents are hash-partitioned into blocks of a few megabytes. A block sends one request per
distinct hash, so even a segment present in every document costs one entry per block. Requests are
sharded by hash range and responses come back in request order, so entries need no return address.
Blocks depend only on the rows, so a recomputed task sends the same requests.
"""

import math
from collections.abc import Callable, Iterable
from copy import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from orbitmart.llm.arrays import distinct, from_binary, run_bounds, to_binary
from orbitmart.llm.frames import quoted_col, configure_arrow_batch_size, nulls_last_key
from orbitmart.llm.hash_arrays import ShardedHashTable
from orbitmart.session import materialize

BLOCK_BYTES = 4 << 20

_ROW_BYTES = 64
_REQUEST_SCHEMA = "shard int, block int, hashes binary, values binary"
_RESPONSE_SCHEMA = "shard int, block int, values binary"
# The high bits of a hash determine its shard, so only the low 48 bits are shuffled.
_PACKED_HASH_DTYPE = np.dtype((np.uint16, 3))

# Maps a block's rows (and side rows) to its sorted distinct hashes and one integer per hash.
RequestBuilder = Callable[..., tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Blocks:
    """Documents as ``block``, ``rank``, ``tie``, ``text`` and a struct of the ``other`` columns."""

    rows: DataFrame
    count: int
    columns: list[str]
    text_column: str

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        id_column: str,
        text_column: str,
        block_bytes: int = BLOCK_BYTES,
    ) -> "Blocks":
        """Hash-partition documents by id and text to avoid skew from duplicates and hot sources."""
        configure_arrow_batch_size(documents.sparkSession)
        passthrough_cols = [
            quoted_col(name).alias(f"column_{i}")
            for i, name in enumerate(documents.columns)
            if name != text_column
        ]
        rows = documents.select(
            nulls_last_key(id_column).alias("rank"),
            F.xxhash64(quoted_col(id_column), quoted_col(text_column)).alias("tie"),
            quoted_col(text_column).cast("string").alias("text"),
            F.struct(*passthrough_cols).alias("other"),
        )
        size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + _ROW_BYTES
        sizes_by_hash = rows.groupBy("tie").agg(
            F.sum(size).alias("bytes"), F.max(size).alias("one")
        )
        total_bytes, max_duplicate_bytes = sizes_by_hash.selectExpr(
            "nvl(sum(bytes), 1)", "nvl(max(bytes - one), 0)"
        ).first()
        if max_duplicate_bytes > block_bytes:
            # A content hash cannot spread this many identical rows, so use a materialized row id.
            rows = materialize(
                rows.withColumn("tie", F.xxhash64(F.monotonically_increasing_id()))
            )
        n_blocks = math.ceil(total_bytes / block_bytes)
        block_id = F.shiftright(
            (F.shiftright("tie", 32) + (1 << 31)) * n_blocks, 32
        ).cast("int")
        return cls(
            rows.withColumn("block", block_id), n_blocks, documents.columns, text_column
        )

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: str | StructType,
        side: DataFrame | None,
    ) -> DataFrame:
        """Call ``func`` with each block's rows in rank order and its cogrouped ``side`` rows."""

        def apply_grouped(rows):
            return func(_sort_by_rank(rows))

        def apply_cogrouped(rows, side_rows):
            return func(_sort_by_rank(rows), side_rows)

        groups = _realias_columns(self.rows).groupBy("block")
        if side is None:
            return groups.applyInArrow(apply_grouped, schema)
        return groups.cogroup(_realias_columns(side).groupBy("block")).applyInArrow(
            apply_cogrouped, schema
        )

    def rewrite(
        self, func: Callable[..., dict], fields: str, side: DataFrame, text: Column
    ) -> DataFrame:
        """Return the documents with the ``fields`` computed by ``func`` and a new ``text``."""
        added_schema = StructType.fromDDL(fields)
        other_field = self.rows.schema["other"]
        # Timestamps arrive in the session's time zone, but must be returned in UTC.
        other_type = to_arrow_type(other_field.dataType)

        def apply_with_passthrough(rows, side_rows):
            return pa.table(
                {**func(rows, side_rows), "other": rows["other"].cast(other_type)}
            )

        results = self.apply(
            apply_with_passthrough, StructType([*added_schema, other_field]), side
        )
        columns = {
            name.lower(): F.col(f"other.column_{i}").alias(name)
            for i, name in enumerate(self.columns)
        }
        columns[self.text_column.lower()] = text.alias(self.text_column)
        columns |= {name: F.col(name) for name in added_schema.names if name != "text"}
        return results.select(*columns.values())

    def totals(
        self, build_request: RequestBuilder, side: DataFrame | None = None
    ) -> DataFrame:
        """Return, for each requested hash, the sum of its values across all blocks."""
        return self._ask(build_request, side, _sum_by_hash)

    def earliest(self, build_request: RequestBuilder) -> DataFrame:
        """Flag each hash with 1 in the first block that has its minimum value, and 0 elsewhere."""
        return self._ask(build_request, None, _is_min_by_hash)

    def look_up(
        self,
        build_request: Callable[..., Iterable],
        tables: list[ShardedHashTable],
        side: DataFrame | None,
    ) -> DataFrame:
        """Fetch the rows for the hashes that ``build_request`` returns for each stored table.

        A task memory-maps one shard at a time and looks up about one block's worth of hashes.
        ``PrefetchedLookup`` reads the responses.
        """

        def emit_requests(rows, *side_rows):
            requests = []
            for table_id, (table, hashes) in enumerate(
                zip(tables, build_request(rows, *side_rows))
            ):
                hashes = hashes[distinct(hashes)[0]]
                routing_keys, bounds = _route_to_shards(rows, table.shard_of(hashes))
                salt = rows["block"][0].as_py() // table.shards
                for name, value in (("table", table_id), ("lane", salt)):
                    routing_keys[name] = np.full(len(bounds) - 1, value, np.int32)
                requests.append(
                    pa.table(routing_keys | {"hashes": to_binary(hashes, bounds)})
                )
            return pa.concat_tables(requests)

        def handle_requests(requests):
            table = copy(tables[requests["table"][0].as_py()])
            hashes, bounds = from_binary(requests["hashes"], np.uint64)
            values, index = table.look_up(hashes)
            responses = requests.select(["shard", "block"])
            responses = responses.append_column(
                "values", to_binary(values[index], bounds)
            )
            return responses.append_column(
                "table", pa.repeat(table.name, len(responses))
            )

        schema = "shard int, block int, table int, lane int, hashes binary"
        groups = self.apply(emit_requests, schema, side).groupBy(
            "table", "shard", "lane"
        )
        return groups.applyInArrow(handle_requests, f"{_RESPONSE_SCHEMA}, table string")

    def _ask(
        self, build_request: RequestBuilder, side: DataFrame | None, aggregate: Callable
    ) -> DataFrame:
        n_shards = self.count

        def emit_requests(rows, *side_rows):
            hashes, values = build_request(rows, *side_rows)
            routing_keys, bounds = _route_to_shards(
                rows, (hashes >> 32) * n_shards >> 32
            )
            return pa.table(
                {
                    **routing_keys,
                    "hashes": to_binary(
                        hashes.view(np.uint16).reshape(-1, 4)[:, :3], bounds
                    ),
                    "values": to_binary(values.astype(np.int64), bounds),
                }
            )

        def handle_requests(requests):
            requests = requests.sort_by("block")
            values, bounds = from_binary(requests["values"], np.int64)
            hashes = np.zeros((len(values), 4), np.uint16)
            hashes[:, 1:] = from_binary(requests["hashes"], _PACKED_HASH_DTYPE)[0]
            responses = aggregate(*distinct(hashes.view(np.uint64).ravel()), values)
            routing_keys = requests.select(["shard", "block"])
            return routing_keys.append_column("values", to_binary(responses, bounds))

        requests = self.apply(emit_requests, _REQUEST_SCHEMA, side)
        return requests.groupBy("shard").applyInArrow(handle_requests, _RESPONSE_SCHEMA)


@dataclass(frozen=True)
class PrefetchedLookup:
    """Proxy for a stored table that serves only the lookup already prefetched for a block."""

    table: ShardedHashTable
    side_rows: pa.Table

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        responses = self.side_rows.filter(
            pc.equal(self.side_rows["table"], self.table.name)
        )
        return (
            decode_responses(responses).reshape(-1, self.table.width),
            distinct(hashes)[1],
        )


def decode_responses(side_rows: pa.Table) -> np.ndarray:
    """Decode a block's response values, in the order the hashes were requested."""
    return from_binary(side_rows.sort_by("shard")["values"], np.int64)[0]


def spans_by_text(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Split sorted spans over concatenated texts into per-text lists with text-relative offsets."""
    list_offsets = np.searchsorted(starts, bounds)
    text_starts = np.repeat(bounds[:-1], np.diff(list_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), spans)


def _route_to_shards(rows: pa.Table, shards: np.ndarray) -> tuple[dict, np.ndarray]:
    """Return the ``shard`` and source ``block`` of each run of equal shards, and the run bounds."""
    bounds = run_bounds(shards)
    source_blocks = pa.repeat(rows["block"][0], len(bounds) - 1)
    return {
        "shard": shards[bounds[:-1]].astype(np.int32),
        "block": source_blocks,
    }, bounds


def _realias_columns(df: DataFrame) -> DataFrame:
    """Give every column a new expression id to avoid ambiguity when a DataFrame is used twice."""
    return df.toDF(*df.columns)


def _sort_by_rank(rows: pa.Table) -> pa.Table:
    return rows.take(
        pc.sort_indices(rows, [("rank", "ascending"), ("tie", "ascending")])
    )


def _sum_by_hash(
    first: np.ndarray, index: np.ndarray, values: np.ndarray
) -> np.ndarray:
    sums = np.zeros(len(first), np.int64)
    np.add.at(sums, index, values)
    return sums[index]


def _is_min_by_hash(
    first: np.ndarray, index: np.ndarray, values: np.ndarray
) -> np.ndarray:
    min_values = values[first]
    np.minimum.at(min_values, index, values)
    min_indices = np.flatnonzero(values == min_values[index])
    first_min_indices = np.full(len(first), len(values))
    np.minimum.at(first_min_indices, index[min_indices], min_indices)
    return np.bincount(first_min_indices, minlength=len(values))
