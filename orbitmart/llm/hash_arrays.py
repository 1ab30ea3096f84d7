"""A lookup table from 64-bit hashes to integer rows, stored as sorted, memory-mapped arrays."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs

from orbitmart.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    factorize,
    mix64,
    run_bounds,
)

# Well below the Linux per-process limit on memory mappings.
_MAX_MAPPED_SHARDS = 8192


@dataclass
class ShardedHashTable:
    """A hash table stored as one Arrow file per hash range, in a folder shared by all executors.

    A hash's leading bits are implied by its shard and bucket, so only the next
    ``fingerprint_bits`` are stored. The false positive rate is one in 500 million with 32 bits and
    zero with 64. Rows are dictionary-encoded per shard. Set ``repetitive`` to deduplicate hashes
    before each lookup, which helps when a few hashes repeat many times, as with unigrams.

    On a mounted file system the files are memory-mapped, and an executor's workers share their
    pages. Other stores are read one shard at a time, which is slower but gives the same results.
    """

    folder: str
    shards: int
    width: int
    fingerprint_bits: int = 32
    repetitive: bool = False
    _mapped: dict = field(default_factory=dict, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_mapped": {}}

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * self.shards >> 32

    def write(
        self, shard: int, hashes: np.ndarray, columns: Sequence[np.ndarray]
    ) -> None:
        """Write a shard's distinct hashes and their rows atomically, so task retries are safe."""
        bucket_bits = max(1, len(hashes).bit_length() - 3)
        order = np.argsort(hashes * self.shards, kind="stable")
        buckets, fingerprints = self._split(hashes[order], bucket_bits)
        unique_indices, codes = factorize(row_hashes(columns))
        arrays = {
            "buckets": _downcast(
                lengths_to_bounds(np.bincount(buckets, minlength=1 << bucket_bits))
            ),
            "fingerprints": fingerprints,
            "codes": _downcast(codes)[order],
            "rows": _downcast(
                np.column_stack([column[unique_indices] for column in columns]).ravel()
            ),
        }
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(array)], array)
                for name, array in arrays.items()
            }
        )
        fs, folder = self._file_system()
        fs.create_dir(folder)
        temp_path = f"{folder}/{uuid.uuid4().hex}.draft"
        with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        fs.move(temp_path, f"{folder}/{shard}.arrow")

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the matched rows and each hash's index into them. Misses map to a row of zeros."""
        unique_indices, inverse = (
            factorize(hashes) if self.repetitive else (slice(None), slice(None))
        )
        hashes = hashes[unique_indices]
        shard_ids = _downcast(self.shard_of(hashes))
        order = np.argsort(shard_ids, kind="stable")
        row_chunks = [np.zeros((1, self.width), np.int64)]
        n_rows = 1
        row_indices = np.zeros(len(hashes), np.int64)
        for start, end in pairwise(run_bounds(shard_ids.take(order)).tolist()):
            query_indices = order[start:end]
            bounds, fingerprints, codes, rows = self._read(
                int(shard_ids[query_indices[0]])
            )
            hits, entries = self._search(
                bounds, fingerprints, hashes.take(query_indices)
            )
            codes = codes.take(entries).astype(np.int64)
            code_to_row = np.zeros(len(rows), np.int32)
            code_to_row[codes] = 1
            used_codes = np.flatnonzero(code_to_row > 0)
            code_to_row[used_codes] = np.arange(n_rows, n_rows + len(used_codes))
            row_indices[query_indices.take(hits)] = code_to_row.take(codes)
            row_chunks.append(rows.take(used_codes, axis=0).astype(np.int64))
            n_rows += len(used_codes)
        return np.concatenate(row_chunks), row_indices[inverse]

    def tally(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct rows and the number of hashes that map to each."""
        _, _, codes, rows = self._read(shard)
        return rows.astype(np.int64), np.bincount(codes, minlength=len(rows))

    def _search(self, bounds: np.ndarray, fingerprints: np.ndarray, hashes: np.ndarray):
        """Binary-search each hash's bucket; return the hits' input indices and shard positions."""
        if not len(fingerprints):
            return np.zeros((2, 0), np.int64)
        buckets, targets = self._split(hashes, len(bounds).bit_length() - 1)
        positions = bounds.take(buckets).astype(np.int32)
        last_positions = bounds[1:].take(buckets).astype(np.int32) - 1
        non_empty = positions <= last_positions
        for power in reversed(
            range(int((last_positions - positions).max()).bit_length())
        ):
            probes = np.minimum(positions + (1 << power), last_positions)
            positions += (probes - positions) * (fingerprints.take(probes) <= targets)
        hits = np.flatnonzero(
            (fingerprints.take(positions, mode="clip") == targets) & non_empty
        )
        return hits, positions.take(hits)

    def _split(
        self, hashes: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        within_shard = hashes * self.shards
        fingerprints = within_shard << bucket_bits >> 64 - self.fingerprint_bits
        buckets = (within_shard >> 64 - bucket_bits).view(np.int64)
        return buckets, fingerprints.astype(f"uint{self.fingerprint_bits}")

    def _read(self, shard: int) -> tuple[np.ndarray, ...]:
        if shard in self._mapped:
            return self._mapped[shard]
        fs, folder = self._file_system()
        with fs.open_input_file(f"{folder}/{shard}.arrow") as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        *arrays, rows = (column.values.to_numpy() for column in batch.columns)
        arrays = (*arrays, rows.reshape(-1, self.width))
        if fs.type_name == "local" and len(self._mapped) < _MAX_MAPPED_SHARDS:
            self._mapped[shard] = arrays
        return arrays

    def _file_system(self) -> tuple[pyarrow.fs.FileSystem, str]:
        if self.folder.startswith(("file:", "/")):
            path = "/" + self.folder.removeprefix("file:").lstrip("/")
            return pyarrow.fs.LocalFileSystem(use_mmap=True), path
        return pyarrow.fs.FileSystem.from_uri(self.folder)


def row_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each row of integers. Equivalent to ``window_hashes`` over ``symbol_hashes``."""
    acc = symbol_hashes(columns[0])
    for column in columns[1:]:
        acc *= GOLDEN_RATIO_64
        acc += symbol_hashes(column)
    return mix64(acc + len(columns))


def symbol_hashes(symbols: np.ndarray) -> np.ndarray:
    return mix64(symbols + 1)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
