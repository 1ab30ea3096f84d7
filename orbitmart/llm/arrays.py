"""NumPy building blocks for hashes, runs and spans, used inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# This many stay in the processor's cache through all steps of mixing.
_HASH_CHUNK_SIZE = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into evenly spread unsigned 64-bit hashes. Zero stays zero."""
    hashes = values.astype(np.uint64)
    for start in range(0, len(hashes), _HASH_CHUNK_SIZE):
        part = hashes[start : start + _HASH_CHUNK_SIZE]
        for shift, multiplier in zip((30, 27), _MULTIPLIERS):
            part ^= part >> shift
            part *= multiplier
        part ^= part >> 31
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes, in a logarithmic number of passes."""
    if len(hashes) < width:
        return hashes[:0]
    sums, covered = hashes, 1
    for bit in f"{width:b}"[1:]:
        sums = sums[:-covered] * pow(GOLDEN_RATIO_64, covered, 1 << 64) + sums[covered:]
        covered *= 2
        if bit == "1":
            sums = sums[:-1] * GOLDEN_RATIO_64 + hashes[covered:]
            covered += 1
    return mix64(sums + width)


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each half-open span that is not empty, at a cost independent of its length."""
    if not len(starts):
        return hashes[:0]
    powers = np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64, np.uint64))
    inverses = np.cumprod(
        np.full(len(hashes), pow(GOLDEN_RATIO_64, -1, 1 << 64), np.uint64)
    )
    sums = np.append(np.uint64(0), np.cumsum(hashes * inverses))
    return mix64(
        (sums[ends] - sums[starts]) * powers[ends - 1]
        + (ends - starts).astype(np.uint64)
    )


def sliding_extreme(extreme: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``np.minimum`` or ``np.maximum`` of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = extreme(values[:-step], values[step:])
        covered += step
    return values


def lengths_to_bounds(lengths) -> np.ndarray:
    """Where parts of these lengths begin when laid end to end, followed by the total."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of parts laid end to end, the number of its part."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one after the other."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins, followed by the number of rows."""
    begins = np.zeros(len(columns[0]) + 1, bool)
    begins[[0, -1]] = True
    for column in columns:
        begins[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes in ascending order and their places before. Equal ones keep their order.

    NumPy sorts values several times faster than indexes, so the index rides in the low bits. That
    is fast as long as the high bits nearly decide the order.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = hashes & ~low
    tagged |= np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    tagged &= low
    order = tagged.view(np.int64)
    ordered = hashes.take(order)
    if (ordered[1:] < ordered[:-1]).any():
        mended = np.argsort(ordered, kind="stable")
        return ordered.take(mended), order.take(mended)
    return ordered, order


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each distinct hash in ascending order, and each hash's index in that."""
    ordered, order = sort_hashes(hashes)
    bounds = run_bounds(ordered)
    index = np.empty(len(hashes), np.int64)
    index[order] = segment_ids(np.diff(bounds))
    return order[bounds[:-1]], index


def factorize(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct hash, and each hash's index in that, without sorting.

    Hashes compete for the slots of a small table, and those unlike their slot's winner try again.
    That is much faster than ``distinct`` where most hashes are repeats.
    """
    index = np.empty(len(hashes), np.int64)
    waiting = np.arange(len(hashes))
    chosen, n_chosen = [waiting[:0]], 0
    while len(waiting):
        bits = max(1, len(waiting).bit_length() - 2)
        slots = (hashes >> 64 - bits).view(np.int64)
        table = np.full(1 << bits, -1, np.int32)
        table[slots] = np.arange(len(slots), dtype=np.int32)
        filled = np.flatnonzero(table >= 0)
        winners = table.take(filled)
        table[filled] = np.arange(len(filled), dtype=np.int32)
        numbers = table.take(slots)
        index[waiting] = numbers + n_chosen
        chosen.append(waiting.take(winners))
        n_chosen += len(winners)
        unlike = np.flatnonzero(hashes.take(winners).take(numbers) != hashes)
        waiting = waiting.take(unlike)
        hashes = mix64(hashes.take(unlike))
    return np.concatenate(chosen), index


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, as ascending spans that neither overlap nor touch."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    gap = starts[1:] > ends[:-1]
    return starts[np.append(True, gap)], ends[np.append(gap, True)]


def slice_by_size(sizes, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices that exceed ``limit`` by less than their last item."""
    bounds = run_bounds(lengths_to_bounds(sizes)[:-1] // limit).tolist()
    return map(slice, bounds[:-1], bounds[1:])


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The memory of ``values`` as one binary value for each part between ``bounds``."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [None, pa.py_buffer(bounds * row_bytes), pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """A binary or string column's values end to end as ``dtype``, and their bounds."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(memoryview(data)[bounds[0] : bounds[-1]], dtype)
    return values, (bounds - bounds[0]) // np.dtype(dtype).itemsize
