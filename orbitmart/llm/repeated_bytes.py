"""Exact deduplication of long byte substrings using sharded suffix arrays.

A *window* is the first ``min_bytes`` of a suffix. Its *anchor* (minimizer) is the minimum hash of
the shorter substrings in it, so equal windows have equal anchors and adjacent windows usually
share one.

1. Count anchors across the corpus. A window whose anchor occurs once cannot be a duplicate.
2. Shuffle each remaining run of windows to its anchor's shard as one text segment.
3. Sort the suffixes in each shard. Among equal windows, all but the earliest are duplicates.
4. Shuffle the duplicates back to their documents as spans.

Hashes are only used to partition suffixes; equality is determined by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitmart.llm.arrays import (
    lengths_to_bounds,
    distinct,
    from_binary,
    merge_spans,
    concat_ranges,
    run_bounds,
    slice_by_size,
    sliding_extreme,
    to_binary,
    window_hashes,
)
from orbitmart.llm.blocks import BLOCK_BYTES, Blocks, decode_responses, spans_by_text
from orbitmart.llm.deep_shallow import KEY_BYTES, sort_suffixes
from orbitmart.llm.words import window_starts

# Number of windows to hash or sort at a time, so that the arrays fit in the CPU cache.
_WINDOW_CHUNK_SIZE = 1 << 16

# A segment with null bytes is a run of windows already known to be duplicates.
_SEGMENT_SCHEMA = (
    "anchor bigint, rank bigint, block int, start bigint, end bigint, bytes binary"
)
_RESULT_SCHEMA = (
    "kept_bytes binary, n_bytes bigint, n_removed bigint,"
    " removed array<struct<start: bigint, end: bigint>>"
)


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    hot_anchor: int = 2048,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` that also starts earlier.

    Occurrences are ordered by document ID, then by offset. Substrings are matched on the original
    input, may overlap, and never cross documents. Every row is returned with ``kept_bytes``, the
    original size ``n_bytes``, the maximal ``removed`` spans as half-open byte offsets, and their
    total length ``n_removed``. The text is replaced by the kept bytes, with U+FFFD where a character
    was split. Null text is treated as empty. Among duplicate rows, one counts as the earliest.

    An anchor that occurs more than ``hot_anchor`` times would skew its shard, so its windows are
    deduplicated within each block and then partitioned by their full content. The result is the same.
    """
    if min_bytes <= KEY_BYTES:
        raise ValueError(f"Repeats must be longer than {KEY_BYTES} bytes.")
    blocks = Blocks.of(documents, id_column, text_column, block_bytes)
    counts = blocks.totals(partial(_count_anchors, width=min_bytes))
    segments = blocks.apply(
        partial(_build_segments, width=min_bytes, hot=hot_anchor),
        _SEGMENT_SCHEMA,
        counts,
    )
    fallback_key = F.nvl2("bytes", F.xxhash64("bytes"), F.xxhash64("block", "start"))
    repeats = (
        segments.withColumn("anchor", F.coalesce("anchor", fallback_key))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_repeats, width=min_bytes),
            "block int, start bigint, end bigint",
        )
    )
    text = F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    return blocks.rewrite(_remove_byte_spans, _RESULT_SCHEMA, repeats, text)


def _anchor_runs(data: np.ndarray, bounds: np.ndarray, width: int):
    """Find runs of consecutive windows that share an anchor.

    Returns each run's anchor, anchor occurrence count, start offset and window count.
    """
    anchor_bytes = 2 * width // 5
    is_valid_start = np.ones(len(data), bool)
    tail_lengths = np.minimum(np.diff(bounds), width - 1)
    is_valid_start[concat_ranges(bounds[1:] - tail_lengths, tail_lengths)] = False
    runs = [(np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64))]
    for offset in range(0, len(data) - width + 1, _WINDOW_CHUNK_SIZE):
        chunk = data[offset : offset + _WINDOW_CHUNK_SIZE + width - 1]
        hashes = window_hashes(chunk.astype(np.uint64), anchor_bytes)
        minima = sliding_extreme(np.minimum, hashes, width - anchor_bytes + 1)
        is_valid_window = is_valid_start[offset : offset + len(minima)]
        run_offsets = run_bounds(minima, is_valid_window)
        # If the minimum is unchanged after the anchor leaves the window, the anchor has recurred.
        recurrences = np.flatnonzero(
            (hashes[: len(minima) - 1] == minima[:-1]) & (minima[1:] == minima[:-1])
        )
        occurrences = 1 + np.diff(np.searchsorted(recurrences, run_offsets))
        is_valid_run = is_valid_window[run_offsets[:-1]]
        run_starts = run_offsets[:-1][is_valid_run]
        # Minimum hashes are biased low, so swap their bytes to distribute them across shards.
        anchors = minima[run_starts].byteswap()
        runs.append(
            (
                anchors,
                occurrences[is_valid_run],
                run_starts + offset,
                np.diff(run_offsets)[is_valid_run],
            )
        )
    return map(np.concatenate, zip(*runs))


def _count_anchors(rows: pa.Table, width: int):
    anchors, occurrences, _, _ = _anchor_runs(
        *from_binary(rows["text"], np.uint8), width
    )
    first_idx, inverse = distinct(anchors)
    return anchors[first_idx], np.bincount(inverse, occurrences)


def _build_segments(
    rows: pa.Table, replies: pa.Table, width: int, hot: int
) -> pa.Table:
    data, bounds = from_binary(rows["text"], np.uint8)
    anchors, _, starts, window_counts = _anchor_runs(data, bounds, width)
    anchor_counts = decode_responses(replies)[distinct(anchors)[1]]

    def make_table(starts, ends, content=None, anchors=None):
        return pa.table(
            {
                "anchor": (
                    pa.nulls(len(starts), pa.int64()) if anchors is None else anchors
                ),
                "rank": rows["rank"].take(np.searchsorted(bounds, starts, "right") - 1),
                "block": pa.repeat(rows["block"][0], len(starts)),
                "start": starts,
                "end": ends,
                "bytes": (
                    pa.nulls(len(starts), pa.binary()) if content is None else content
                ),
            }
        )

    def make_table_with_bytes(starts, ends, anchors=None):
        return make_table(
            starts, ends, to_binary(*_concat_spans(data, starts, ends)), anchors
        )

    is_shared = (anchor_counts > 1) & (anchor_counts <= hot)
    ends = starts + window_counts + width - 1
    tables = [
        make_table_with_bytes(
            starts[is_shared], ends[is_shared], anchors[is_shared].view(np.int64)
        )
    ]
    hot_runs = np.flatnonzero(anchor_counts > hot)
    hot_runs = hot_runs[np.argsort(anchors[hot_runs], kind="stable")]
    for chunk in slice_by_size(window_counts[hot_runs], _WINDOW_CHUNK_SIZE):
        runs = np.sort(hot_runs[chunk])
        segments = _concat_spans(data, starts[runs], ends[runs])
        (original_idx, offsets), (repeat_idx, *repeats) = _split_originals_and_repeats(
            *segments, width
        )
        original_starts = starts[runs[original_idx]] + offsets
        tables.append(make_table_with_bytes(original_starts, original_starts + width))
        tables.append(
            make_table(*(starts[runs[repeat_idx]] + endpoints for endpoints in repeats))
        )
    return pa.concat_tables(tables)


def _concat_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Concatenate possibly overlapping spans of ``data`` and return the values and their bounds."""
    concatenated = pa.LargeListViewArray.from_arrays(
        starts, ends - starts, data
    ).flatten()
    return concatenated.to_numpy(), lengths_to_bounds(ends - starts)


def _split_originals_and_repeats(data: np.ndarray, bounds: np.ndarray, width: int):
    """Sort windows to separate first occurrences from duplicates.

    Segments must be ordered earliest first. Returns the segment index and offset of each first
    occurrence, and the segment index, start and end of each duplicate span.
    """
    suffixes, group_bounds = sort_suffixes(data, window_starts(bounds, width)[0], width)
    original_starts = np.minimum.reduceat(suffixes, group_bounds[:-1])
    repeat_starts = suffixes[
        suffixes != np.repeat(original_starts, np.diff(group_bounds))
    ]
    run_starts, run_ends = merge_spans(repeat_starts, repeat_starts + 1)

    def to_segment_offsets(
        starts: np.ndarray, *other_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        segment_idx = np.searchsorted(bounds, starts, "right") - 1
        return segment_idx, *(
            offsets - bounds[segment_idx] for offsets in (starts, *other_offsets)
        )

    return to_segment_offsets(np.sort(original_starts)), to_segment_offsets(
        run_starts, run_ends + width - 1
    )


def _find_repeats(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for segments in _rebatch_by_anchor(batches, width):
        is_known_repeat = segments["bytes"].is_null().to_numpy()
        yield from segments.filter(is_known_repeat).select(
            ["block", "start", "end"]
        ).to_batches()
        sort_keys = [(name, "ascending") for name in ("rank", "block", "start")]
        segments = segments.filter(~is_known_repeat).sort_by(sort_keys)
        data, bounds = from_binary(segments["bytes"], np.uint8)
        _, (segment_idx, starts, ends) = _split_originals_and_repeats(
            data, bounds, width
        )
        block_ids, offsets = (
            segments[name].to_numpy()[segment_idx] for name in ("block", "start")
        )
        yield pa.record_batch(
            {"block": block_ids, "start": starts + offsets, "end": ends + offsets}
        )


def _rebatch_by_anchor(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.Table]:
    """Rebatch segments sorted by anchor into small tables, keeping each anchor's rows together."""
    pending: list[pa.Table] = []
    for batch in batches:
        segments = pa.concat_tables(
            [*pending, pa.Table.from_batches([batch])]
        ).combine_chunks()
        group_bounds = run_bounds(segments["anchor"].to_numpy())
        window_counts = (
            segments["end"].to_numpy() - segments["start"].to_numpy() - width + 1
        )
        chunks = slice_by_size(
            np.diff(lengths_to_bounds(window_counts)[group_bounds]), _WINDOW_CHUNK_SIZE
        )
        tables = [
            segments[group_bounds[chunk.start] : group_bounds[chunk.stop]]
            for chunk in chunks
        ]
        yield from tables[:-1]
        pending = tables[-1:]
    yield from pending


def _remove_byte_spans(rows: pa.Table, repeats: pa.Table) -> dict:
    data, bounds = from_binary(rows["text"], np.uint8)
    starts = repeats["start"].to_numpy()
    ends = repeats["end"].to_numpy()
    # Shift spans by their document index so that spans from adjacent documents are never merged.
    doc_idx = np.searchsorted(bounds, starts, "right") - 1
    starts, ends = merge_spans(starts + doc_idx, ends + doc_idx)
    doc_idx = np.searchsorted(bounds + np.arange(len(bounds)), starts, "right") - 1
    starts, ends = starts - doc_idx, ends - doc_idx
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    cumulative_removed = lengths_to_bounds(ends - starts)[
        np.searchsorted(starts, bounds)
    ]
    return {
        "kept_bytes": to_binary(data[keep_mask], bounds - cumulative_removed),
        "n_bytes": np.diff(bounds),
        "n_removed": np.diff(cumulative_removed),
        "removed": spans_by_text(starts, ends, bounds),
    }
