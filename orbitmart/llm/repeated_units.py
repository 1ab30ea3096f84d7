"""Substring deduplication by hashing lines or paragraphs."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitmart.llm.arrays import (
    distinct,
    merge_spans,
    mix64,
    sliding_extreme,
    window_hashes,
)
from orbitmart.llm.blocks import BLOCK_BYTES, Blocks, decode_responses, spans_by_text
from orbitmart.llm.words import (
    Words,
    code_points,
    sequence_hashes,
    split_words,
    strings,
    text_bounds,
    window_starts,
)

# Winnowing window size: of this many consecutive n-grams, the one with the minimum hash is a unit.
WINNOW_WINDOW = 8

_RESULT_SCHEMA = (
    "text string, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class UnitConfig:
    """Settings for deduplication units, which are compared by words, ignoring case and punctuation.

    A unit is a line or, with ``paragraphs``, a group of lines ending at a line without words. Any
    unit with at least one word counts, since headers and footers often have only one or two.

    A passage pasted into the middle of a line shares no whole line with its source, so n-grams of
    ``passage_words - 7`` words, selected by winnowing, are also units. A duplicate of at least
    ``passage_words`` words is then removed wherever it occurs, except for at most seven words at
    each end. Set ``passage_words`` to ``None`` to disable this.
    """

    paragraphs: bool = False
    passage_words: int | None = 50

    def __post_init__(self):
        if self.passage_words is not None and self.passage_words < 2 * WINNOW_WINDOW:
            raise ValueError(f"Passages need at least {2 * WINNOW_WINDOW} words.")

    def find(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, start and end of each unit. Equal units appear in input order."""
        words = split_words(texts)
        line_feeds = np.flatnonzero(code_points(texts) == ord("\n"))
        unit_groups = [self._whole(words, line_feeds)]
        if self.passage_words:
            unit_groups.append(self._passages(words, line_feeds))
        return tuple(map(np.concatenate, zip(*unit_groups)))

    def _whole(self, words: Words, line_feeds: np.ndarray):
        offsets = np.append(0, line_feeds + 1)
        bounds = np.searchsorted(words.starts, offsets)
        if self.paragraphs:
            is_blank = np.diff(bounds) == 0
            is_boundary = (
                np.append(is_blank, True)
                | np.append(True, is_blank)
                | np.isin(bounds, words.bounds)
            )
            offsets = offsets[is_boundary]
            bounds = bounds[is_boundary]
        has_words = np.diff(bounds) > 0
        return (
            sequence_hashes(words.hashes, bounds)[has_words],
            offsets[:-1][has_words],
            offsets[1:][has_words],
        )

    def _passages(self, words: Words, line_feeds: np.ndarray):
        width = self.passage_words - WINNOW_WINDOW + 1
        hashes = window_hashes(words.hashes, width)
        passage_starts, _ = window_starts(words.bounds, self.passage_words)
        minima = np.zeros(len(hashes) + WINNOW_WINDOW - 1, np.uint64)
        minima[passage_starts + WINNOW_WINDOW - 1] = sliding_extreme(
            np.minimum, hashes, WINNOW_WINDOW
        )[passage_starts]
        selected = np.flatnonzero(
            hashes == sliding_extreme(np.maximum, minima, WINNOW_WINDOW)
        )
        next_word_starts = np.append(words.starts, line_feeds[-1])[selected + width]
        line_ends = line_feeds[
            np.searchsorted(line_feeds, words.ends[selected + width - 1])
        ]
        # The selected hashes are biased low, so rehash them to distribute evenly across shards.
        return (
            mix64(hashes[selected]),
            words.starts[selected],
            np.minimum(next_word_starts, line_ends),
        )


def remove_repeated_units(
    documents: DataFrame,
    config: UnitConfig = UnitConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate units across the corpus, keeping the earliest occurrence of each.

    Occurrences are ordered by document ID, then by offset. Every row is returned with its text
    rewritten, the ``removed`` spans as half-open character offsets into the original text, and
    their total length ``n_removed``. Removing a line also removes its line feed. Null and empty
    texts are unchanged. Among duplicate rows, one counts as the earliest.

    Texts and hashes are each shuffled once. Units are compared by hash only, so collisions cause a
    false match for about one unit in a billion, or one in ten million at 100 TB.
    """

    def get_earliest_ranks(rows: pa.Table):
        texts = strings(rows["text"])
        hashes, starts, _ = config.find(texts)
        first_idx, _ = distinct(hashes)
        doc_idx = np.searchsorted(text_bounds(texts), starts[first_idx], "right") - 1
        return hashes[first_idx], rows["rank"].to_numpy()[doc_idx]

    def deduplicate_block(rows: pa.Table, responses: pa.Table):
        texts = strings(rows["text"])
        hashes, starts, ends = config.find(texts)
        is_duplicate = np.ones(len(hashes), bool)
        is_duplicate[distinct(hashes)[0][decode_responses(responses) == 1]] = False
        starts = starts[is_duplicate]
        bounds = text_bounds(texts)
        ends = np.minimum(
            ends[is_duplicate], bounds[np.searchsorted(bounds, starts, "right")] - 1
        )
        removed = spans_by_text(*merge_spans(starts, ends), bounds)
        deduped_texts = list(map(_remove_spans, texts, removed.to_pylist()))
        return {
            "text": pa.array(
                deduped_texts, pa.string(), mask=rows["text"].is_null().to_numpy()
            ),
            "n_removed": np.diff(bounds) - np.diff(text_bounds(deduped_texts)),
            "removed": removed,
        }

    blocks = Blocks.of(documents, id_column, text_column, block_bytes)
    return blocks.rewrite(
        deduplicate_block,
        _RESULT_SCHEMA,
        blocks.earliest(get_earliest_ranks),
        F.col("text"),
    )


def _remove_spans(text: str, spans: list[dict[str, int]]) -> str:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return "".join(text[start:end] for start, end in zip(starts, ends))
