"""Extract sliding text windows, both verbatim and with numbers, names and units masked as slots."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from orbitmart.llm.arrays import (
    lengths_to_bounds,
    mix64,
    concat_ranges,
    span_hashes,
    window_hashes,
)
from orbitmart.llm.quality_rules import STOP_WORDS
from orbitmart.llm.words import Words, character_table, code_points, split_words

NUMBER, NAME, UNIT = 1, 2, 3

# Spelled-out numbers.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
    "sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety "
    "hundred thousand million billion dozen"
)
# Units of length, mass, volume, time, money and a few others.
UNIT_WORDS = (
    "mm cm m km meter meters metre metres centimeters centimetres kilometer kilometers kilometre "
    "kilometres inch inches ft foot feet yard yards mile miles "
    "mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds "
    "ml liter liters litre litres cup cups pint pints gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros yen rupees percent degree degrees mph kph"
)
# Common sentence starters that, like stop words, are not treated as names when capitalized.
SENTENCE_STARTERS = (
    "how what when where which who why if then there each every after before "
    "he she they we you his her their find calculate compute solve suppose"
)

# Minimum number of non-slot words a window needs to distinguish texts.
MIN_LITERAL_WORDS = 4

WINDOW_SCHEMA = (
    "window bigint, width int, place bigint, first_word bigint, last_word bigint, n_words bigint,"
    " slots array<struct<place: bigint, kind: tinyint, value: bigint>>"
)


@dataclass(frozen=True)
class _TokenizedTexts:
    """A batch of tokenized texts. A token is a literal word or a slot of one or more words."""

    symbols: np.ndarray
    kinds: np.ndarray
    word_bounds: np.ndarray
    bounds: np.ndarray
    min_slots: int


def find_windows(
    texts: list[str],
    widths: Iterable[int],
    wanted: Callable[[np.ndarray], np.ndarray] | None,
    max_length: float = np.inf,
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield batches of windows as pairs of text indices and ``WINDOW_SCHEMA`` columns.

    Includes the windows of all ``widths`` whose hashes pass the ``wanted`` predicate. Without a
    predicate, includes all windows of the maximum width, and each shorter text as one window.

    A window with too few literal words is expanded until it has enough, but keeps its original
    ``width`` value. ``max_length`` is an upper bound on the token count of any matching window.
    """
    words, widths = split_words(texts), list(widths)
    for tokens in (
        _tokenize_literal(words),
        _tokenize_template(words, code_points(texts)),
    ):
        slot_indices = np.flatnonzero(tokens.kinds)
        for width in widths:
            hashes = window_hashes(tokens.symbols, width)
            starts = (
                np.flatnonzero(wanted(hashes)) if wanted else np.arange(len(hashes))
            )
            spans = [(hashes[starts], starts, starts + width)]
            if len(slot_indices) and width == max(widths):
                spans.append(_expand_windows(tokens, width, wanted, max_length))
            hashes, starts, ends = map(np.concatenate, zip(*spans))

            text_ids = np.searchsorted(tokens.bounds, starts, "right") - 1
            first_slot = np.searchsorted(slot_indices, starts)
            n_slots = np.searchsorted(slot_indices, ends) - first_slot
            valid = (tokens.min_slots <= n_slots) & (
                n_slots <= ends - starts - MIN_LITERAL_WORDS
            )
            valid &= ends <= tokens.bounds[text_ids + 1]
            if not wanted:
                valid &= (
                    width == np.minimum(np.diff(tokens.bounds), max(widths))[text_ids]
                )
            starts, ends, text_ids, n_slots = (
                x[valid] for x in (starts, ends, text_ids, n_slots)
            )

            slots = _extract_slots(
                words, tokens, slot_indices[concat_ranges(first_slot[valid], n_slots)]
            )
            columns = {
                "window": hashes[valid].view(np.int64),
                "width": np.full(len(starts), width, np.int32),
                "place": starts - tokens.bounds[text_ids],
                "first_word": tokens.word_bounds[starts] - words.bounds[text_ids],
                "last_word": tokens.word_bounds[ends] - 1 - words.bounds[text_ids],
                "n_words": words.counts[text_ids],
                "slots": pa.ListArray.from_arrays(
                    lengths_to_bounds(n_slots).astype(np.int32), slots
                ),
            }
            yield text_ids, columns


def _expand_windows(
    tokens: _TokenizedTexts, width: int, wanted: Callable | None, max_length: float
):
    """Expand each slot-dense window once forward and once backward; return hashes, starts and ends.

    Together, both directions cover any text with enough literal words, regardless of their position.
    """
    literals = np.flatnonzero(tokens.kinds == 0)
    n_before = lengths_to_bounds(tokens.kinds == 0)
    n_literals = n_before[width:] - n_before[:-width]
    dense = np.flatnonzero(n_literals < MIN_LITERAL_WORDS)
    if not wanted:
        # A long run of slots is covered by the windows at its ends, so interior ones are redundant.
        at_boundary = np.isin(dense, tokens.bounds) | np.isin(
            dense + width, tokens.bounds
        )
        dense = dense[(n_literals[dense] > 0) | at_boundary]
    last = n_before[dense] + MIN_LITERAL_WORDS - 1
    first = n_before[dense + width] - MIN_LITERAL_WORDS
    fits_forward = last < len(literals)
    fits_backward = first >= 0
    starts = np.append(dense[fits_forward], literals[first[fits_backward]])
    ends = np.append(literals[last[fits_forward]] + 1, dense[fits_backward] + width)
    hashes = span_hashes(tokens.symbols, starts, ends)
    mask = ends - starts <= max_length
    if wanted:
        mask &= wanted(hashes).astype(bool)
    return hashes[mask], starts[mask], ends[mask]


def _tokenize_literal(words: Words) -> _TokenizedTexts:
    count = len(words.hashes)
    return _TokenizedTexts(
        words.hashes, np.zeros(count, np.int8), np.arange(count + 1), words.bounds, 0
    )


def _tokenize_template(words: Words, codes: np.ndarray) -> _TokenizedTexts:
    """Tokenize texts, replacing numbers, names and units with slots.

    Slot detection uses only a word's spelling, so it is stable when text is embedded in a sentence.
    """

    def char_matches(predicate: Callable[[str], bool], offset: int) -> np.ndarray:
        chars = codes[words.starts + offset]
        return character_table(chars, predicate).astype(bool)[chars]

    def find_word_indices(vocabulary: str) -> np.ndarray:
        vocab_hashes = split_words([vocabulary]).hashes
        candidates = np.flatnonzero(
            np.isin(words.hashes.astype(np.uint16), vocab_hashes.astype(np.uint16))
        )
        return candidates[np.isin(words.hashes[candidates], vocab_hashes)]

    kinds = np.zeros(len(words.hashes), np.int8)
    kinds[char_matches(str.isupper, 0) & char_matches(str.islower, 1)] = NAME
    kinds[find_word_indices(" ".join([SENTENCE_STARTERS, *STOP_WORDS]))] = 0
    kinds[find_word_indices(UNIT_WORDS)] = UNIT
    kinds[find_word_indices(NUMBER_WORDS)] = NUMBER
    kinds[char_matches(str.isnumeric, 0)] = NUMBER

    # "1,250.5", "twenty-one" and "Mary Ann" each fill one slot.
    is_start = np.ones(len(kinds) + 1, bool)
    has_gap = words.starts[1:] - words.ends[:-1] > 1
    is_start[1:-1] = (kinds[1:] == 0) | (kinds[1:] != kinds[:-1]) | has_gap
    is_start[words.bounds] = True
    word_bounds = np.flatnonzero(is_start)
    kinds = kinds[is_start[:-1]]
    symbols = words.hashes[is_start[:-1]]
    slots = np.flatnonzero(kinds)
    symbols[slots] = mix64(kinds[slots])
    return _TokenizedTexts(
        symbols, kinds, word_bounds, np.searchsorted(word_bounds, words.bounds), 1
    )


def _extract_slots(
    words: Words, tokens: _TokenizedTexts, indices: np.ndarray
) -> pa.StructArray:
    starts = tokens.word_bounds[indices]
    lengths = np.diff(tokens.word_bounds)[indices]
    hashes = mix64(
        words.hashes[concat_ranges(starts, lengths)]
        + concat_ranges(0, lengths).view(np.uint64)
    )
    values = np.add.reduceat(hashes, lengths_to_bounds(lengths)[:-1]).view(np.int64)
    positions = (
        indices - tokens.bounds[np.searchsorted(tokens.bounds, indices, "right") - 1]
    )
    fields = [positions, tokens.kinds[indices], values]
    return pa.StructArray.from_arrays(fields, ["place", "kind", "value"])
