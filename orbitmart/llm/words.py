"""Vectorized conversion of text batches to arrays of code points and word hashes."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from orbitmart.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    mix64,
    concat_ranges,
    slice_by_size,
)

# Maps a character to its normalized code, or to 0 if it is a word separator.
CharNormalizer = Callable[[str], int]

# Characters per chunk, chosen so that the arrays fit in the CPU cache.
_CHUNK_CHARACTERS = 1 << 17
# A polynomial hash has structured collisions on very long input, so longer words use xxHash.
_LONG_WORD_LENGTH = 128


def letters_and_digits(character: str) -> int:
    """Case-fold letters, marks and digits, and treat all other characters as separators."""
    return (
        ord(character.casefold()[0])
        if unicodedata.category(character)[0] in "LMN"
        else 0
    )


def between_ascii_spaces(character: str) -> int:
    """Treat only ASCII whitespace as a separator, and lowercase only A-Z."""
    if character in " \t\n\v\f\r":
        return 0
    return 1 + ord(character.lower() if character.isascii() else character)


def strings(column: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode a column to strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    values = column.cast(pa.large_binary()).to_pylist()
    return [value.decode(errors="replace") if value else "" for value in values]


def batch_texts(texts: Sequence[str], batch_chars: int) -> Iterator[Sequence[str]]:
    """Group consecutive whole texts into batches of about ``batch_chars`` characters."""
    return (
        texts[span]
        for span in slice_by_size([len(text) + 1 for text in texts], batch_chars)
    )


def code_points(texts: Sequence[str]) -> np.ndarray:
    """Return the concatenated code points of the texts, with a newline after each text."""
    return np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)


def text_bounds(texts: Sequence[str]) -> np.ndarray:
    """Return each text's start offset in ``code_points``, followed by the total length."""
    return lengths_to_bounds([len(text) + 1 for text in texts])


def character_table(codes: np.ndarray, function: Callable[[str], int]) -> np.ndarray:
    """Build a lookup table of ``function`` results, valid only for the characters in ``codes``."""
    table = np.bincount(codes)
    present = np.flatnonzero(table)
    table[present] = [function(chr(code)) for code in present.tolist()]
    return table


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Offsets refer to the texts' ``code_points``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def split_words(
    texts: Sequence[str], normalizer: CharNormalizer = letters_and_digits
) -> Words:
    """Split the texts into words and compute a 64-bit hash of each normalized word."""
    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    offset = 0
    for chunk in batch_texts(texts, _CHUNK_CHARACTERS):
        codes = code_points(chunk).astype(np.intp)
        values = mix64(character_table(codes, normalizer)).take(codes)
        edges = np.flatnonzero(np.diff(values != 0, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        parts.append(
            (_word_hashes(values, starts, ends), starts + offset, ends + offset)
        )
        offset += len(codes)
    hashes, starts, ends = map(np.concatenate, zip(*parts))
    return Words(hashes, starts, ends, np.searchsorted(starts, text_bounds(texts)))


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return start offsets and per-segment counts of ``width``-sized windows within each segment."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], counts), counts


def sequence_hashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each segment delimited by ``bounds``."""
    positions = concat_ranges(0, np.diff(bounds)).view(np.uint64)
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(mix64(hashes + positions * GOLDEN_RATIO_64))
    )
    return np.diff(prefix_sums[bounds])


def _word_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute each word's polynomial hash from prefix sums, then normalize it to offset 0."""
    coarse, fine = _power_tables(GOLDEN_RATIO_64, len(values))
    terms = np.outer(coarse, fine).ravel()[: len(values)]
    terms *= values
    sums = np.diff(np.cumsum(terms, out=terms).take(ends), prepend=np.uint64(0))
    coarse, fine = _power_tables(pow(GOLDEN_RATIO_64, -1, 1 << 64), len(values))
    sums *= coarse.take(starts >> 10) * fine.take(starts & 1023)
    for word in np.flatnonzero(ends - starts > _LONG_WORD_LENGTH):
        sums[word] = xxhash.xxh3_64_intdigest(
            values[starts[word] : ends[word]].tobytes()
        )
    return mix64(sums)


def _power_tables(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return tables of powers of ``base`` with exponent strides of 1,024 and 1.

    Their outer product contains at least ``count`` consecutive powers.
    """
    fine = np.cumprod(np.full(1024, base, np.uint64))
    return np.cumprod(np.full(count // 1024 + 1, fine[-1])), fine
