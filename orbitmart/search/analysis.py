"""Tokenize text and normalize the tokens into lexemes.

Tokenization runs natively in Spark. Spark has no built-in stemmer, so an Arrow UDF stems each
batch's distinct words and builds the result with array operations. This needs no shuffle or shared
vocabulary, and high-frequency words cause no skew or extra stemming work.
"""

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitmart.functions.text import is_one_of, tokens
from orbitmart.search.compounds import tokenize_with_compounds
from orbitmart.search.stemming import stem

_WORD_CACHE_SIZE = 1 << 17
_VECTOR_TYPE = "array<struct<lexeme: string, positions: array<int>>>"

Normalize = Callable[[str], str | None]


@dataclass(frozen=True)
class Analyzer:
    """Converts text to lexemes. An index and its queries must use the same analyzer.

    ``Analyzer()`` keeps every token unchanged; ``Analyzer.english`` removes stop words and applies
    stemming. With ``compounds``, hyphenated words, decimals, addresses and paths are also tokens.
    """

    stop_words: frozenset[str] = frozenset()
    stems: bool = False
    compounds: bool = False

    @classmethod
    def english(cls, stop_words: DataFrame, compounds: bool = False) -> "Analyzer":
        """Create a stemming analyzer with stop words from a small DataFrame's ``word`` column."""
        stop_word_rows = stop_words.select("word").dropna().collect()
        return cls(
            frozenset(word for (word,) in stop_word_rows),
            stems=True,
            compounds=compounds,
        )

    @classmethod
    def from_settings(cls, settings: dict) -> "Analyzer":
        return cls(**settings | {"stop_words": frozenset(settings["stop_words"])})

    def to_settings(self) -> dict:
        """Return the analyzer settings as a JSON-serializable dict."""
        return asdict(self) | {"stop_words": sorted(self.stop_words)}

    def tokens(self, text: Column | str) -> Column:
        """Return all tokens in text order, lowercased and unstemmed."""
        return tokenize_with_compounds(text) if self.compounds else tokens(text)

    def is_stop_word(self, token: str) -> Column:
        return is_one_of(token, self.stop_words)

    def words(self, documents: DataFrame, distinct: bool = False) -> DataFrame:
        """Explode each document into one row per unstemmed ``token``, excluding stop words."""
        token_array = (
            F.array_distinct(self.tokens("text")) if distinct else self.tokens("text")
        )
        exploded = documents.withColumn("token", F.explode(token_array)).drop("text")
        return exploded.where(~self.is_stop_word("token"))

    def lexemes(self, text: Column | str) -> Column:
        """Return the lexemes in text order, including duplicates."""
        return self._apply(_build_lexeme_sequences, "array<string>", text)

    def vector(self, text: Column | str) -> Column:
        """Build the search vector: each distinct ``lexeme`` with its ``positions``.

        Lexemes are sorted by code point. Positions are 1-based, and removed stop words still
        occupy a position.
        """
        return self._apply(_build_vectors, _VECTOR_TYPE, text)

    def _apply(
        self,
        transform_batch: Callable[[pa.Array, Normalize], pa.Array],
        return_type: str,
        text: Column | str,
    ) -> Column:
        stop_words = self.stop_words
        use_stemming = self.stems

        def analyze(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            @lru_cache(_WORD_CACHE_SIZE)
            def normalize(word: str) -> str | None:
                if word in stop_words:
                    return None
                return stem(word) if use_stemming else word

            for batch in batches:
                yield transform_batch(batch, normalize)

        return F.arrow_udf(analyze, return_type)(self.tokens(text))


def format_vector(vector_column: str) -> Column:
    """A search vector as text, such as ``pass:5 plume:3,4 sampl:1``."""
    entry_formatter = "entry -> entry.lexeme || ':' || array_join(entry.positions, ',')"
    return F.expr(f"array_join(transform({vector_column}, {entry_formatter}), ' ')")


def _extract_occurrences(batch: pa.Array, normalize: Normalize) -> tuple:
    """Return a batch's sorted lexemes and each occurrence's row index, lexeme id and position."""
    words = pc.list_flatten(batch).dictionary_encode()
    normalized = pa.array(map(normalize, words.dictionary.to_pylist()), pa.string())
    lexemes = pc.unique(normalized).drop_null().sort()
    lexeme_ids = (
        pc.index_in(normalized, lexemes)
        .fill_null(-1)
        .to_numpy()[words.indices.to_numpy()]
    )
    lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
    row_indices = np.repeat(np.arange(len(batch)), lengths)
    positions = (
        np.arange(len(row_indices)) - (np.cumsum(lengths) - lengths)[row_indices] + 1
    )
    has_lexeme = lexeme_ids >= 0
    return (
        lexemes,
        row_indices[has_lexeme],
        lexeme_ids[has_lexeme],
        positions[has_lexeme].astype(np.int32),
    )


def _group_values_by_row(
    row_indices: np.ndarray, row_count: int, values: pa.Array
) -> pa.Array:
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _build_lexeme_sequences(batch: pa.Array, normalize: Normalize) -> pa.Array:
    lexemes, row_indices, lexeme_ids, _ = _extract_occurrences(batch, normalize)
    return _group_values_by_row(row_indices, len(batch), lexemes.take(lexeme_ids))


def _build_vectors(batch: pa.Array, normalize: Normalize) -> pa.Array:
    lexemes, row_indices, lexeme_ids, positions = _extract_occurrences(batch, normalize)
    group_keys = row_indices * len(lexemes) + lexeme_ids
    order = np.argsort(group_keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
    offsets = np.append(group_starts, len(group_keys)).astype(np.int32)
    entries = pa.StructArray.from_arrays(
        [
            lexemes.take(lexeme_ids[order[group_starts]]),
            pa.ListArray.from_arrays(offsets, positions[order]),
        ],
        names=["lexeme", "positions"],
    )
    return _group_values_by_row(row_indices[order[group_starts]], len(batch), entries)
