"""String helpers for labels, SQL literals, hashing and tokenization."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of Unicode letters and numbers.
WORD_PATTERN = r"[\p{L}\p{N}]++"


def concat_skip_nulls(*parts: Column | str) -> Column:
    """Concatenate strings, skipping nulls instead of propagating them as ``concat`` does."""
    return F.concat_ws("", *parts)


def sequence_label(prefix: str, key_column: str) -> Column:
    """Build zero-based labels such as ``E-0``, ``E-1`` from a one-based key."""
    return F.concat(F.lit(prefix), (F.col(key_column) - 1).cast("string"))


def normalize_label(label: Column | str) -> Column:
    """Trim and lowercase a label so it matches across feeds that format it differently."""
    return F.lower(F.trim(label))


def sql_text(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_one_of(column: str, values: Iterable[str]) -> Column:
    """Like ``isin`` for a long list of strings, but with one JVM call instead of one per value."""
    literals = ", ".join(map(sql_text, sorted(values)))
    return F.expr(f"{column} IN ({literals})" if literals else "false")


def digest(*columns: Column | str) -> Column:
    """Compute a null-safe SHA-256 of string columns, to shuffle in place of long texts."""
    return F.unhex(F.sha2(F.to_json(F.array(*columns)), 256))


def tokens(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Lowercase a text and extract all of its tokens, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)
