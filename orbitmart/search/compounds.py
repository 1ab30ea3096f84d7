"""A tokenizer that preserves hyphenated words, decimals, emails, URLs and paths as whole tokens."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orbitmart.functions.text import WORD_PATTERN, tokens

# Name lengths are capped at the limits set by their standards, so matching runs in linear time.
_HOST = r"(?:[a-z0-9][a-z0-9-]{0,62}+\.){1,16}[a-z]{2,63}+(?![\p{L}\p{N}])"
_PATH = r"(?:/[\p{L}\p{N}_~%+=&?#-]++(?:\.[\p{L}\p{N}_~%+=&?#-]++)*+)++"
_EMAIL = rf"[a-z0-9][a-z0-9._+-]{{0,63}}+@{_HOST}"
_URL = rf"(?:[a-z]{{2,16}}+://)?{_HOST}(?::\d++)?(?:{_PATH})?"
_FILE_PATH = rf"(?:{WORD_PATTERN})?{_PATH}"
_DECIMAL = r"\d++(?:(?:\.\d++)++(?:e[+-]?\d++)?|e[+-]\d++)"
_HYPHENATED = rf"{WORD_PATTERN}(?:-{WORD_PATTERN}(?!\.\d))++"
_TOKEN = "|".join([_EMAIL, _URL, _DECIMAL, _FILE_PATH, _HYPHENATED, WORD_PATTERN])


def tokenize_with_compounds(text: Column | str) -> Column:
    """Split text into lowercase tokens, preserving compound tokens.

    ``desk@ops.example``, ``3.75``, ``4.1e-13`` and ``logs/run.txt`` are one token each. ``fly-by``
    is followed by ``fly`` and ``by``. ``https://plans.example/notes`` is emitted without its
    scheme, followed by ``plans.example`` and ``/notes``. Each part has its own position.
    """
    return F.flatten(F.transform(tokens(text, _TOKEN), _expand_compound_token))


def _expand_compound_token(token: Column) -> Column:
    address = F.substring_index(token, "://", -1)
    host = F.substring_index(address, "/", 1)
    path = F.regexp_extract(address, "/.*", 0)
    address_parts = F.array_remove(F.array_distinct(F.array(address, host, path)), "")
    return (
        F.when(token.rlike(rf"\A{WORD_PATTERN}\z"), F.array(token))
        .when(token.rlike(rf"\A{_DECIMAL}\z"), F.array(token))
        .when(
            token.rlike(rf"\A{_HYPHENATED}\z"),
            F.concat(F.array(token), F.split(token, "-")),
        )
        .when(token.rlike(rf"\A{_URL}\z"), address_parts)
        .otherwise(F.array(token))
    )
