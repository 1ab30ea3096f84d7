"""Licence detection by digest lookup on normalised text, using only built-in Spark functions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitmart.llm.frames import digest, let, quoted_col, text_or_empty
from orbitmart.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    iter_long_license_texts,
    iter_license_texts,
)
from orbitmart.operators.joins import salted_join

# Spelling variants mapped to their canonical form, with spaces and punctuation removed.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Line prefixes to strip before matching: a copyright statement (up to "all rights reserved",
# if present) or a clause number.
_COPYRIGHT_PATTERN = r"(?:copyright\h*+(?:\(c\)|©|:|[\[<]|\d{4})|©|\(c\)\h*+\d{4})"
_LINE_PREFIX_PATTERN = rf"\A[^\p{{L}}\p{{N}}©(]*+(?:{_COPYRIGHT_PATTERN}(?s:.*?)(?=all rights reserved|\z)|\(?\d[.)]\h)"
_NON_WORD_PATTERN = r"[^a-z\p{L}\p{N}&]+"
# Check for a long licence wherever a paragraph starts with this many characters of its title.
_TITLE_PREFIX_LENGTH = 12


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue of a few thousand variants as ``license`` and ``text``."""
    return _build_catalogue(spark, iter_license_texts())


def scan_licenses(
    documents: DataFrame,
    catalogue: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_paragraphs: int = 5,
) -> DataFrame:
    """Return each document's id, its sorted ``licenses`` and the supporting ``matches``.

    Normalisation removes differences in case, spacing, punctuation, clause numbers, copyright
    statements and equivalent spellings. The full text is then looked up by digest. Licences are
    often embedded in other text, so each line and each sliding window of up to ``max_paragraphs``
    paragraphs is looked up too; the default covers the short built-in licences. A paragraph with
    the title prefix of a long built-in licence also starts a window of that licence's length.
    Matching is exact after normalisation. ``license`` is the licence with the longest match, or
    null; "All rights reserved" counts only if no licence is granted.

    ``catalogue`` has the columns ``license`` and ``text``, and defaults to ``known_licenses``.
    Null and empty texts match no licence. Rows are deduplicated by id and text.
    """
    normalized = documents.select(
        quoted_col(id_column).alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("version"),
        F.explode(F.array(_normalize_lines(text_or_empty(text_column)))).alias("lines"),
    )
    digests = _unit_digests(
        F.col("lines"), max_paragraphs, _lengths_by_title(documents.sparkSession)
    )
    units = normalized.select("id", "version", F.inline(digests))
    if catalogue is None:
        # Broadcast only the built-in catalogue, since a custom one can be arbitrarily large.
        known_digests = _catalogue_digests(known_licenses(documents.sparkSession))
        joined = units.join(F.broadcast(known_digests), "digest", "left")
    else:
        joined = salted_join(
            units, _catalogue_digests(catalogue).distinct(), ["digest"], spread_by="id"
        )
    joined = joined.where("license IS NOT NULL OR scope = 'text'")
    match = F.when(
        F.col("license").isNotNull(), F.struct("length", "license", "scope", "number")
    )
    document_matches = joined.groupBy("id", "version").agg(
        F.sort_array(F.collect_set(match), asc=False).alias("matches")
    )
    detected = F.array_distinct(F.col("matches.license"))
    granted = F.array_remove(detected, ALL_RIGHTS_RESERVED)
    licenses = F.when(F.size(granted) > 0, granted).otherwise(detected)
    return document_matches.select(
        F.col("id").alias(id_column),
        F.get(licenses, 0).alias("license"),
        F.sort_array(licenses).alias("licenses"),
        "matches",
    )


def _build_catalogue(
    spark: SparkSession, texts: Iterable[tuple[str, str]]
) -> DataFrame:
    rows_json = json.dumps(
        [{"license": license_id, "text": text} for license_id, text in texts]
    )
    catalogue = F.from_json(
        F.lit(rows_json), "array<struct<license: string, text: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(catalogue))


def _lengths_by_title(spark: SparkSession) -> Column:
    """Map the title prefixes of the long built-in licences to their normalised text lengths."""
    normalized_text = _remove_newlines(_normalize_lines(F.col("text")))
    lengths = {}
    for (text,) in (
        _build_catalogue(spark, iter_long_license_texts())
        .select(normalized_text)
        .collect()
    ):
        lengths.setdefault(text[:_TITLE_PREFIX_LENGTH], []).append(len(text))
    return F.map_from_arrays(F.lit(list(lengths)), F.lit(list(lengths.values())))


def _normalize_lines(text: Column) -> Column:
    """Reduce each line to lowercase letters and digits in canonical spelling, keeping newlines."""

    def clean_line(line: Column) -> Column:
        return F.regexp_replace(
            F.regexp_replace(line, _LINE_PREFIX_PATTERN, ""), _NON_WORD_PATTERN, ""
        )

    def normalize_spelling(lines: Column, pair: Column) -> Column:
        return F.when(
            lines.contains(pair[0]), F.replace(lines, pair[0], pair[1])
        ).otherwise(lines)

    lines = F.array_join(F.transform(F.split(F.lower(text), "\n"), clean_line), "\n")
    return F.aggregate(
        F.lit([list(pair) for pair in EQUIVALENT_SPELLINGS.items()]),
        lines,
        normalize_spelling,
    )


def _remove_newlines(lines: Column) -> Column:
    return F.array_join(F.split(lines, "\n"), "")


def _unit_digests(
    lines: Column, max_paragraphs: int, lengths_by_title: Column
) -> Column:
    """Return digests of the full text, each paragraph window and each line.

    Units are numbered from 1 within each scope. A window takes the number of its first paragraph.
    """

    def hash_unit(scope: str, text: Column, index: Column) -> Column:
        number = (index + 1).alias("number")
        return F.struct(
            F.lit(scope).alias("scope"), number, digest(text).alias("digest")
        )

    def hash_windows(paragraphs: Column) -> Column:
        def hash_windows_at(paragraph: Column, index: Column) -> Column:
            def hash_short_window(width: Column) -> Column:
                text = F.array_join(F.slice(paragraphs, index + 1, width), "")
                return hash_unit("paragraph", text, index)

            def hash_long_window(length: Column) -> Column:
                # Paragraphs are non-empty, so N paragraphs always cover at least N characters.
                text = F.array_join(F.slice(paragraphs, index + 1, length), "")
                return hash_unit("paragraph", F.left(text, length), index)

            max_width = F.least(F.lit(max_paragraphs), F.size(paragraphs) - index)
            short_windows = F.transform(
                F.sequence(F.lit(1), max_width), hash_short_window
            )
            lengths = F.try_element_at(
                lengths_by_title, F.substring(paragraph, 1, _TITLE_PREFIX_LENGTH)
            )
            return F.concat(
                short_windows,
                F.transform(F.coalesce(lengths, F.array()), hash_long_window),
            )

        return F.flatten(F.transform(paragraphs, hash_windows_at))

    paragraphs = F.split(F.btrim(lines, F.lit("\n")), "\n\n+")
    paragraphs = F.when(lines.contains("\n\n"), paragraphs).otherwise(F.array())
    return F.concat(
        F.array(hash_unit("text", _remove_newlines(lines), F.lit(0))),
        let(F.transform(paragraphs, _remove_newlines), hash_windows),
        F.transform(
            F.split(lines, "\n"), lambda line, index: hash_unit("line", line, index)
        ),
    )


def _catalogue_digests(catalogue: DataFrame) -> DataFrame:
    normalized_text = _remove_newlines(_normalize_lines(F.col("text")))
    normalized = catalogue.select(
        "license", F.explode(F.array(normalized_text)).alias("wording")
    )
    return normalized.where("wording != '' AND license IS NOT NULL").select(
        digest(F.col("wording")).alias("digest"),
        "license",
        F.length("wording").alias("length"),
    )
