"""Parse CSV files delivered as rows of ``file_id``, ``feed``, ``received_at`` and ``content``.

Each file is validated and parsed within its input partition, so nothing here shuffles and every
function also works on streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitmart.sources.csv_dialect import (
    RECORD_PATTERN,
    build_file_pattern,
    build_record_pattern,
    split_fields,
)
from orbitmart.sources.feeds import FEEDS, Feed

# Matches one record and its line terminator. Assumes the file's quoting has been validated.
_NEXT_RECORD_PATTERN = r'(?!\z)((?:[^"\r\n]++|"[^"]*+")*+)(?:\r?\n|\z)'


def file_status(feeds: Sequence[Feed] = FEEDS) -> Column:
    """Build a column with each file's validation status: ``ok`` or the first failed check.

    The checks, in order, are ``unknown_feed``, ``no_content``, ``bad_quoting`` and ``ragged``.
    """
    feed_name = F.col("feed")
    content = F.col("content")
    is_known_feed = F.coalesce(
        feed_name.isin([feed.name for feed in feeds]), F.lit(False)
    )
    status = F.when(~is_known_feed, "unknown_feed").when(content.isNull(), "no_content")
    for feed in feeds:
        status = status.when(_is_well_formed(feed), "ok")
    return status.when(
        content.rlike(build_file_pattern(RECORD_PATTERN)), "ragged"
    ).otherwise("bad_quoting")


def build_load_report(files: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Report each file's status, with its ``record_count`` if ok or ``first_ragged`` if ragged."""
    field_counts = ", ".join(f"'{feed.name}', {len(feed.columns)}" for feed in feeds)
    # Mask quoted text so that every remaining line break and comma is a delimiter.
    lines = r"""split(regexp_replace(content, '"[^"]*+"', 'q'), '\n')"""
    is_ragged = f"(line, place) -> place > 0 AND size(split(line, ',')) != map({field_counts})[feed]"
    return files.withColumn("status", file_status(feeds)).selectExpr(
        "file_id",
        "feed",
        "status",
        rf"""CASE WHEN status = 'ok' THEN size({lines}) - if(endswith(content, '\n'), 2L, 1L)
            END AS record_count""",
        f"""CASE WHEN status = 'ragged' THEN array_position(transform({lines}, {is_ragged}), true)
            END - 1 AS first_ragged""",
    )


def get_rejected_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's malformed files, each with its rejection ``reason``."""
    is_rejected = (F.col("feed") == feed.name) & (
        F.col("content").isNull() | ~_is_well_formed(feed)
    )
    return files.where(is_rejected).withColumn("reason", file_status([feed]))


def parse_delivered_records(
    files: DataFrame, feed: Feed, keep: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Parse a feed's well-formed files into string columns. All other files are skipped entirely.

    ``keep`` lists the columns to prepend: any column of ``files``, or ``record_number``, the
    record's 1-based position in its file, excluding the header.
    """
    records = F.regexp_extract_all("content", F.lit(_NEXT_RECORD_PATTERN), 1)
    numbered = files.where(_is_well_formed(feed)).select(
        "*", F.posexplode(records).alias("record_number", "record")
    )
    return split_fields(
        numbered.where("record_number > 0").select(*keep, "record"), feed.columns
    )


def _is_well_formed(feed: Feed) -> Column:
    file_pattern = build_file_pattern(build_record_pattern(len(feed.columns)))
    return (F.col("feed") == feed.name) & F.col("content").rlike(file_pattern)
