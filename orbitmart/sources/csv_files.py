"""Read and write feeds as CSV files with one header line each.

Files are always read in splits. Spark's ``multiLine`` mode reads each file in a single task, so
files with quoted line breaks are read as lines and only the multiline records are reassembled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbitmart.operators.checks import IntegrityError, assert_no_violations
from orbitmart.operators.joins import join_lookup
from orbitmart.session import checkpoint, configure, materialize
from orbitmart.sources.csv_dialect import (
    RECORD_PATTERN,
    build_record_pattern,
    split_fields,
)
from orbitmart.sources.feeds import Feed

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|bz2|zstd?|lz4|snappy|deflate)$"


def write_csv(df: DataFrame, path: str) -> None:
    """Write string columns to a new folder as CSV that round-trips through ``read_csv``."""
    df.write.options(**_CSV_OPTIONS).csv(path, lineSep="\n")


def read_csv(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read the CSV files at ``path`` as strings, mapping fields to the feed's columns by position.

    Raises ``IntegrityError`` if any file has invalid quoting or a record with the wrong number of
    fields.
    """
    configure(spark)
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_size",
        "_metadata.file_block_start AS block",
        "value AS line",
        "monotonically_increasing_id() AS place",
        """if(contains(value, '"'), regexp_count(value, '"') % 2, 0) AS odd""",
    )
    blocks = materialize(_summarize_blocks(lines, feed))
    summary_exprs = ["min_by(fault || ' in ' || file, if(fault IS NULL, NULL, file))"]
    summary_exprs += ["bool_or(regular)", "bool_or(NOT regular)"]
    error, has_regular, has_irregular = blocks.selectExpr(summary_exprs).first()
    if error:
        raise IntegrityError(f"malformed {feed.name} CSV: {error}")

    # Use a null marker that cannot occur in a line to distinguish "" from an unquoted empty field.
    csv_df = (
        spark.read.schema(feed.schema).options(**_CSV_OPTIONS, nullValue="\n").csv(path)
    )
    if not has_irregular:
        return csv_df
    irregular_blocks = blocks.where("NOT regular").select("file", "block", "carry")
    annotated = _annotate_lines(
        lines.drop("file_size").join(irregular_blocks, ["file", "block"])
    )
    reassembled = split_fields(
        _extract_validated_records(annotated, feed).drop("file"), feed.columns
    )
    if not has_regular:
        return reassembled
    irregular_files = irregular_blocks.where("block = 0").selectExpr(
        "file AS _file", "true AS _taken"
    )
    flagged = join_lookup(
        csv_df.selectExpr("*", "_metadata.file_path AS _file"),
        irregular_files,
        ["_file"],
    )
    return (
        flagged.where("_taken IS NULL").select(*feed.columns).unionByName(reassembled)
    )


def _build_line_pattern(record_pattern: str) -> str:
    return rf"\A{record_pattern}\r?\z"


def _summarize_blocks(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per file block, with its ``carry`` and the file's validation result.

    ``carry`` counts the lines in earlier blocks that have an odd number of quotes. A file is
    ``regular`` if every line is one complete record, as Spark's built-in reader requires. ``fault``
    reports a file-level error that cannot be detected from a single line.
    """
    is_record = (
        f"line RLIKE r'{_build_line_pattern(build_record_pattern(len(feed.columns)))}'"
    )
    blocks = lines.groupBy("file", "file_size", "block").agg(
        F.expr(
            rf"every({is_record} AND NOT contains(btrim(line, '\r'), '\r')) AS regular"
        ),
        F.expr("sum(octet_length(line) + 1) AS bytes"),
        F.expr(r"max_by(endswith(line, '\r'), place) AS ends_in_cr"),
        F.expr("sum(odd) AS odd"),
    )
    file_window = "OVER (PARTITION BY file)"
    # The reader strips LFs, so infer a missing final LF from the size of an uncompressed file.
    error_sql = f"""CASE
        WHEN sum(odd) {file_window} % 2 = 1 THEN 'unclosed quote'
        WHEN max_by(ends_in_cr, block) {file_window} AND sum(bytes) {file_window} = file_size + 1
            AND NOT file RLIKE r'{_COMPRESSED_SUFFIX_PATTERN}' THEN 'lone CR at the end' END"""
    return blocks.selectExpr(
        "file",
        "block",
        "sum(odd) OVER (PARTITION BY file ORDER BY block) - odd AS carry",
        f"every(regular) {file_window} AS regular",
        f"{error_sql} AS fault",
    )


def _annotate_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_header`` and ``odd_before`` to each line.

    ``odd_before`` counts the preceding lines in the file that have an odd number of quotes. Each
    such line opens or closes a multiline field, so the count identifies which multiline record,
    if any, a line belongs to.
    """
    block_window = Window.partitionBy("file", "block").orderBy("place")
    annotations = {
        "odd_before": F.col("carry") + F.sum("odd").over(block_window) - F.col("odd"),
        "is_header": (F.col("block") == 0) & (F.row_number().over(block_window) == 1),
    }
    return checkpoint(lines.withColumns(annotations))


def _extract_validated_records(annotated_lines: DataFrame, feed: Feed) -> DataFrame:
    """Extract records from annotated lines, raising on invalid quoting or a wrong field count.

    Line-level errors are found in one pass. Multiline records are reassembled once, and
    single-line records are not shuffled again.
    """
    line_pattern = _build_line_pattern(build_record_pattern(len(feed.columns)))
    is_single_line = F.expr("odd = 0 AND odd_before % 2 = 0")
    is_valid = F.when(is_single_line, F.col("line").rlike(line_pattern)).otherwise(
        _has_valid_quoting()
    )
    invalid_lines = checkpoint(annotated_lines.where(~is_valid))
    _validate_quoting(invalid_lines, feed)
    multiline = checkpoint(
        _merge_multiline_records(annotated_lines.where(~is_single_line))
    )
    ragged = (
        _lines_to_records(invalid_lines)
        .unionByName(multiline)
        .where(~F.col("record").rlike(line_pattern))
    )
    assert_no_violations({f"ragged {feed.name} CSV": ragged})
    return _lines_to_records(annotated_lines.where(is_single_line)).unionByName(
        multiline
    )


def _has_valid_quoting() -> Column:
    balanced_line = (
        """repeat('"', odd_before % 2) || line || repeat('"', (odd_before + odd) % 2)"""
    )
    return F.expr(balanced_line).rlike(_build_line_pattern(RECORD_PATTERN))


def _validate_quoting(annotated_lines: DataFrame, feed: Feed) -> None:
    """Validate each line before a stray quote can merge the rest of a file into one record."""
    invalid_lines = annotated_lines.where(~_has_valid_quoting()).select("file", "line")
    assert_no_violations({f"bad quoting in {feed.name} CSV": invalid_lines})


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records from their individual lines."""
    concat_sql = (
        r"array_join(sort_array(collect_list(struct(block, place, line))).line, '\n')"
    )
    merged = lines.groupBy("file", F.expr("odd_before div 2")).agg(
        F.expr(concat_sql).alias("line"), F.bool_or("is_header").alias("is_header")
    )
    return _lines_to_records(merged)


def _lines_to_records(lines: DataFrame) -> DataFrame:
    """Return ``file`` and ``record`` for each non-header line, with trailing CRs removed."""
    records = lines.where("NOT is_header")
    return records.selectExpr("file", r"trim(TRAILING '\r' FROM line) AS record")
