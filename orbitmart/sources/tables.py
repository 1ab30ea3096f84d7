"""Read input tables stored at ``<folder>/<name>.parquet``, as either a single file or a folder."""

from pyspark.sql import DataFrame, SparkSession

from orbitmart.session import configure
from orbitmart.sources.feeds import FEEDS

_DIMENSION_SCHEMA = "id bigint, description string"

SCHEMAS = {
    **{feed.name: feed.schema for feed in FEEDS},
    "feed_files": (
        "file_id bigint, feed string, file_name string, received_at timestamp, content string"
    ),
    "stored_events": (
        "id bigint, time_stamp timestamp, title string, description string, event_type_id bigint,"
        " spass_type_id bigint, target_id bigint, team_id bigint, request_id bigint"
    ),
    "stored_event_types": _DIMENSION_SCHEMA,
    "stored_spass_types": _DIMENSION_SCHEMA,
    "stored_targets": _DIMENSION_SCHEMA,
    "stored_teams": _DIMENSION_SCHEMA,
    "stored_requests": _DIMENSION_SCHEMA,
    "saved_searches": "search_id bigint, terms string, match_mode string",
    "stop_words": "word string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, without schema inference."""
    return configure(spark).read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read an input table as a file stream, with about ``batch_bytes`` per micro-batch."""
    # The file source treats a plain path as a folder; a glob can also match a single file.
    glob_pattern = table_path(folder, "{" + name + "}")
    reader = configure(spark).readStream.schema(SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(glob_pattern)
