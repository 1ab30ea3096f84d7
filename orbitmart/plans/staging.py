"""Load the feeds into string-typed staging tables and track the delivered files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitmart.operators.rows import drop_header_and_blank_rows
from orbitmart.plans.quarantine import (
    quarantine_rows,
    get_quarantine_table_name,
    replace_with_quarantine,
)
from orbitmart.session import run_concurrently
from orbitmart.sources.csv_files import read_csv
from orbitmart.sources.deliveries import (
    parse_delivered_records,
    file_status,
    get_rejected_files,
)
from orbitmart.sources.feeds import FEEDS, TELEMETRY, Feed
from orbitmart.sources.warehouse import Load

RECEIVED_FILES_TABLE = "received_files"


def stage_rows(load: Load, df: DataFrame, feed: Feed) -> DataFrame:
    """Overwrite a feed's staging table, dropping repeated headers and blank rows from telemetry."""
    return load.replace(feed.staging_table, _clean_feed_rows(df, feed))


def stage_csv(load: Load, path: str, feed: Feed) -> DataFrame:
    """Overwrite a feed's staging table with the CSV files at ``path``. Fail on a malformed file."""
    return stage_rows(load, read_csv(load.spark, path, feed), feed)


def stage_deliveries(
    load: Load, files: DataFrame, feed: Feed, strict: bool = False
) -> DataFrame:
    """Overwrite a feed's staging table with its delivered files, each loaded or quarantined in full."""
    records = parse_delivered_records(files, feed)
    rejected = get_rejected_files(files, feed)
    return replace_with_quarantine(load, feed.staging_table, records, rejected, strict)


def receive_files(load: Load, files: DataFrame, purge: bool = False) -> None:
    """Append each well-formed file's records to its feed's staging table, with lineage columns.

    Every file is logged with its status, and rejected files are quarantined in full. If ``purge``
    is set, telemetry is cleaned as in ``stage_rows``.
    """

    def stage_feed(feed: Feed) -> None:
        records = parse_delivered_records(files, feed, keep=["file_id", "received_at"])
        records = _clean_feed_rows(records, feed) if purge else records
        load.append(feed.staging_table, records, add_columns=True)

    files_with_status = files.withColumn("status", file_status())
    rejected = files_with_status.where("status != 'ok'").withColumnRenamed(
        "status", "reason"
    )
    run_concurrently(
        load.spark,
        *(partial(stage_feed, feed) for feed in FEEDS),
        lambda: load.append(RECEIVED_FILES_TABLE, files_with_status.drop("content")),
        lambda: quarantine_rows(load, RECEIVED_FILES_TABLE, rejected),
    )


def get_file_log_name(table: str) -> str:
    """Return the name of the log table that records each ``file_id`` applied to ``table``."""
    return f"{table}_files"


def filter_unlogged_files(load: Load, log_table: str, files: DataFrame) -> DataFrame:
    """Return the files that are not yet recorded in ``log_table``."""
    return (
        files.join(load.read(log_table), "file_id", "left_anti")
        if log_table in load
        else files
    )


def claim_unapplied_files(
    load: Load, table: str, files: DataFrame, feed: Feed
) -> DataFrame:
    """Log and return the feed's files that have not yet been applied to ``table``.

    They count as applied once the load is published.
    """
    new_files = filter_unlogged_files(
        load, get_file_log_name(table), files.where(F.col("feed") == feed.name)
    )
    load.append(get_file_log_name(table), new_files.select("file_id"))
    return new_files


def drop_table_and_load_state(load: Load, table: str) -> None:
    """Drop a table, its file log and their quarantine tables before a rebuild."""
    log_table = get_file_log_name(table)
    load.drop(
        table,
        get_quarantine_table_name(table),
        log_table,
        get_quarantine_table_name(log_table),
    )


def _clean_feed_rows(df: DataFrame, feed: Feed) -> DataFrame:
    return drop_header_and_blank_rows(df, "sclk") if feed == TELEMETRY else df
