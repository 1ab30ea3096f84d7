"""Expose warehouse tables to Spark SQL under names such as ``import.inms`` and ``cda.impacts``."""

import os
import threading
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orbitmart.functions.text import sql_text
from orbitmart.operators.rows import union_with_source
from orbitmart.plans.impacts import IMPACT_COLUMNS, IMPACTS_TABLE
from orbitmart.session import run_concurrently, new_scratch_path
from orbitmart.sources.feeds import FEEDS
from orbitmart.sources.warehouse import Snapshot

SCHEMAS = ("import", "cda")
QUALIFIED_NAMES = {feed.staging_table: f"import.{feed.name}" for feed in FEEDS}
QUALIFIED_NAMES[IMPACTS_TABLE] = "cda.impacts"

# Columns visible in SQL. The remaining columns of these tables are internal to the jobs.
_EXPOSED_COLUMNS = {feed.staging_table: list(feed.columns) for feed in FEEDS}
_EXPOSED_COLUMNS[IMPACTS_TABLE] = IMPACT_COLUMNS
_PUBLISH_LOCK = threading.Lock()


def get_sql_name(table: str) -> str:
    return QUALIFIED_NAMES.get(table, table)


def publish_to_sql(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Register each table under the name from ``get_sql_name`` and return the registered tables.

    The staging and impacts tables become external tables in the session catalog, replacing
    everything in their two schemas. The others become temporary views. No data is copied, so any
    later session can publish a stored warehouse immediately.
    """
    spark = snapshot.spark

    def register_table(table: str) -> DataFrame:
        df = snapshot.read(table)
        if table in QUALIFIED_NAMES:
            location = _build_path_glob(
                snapshot.folders(table) or [new_scratch_path(spark, "empty")]
            )
            schema = StructType(
                [df.schema[column] for column in _EXPOSED_COLUMNS[table]]
            )
            spark.catalog.createTable(get_sql_name(table), location, "parquet", schema)
        else:
            df.createOrReplaceTempView(table)
        return spark.table(get_sql_name(table))

    with _PUBLISH_LOCK:
        for schema in SCHEMAS:
            _clear_schema(spark, schema)
        tables = snapshot.names()
        return dict(
            zip(
                tables,
                run_concurrently(
                    spark, *(partial(register_table, name) for name in tables)
                ),
            )
        )


def count_rows_and_nulls(relations: dict[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` and ``null_count`` per ``relation`` and ``column_name``."""

    def profile_columns(df: DataFrame) -> DataFrame:
        non_null_counts_sql = ", ".join(
            f"'{column}', count(`{column}`)" for column in df.columns
        )
        return (
            df.selectExpr(
                "count(*) AS row_count", f"map({non_null_counts_sql}) AS filled"
            )
            .select(F.explode("filled").alias("column_name", "filled"), "row_count")
            .selectExpr("column_name", "row_count", "row_count - filled AS null_count")
        )

    return union_with_source(
        {name: profile_columns(df) for name, df in relations.items()}, "relation"
    )


def _clear_schema(spark: SparkSession, schema: str) -> None:
    """Drop a schema's external tables and views, or create the schema if it does not exist.

    Raises ``ValueError`` if it contains managed tables, since dropping them would delete data files.
    """
    if not spark.catalog.databaseExists(schema):
        spark.sql(
            f"CREATE SCHEMA {schema} LOCATION {sql_text(new_scratch_path(spark, schema))}"
        )
        return
    tables = spark.sql(f"SHOW TABLES IN {schema}").collect()
    names = [f"{schema}.`{row.tableName}`" for row in tables if not row.isTemporary]
    table_types = {name: spark.catalog.getTable(name).tableType for name in names}
    if managed := [
        name for name, table_type in table_types.items() if table_type == "MANAGED"
    ]:
        raise ValueError(
            f"Drop or move {', '.join(managed)} first: that would delete data."
        )
    for name, table_type in table_types.items():
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def _build_path_glob(paths: list[str]) -> str:
    """Return a single glob pattern that matches all the given directories."""
    if len(paths) == 1:
        return paths[0]
    parent = os.path.commonprefix(paths).rpartition("/")[0] + "/"
    return parent + "{" + ",".join(path.removeprefix(parent) for path in paths) + "}"
