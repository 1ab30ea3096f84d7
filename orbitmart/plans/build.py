"""End-to-end warehouse jobs: a full build from the three feeds and incremental file loads."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitmart.operators.rows import union_with_source
from orbitmart.plans import flybys, impacts, staging, star, telemetry, timeline
from orbitmart.plans.sql_names import publish_to_sql
from orbitmart.search.analysis import Analyzer
from orbitmart.session import checkpoint, run_concurrently, with_aggregate_pushdown
from orbitmart.sources.deliveries import parse_delivered_records
from orbitmart.sources.feeds import DUST, PLAN, TELEMETRY, Feed
from orbitmart.sources.warehouse import Load, Snapshot, Warehouse

PLAN_RELATIONS = (PLAN.staging_table, *star.DIMENSION_TABLES, star.EVENTS_TABLE)


def build_warehouse(
    warehouse: Warehouse,
    plan_csv: str,
    telemetry_csv: str,
    dust_csv: str,
    analyzer: Analyzer,
    plan_target: str = timeline.TARGET,
    telemetry_target: str = telemetry.TARGET,
    strict: bool = False,
) -> DataFrame:
    """Build the 13 relations and the search index, and return each relation's row count.

    The feeds are processed concurrently and published atomically, replacing any previous build,
    and the relations are registered for SQL queries in the session. A malformed file aborts the
    whole load, as does a rejected row with ``strict``. The feeds spell the target differently, so
    each has its own parameter.
    """
    paths = {PLAN: plan_csv, TELEMETRY: telemetry_csv, DUST: dust_csv}

    def stage_feed(load: Load, feed: Feed) -> DataFrame:
        return staging.stage_csv(load, paths[feed], feed)

    return _build(
        warehouse, stage_feed, analyzer, plan_target, telemetry_target, strict
    )


def build_from_rows(
    warehouse: Warehouse,
    feeds: Mapping[Feed, DataFrame],
    analyzer: Analyzer,
    plan_target: str = timeline.TARGET,
    telemetry_target: str = telemetry.TARGET,
    strict: bool = False,
) -> DataFrame:
    """Run the same build as ``build_warehouse`` on feeds already read as string columns."""

    def stage_feed(load: Load, feed: Feed) -> DataFrame:
        return staging.stage_rows(load, feeds[feed], feed)

    return _build(
        warehouse, stage_feed, analyzer, plan_target, telemetry_target, strict
    )


def refresh_warehouse(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Incrementally refresh a built warehouse from delivered files and report per ``relation``.

    All feeds are published atomically. Each file is applied exactly once, so files may be
    redelivered, batched or out of order. Previously assigned IDs are preserved. The report has
    ``rows_before``, ``rows_after``, the number of existing impacts or flybys that changed as
    ``rows_replaced``, and the sum of the altitudes or particle masses as ``control_total``.
    """
    with warehouse.load() as load:
        before = warehouse.snapshot()
        counts_before = get_row_counts(before, list_relations(before))
        unstaged_files = staging.filter_unlogged_files(
            load, staging.RECEIVED_FILES_TABLE, files
        )

        def refresh_plan() -> None:
            new_files = staging.claim_unapplied_files(
                load, star.EVENTS_TABLE, files, PLAN
            )
            # Checkpoint the records: parsing is expensive and both dimensions and events read them.
            new_events = star.extend_star(
                load, checkpoint(parse_delivered_records(new_files, PLAN))
            )
            timeline.extend_timelines(load, new_events)

        run_concurrently(
            load.spark,
            lambda: staging.receive_files(load, unstaged_files, purge=True),
            refresh_plan,
            lambda: flybys.refresh_flybys(load, files),
            lambda: impacts.apply_corrections(load, files),
        )
    publish_to_sql(load)
    return _build_refresh_report(before, load, counts_before)


def rebuild_plan_layers(
    warehouse: Warehouse, plan: DataFrame, strict: bool = False
) -> DataFrame:
    """Atomically replace the plan's staging table and star schema, and return their row counts."""
    with warehouse.load() as load:
        star.store_star(load, staging.stage_rows(load, plan, PLAN), strict)
    return get_row_counts(load, PLAN_RELATIONS)


def list_relations(snapshot: Snapshot) -> list[str]:
    """List a build's output tables, excluding quarantine tables, logs and indexes."""
    telemetry_tables = [TELEMETRY.staging_table, telemetry.SERIES_TABLE, flybys.FLYBYS]
    dust_tables = [DUST.staging_table, impacts.IMPACTS_TABLE]
    return [
        *PLAN_RELATIONS,
        *timeline.list_timelines(snapshot),
        *telemetry_tables,
        *dust_tables,
    ]


def get_row_counts(snapshot: Snapshot, tables: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each ``relation``, read from its Parquet footers."""
    # recursiveFileLookup disables partition discovery from directory names.
    reader = with_aggregate_pushdown(snapshot.spark).read.option(
        "recursiveFileLookup", True
    )

    def count_rows(table: str) -> DataFrame:
        df = reader.schema(snapshot.read(table).schema).parquet(
            *snapshot.folders(table)
        )
        # The pushed-down count is null for an empty table, though Spark treats it as non-nullable.
        return df.selectExpr("nvl(nullif(count(*), 0), 0) AS row_count")

    # A union inherits the session of its first DataFrame, which must be the caller's session.
    empty_df = snapshot.spark.sql("SELECT '' AS relation, 0L AS row_count LIMIT 0")
    return empty_df.union(
        union_with_source({table: count_rows(table) for table in tables}, "relation")
    )


def _build(
    warehouse: Warehouse,
    stage_feed: Callable[[Load, Feed], DataFrame],
    analyzer: Analyzer,
    plan_target: str,
    telemetry_target: str,
    strict: bool,
) -> DataFrame:
    with warehouse.load() as load:

        def build_plan() -> None:
            star.store_star(load, stage_feed(load, PLAN), strict)
            timeline.store_timeline(load, analyzer, plan_target)

        def build_telemetry() -> None:
            series = telemetry.store_series(
                load, stage_feed(load, TELEMETRY), telemetry_target, strict
            )
            flybys.store_flybys(load, series)

        def build_dust() -> None:
            impacts.store_impacts(load, stage_feed(load, DUST), strict)

        staging.drop_table_and_load_state(load, staging.RECEIVED_FILES_TABLE)
        run_concurrently(warehouse.spark, build_plan, build_telemetry, build_dust)
    publish_to_sql(load)
    return get_row_counts(load, list_relations(load))


def _build_refresh_report(
    before: Snapshot, after: Snapshot, counts_before: DataFrame
) -> DataFrame:
    # Each file is applied exactly once, so its impacts are either all old or all new.
    impact_version = F.when(
        F.col("record_number").isNotNull(), F.struct("received_at", "file_id")
    )
    corrected_impacts = before.read(impacts.IMPACTS_TABLE).where(
        "record_number IS NOT NULL"
    )
    flyby_version = F.struct(*flybys.WEEK_KEYS, "altitude", "time_stamp")
    old_flybys = before.read(flybys.FLYBYS)
    new_flybys = after.read(flybys.FLYBYS)
    series = after.read(telemetry.SERIES_TABLE)
    new_impacts = after.read(impacts.IMPACTS_TABLE)
    metrics_by_table = {
        impacts.IMPACTS_TABLE: _compute_metrics_by_version(
            corrected_impacts, new_impacts, impact_version, "particle_mass"
        ),
        flybys.FLYBYS: _compute_metrics_by_version(
            old_flybys, new_flybys, flyby_version, "altitude"
        ),
        telemetry.SERIES_TABLE: series.selectExpr(
            "1L AS rows_after", "NULL AS rows_kept", "altitude AS total"
        ),
    }
    other_tables = [
        table for table in list_relations(after) if table not in metrics_by_table
    ]
    counts_after = get_row_counts(after, other_tables)
    return (
        union_with_source(metrics_by_table, "relation")
        .unionByName(
            counts_before.toDF("relation", "rows_before"), allowMissingColumns=True
        )
        .unionByName(
            counts_after.toDF("relation", "rows_after"), allowMissingColumns=True
        )
        .groupBy("relation")
        .agg(
            F.expr("nvl(sum(rows_before), 0) AS rows_before"),
            F.expr("nvl(sum(rows_after), 0) AS rows_after"),
            F.expr("nvl(sum(rows_before) - sum(rows_kept), 0) AS rows_replaced"),
            F.expr("CAST(sum(total) AS decimal(38,3)) AS control_total"),
        )
    )


def _compute_metrics_by_version(
    old_df: DataFrame, new_df: DataFrame, version: Column, measure: str
) -> DataFrame:
    """Compute ``rows_after``, unchanged ``rows_kept`` and ``total`` per version in a single scan.

    A row with a null version has never changed. It counts as kept and need not be in ``old_df``.
    """
    old_versions = old_df.select(version.alias("version"), F.lit(None).alias(measure))
    combined = union_with_source(
        {"old": old_versions, "new": new_df.select(version.alias("version"), measure)},
        "side",
    )
    return (
        combined.groupBy("version")
        .agg(
            F.expr("count_if(side = 'old') AS old"),
            F.expr("count_if(side = 'new') AS new"),
            F.sum(measure).alias("total"),
        )
        .selectExpr(
            "new AS rows_after",
            "if(version IS NULL, new, least(old, new)) AS rows_kept",
            "total",
        )
    )
