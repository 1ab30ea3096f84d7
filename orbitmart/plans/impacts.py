"""Jobs for the dust analyzer feed: build the impacts table, apply corrections, compute statistics."""

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from orbitmart.functions.times import MINUTE
from orbitmart.models.clustering import k_means
from orbitmart.models.regression import fit_linear, linear_prediction
from orbitmart.operators.checks import find_key_violations, assert_no_violations
from orbitmart.operators.conversion import Field, Requirement, get_valid_rows, convert
from orbitmart.operators.extremes import top_with_ties
from orbitmart.operators.joins import join_lookup
from orbitmart.operators.numbering import add_row_numbers
from orbitmart.operators.rows import union_all, add_null_columns
from orbitmart.operators.sequences import join_as_of
from orbitmart.operators.statistics import aggregate_with_exact_median
from orbitmart.plans.quarantine import quarantine_rows, store_with_quarantine
from orbitmart.plans.staging import (
    drop_table_and_load_state,
    get_file_log_name,
    claim_unapplied_files,
)
from orbitmart.plans.telemetry import parse_samples
from orbitmart.session import run_concurrently, materialize
from orbitmart.sources.deliveries import parse_delivered_records, get_rejected_files
from orbitmart.sources.feeds import DUST
from orbitmart.sources.warehouse import Load, MissingTableError

IMPACTS_TABLE = "impacts"
KEYS_PER_PARTITION = 1 << 25
MASS_CALIBRATION_TABLE = "mass_calibration"

# The instrument's null marker for a missing impact class. The trailing space is significant.
COUNTER_NULL_MARKERS = ("** ",)

ID = Field("id", "bigint", "event_id")
TIME = Field("time_stamp", "timestamp_ntz", "impact_event_time")
COUNTER = Field("counter", "int", "counter_number", markers=COUNTER_NULL_MARKERS)
PLANET_DISTANCE = Field(
    "saturn_distance_rads", "decimal(8,2)", "spacecraft_saturn_distance"
)

# Schema of the impacts table: column names, types and source columns in the feed.
IMPACT_FIELDS = (
    ID,
    TIME,
    Field("impact_date", "date", "impact_event_time"),
    COUNTER,
    Field("counter_number", "int", "counter_number", markers=COUNTER_NULL_MARKERS),
    Field("sun_distance_au", "decimal(6,4)", "spacecraft_sun_distance"),
    PLANET_DISTANCE,
    Field("x_velocity", "decimal(6,2)", "spacecraft_x_velocity"),
    Field("y_velocity", "decimal(6,2)", "spacecraft_y_velocity"),
    Field("z_velocity", "decimal(6,2)", "spacecraft_z_velocity"),
    Field("particle_charge", "decimal(4,1)", "particle_charge"),
    Field("particle_mass", "decimal(4,1)", "particle_mass"),
)
IMPACT_COLUMNS = ["impact_key", *(field.name for field in IMPACT_FIELDS)]

# Version columns identifying a corrected impact's source record. The highest version is kept.
VERSION_COLUMN_TYPES = {
    "received_at": "timestamp",
    "file_id": "bigint",
    "record_number": "int",
}

SIGNALS = ("qp", "qi", "qt", "qc")
LOG_SIGNALS = [f"log_{signal}" for signal in SIGNALS]
_INSTANT = Field("instant", "timestamp", TIME.source)
_UNROUNDED_MASS = Field("mass", "double", "particle_mass", Requirement.NOTHING)


def get_timestamped_impacts(
    dust: DataFrame, *fields: Field, keep: Sequence[str] = ()
) -> DataFrame:
    """Return impacts with a valid ``time_stamp``. Other columns are validated only if in ``fields``."""
    return get_valid_rows(dust, [replace(TIME, need=Requirement.VALUE), *fields], keep)


def store_impacts(
    load: Load,
    dust: DataFrame,
    strict: bool = False,
    fields: Sequence[Field] = IMPACT_FIELDS,
    keys_per_partition: int = KEYS_PER_PARTITION,
) -> DataFrame:
    """Overwrite the impacts table with the typed feed, adding a chronological surrogate key.

    The source impact ID has duplicates and gaps, so it remains a non-key column. The table is
    range-partitioned on ``impact_key``, which preserves time order and keeps partitions balanced.
    """
    valid, rejected = convert(dust, [_INSTANT, *fields])

    def write_table() -> DataFrame:
        keyed = add_row_numbers(valid, order=valid.columns, name="impact_key").drop(
            "instant"
        )
        impacts = add_null_columns(keyed, VERSION_COLUMN_TYPES)
        return _append_with_key_check(load, impacts, keys_per_partition).select(
            keyed.columns
        )

    drop_table_and_load_state(load, IMPACTS_TABLE)
    return store_with_quarantine(load, IMPACTS_TABLE, write_table, rejected, strict)


def apply_corrections(
    load: Load, files: DataFrame, fields: Sequence[Field] = IMPACT_FIELDS
) -> DataFrame:
    """Upsert delivered dust records into the impacts table by impact ID, and return the table.

    The latest record for an ID replaces all rows with that ID and reuses their smallest key. New
    IDs get keys above all previously assigned ones. Each row stores its source version, so
    duplicate and out-of-order files are safe. Only partitions with replaced rows are rewritten.
    """
    if IMPACTS_TABLE not in load:
        raise MissingTableError("There are no stored impacts to correct.")
    files = claim_unapplied_files(load, IMPACTS_TABLE, files, DUST)
    upsert_fields = [
        replace(field, need=Requirement.VALUE) if field.name == ID.name else field
        for field in fields
    ]
    records = parse_delivered_records(files, DUST, keep=list(VERSION_COLUMN_TYPES))
    valid, rejected = convert(
        records, [_INSTANT, *upsert_fields], keep=list(VERSION_COLUMN_TYPES)
    )
    run_concurrently(
        load.spark,
        lambda: _upsert(load, valid),
        lambda: quarantine_rows(load, IMPACTS_TABLE, rejected),
        lambda: quarantine_rows(
            load, get_file_log_name(IMPACTS_TABLE), get_rejected_files(files, DUST)
        ),
    )
    return load.read(IMPACTS_TABLE).select(*IMPACT_COLUMNS, "file_id")


def join_latest_altitudes(
    dust: DataFrame, telemetry: DataFrame, tolerance: int = MINUTE
) -> DataFrame:
    """As-of join each impact to the latest telemetry sample of any target within ``tolerance``.

    Ties on sample time are broken by lowest altitude, then by target name.
    """
    samples = (
        parse_samples(telemetry)
        .groupBy(F.col("time_stamp").alias("sample_time"))
        .agg(F.expr("min(struct(altitude, target)) AS lowest"))
        .select("sample_time", "lowest.target", "lowest.altitude")
    )
    impacts = get_timestamped_impacts(dust, keep=["event_id"]).select(
        "event_id", "time_stamp"
    )
    return join_as_of(impacts, "time_stamp", samples, "sample_time", tolerance)


def compute_daily_rates(dust: DataFrame) -> DataFrame:
    """Return zero-filled daily impact counts with a trailing ``week_mean`` and a ``running_total``."""
    # Unpartitioned windows are safe: there is one row per day, spanning at most two centuries.
    date_window = Window.orderBy("impact_date")
    daily_counts = (
        get_timestamped_impacts(dust)
        .groupBy(F.to_date("time_stamp").alias("day"))
        .count()
    )
    return (
        daily_counts.selectExpr(
            "*", "nvl(lead(day) OVER (ORDER BY day) - 1, day) AS until"
        )
        .selectExpr("*", "explode(sequence(day, until)) AS impact_date")
        .selectExpr("impact_date", "if(impact_date = day, count, 0) AS impacts")
        .select(
            "*",
            F.avg("impacts").over(date_window.rowsBetween(-6, 0)).alias("week_mean"),
            F.sum("impacts").over(date_window).alias("running_total"),
        )
    )


def compute_radial_profile(dust: DataFrame) -> DataFrame:
    """Return impact counts and unrounded mass statistics per ``shell``, one planet radius wide."""
    impacts = get_valid_rows(
        dust, [replace(PLANET_DISTANCE, need=Requirement.VALUE), _UNROUNDED_MASS]
    )
    profile = aggregate_with_exact_median(
        impacts.selectExpr(f"int(floor({PLANET_DISTANCE.name})) AS shell", "mass"),
        ["shell"],
        "mass",
        F.count("*").alias("impacts"),
        F.count("mass").alias("weighed"),
        F.avg("mass").alias("mean_mass"),
        F.max("mass").alias("max_mass"),
    )
    return profile.selectExpr(
        "shell", "impacts", "weighed", "mean_mass", "median AS median_mass", "max_mass"
    )


def get_strongest_impacts(dust: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` impacts per ``month``, ranked by ion signal and including ties."""
    amplitude = Field("amplitude", "double", "qi_amplitude", Requirement.VALUE)
    impacts = get_timestamped_impacts(dust, amplitude, keep=["event_id"]).where(
        "amplitude > 0"
    )
    monthly = impacts.withColumn("month", F.trunc("time_stamp", "month"))
    ranked = top_with_ties(monthly, ["month"], "amplitude", top_n)
    return ranked.select("month", "rank", "event_id", "time_stamp", "amplitude")


def estimate_masses(load: Load, dust: DataFrame) -> DataFrame:
    """Fit mass as a power law of the four signals, store the coefficients and return predictions."""
    impacts = _add_log_signals(dust, _UNROUNDED_MASS).selectExpr(
        "*",
        "if(mass > 0, mass, NULL) AS measured_mass",
        "log10(measured_mass) AS log_mass",
    )
    coefficients = fit_linear(impacts, LOG_SIGNALS, "log_mass")
    columns = (
        F.lit(value).cast("double").alias(name) for name, value in coefficients.items()
    )
    load.replace(
        MASS_CALIBRATION_TABLE, load.spark.range(0, 1, numPartitions=1).select(*columns)
    )
    estimate = F.pow(F.lit(10), linear_prediction(coefficients)).alias("estimated_mass")
    return impacts.select("event_id", "measured_mass", estimate)


def cluster_impacts(dust: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Run k-means on the impacts' log signals, numbering each ``cluster`` by ascending ion signal."""
    features = _add_log_signals(dust).select("event_id", *LOG_SIGNALS)
    return k_means(features, LOG_SIGNALS, num_clusters, order_by="log_qi")


def _upsert(load: Load, records: DataFrame) -> None:
    properties = load.properties(IMPACTS_TABLE)
    version = F.struct(*VERSION_COLUMN_TYPES)
    id_bounds = Observation()
    latest = records.groupBy("id").agg(F.max_by(F.struct("*"), version).alias("record"))
    latest = materialize(
        latest.observe(id_bounds, F.min("id"), F.max("id")).select("record.*")
    )

    # Read only the ID, key and version columns, and skip row groups outside the incoming ID range.
    in_id_range = F.col("id").between(*map(F.lit, id_bounds.get.values()))
    existing = (
        load.read(IMPACTS_TABLE)
        .where(in_id_range)
        .select("id", "impact_key", "key_range", *VERSION_COLUMN_TYPES)
    )
    matched = (
        join_lookup(existing, latest.selectExpr("id", "true AS named"), ["id"])
        .where("named")
        .groupBy("id")
        .agg(
            F.min("impact_key").alias("impact_key"),
            F.max(version).alias("stored_version"),
            F.collect_set("key_range").alias("key_ranges"),
        )
    )
    is_newer = F.col("stored_version").isNull() | (version > F.col("stored_version"))
    upserts = materialize(
        latest.join(matched, "id", "left").where(is_newer).drop("stored_version")
    )
    new_records = upserts.where("impact_key IS NULL").select(records.columns)
    affected_partitions, inserts = run_concurrently(
        load.spark,
        lambda: {
            row[0]
            for row in upserts.select(F.explode("key_ranges")).distinct().collect()
        },
        lambda: add_row_numbers(
            new_records, ["instant", "id"], "impact_key", after=properties["last_key"]
        ),
    )

    upsert_ids = upserts.selectExpr("id", "true AS beaten")
    unchanged = join_lookup(
        load.read(IMPACTS_TABLE, affected_partitions), upsert_ids, ["id"]
    ).where("beaten IS NULL")
    columns = unchanged.drop("beaten", "key_range").columns
    dfs = (unchanged, upserts.where("impact_key IS NOT NULL"), inserts)
    merged = union_all(df.select(columns) for df in dfs)
    _append_with_key_check(
        load, merged, properties["keys_per_partition"], replacing=affected_partitions
    )


def _append_with_key_check(
    load: Load,
    impacts: DataFrame,
    keys_per_partition: int,
    replacing: Collection[int] = (),
) -> DataFrame:
    """Write impacts, validate their keys and record the highest key ever assigned.

    ``impacts`` is computed once: the check reads only the key column of the unpublished files.
    """
    key_stats = Observation()
    sorted_impacts = (
        impacts.observe(key_stats, F.max("impact_key").alias("greatest"))
        .selectExpr("*", f"int(impact_key div {keys_per_partition}) AS key_range")
        .sortWithinPartitions("key_range", "impact_key")
    )
    written = load.append(IMPACTS_TABLE, sorted_impacts, "key_range", replacing)
    assert_no_violations(
        {"impact_key is not a key": find_key_violations(written, "impact_key")}
    )
    last_key = max(
        load.properties(IMPACTS_TABLE).get("last_key", 0),
        key_stats.get["greatest"] or 0,
    )
    load.set_properties(
        IMPACTS_TABLE, keys_per_partition=keys_per_partition, last_key=last_key
    )
    return written


def _add_log_signals(dust: DataFrame, *fields: Field) -> DataFrame:
    signal_fields = [
        Field(name, "double", f"{name}_amplitude", Requirement.VALUE)
        for name in SIGNALS
    ]
    return (
        get_valid_rows(dust, [*signal_fields, *fields], keep=["event_id"])
        .where(F.least(*SIGNALS) > 0)
        .selectExpr("*", *(f"log10({name}) AS log_{name}" for name in SIGNALS))
    )
