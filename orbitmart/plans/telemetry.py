"""Mass spectrometer telemetry jobs: altitude series, passes and detector statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitmart.functions.times import (
    MINUTE,
    SECOND,
    floor_to,
    to_micros,
    year_week_columns,
)
from orbitmart.operators.checks import find_key_violations, assert_no_violations
from orbitmart.operators.conversion import Field, Requirement, get_valid_rows, convert
from orbitmart.operators.numbering import add_row_numbers
from orbitmart.operators.rows import (
    filter_category_measurements,
    drop_header_and_blank_rows,
)
from orbitmart.operators.sampling import sample_per_group
from orbitmart.operators.sequences import resample, summarize_runs, add_previous_point
from orbitmart.operators.statistics import sigma_clip
from orbitmart.operators.versions import deduplicate_by_preference
from orbitmart.plans.quarantine import store_with_quarantine
from orbitmart.plans.staging import drop_table_and_load_state, claim_unapplied_files
from orbitmart.sources.deliveries import parse_delivered_records
from orbitmart.sources.feeds import TELEMETRY
from orbitmart.sources.warehouse import Load

# The mission's main target, as spelled in the telemetry feed.
TARGET = "ENCELADUS"
MAX_PASS_GAP = 30 * MINUTE

SERIES_TABLE = "flyby_altitudes"
KEYED_READINGS_TABLE = "keyed_readings"
BEST_READINGS_TABLE = "best_readings"

TIME = Field("time_stamp", "timestamp_ntz", "sclk", Requirement.VALUE)
ALTITUDE = Field("altitude", "decimal(10,3)", "alt_t", Requirement.VALUE)
MASS = Field("mass", "decimal(6,3)", "mass_per_charge", Requirement.VALUE)
COUNTS = Field("counts", "int", "c1counts", Requirement.VALUE)
RELIABILITY = Field("reliability", "int", "data_reliability", Requirement.NOTHING)


def parse_samples(telemetry: DataFrame, *fields: Field) -> DataFrame:
    """Return readings with a ``target`` and valid ``time_stamp``, ``altitude`` and ``fields``."""
    with_target = telemetry.where("target IS NOT NULL")
    return get_valid_rows(with_target, [TIME, ALTITUDE, *fields], keep=["target"])


def build_altitude_series(
    telemetry: DataFrame,
    target: str = TARGET,
    fields: Sequence[Field] = (),
    keep: Sequence[str] = (),
    iso_year: bool = False,
) -> DataFrame:
    """Return one target's readings as ``time_stamp``, ``year``, ``week`` and ``altitude``.

    Altitudes are rounded to metres here, which determines ties downstream. Additional typed
    ``fields`` and the string columns in ``keep`` follow these four columns.
    """
    readings = get_valid_rows(
        _filter_altitude_readings(telemetry, target), [TIME, ALTITUDE, *fields], keep
    )
    return _add_year_and_week(readings, iso_year)


def store_series(
    load: Load, telemetry: DataFrame, target: str = TARGET, strict: bool = False
) -> DataFrame:
    """Store the altitude series as a snapshot, quarantining invalid readings as full rows."""
    drop_table_and_load_state(load, SERIES_TABLE)
    series = _append_series(load, telemetry, target, strict)
    load.set_properties(SERIES_TABLE, target=target)
    return series


def extend_series(load: Load, files: DataFrame) -> DataFrame:
    """Append samples from files not yet loaded into the series, and return the appended rows."""
    target = load.properties(SERIES_TABLE)["target"]
    records = parse_delivered_records(
        claim_unapplied_files(load, SERIES_TABLE, files, TELEMETRY), TELEMETRY
    )
    return _append_series(load, records, target, strict=False)


def store_keyed_readings(load: Load, telemetry: DataFrame) -> DataFrame:
    """Store readings with a valid timestamp, assigning an ``id`` ordered by time and target."""
    valid_readings = get_valid_rows(telemetry, [TIME], keep=telemetry.columns)
    # The row hash breaks ties on time and target, so ids are deterministic across runs.
    with_ids = add_row_numbers(
        valid_readings, ["time_stamp", "target", F.xxhash64(*telemetry.columns)]
    )
    readings = load.replace(KEYED_READINGS_TABLE, with_ids)
    assert_no_violations(
        {"reading id is not a key": find_key_violations(readings, "id")}
    )
    return readings


def store_deduplicated_readings(load: Load, telemetry: DataFrame) -> DataFrame:
    """Store the most reliable reading per time, target and mass channel, with a ``copies`` count."""
    dedup_keys = ["time_stamp", "target", "mass_per_charge"]
    valid_readings = get_valid_rows(
        telemetry, [TIME, RELIABILITY], keep=telemetry.columns
    )
    # Readings within the same second share most of their values: position, attitude and settings.
    second_bucket = floor_to(to_micros("time_stamp"), SECOND)
    deduplicated = deduplicate_by_preference(
        valid_readings,
        dedup_keys,
        ["reliability", "alt_t", "c1counts"],
        together=second_bucket,
    )
    return load.replace(BEST_READINGS_TABLE, deduplicated)


def detect_passes(telemetry: DataFrame, max_gap: int = MAX_PASS_GAP) -> DataFrame:
    """Sessionize each target's samples into passes, split at gaps over ``max_gap`` microseconds."""
    runs = summarize_runs(
        parse_samples(telemetry), ["target"], "time_stamp", "altitude", max_gap
    )
    return runs.selectExpr(
        "target",
        "int(run) AS pass_number",
        "start_time",
        "end_time",
        "sample_count",
        "lowest AS lowest_altitude",
        "lowest_time",
        "longest_gap_micros",
    )


def compute_climb_rates(telemetry: DataFrame, max_gap: int = MINUTE) -> DataFrame:
    """Compute the minimum altitude per target and timestamp, and its ``rate`` of change in km/s.

    The rate is measured from the previous point, and is null if ``gap_micros`` exceeds ``max_gap``.
    """
    points = parse_samples(telemetry).groupBy("target", "time_stamp")
    points = points.agg(F.min("altitude").alias("altitude"))
    rate_expr = f"double(altitude - previous.altitude) / (gap_micros / {SECOND})"
    return (
        add_previous_point(points, ["target"], "time_stamp")
        .withColumn(
            "gap_micros", to_micros("time_stamp") - to_micros("previous.time_stamp")
        )
        .selectExpr(
            "* EXCEPT (previous)",
            f"if(gap_micros <= {max_gap}, {rate_expr}, NULL) AS rate",
        )
    )


def resample_altitudes(
    telemetry: DataFrame, step: int = 10 * SECOND, max_gap: int = 5 * MINUTE
) -> DataFrame:
    """Resample each target's altitude at a fixed interval. Gaps over ``max_gap`` are not filled."""
    return resample(
        parse_samples(telemetry), ["target"], "time_stamp", "altitude", step, max_gap
    )


def draw_quicklook_sample(
    telemetry: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` random rows per target and week, with a ``draw`` number and weight."""
    group_keys = ["target", "year", "week"]
    readings = parse_samples(telemetry).withColumns(year_week_columns("time_stamp"))
    sampled = sample_per_group(readings, group_keys, size, seed)
    draw_number = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy("time_stamp", "altitude")
    )
    return sampled.select(
        *group_keys, draw_number.alias("draw"), "time_stamp", "altitude", "weight"
    )


def compute_detector_baselines(telemetry: DataFrame) -> DataFrame:
    """Compute the baseline count ``level`` per inlet and mass channel using 3-sigma clipping."""
    readings = get_valid_rows(telemetry, [TIME, MASS, COUNTS], keep=["source"])
    return sigma_clip(readings, ["source", "mass"], "counts")


def fit_density_falloff(telemetry: DataFrame) -> DataFrame:
    """Fit a power law of counts against altitude for each target and mass channel.

    A fit requires at least three readings, two distinct counts and altitudes a factor of two apart.
    """
    return (
        parse_samples(telemetry, MASS, COUNTS)
        .where("altitude > 0 AND counts > 0")
        .selectExpr("*", "ln(counts) AS y", "ln(altitude) AS x")
        .groupBy("target", "mass")
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("regr_intercept(y, x) AS intercept"),
            F.expr("regr_slope(y, x) AS slope"),
            F.expr("regr_r2(y, x) AS r_squared"),
            F.expr(
                "min(counts) < max(counts) AND max(altitude) >= 2 * min(altitude) AS varied"
            ),
        )
        .where("readings >= 3 AND varied")
        .drop("varied")
    )


def _append_series(
    load: Load, telemetry: DataFrame, target: str, strict: bool
) -> DataFrame:
    valid_rows, rejected_rows = convert(
        _filter_altitude_readings(telemetry, target), [TIME, ALTITUDE]
    )
    series = _add_year_and_week(valid_rows, iso_year=False)
    return store_with_quarantine(
        load,
        SERIES_TABLE,
        lambda: load.append(SERIES_TABLE, series),
        rejected_rows,
        strict,
    )


def _add_year_and_week(readings: DataFrame, iso_year: bool) -> DataFrame:
    with_year_week = readings.withColumns(year_week_columns("time_stamp", iso_year))
    return with_year_week.selectExpr(
        "time_stamp", "year", "week", "* EXCEPT (time_stamp, year, week)"
    )


def _filter_altitude_readings(telemetry: DataFrame, target: str) -> DataFrame:
    return filter_category_measurements(
        drop_header_and_blank_rows(telemetry, "sclk"), "target", target, "alt_t"
    )
