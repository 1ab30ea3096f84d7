"""Session settings, shared scratch space and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from orbitmart.sources.folders import Folder, SubfolderAllocator

# Required for correctness: timestamps without an offset are UTC, and arithmetic overflow raises.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}

# These only affect performance, so values already set on the session take precedence.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default encoding has no statistics, which prevents row group pruning on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Parsing text costs far more than opening a file, so small inputs are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # The JVM does not JIT-compile larger methods, which Spark can generate for wide feeds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Spark renders every plan update for its listeners; simple mode is much cheaper.
    "spark.sql.ui.explainMode": "simple",
}

# These can only be set when creating a session.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up checkpoints from completed micro-batches while a stream is running.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A build generates several hundred classes, and micro-batches and iterations reuse theirs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the cost of building one.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_temp_folder_allocator: ContextVar[SubfolderAllocator | None] = ContextVar(
    "temporary_folders", default=None
)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session and return it."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def start(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a configured session. ``master`` defaults to the value from ``spark-submit``."""
    builder = SparkSession.builder.appName("orbitmart").config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    return configure(builder.config(map=settings or {}).getOrCreate())


def with_aggregate_pushdown(spark: SparkSession) -> SparkSession:
    """Clone the session with aggregate pushdown enabled, so counts come from Parquet footers.

    This requires the DataSource V2 reader, which lacks other features, so the original session is
    left unchanged.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set("spark.sql.sources.useV1SourceList", "")
    cloned_session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return cloned_session


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if shared_dir is None and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="orbitmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that the result survives executor loss."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` as Parquet, enabling column pruning and accurate size statistics."""
    spark = df.sparkSession
    if allocator := _temp_folder_allocator.get():
        path = f"{get_checkpoint_folder(spark)}/{allocator.add('table-')}"
    else:
        path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created within this context."""
    allocator = SubfolderAllocator(Folder(spark, get_checkpoint_folder(spark)))
    token = _temp_folder_allocator.set(allocator)
    try:
        yield
    finally:
        _temp_folder_allocator.reset(token)
        allocator.discard()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=len(jobs) or 1) as pool:
        wrapped_jobs = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
        return [future.result() for future in futures]
