"""DataFrame utilities shared by the operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orbitmart.llm.words import strings
from orbitmart.session import materialize, new_scratch_path
from orbitmart.sources.folders import Folder

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NULL_RANK = (1 << 63) - 1


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session sets its own limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(quoted_col(name).cast("string"), F.lit(""))


def nulls_last_key(name: str) -> Column:
    """Convert an id column to a non-null sort key that orders null ids last."""
    return F.coalesce(quoted_col(name).cast("bigint"), F.lit(_NULL_RANK))


def digest(text: Column) -> Column:
    """Return a content hash of the text: the first 16 bytes of its SHA-256."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; Spark would otherwise recompute it per array element."""
    return F.transform(F.array(value), body)[0]


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Sequence[str]
) -> DataFrame:
    """Evaluate a struct once per row and add its fields, replacing columns of the same names."""
    temp_column = fields[0]
    return df.withColumn(temp_column, struct).withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    )


def map_text_batches(
    df: DataFrame,
    text_column: str,
    batch_fn: Callable[[list[str]], dict],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``batch_fn`` to batches of texts and add the columns declared in ``schema_ddl``."""
    configure_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)

    @F.arrow_udf(schema)
    def compute(texts: pa.Array) -> pa.Array:
        return pa.record_batch(batch_fn(strings(texts))).to_struct_array()

    return with_struct_fields(
        df, compute(quoted_col(text_column).cast("string")), schema.names
    )


def resolve_model_folder(spark: SparkSession, folder: str | None) -> str:
    """Return the full path for a new model folder, defaulting to shared scratch storage.

    Raises ``FileExistsError`` if the folder already exists.
    """
    model_folder = Folder(spark, folder or new_scratch_path(spark, "model"))
    if model_folder.exists("."):
        raise FileExistsError(model_folder.location)
    return model_folder.location


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
