"""Row and column transformations. Tables are immutable, so each returns a new DataFrame."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(sources: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union named DataFrames, prepending each row's source name as ``source_col``."""
    return union_all(
        df.select(F.lit(name).alias(source_col), "*") for name, df in sources.items()
    )


def count_by_source(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count the occurrences of each distinct row in each of the named DataFrames."""
    df = union_with_source(sources, "_origin")
    counts = (F.count_if(F.col("_origin") == name).alias(name) for name in sources)
    return df.groupBy(df.columns[1:]).agg(*counts)


def drop_header_and_blank_rows(df: DataFrame, check_col: str) -> DataFrame:
    """Drop repeated headers and blank rows, where ``check_col`` equals its own name or is null."""
    return df.where(F.col(check_col) != check_col)


def filter_category_measurements(
    df: DataFrame, category_col: str, value: str, measure: str
) -> DataFrame:
    """Keep rows whose category equals ``value`` exactly and whose ``measure`` is not null."""
    return df.where((F.col(category_col) == value) & F.col(measure).isNotNull())


def add_null_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add typed null columns for a downstream job to populate."""
    return df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in column_types.items()}
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns by name to match ``schema``, filling missing ones with null."""
    source_types = dict(df.dtypes)
    target_types = {field.name: field.dataType.simpleString() for field in schema}
    if unknown_cols := source_types.keys() - target_types.keys():
        raise ValueError(f"The table has no column {', '.join(sorted(unknown_cols))}.")
    if list(source_types.items()) == list(target_types.items()):
        return df
    df = add_null_columns(
        df,
        {
            name: target_types[name]
            for name in target_types.keys() - source_types.keys()
        },
    )
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype})" for name, dtype in target_types.items())
    )
