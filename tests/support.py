"""Helpers for building small inputs and comparing results."""

import math
from datetime import datetime

import duckdb

from orbitmart.queries.expected import expand_sql
from orbitmart.sources.tables import SCHEMAS, table_path

parse_datetime = datetime.fromisoformat

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "HUGEINT": "bigint"}


def connect_duckdb(data_dir):
    """Return an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def collect_sorted_rows(df):
    """Collect a DataFrame as sorted tuples, with timestamps as naive UTC datetimes."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return sort_rows(zip(*columns))


def sort_rows(rows):
    normalised_rows = (
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in rows
    )

    def floats_last_key(row):
        cells = sorted(enumerate(row), key=lambda cell: isinstance(cell[1], float))
        return [(index, value is None, value) for index, value in cells]

    return sorted(normalised_rows, key=floats_last_key)


def assert_rows_equal(df, expected):
    """Assert that the DataFrame has exactly these rows, in any order, with a float tolerance."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def select(data_dir, sql):
    """Run a DuckDB query and return its rows. The query may use the shared relations and macros."""
    return connect_duckdb(data_dir).execute(expand_sql(sql)).fetchall()


def get_physical_plan(df):
    """Return the physical plan as text (the final AQE plan if the DataFrame has been collected)."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_matches_sql(df, data_dir, sql):
    """Assert that the schema and rows match a fully expanded DuckDB query, and return the rows."""
    result = connect_duckdb(data_dir).execute(sql)
    columns = [(name, dtype.removesuffix("_ntz")) for name, dtype in df.dtypes]
    assert columns == [
        (name, _to_spark_type(str(dtype))) for name, dtype, *_ in result.description
    ]
    rows = result.fetchall()
    assert_rows_equal(df, rows)
    return rows


def _to_spark_type(duckdb_type):
    """Map a DuckDB type to Spark. Queries return naive timestamps for both Spark timestamp types."""
    return _SPARK_TYPES.get(duckdb_type, duckdb_type.lower())


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-30)
    return got == wanted
