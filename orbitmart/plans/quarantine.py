"""Handle rejected rows by quarantining them for repair or failing the load."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from orbitmart.operators.checks import assert_no_violations
from orbitmart.session import run_concurrently
from orbitmart.sources.warehouse import Load


def get_quarantine_table_name(table: str) -> str:
    """Return the name of the table that stores rows rejected from ``table`` with their ``reason``."""
    return f"{table}_refused"


def quarantine_rows(load: Load, table: str, rejected: DataFrame) -> None:
    """Append rows to a table's quarantine. They are sparse, so rebalance to avoid small files."""
    load.append(
        get_quarantine_table_name(table), rejected.hint("rebalance"), add_columns=True
    )


def store_with_quarantine(
    load: Load,
    table: str,
    write_fn: Callable[[], DataFrame],
    rejected: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Run ``write_fn`` to write valid rows while quarantining rejected ones, and return its result.

    If ``strict``, any rejected row raises an error before anything is written.
    """
    if strict:
        assert_no_violations(
            {f"refused by {table}": rejected.selectExpr("reason", "* EXCEPT (reason)")}
        )
        rejected = rejected.where("false")
    stored, _ = run_concurrently(
        load.spark, write_fn, lambda: quarantine_rows(load, table, rejected)
    )
    return stored


def replace_with_quarantine(
    load: Load, table: str, valid: DataFrame, rejected: DataFrame, strict: bool = False
) -> DataFrame:
    """Overwrite a table with the valid rows and its quarantine table with the rejected rows."""
    load.drop(get_quarantine_table_name(table))
    return store_with_quarantine(
        load, table, lambda: load.replace(table, valid), rejected, strict
    )
