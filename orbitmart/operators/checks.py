"""Integrity checks. Parquet enforces no constraints, so each check returns its violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitmart.operators.joins import join_lookup
from orbitmart.operators.rows import union_with_source

_MAX_EXAMPLES = 5


class IntegrityError(ValueError):
    """Raised when rows violate a constraint that a job depends on."""


def assert_no_violations(violations: Mapping[str, DataFrame]) -> None:
    """Run named checks as one job, and raise with a few example rows if any check fails."""
    json_by_rule = {
        rule: df.selectExpr("to_json(struct(*)) AS example")
        for rule, df in violations.items()
    }
    examples = (
        union_with_source(json_by_rule, "rule")
        .orderBy("rule", "example")
        .take(_MAX_EXAMPLES)
    )
    if examples:
        raise IntegrityError(
            "\n".join(f"{rule}: {example}" for rule, example in examples)
        )


def find_key_violations(
    df: DataFrame, key: str, compare: Sequence[str] = ()
) -> DataFrame:
    """Return duplicate (``repeated``) and null (``missing``) key values with their ``row_count``.

    With ``compare``, ``distinct_rows`` counts the distinct combinations of those columns per key.
    """
    if compare:
        version_counts = df.groupBy(key, *compare).agg(F.count("*").alias("_copies"))
        key_counts = version_counts.groupBy(key).agg(
            F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
        )
    else:
        key_counts = df.groupBy(key).agg(F.expr("count(*) AS row_count"))
    return key_counts.where(f"row_count > 1 OR `{key}` IS NULL").selectExpr(
        f"if(`{key}` IS NULL, 'missing', 'repeated') AS violation", "*"
    )


def find_orphan_keys(
    facts: DataFrame, parents: Mapping[str, DataFrame], key: str = "id"
) -> DataFrame:
    """Find foreign keys with no matching ``id`` in their parent table, in one scan of the facts.

    ``parents`` maps each foreign key column to its table. Returns the fact's ``key``,
    ``column_name`` and ``missing_id``. Null foreign keys are not violations.
    """
    joined_df = facts = facts.select(key, *parents)
    for column, parent_df in parents.items():
        parent_ids = parent_df.selectExpr(
            f"id AS `{column}`", f"true AS `_has_{column}`"
        )
        joined_df = join_lookup(joined_df, parent_ids, [column], key_source=facts)
    orphan_exprs = (
        f"if(`_has_{column}`, NULL, `{column}`) AS `{column}`" for column in parents
    )
    return (
        joined_df.selectExpr(key, *orphan_exprs)
        .unpivot(key, list(parents), "column_name", "missing_id")
        .where("missing_id IS NOT NULL")
    )


def find_overlong_values(df: DataFrame, column: str, max_length: int) -> DataFrame:
    """Return rows whose text exceeds ``max_length`` code points, and how a load would handle them.

    Adds ``<column>_length``, ``verdict`` and ``stored_<column>``. The verdict is ``trim`` if the
    excess is only trailing spaces and ``reject`` otherwise.
    """
    fits_sql = f"length(rtrim(`{column}`)) <= {max_length}"
    return df.where(F.length(column) > max_length).selectExpr(
        "*",
        f"length(`{column}`) AS `{column}_length`",
        f"if({fits_sql}, 'trim', 'reject') AS verdict",
        f"if({fits_sql}, left(`{column}`, {max_length}), NULL) AS `stored_{column}`",
    )
