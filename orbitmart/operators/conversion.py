"""Parse string columns into typed columns, and report why invalid rows are rejected."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitmart.functions.parsing import parse_error_sql, parse_sql
from orbitmart.functions.text import sql_text
from orbitmart.session import materialize


class Requirement(Enum):
    """The validation rule a field must satisfy for its row to be valid."""

    VALUE = auto()
    VALUE_OR_NULL = auto()
    NOTHING = auto()


@dataclass(frozen=True)
class Field:
    """A typed column and the source string column it is parsed from.

    ``data_type`` and ``layouts`` are as in ``functions.parsing.parse``. Values in ``markers`` are
    treated as null. With ``Requirement.NOTHING``, invalid values also become null.
    """

    name: str
    data_type: str
    source: str
    need: Requirement = Requirement.VALUE_OR_NULL
    markers: tuple[str, ...] = ()
    layouts: tuple[str, ...] = ()


def get_valid_rows(
    df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the valid rows, with the typed fields followed by the columns in ``keep``."""
    not_null_filters = [
        f"`{field.source}` IS NOT NULL"
        for field in fields
        if field.need is Requirement.VALUE
    ]
    # This filter can be pushed down to the scan, unlike the one on the typed values.
    df = df.where(" AND ".join(not_null_filters)) if not_null_filters else df
    return (
        _with_typed_values(df, fields)
        .where(f"NOT ({_any_invalid_sql(fields)})")
        .selectExpr(
            *(f"{_typed_value_sql(field)} AS `{field.name}`" for field in fields),
            *_quote_columns(keep),
        )
    )


def get_rejected_rows(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """The other rows as written, with a ``reason`` such as ``alt_t: overflow``."""
    rejected_df = _with_typed_values(df, fields).where(_any_invalid_sql(fields))
    return rejected_df.selectExpr(
        *_quote_columns(df.columns), _rejection_reason_sql(fields)
    )


def convert(
    df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the results of ``get_valid_rows`` and ``get_rejected_rows`` from a single pass.

    The parsed rows are materialized, so later reads never rescan or reparse the input.
    """
    raw_row_sql = f"if({_any_invalid_sql(fields)}, struct({', '.join(_quote_columns(df.columns))}), NULL)"
    parsed_df = _with_typed_values(df, fields).selectExpr(
        *map(_typed_value_sql, fields),
        *_quote_columns(keep),
        f"{_any_invalid_sql(fields)} AS _refused",
        f"{raw_row_sql} AS _written",
    )
    parsed_df = materialize(parsed_df)
    typed_exprs = (f"{_typed_value_sql(field)} AS `{field.name}`" for field in fields)
    rejected_df = parsed_df.where("_refused").selectExpr(
        "_written.*", *map(_typed_value_sql, fields)
    )
    return (
        parsed_df.where("NOT _refused").selectExpr(*typed_exprs, *_quote_columns(keep)),
        rejected_df.selectExpr(
            *_quote_columns(df.columns), _rejection_reason_sql(fields)
        ),
    )


def summarize_invalid_values(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return each distinct invalid ``value`` per ``column_name``, with ``reason`` and ``row_count``."""
    fields = list({field.source: field for field in fields}.values())
    error_structs = ", ".join(
        f"struct('{field.source}' AS column_name, `{field.source}` AS value,"
        f" {_field_error_sql(field)} AS reason)"
        for field in fields
    )
    return (
        _with_typed_values(df, fields)
        .where(_any_invalid_sql(fields))
        .selectExpr(f"inline(array({error_structs}))")
        .where("reason IS NOT NULL")
        .groupBy("column_name", "value", "reason")
        .agg(F.count("*").alias("row_count"))
    )


def _with_typed_values(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add the typed values, parsing each once.

    Catalyst pushes a filter through a projection by copying the projected expression, which would
    parse everything twice. It cannot push one through a generator, even a one-row generator.
    """
    parse_exprs = (
        f"{parse_sql(_text(field), field.data_type, field.layouts)} AS {_typed_value_sql(field)}"
        for field in fields
    )
    pushdown_barrier = (
        f"inline(array(struct({', '.join(map(_typed_value_sql, fields))})))"
    )
    return df.selectExpr("*", *parse_exprs).selectExpr(
        *_quote_columns(df.columns), pushdown_barrier
    )


def _quote_columns(columns: Sequence[str]) -> list[str]:
    return [f"`{column}`" for column in columns]


def _typed_value_sql(field: Field) -> str:
    return f"`_typed_{field.name}`"


def _text(field: Field) -> str:
    if not field.markers:
        return f"`{field.source}`"
    null_markers = ", ".join(map(sql_text, field.markers))
    return f"if(`{field.source}` IN ({null_markers}), NULL, `{field.source}`)"


def _is_invalid_sql(field: Field) -> str:
    return {
        Requirement.VALUE: f"{_typed_value_sql(field)} IS NULL",
        Requirement.VALUE_OR_NULL: f"({_typed_value_sql(field)} IS NULL AND {_text(field)} IS NOT NULL)",
        Requirement.NOTHING: "false",
    }[field.need]


def _any_invalid_sql(fields: Sequence[Field]) -> str:
    return " OR ".join(map(_is_invalid_sql, fields))


def _rejection_reason_sql(fields: Sequence[Field]) -> str:
    errors_sql = ", ".join(
        f"'{field.source}: ' || {_field_error_sql(field)}" for field in fields
    )
    return f"array_join(array_distinct(array({errors_sql})), ', ') AS reason"


def _field_error_sql(field: Field) -> str:
    text_sql = _text(field)
    error_sql = f"if({text_sql} IS NULL, 'missing', {parse_error_sql(text_sql, field.data_type)})"
    return f"CASE WHEN {_is_invalid_sql(field)} THEN {error_sql} END"
