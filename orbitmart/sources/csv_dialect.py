"""Regular expressions for the feeds' CSV dialect.

Commas separate fields and LF or CRLF ends a record. A double-quoted field may contain commas, line
breaks and doubled quotes. An unquoted empty field is null and ``""`` is the empty string. Nothing
is trimmed and a backslash is not an escape character.

Spark's CSV reader silently repairs invalid quoting, so it cannot be used to validate a file.
All quantifiers here are possessive, so matching takes linear time and cannot overflow the stack.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
RECORD_PATTERN = rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"


def build_record_pattern(width: int) -> str:
    """Build a regex that matches a record with exactly ``width`` fields."""
    return rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{width - 1}}}+"


def build_file_pattern(record_pattern: str) -> str:
    """Build a regex for a whole file: any header, then records that match ``record_pattern``."""
    return rf"\A{RECORD_PATTERN}(?:\r?\n{record_pattern})*+(?:\r?\n)?\z"


def split_fields(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the ``record`` column with its fields. Each value must be one well-formed record."""
    other_columns = [column for column in records.columns if column != "record"]
    fields_sql = rf"""
        CASE WHEN contains(record, '"') THEN transform(
                 regexp_extract_all(record || ',', r'({FIELD_PATTERN}),', 1),
                 field -> CASE WHEN startswith(field, '"')
                                   THEN replace(substr(field, 2, length(field) - 2), '""', '"')
                               WHEN field != '' THEN field END)
             ELSE transform(split(record, ','), field -> CASE WHEN field != '' THEN field END)
        END AS fields"""
    field_exprs = [
        f"fields[{index}] AS `{column}`" for index, column in enumerate(columns)
    ]
    return records.selectExpr(*other_columns, fields_sql).selectExpr(
        *other_columns, *field_exprs
    )
