"""Strict parsers for the feeds' text fields.

Spark's casts accept more than the feeds' grammar does (``2005``, ``1d``, ``NaN``, tabs as padding),
so each parser validates the format before casting. Invalid text yields null, and the caller decides
whether to reject the row. Only spaces count as padding.

Expressions are built as SQL strings, so a table with many conversions needs one JVM call instead
of hundreds.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orbitmart.functions.text import sql_text

_TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:0\d|1[0-4]):[0-5]\d)"

# Accepted formats for timestamps, numbers, integers and durations.
TIMESTAMP_PATTERN = rf"\A *+(?:19|20)\d\d-\d\d(?:-\d)?+\d[T ]{_TIME_OF_DAY_PATTERN}(?:\.\d{{1,6}}+)?+{_UTC_OFFSET_PATTERN}?+ *+\z"
NUMBER_PATTERN = (
    r"\A *+(?![^ ]{31})[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[Ee][+-]?+\d\d?+)?+ *+\z"
)
INTEGER_PATTERN = r"\A *+[+-]?+\d++ *+\z"
DURATION_PATTERN = rf"\A *+\d\d\dT{_TIME_OF_DAY_PATTERN} *+\z"

_PATTERNS_BY_TYPE = {
    "timestamp": TIMESTAMP_PATTERN,
    "timestamp_ntz": TIMESTAMP_PATTERN,
    "date": TIMESTAMP_PATTERN,
    "interval": DURATION_PATTERN,
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "decimal": NUMBER_PATTERN,
    "double": NUMBER_PATTERN,
}


def parse(column: str, data_type: str, formats: Sequence[str] = ()) -> Column:
    """Parse a string column as ``data_type``, returning null on invalid input or overflow.

    - ``timestamp``, ``timestamp_ntz``, ``date``: a calendar or day-of-year date in 1900-2099, a
      time of day and an optional UTC offset. Only ``timestamp`` applies the offset.
    - ``interval``: a duration in ``DDDTHH:MM:SS`` format.
    - ``int``, ``bigint``: digits with an optional sign.
    - ``decimal(p,s)``, ``double``: a number with an optional exponent. Decimals are rounded
      exactly, half away from zero, with no intermediate conversion to double.
    - ``varchar(n)``: up to ``n`` code points. Trailing spaces beyond the limit are truncated.
    - ``string``: any text.

    ``formats`` are fallback Spark datetime patterns, such as ``dd-MMM-yy``.
    """
    return F.expr(parse_sql(f"`{column}`", data_type, formats))


def parse_sql(expr: str, data_type: str, formats: Sequence[str] = ()) -> str:
    """Build the SQL equivalent of ``parse`` for the SQL expression ``expr``."""
    if formats:
        fallbacks = ", ".join(
            f"try_to_timestamp(trim({expr}), {sql_text(fmt)})" for fmt in formats
        )
        return f"coalesce({parse_sql(expr, data_type)}, CAST(coalesce({fallbacks}) AS {data_type}))"
    base_type, _, size = data_type.removesuffix(")").partition("(")
    if base_type == "string":
        return expr
    if base_type == "varchar":
        return (
            f"CASE WHEN length(rtrim({expr})) <= {size} THEN left({expr}, {size}) END"
        )
    if base_type == "date":
        return f"date({parse_sql(expr, 'timestamp_ntz')})"
    if base_type not in _PATTERNS_BY_TYPE:
        raise ValueError(f"Feed text cannot be read as {data_type}.")

    parsed = f"try_cast({expr} AS {data_type})"
    if base_type in ("timestamp", "timestamp_ntz"):
        parsed = _parse_time_sql(f"trim({expr})", base_type)
    elif base_type == "interval":
        parsed = f"try_cast(replace(trim({expr}), 'T', ' ') AS INTERVAL DAY TO SECOND)"
    elif base_type == "decimal":
        # Spark treats zero with a large exponent, such as 0E99, as an overflow.
        zero_fallback = (
            f"CASE WHEN try_cast({expr} AS double) = 0 THEN CAST(0 AS {data_type}) END"
        )
        parsed = f"coalesce({parsed}, {zero_fallback})"
    return f"CASE WHEN {expr} RLIKE r'{_PATTERNS_BY_TYPE[base_type]}' THEN {parsed} END"


def parse_error_sql(expr: str, data_type: str) -> str:
    """Build SQL to classify a parse error: ``overflow`` if only too large, else ``malformed``."""
    base_type = data_type.partition("(")[0]
    if base_type == "varchar":
        return "'overflow'"
    if _PATTERNS_BY_TYPE.get(base_type) in (NUMBER_PATTERN, INTEGER_PATTERN):
        return f"if({expr} RLIKE r'{_PATTERNS_BY_TYPE[base_type]}', 'overflow', 'malformed')"
    return "'malformed'"


def _parse_time_sql(expr: str, data_type: str) -> str:
    """Build SQL to cast a well-formed timestamp. Day-of-year dates are offset from 1 January."""
    day_of_year = f"try_cast(substr({expr}, 6, 3) AS int)"
    days_in_year = f"dayofyear(try_cast(left({expr}, 4) || '-12-31' AS date))"
    year_start = f"try_cast(overlay({expr}, '01-01', 6, 3) AS {data_type})"
    return f"""
        CASE WHEN substr({expr}, 8, 1) = '-' THEN try_cast({expr} AS {data_type})
             WHEN substr({expr}, 6, 3) BETWEEN '001' AND '365' OR {day_of_year} = {days_in_year}
                 THEN {year_start} + make_dt_interval({day_of_year} - 1)
        END"""
