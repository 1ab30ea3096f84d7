from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orbitmart.functions.parsing import parse
from orbitmart.functions.text import (
    concat_skip_nulls,
    digest,
    is_one_of,
    sequence_label,
)
from orbitmart.functions.times import midpoint, year_week_columns
from orbitmart.operators.conversion import (
    Field,
    Requirement,
    get_valid_rows,
    summarize_invalid_values,
    get_rejected_rows,
)
from tests.support import assert_rows_equal, parse_datetime, get_physical_plan

VALID = {
    "timestamp_ntz": {
        "2010-02-01T01:02:03": parse_datetime("2010-02-01 01:02:03"),
        " 2010-032 01:02:03.5+05:30 ": parse_datetime("2010-02-01 01:02:03.5"),
        "2008-366T23:59:59.999999Z": parse_datetime("2008-12-31 23:59:59.999999"),
        "1900-001T00:00:00": parse_datetime("1900-01-01"),
    },
    "timestamp": {
        "2010-032T01:02:03+05:30": parse_datetime("2010-01-31 19:32:03"),
        "2099-12-31 23:59:59-14:59": parse_datetime("2100-01-01 14:58:59"),
        "1900-01-01 00:00:00+01:00": parse_datetime("1899-12-31 23:00:00"),
        "2010-02-01 01:02:03": parse_datetime("2010-02-01 01:02:03"),
    },
    "date": {"2010-02-01T23:59:59-08:00": date(2010, 2, 1)},
    "interval": {
        " 002T03:04:05 ": timedelta(days=2, seconds=11045),
        "000T00:00:00": timedelta(),
    },
    "int": {" 007 ": 7, "+1": 1, "-2147483648": -(2**31), "0" * 40 + "5": 5},
    "bigint": {"9223372036854775807": 2**63 - 1},
    "decimal(4,1)": {
        "0.25": Decimal("0.3"),
        "-0.25": Decimal("-0.3"),
        "0.2499999999999999999999": Decimal("0.2"),
        "999.94": Decimal("999.9"),
        ".5": Decimal("0.5"),
        "5.e1": Decimal("50.0"),
        "1.5E-99": Decimal("0.0"),
        "0E99": Decimal("0.0"),
    },
    "double": {"4.1E-13": 4.1e-13, " " + "1" * 30: float("1" * 30)},
    "varchar(3)": {
        "abc  ": "abc",
        "a    ": "a  ",
        "": "",
        "\U0001f6f0" * 3: "\U0001f6f0" * 3,
    },
}
INVALID = {
    "timestamp_ntz": [
        *("", "2010", "2010-02-01"),
        *("2010-02-30 00:00:00", "2010-366T00:00:00", "2010-000 00:00:00"),
        *(
            "1900-366T00:00:00",
            "2100-01-01 00:00:00",
            "2010-02-01 24:00:00",
            "2010-2-1 00:00:00",
        ),
        *(
            "2010-02-01 00:00:00.",
            "2010-02-01 00:00:00+15:00",
            "2010-02-01 00:00:00\n",
            "now",
        ),
    ],
    "interval": ["", "00T00:00:00", "000T24:00:00", "000 00:00:00", "-01T00:00:00"],
    "int": ["", "1.0", "2147483648", "\t1", "1 1", "٣", "+"],
    "decimal(4,1)": ["", "999.95", ".", "1e", "1e100", "1,0", "NaN", "0." + "0" * 29],
    "double": ["1d", "Infinity", "0x10", "1" * 31],
    "varchar(3)": ["abcd", "abc\t", "   a"],
}


def parse_texts(spark, texts, data_type):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return df.select("text", parse("text", data_type))


@pytest.mark.parametrize("data_type", VALID)
def test_valid_text_parses_to_expected_value(spark, data_type):
    assert_rows_equal(
        parse_texts(spark, VALID[data_type], data_type), VALID[data_type].items()
    )


@pytest.mark.parametrize("data_type", INVALID)
def test_invalid_text_parses_to_null(spark, data_type):
    texts = [*INVALID[data_type], None]
    assert_rows_equal(
        parse_texts(spark, texts, data_type), [(text, None) for text in texts]
    )


def test_unsupported_type_raises(spark):
    with pytest.raises(ValueError, match="boolean"):
        parse("text", "boolean")


def test_midpoint_rounds_microsecond_offset_half_to_even(spark):
    start = parse_datetime("1969-12-31 23:59:59.999997")
    expected_offsets = {0: 0, 1: 0, 2: 1, 3: 2, 5: 2, 7: 4}
    spans_df = spark.createDataFrame(
        [
            (span, start, start + timedelta(microseconds=span))
            for span in expected_offsets
        ],
        "span int, first timestamp_ntz, last timestamp_ntz",
    )
    assert_rows_equal(
        spans_df.select("span", midpoint("first", "last")),
        [
            (span, start + timedelta(microseconds=offset))
            for span, offset in expected_offsets.items()
        ],
    )


def test_year_week_columns_use_calendar_or_iso_year(spark):
    days_df = spark.createDataFrame(
        [(parse_datetime("2010-01-01"),), (parse_datetime("2012-12-31"),)],
        "day timestamp_ntz",
    )
    assert_rows_equal(
        days_df.select(*year_week_columns("day").values()), [(2010, 53), (2012, 1)]
    )
    assert_rows_equal(
        days_df.select(*year_week_columns("day", iso_year=True).values()),
        [(2009, 53), (2013, 1)],
    )


def test_text_helpers(spark):
    df = spark.sql(r"SELECT string(NULL) AS none, 'it\'s\\' AS text, 1 AS id")
    result_df = df.select(
        concat_skip_nulls("none", F.lit(" "), "text"),
        sequence_label("E-", "id"),
        is_one_of("text", ["other", "it's\\"]),
        is_one_of("text", []),
        digest("none", "text") == digest("text", "none"),
    )
    assert_rows_equal(result_df, [(" it's\\", "E-0", True, False, False)])


FIELDS = [
    Field("key", "int", "a", Requirement.VALUE),
    Field("count", "int", "b", markers=("** ",)),
    Field("extra", "int", "c", Requirement.NOTHING),
]


@pytest.fixture
def texts(spark):
    rows = [
        ("1", "** ", "x"),
        ("2", None, "3"),
        (None, "**", None),
        ("9999999999", "**", ""),
    ]
    return spark.createDataFrame(rows, "a string, b string, c string")


def test_every_row_is_either_valid_or_rejected_with_reasons(texts):
    assert_rows_equal(
        get_valid_rows(texts, FIELDS, keep=["c"]),
        [(1, None, None, "x"), (2, None, 3, "3")],
    )
    assert_rows_equal(
        get_rejected_rows(texts, FIELDS),
        [
            (None, "**", None, "a: missing, b: malformed"),
            ("9999999999", "**", "", "a: overflow, b: malformed"),
        ],
    )


def test_invalid_values_are_counted(texts):
    assert_rows_equal(
        summarize_invalid_values(texts, FIELDS),
        [
            ("a", None, "missing", 1),
            ("a", "9999999999", "overflow", 1),
            ("b", "**", "malformed", 2),
        ],
    )


def test_each_field_is_parsed_once(texts):
    assert get_physical_plan(get_valid_rows(texts, FIELDS)).count("RLIKE") == len(
        FIELDS
    )
