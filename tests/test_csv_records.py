"""Test the CSV parser on synthetic records, many of them malformed."""

import datetime
import itertools
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.schema.table import Table, bigint, date, decimal, integer, text
from salesmart.sources.csv_records import MONTH_DAY_YEAR, bad_records, parse_values

TYPED_TABLE = Table(
    "typed", (integer("small"), bigint("large"), decimal("price", 4, 2), date("day"))
)
TEXT_TABLE = Table("texts", (text("short", 2), text("free")))


def parse_with_spark(spark, table, records, date_format=MONTH_DAY_YEAR) -> list[tuple]:
    """Return each record's parsed values, or its rejection reason and column if it is invalid."""
    records_df = spark.createDataFrame(
        list(enumerate(records)), "record_no int, csv_text string"
    )
    invalid_df = bad_records(records_df, table, date_format).select(
        "record_no", "reason", "column_name"
    )
    valid_df = parse_values(
        records_df.join(invalid_df, "record_no", "left_anti"), table, date_format
    )
    rows = invalid_df.collect() + valid_df.drop("csv_text").collect()
    return [row[1:] for row in sorted(rows, key=lambda row: row.record_no)]


def reference_parse(record: str) -> tuple:
    """Parse a ``TEXT_TABLE`` record with a character-level state machine."""
    fields, state, value = [], "start", None
    for character in record + ",":
        if state == "quoted":
            state, value = (
                ("closed", value) if character == '"' else (state, value + character)
            )
        elif character == ",":
            fields.append(value)
            state, value = "start", None
        elif character == '"' and state != "plain":
            state, value = "quoted", "" if state == "start" else value + '"'
        elif state == "closed" or character in '"\r\n':
            return "shape", None
        else:
            state, value = "plain", (value or "") + character
    if state != "start" or len(fields) != 2:
        return "shape", None
    return ("length", "short") if len(fields[0] or "") > 2 else tuple(fields)


def test_parses_boundary_values_for_each_type(spark):
    records = [
        "2147483647,-9223372036854775808,-99.99,2/29/2024",
        '"-0",' + "0" * 50 + '7,"0001.5","01/02/0001"',
        ",,,",
    ]
    assert parse_with_spark(spark, TYPED_TABLE, records) == [
        (2**31 - 1, -(2**63), Decimal("-99.99"), datetime.date(2024, 2, 29)),
        (0, 7, Decimal("1.50"), datetime.date(1, 1, 2)),
        (None, None, None, None),
    ]


def test_rejects_values_a_lenient_parser_would_accept(spark):
    invalid_values = {
        "small": [
            "2147483648",
            "+1",
            " 1",
            "1 ",
            "1.0",
            "1e3",
            "-",
            '""',
            '"1\n"',
            "١",
        ],
        "large": ["9223372036854775808", "0x10", "1L", "NULL"],
        "price": ["100", "1.005", ".5", "5.", "1e1", '"1,5"', "NaN"],
        "day": ["2/29/2023", "4/31/2024", "13/1/2024", "0/1/2024", "1/1/24", "1/1/0000"]
        + ["001/1/2024", "1/1/20245", "2024-01-01"],
    }
    cases = [
        (column, value) for column, values in invalid_values.items() for value in values
    ]
    records = [
        ",".join(value if name == column else "" for name in TYPED_TABLE.columns)
        for column, value in cases
    ]
    assert parse_with_spark(spark, TYPED_TABLE, records) == [
        ("type", column) for column, _ in cases
    ]


def test_reports_first_invalid_column_and_prioritizes_shape_errors(spark):
    records = ["1,99999999999999999999,x,x", "x,,100,", "x,x,x", "," * 30_000]
    assert parse_with_spark(spark, TYPED_TABLE, records) == [
        ("type", "large"),
        ("type", "small"),
        ("shape", None),
        ("shape", None),
    ]


def test_supports_iso_date_format(spark):
    assert parse_with_spark(
        spark, TYPED_TABLE, [",,,2024-02-29", ",,,2/29/2024"], "yyyy-MM-dd"
    ) == [
        (None, None, None, datetime.date(2024, 2, 29)),
        ("type", "day"),
    ]


def test_date_validation_matches_calendar(spark):
    def get_expected_row(year: int, month: int, day: int) -> tuple:
        try:
            return None, None, None, datetime.date(year, month, day)
        except ValueError:
            return "type", "day"

    candidates = [*itertools.product((2023, 2024), range(14), range(33))]
    candidates += [(year, 2, 29) for year in range(10_000)]
    records = [f",,,{month}/{day}/{year:04d}" for year, month, day in candidates]
    assert parse_with_spark(spark, TYPED_TABLE, records) == [
        get_expected_row(*candidate) for candidate in candidates
    ]


def test_rejects_non_numeric_date_format(spark):
    with pytest.raises(ValueError, match="numeric date format"):
        parse_with_spark(spark, TYPED_TABLE, [",,,"], "MMM d, yyyy")


def test_detects_integer_overflow_near_type_bounds(spark):
    bounds = (2**31 - 1, -(2**31))
    numbers = [
        bound + sign * 10**exponent
        for bound in bounds
        for sign in (-1, 1)
        for exponent in range(11)
    ]
    expected = [
        (number, None, None, None) if -(2**31) <= number < 2**31 else ("type", "small")
        for number in numbers
    ]
    assert (
        parse_with_spark(spark, TYPED_TABLE, [f"{number},,," for number in numbers])
        == expected
    )


def test_preserves_unicode_characters(spark):
    characters = [
        chr(code_point)
        for code_point in range(0x10100)
        if not 0xD800 <= code_point < 0xE000
    ]
    records = [f'{c},"{c}""{c}"' for c in characters] + [
        f'"{c}",{c}' for c in characters
    ]
    actual = parse_with_spark(spark, TEXT_TABLE, records)
    mismatches = [
        (raw, parsed)
        for raw, parsed in zip(records, actual, strict=True)
        if parsed != reference_parse(raw)
    ]
    assert mismatches[:10] == []


def test_long_field_is_not_truncated(spark):
    description = 'a "quoted", long\r\nline\\' * 50_000
    record = ',"' + description.replace('"', '""') + '"'
    assert parse_with_spark(spark, TEXT_TABLE, [record, record[:-1]]) == [
        (None, description),
        ("shape", None),
    ]


def test_all_short_records_match_reference_parser(spark):
    max_length_by_alphabet = {'",\n\r \\\0': 6, '",a': 9}
    records = [
        "".join(characters)
        for alphabet, max_length in max_length_by_alphabet.items()
        for length in range(max_length + 1)
        for characters in itertools.product(alphabet, repeat=length)
    ]
    actual = parse_with_spark(spark, TEXT_TABLE, records)
    mismatches = [
        (raw, parsed)
        for raw, parsed in zip(records, actual, strict=True)
        if parsed != reference_parse(raw)
    ]
    assert mismatches[:10] == []


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.text(max_size=3), st.text()), min_size=50, max_size=100))
def test_arbitrary_unicode_matches_reference_parser(spark, pairs):
    quoted = [
        ",".join('"' + value.replace('"', '""') + '"' for value in pair)
        for pair in pairs
    ]
    records = quoted + [",".join(pair) for pair in pairs]
    assert parse_with_spark(spark, TEXT_TABLE, records) == [
        reference_parse(record) for record in records
    ]
