"""Strict parsing of CSV records.

Fields are comma-separated. A field either contains no comma, double quote or line break, or is
fully enclosed in double quotes with embedded quotes doubled. An unquoted empty field is null and
``""`` is an empty string. Nothing is trimmed, and backslashes are not escape characters.

Spark's CSV parser tolerates stray quotes, accepts ``1e3`` or ``1.005`` as monetary values and
cannot report which field is invalid. Records are therefore first validated against a regex built
from the table definition, and Spark parses only the valid ones. Neither step needs a shuffle.
"""

import re
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType

from salesmart.schema.table import Field, Table

MONTH_DAY_YEAR = "M/d/yyyy"

# Possessive quantifiers keep matching time linear and stack depth constant for any field length.
OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
ANY_FIELD = rf'(?:{OPEN_QUOTED_FIELD}"|[^,"\r\n]*+)'

# Spark's parser treats these characters as internal markers and drops them from a field.
_RESERVED_CHARS = "\0\ufffe\uffff"

_ANY_YEAR = "(?!0000)[0-9]{4}"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"

# Combinations of year, month and day patterns that form valid calendar dates.
_VALID_DATE_PATTERNS = (
    {"y": _ANY_YEAR, "M": "0?[1-9]|1[0-2]", "d": "0?[1-9]|1[0-9]|2[0-8]"},
    {"y": _ANY_YEAR, "M": "0?[13-9]|1[0-2]", "d": "29|30"},
    {"y": _ANY_YEAR, "M": "0?[13578]|1[02]", "d": "31"},
    {
        "y": f"[0-9][0-9]{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00",
        "M": "0?2",
        "d": "29",
    },
)


def is_valid_record(table: Table, date_format: str = MONTH_DAY_YEAR) -> Column:
    """Return whether ``csv_text`` matches the table's field count, types and length limits."""
    record_pattern = ",".join(
        _valid_field_pattern(field, date_format) for field in table.fields
    )
    return F.col("csv_text").rlike(rf"\A{record_pattern}\z")


def bad_records(
    records_df: DataFrame, table: Table, date_format: str = MONTH_DAY_YEAR
) -> DataFrame:
    """Validate each record's ``csv_text`` independently and return the invalid records.

    ``reason`` is 'shape' unless a record has exactly the table's number of well-formed fields.
    Otherwise it is 'type' or 'length' for the first invalid field, reported in ``column_name``.
    """
    text = F.col("csv_text")
    patterns = [_valid_field_pattern(field, date_format) for field in table.fields]
    is_well_formed = text.rlike(
        rf"\A(?:{ANY_FIELD},){{{len(patterns) - 1}}}+{ANY_FIELD}\z"
    )
    invalid_column = F.when(
        is_well_formed,
        F.get(F.lit(table.columns), _count_leading_valid_fields(text, patterns)),
    )
    text_columns = [field.name for field in table.fields if field.is_text]
    reason = (
        F.when(F.isnull("column_name"), "shape")
        .when(F.col("column_name").isin(text_columns), "length")
        .otherwise("type")
    )
    return (
        records_df.filter(~is_valid_record(table, date_format))
        .withColumn("column_name", invalid_column)
        .withColumn("reason", reason)
    )


def parse_values(
    records_df: DataFrame, table: Table, date_format: str = MONTH_DAY_YEAR
) -> DataFrame:
    """Parse ``csv_text`` and add the table's typed columns. All records must already be valid."""
    schema = table.schema.simpleString()
    sentinel = uuid4().hex
    # A null sentinel that appears in no file prevents quoted empty strings from being read as null.
    options = {
        "mode": "FAILFAST",
        "escape": '"',
        "nullValue": sentinel,
        "dateFormat": date_format,
    }

    # Reserved characters are rare. Encode them before parsing and restore them via JSON escapes.
    text = escaped = F.col("csv_text")
    has_no_reserved_chars = F.lit(True)
    for char in _RESERVED_CHARS:
        has_no_reserved_chars &= ~text.contains(char)
        escaped = F.replace(escaped, F.lit(char), F.lit(f"{sentinel}{ord(char):04x}"))
    json_text = F.to_json(F.from_csv(escaped, schema, options))
    unescaped = F.from_json(F.replace(json_text, F.lit(sentinel), F.lit(r"\u")), schema)

    values = F.when(has_no_reserved_chars, F.from_csv(text, schema, options)).otherwise(
        unescaped
    )
    return records_df.withColumn("values", values).select(
        *records_df.columns, "values.*"
    )


def _count_leading_valid_fields(text: Column, patterns: list[str]) -> Column:
    """Count the valid fields before the first invalid one."""
    prefix_pattern = "".join(f"(?:{pattern}," for pattern in patterns) + ")?+" * len(
        patterns
    )
    return F.regexp_count(
        F.regexp_extract(text, rf"\A{prefix_pattern}", 0), F.lit(f"{ANY_FIELD},")
    )


def _valid_field_pattern(field: Field, date_format: str) -> str:
    """Build a regex matching null or a value that satisfies the field's type and length limit."""
    match field.type:
        case StringType() if field.max_length:
            quantifier = f"{{0,{field.max_length}}}+"
            return rf'(?:"(?:[^"]|""){quantifier}"|[^,"\r\n]{quantifier})'
        case StringType():
            return ANY_FIELD
        case IntegerType():
            pattern = (
                f"{_integer_range_pattern(2**31 - 1)}|-{_integer_range_pattern(2**31)}"
            )
        case LongType():
            pattern = (
                f"{_integer_range_pattern(2**63 - 1)}|-{_integer_range_pattern(2**63)}"
            )
        case DecimalType(precision=precision, scale=scale):
            pattern = rf"-?(?=[0-9])0*+[0-9]{{0,{precision - scale}}}+(?:\.[0-9]{{1,{scale}}})?+"
        case DateType():
            pattern = _valid_date_pattern(date_format)
        case _:
            raise ValueError(f"{field.name}: no CSV notation for {field.sql_type}")
    return f'(?:{pattern}|"(?:{pattern})")?'


def _integer_range_pattern(max_value: int) -> str:
    """Build a regex matching integers from 0 to ``max_value``, allowing leading zeros."""
    digits = str(max_value)
    shorter_pattern = f"[0-9]{{0,{len(digits) - 1}}}+"
    same_length_patterns = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return (
        f"(?=[0-9])0*+(?:{'|'.join([shorter_pattern, *same_length_patterns, digits])})"
    )


def _valid_date_pattern(date_format: str) -> str:
    """Build a regex matching valid dates in a format of yyyy, M or MM, d or dd and separators."""
    tokens = re.split("([-/.])", date_format)
    if not re.fullmatch("MM? dd? yyyy", " ".join(sorted(tokens[::2]))):
        raise ValueError(
            f"not a numeric date format such as yyyy-MM-dd: {date_format!r}"
        )

    def to_regex(token: str, patterns: dict[str, str]) -> str:
        if token[0] not in patterns:
            return re.escape(token)
        leading_zero = "0" if len(token) > 1 else "0?"
        return f"(?:{patterns[token[0]].replace('0?', leading_zero)})"

    return "|".join(
        "".join(to_regex(token, patterns) for token in tokens)
        for patterns in _VALID_DATE_PATTERNS
    )
