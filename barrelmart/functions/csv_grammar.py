"""CSV record validation and parsing, with RFC 4180 quoting and a strict format per column type.

Spark's CSV reader accepts stray quotes, records truncated in the last field and numbers such as
``1.5d``. This module encodes the full record grammar, including integer ranges and leap days, as
one regex per table, so a line is validated in a single pass without allocating fields.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from barrelmart.functions import ColumnOrName, as_column
from barrelmart.functions.numbers import DECIMAL_NUMBER
from barrelmart.functions.text import matches

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
BROKEN_QUOTING = "not one CSV record"
WRONG_FIELD_COUNT = "wrong number of fields"


def _digit_range_pattern(limit: int) -> str:
    """Build a regex matching the integers from 0 to ``limit``.

    A smaller number has either fewer digits or a lower digit at the first differing position.
    """
    digits = str(limit)
    lower_patterns = [
        rf"{digits[:position]}[0-{int(digit) - 1}]\d{{{len(digits) - position - 1}}}"
        for position, digit in enumerate(digits)
        if digit != "0"
    ]
    return rf"0*(?:\d{{1,{len(digits) - 1}}}|{'|'.join(lower_patterns)}|{digits})"


def _integer_pattern(bits: int) -> str:
    bound = 2 ** (bits - 1)
    return rf"(?:\+?{_digit_range_pattern(bound - 1)}|-{_digit_range_pattern(bound)})"


_DAY_OF_ANY_YEAR = (
    r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)"
    r"|(?:0[13578]|1[02])-31)"
)
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = rf"(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"
_DATE = rf"(?!0000)(?:\d{{4}}-{_DAY_OF_ANY_YEAR}|{_LEAP_YEAR}-02-29)"
# In Java regex, greedy character classes are faster than possessive ones. The enclosing groups
# prevent backtracking.
_ANY_FIELD = r'(?>"(?:[^"]+|"")*+"|[^",\r\n]*)'

# Accepted text format for each Spark data type.
VALUE_PATTERNS = {
    "int": _integer_pattern(32),
    "bigint": _integer_pattern(64),
    "double": DECIMAL_NUMBER,
    "date": _DATE,
    "timestamp_ntz": rf"{_DATE} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}
# Table dumps may also contain fractional seconds, NaN and infinity.
FILE_VALUE_PATTERNS = {
    **VALUE_PATTERNS,
    "double": rf"{DECIMAL_NUMBER}|(?i:nan|[+-]?inf(?:inity)?)",
    "timestamp_ntz": rf"{VALUE_PATTERNS['timestamp_ntz']}(?:\.\d{{1,6}})?",
}


def is_text(field: StructField) -> bool:
    """Check whether the field is a string column."""
    return isinstance(field.dataType, StringType)


def type_mismatch_reason(field: StructField) -> str:
    """Return the error message for a value that does not match the field's type."""
    return f"{field.name} is not a valid {field.dataType.simpleString()}"


def _field_pattern(
    field: StructField, values: Mapping[str, str] = VALUE_PATTERNS
) -> str:
    if is_text(field):
        return _ANY_FIELD
    value_pattern = values[field.dataType.simpleString()]
    return rf'(?>(?:{value_pattern}|"(?:{value_pattern})?"|)(?=,|\z))'


def is_header(line: ColumnOrName, schema: StructType) -> Column:
    """Check whether the line lists the column names in order, ignoring case and a leading BOM."""
    header_pattern = ",".join(map(re.escape, schema.names))
    return F.coalesce(
        matches(line, f"(?i){BYTE_ORDER_MARK}?{header_pattern}"), F.lit(False)
    )


def is_record(line: ColumnOrName) -> Column:
    """Check whether the line is exactly one correctly quoted record, with any number of fields."""
    return matches(line, f"{_ANY_FIELD}(?:,{_ANY_FIELD})*+")


def fits_schema(
    line: ColumnOrName, schema: StructType, values: Mapping[str, str] = VALUE_PATTERNS
) -> Column:
    """Check whether the line is one record with an empty or correctly typed field per column."""
    return matches(line, ",".join(_field_pattern(field, values) for field in schema))


def record_defect(line: ColumnOrName, schema: StructType) -> Column:
    """Return the reason the line fails schema validation, or null if it is valid."""
    field_count_pattern = f"{_ANY_FIELD}(?:,{_ANY_FIELD}){{{len(schema) - 1}}}"
    reason = (
        F.when(fits_schema(line, schema), None)
        .when(~is_record(line), BROKEN_QUOTING)
        .when(~matches(line, field_count_pattern), WRONG_FIELD_COUNT)
    )
    for position, field in enumerate(schema):
        if not is_text(field):
            prefix_pattern = (
                rf"\A(?:{_ANY_FIELD},){{{position}}}{_field_pattern(field)}"
            )
            reason = reason.when(
                ~as_column(line).rlike(prefix_pattern), type_mismatch_reason(field)
            )
    return reason


def split_record(record: ColumnOrName) -> Column:
    """Split a correctly quoted record into an array of fields, preserving their quotes."""
    matched = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_ANY_FIELD}),"), 1
    )
    return F.when(as_column(record).contains('"'), matched).otherwise(
        F.split(record, ",")
    )


def unquote(field: ColumnOrName) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from :func:`split_record`."""
    field = as_column(field)
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def parse_typed_fields(fields: ColumnOrName, schema: StructType) -> dict[str, Column]:
    """Cast the fields of a valid record to their schema types. Empty fields become null."""
    values = {}
    for position, column in enumerate(schema):
        field = as_column(fields)[position]
        text = F.when(~field.isin("", '""'), unquote(field))
        values[column.name] = text.cast(column.dataType).alias(column.name)
    return values


def parse_string_fields(record: ColumnOrName, schema: StructType) -> Column:
    """Parse a record that matches the schema into a struct of strings. Empty fields become null.

    Spark's CSV parser is faster, but it treats NUL, U+FFFF and a leading BOM as special
    characters. Records containing any of these fall back to :func:`split_record`.
    """
    record = as_column(record)
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    csv_parsed = F.from_csv(
        record, string_schema.toDDL(), {"escape": '"', "mode": "FAILFAST"}
    )
    regex_parsed = F.transform(
        F.array(split_record(record)),
        lambda fields: F.struct(*parse_typed_fields(fields, string_schema).values()),
    )[0]
    has_special_chars = record.contains("\0") | record.contains("\uffff")
    return F.when(
        has_special_chars | record.startswith(BYTE_ORDER_MARK), regex_parsed
    ).otherwise(csv_parsed)
