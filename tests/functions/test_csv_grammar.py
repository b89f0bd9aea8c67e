"""Test the CSV record grammar against Python's built-in parsers. Malformed lines are synthetic."""

import csv
import io
from datetime import date
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barrelmart.functions import csv_grammar as grammar
from barrelmart.sources.csv_files import parse_records


def evaluate_lines(frame, validator, ddl, lines):
    df = frame("line string", [(line,) for line in lines])
    return dict(df.select("line", validator("line", StructType.fromDDL(ddl))).collect())


def is_valid_date(text):
    try:
        return bool(date.fromisoformat(text))
    except ValueError:
        return False


def test_accepts_only_valid_calendar_dates(frame):
    years = (0, 1, 4, 100, 400, 1900, 2000, 2023, 2024, 9999)
    days = [
        f"{y:04d}-{m:02d}-{d:02d}" for y, m, d in product(years, range(14), range(33))
    ]
    actual = evaluate_lines(frame, grammar.fits_schema, "day date", days)
    assert actual == {day: is_valid_date(day) for day in days}


def test_accepts_only_integers_within_type_range(frame):
    for data_type, bits in (("int", 32), ("bigint", 64)):
        bound = 2 ** (bits - 1)
        offsets = [0, *(sign * 10**power for sign in (1, -1) for power in range(20))]
        numbers = [limit + offset for limit in (bound, -bound) for offset in offsets]
        formatted = [
            fmt.format(number) for number in numbers for fmt in ("{}", "{:+025d}")
        ]
        actual = evaluate_lines(
            frame, grammar.fits_schema, f"number {data_type}", formatted
        )
        assert actual == {text: -bound <= int(text) < bound for text in formatted}


def test_record_defect_returns_rejection_reason(frame):
    expected = {
        'a,1.5,"2020-01-01 23:59:59"': None,
        '"a,""b""\n",-.5e3,': None,
        ',"",': None,
        'a"b,1,': grammar.BROKEN_QUOTING,
        '"a"b,1,': grammar.BROKEN_QUOTING,
        'a,1,"2020': grammar.BROKEN_QUOTING,
        "a,1,\n": grammar.BROKEN_QUOTING,
        "a,1": grammar.WRONG_FIELD_COUNT,
        "a,1,,": grammar.WRONG_FIELD_COUNT,
        'a,"1.234,50",': "price is not a valid double",
        "a, 1,": "price is not a valid double",
        "a,NaN,": "price is not a valid double",
        "a,1,2020-01-01 24:00:00": "time is not a valid timestamp_ntz",
        "a,1,2020-01-01": "time is not a valid timestamp_ntz",
    }
    ddl = "name string, price double, time timestamp_ntz"
    assert evaluate_lines(frame, grammar.record_defect, ddl, expected) == expected


def test_header_ignores_only_case_and_byte_order_mark(frame):
    valid = dict.fromkeys(["a,b", "A,B", "\N{BYTE ORDER MARK}a,b"], True)
    invalid = dict.fromkeys(["b,a", "a, b", "a,b,", "a", "", None], False)
    assert (
        evaluate_lines(frame, grammar.is_header, "a int, b int", valid | invalid)
        == valid | invalid
    )


def test_very_long_field_is_fully_validated(frame):
    field = '"' + 'a"",' * 200_000
    actual = evaluate_lines(
        frame, grammar.fits_schema, "text string", [field, field + '"']
    )
    assert (actual[field], actual[field + '"']) == (False, True)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(*[st.text('a ",\\\n\r#ñ', max_size=5)] * 3), min_size=60, max_size=60
    )
)
def test_csv_records_round_trip(spark, records):
    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    lines = spark.range(1).select(
        F.explode(F.lit(list(map(to_csv_line, records)))).alias("line")
    )
    split_fields = lines.select(
        F.transform(grammar.split_record("line"), grammar.unquote)
    )
    assert [tuple(fields) for (fields,) in split_fields.collect()] == records
    parsed = parse_records(
        lines, "line", StructType.fromDDL("a string, b string, c string")
    )
    assert parsed.collect() == [
        tuple(field or None for field in record) for record in records
    ]


def test_parses_all_short_strings_quoted_and_unquoted(frame):
    alphabet = 'a ",\\\n\r#\t\0\N{BYTE ORDER MARK}\uffff'
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    texts += map("".join, product('a ",', repeat=6))
    cases = [(text, '"' + text.replace('"', '""') + '"') for text in texts]
    cases += [(text, text) for text in texts if text and not set(text) & set('",\r\n')]
    for ddl in ("a string", "a string, b string, c string"):
        schema = StructType.fromDDL(ddl)
        lines = frame(
            "line string", [(",".join([field] * len(schema)),) for _, field in cases]
        )
        expected = [(text or None,) * len(schema) for text, _ in cases]
        assert parse_records(lines, "line", schema).collect() == expected
