"""Tests for text, numeric, date and key column expressions."""

import hashlib
import math
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barrelmart.functions import geo, keys, numbers, periods, text


@pytest.fixture
def apply(frame):
    """Apply a column function to the values and return an input-to-output mapping."""

    def evaluate(func, values, data_type="string"):
        df = frame(f"value {data_type}", [(value,) for value in values])
        return dict(df.select("value", func("value")).collect())

    return evaluate


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_sql_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def test_title_case_capitalises_after_punctuation(apply):
    expected = {
        "SIERRA-LUMBRE": "Sierra-Lumbre",
        "p.c.d.o.": "P.C.D.O.",
        "COSTA D'ALMIRA": "Costa D'almira",
        "A=B`C": "A=b`c",
        " ÑANDÚ  ÚNICO ": " Ñandú  Único ",
        "uno\tdos. tres_cuatro": "Uno\tDos. Tres_Cuatro",
        "ZONA 3A": "Zona 3a",
        "": "",
        None: None,
    }
    assert apply(text.title_case, expected) == expected


def test_display_case_breaks_on_all_punctuation_except_apostrophes(apply):
    expected = {
        "A=B`C": "A=B`C",
        "SIERRA–LUMBRE": "Sierra–Lumbre",
        "D'AL D’AL": "D'al D’al",
    }
    assert (
        apply(lambda name: text.title_case(name, text.DISPLAY_BREAKS), expected)
        == expected
    )


def test_parse_geojson_point_rejects_trailing_text(apply):
    point = '{"type":"Point","coordinates":[1,2]}'
    expected = {
        point: [1, 2],
        f"{point},{{}}] junk": None,
        f"{point}]": None,
        None: None,
    }
    assert apply(geo.parse_geojson_point, expected) == expected


def test_fold_name_normalises_case_accents_and_whitespace_but_keeps_punctuation(apply):
    expected = {
        "PENA ALTA": "PENA ALTA",
        "PENA  ALTA ": "PENA ALTA",
        " peña\tálta": "PENA ALTA",
        "Pen\N{COMBINING TILDE}a\N{NO-BREAK SPACE}Alta": "PENA ALTA",
        "Peña-Alta": "PENA-ALTA",
        None: None,
    }
    assert apply(text.fold_name, expected) == expected


def test_letters_and_digits_strips_punctuation(apply):
    assert set(
        apply(text.letters_and_digits, ["Río 2 S.R.L.", "RIO2 SRL"]).values()
    ) == {"RIO2SRL"}


def test_parse_decimal_accepts_only_decimal_numbers(apply, either_sql_mode):
    valid = {" 71.30 ": 71.3, "-1e2": -100.0, "+.5": 0.5, "7.": 7.0, "0": 0.0}
    invalid = dict.fromkeys(
        [".", "", "n/d", "NaN", "inf", "1.5d", "1,5", "0x10", "1 2", None]
    )
    assert apply(numbers.parse_decimal, valid | invalid) == valid | invalid


def test_finite_predicates_reject_nan_and_infinity(frame):
    values = [(-math.inf,), (-1.0,), (0.0,), (2.0,), (math.inf,), (math.nan,), (None,)]
    df = frame("value double", values)
    assert [row.value for row in df.filter(numbers.is_finite("value")).collect()] == [
        -1,
        0,
        2,
    ]
    assert [
        row.value for row in df.filter(numbers.is_finite_positive("value")).collect()
    ] == [2]


def test_zero_divisor_is_null_in_relative_change_but_raises_in_divide_or_fail(
    frame, either_sql_mode
):
    df = frame("now double, before double", [(3.0, 2.0), (3.0, 0.0), (None, 2.0)])
    changes = df.select(numbers.relative_change("now", "before")).collect()
    assert [change for (change,) in changes] == [0.5, None, None]
    with pytest.raises(PySparkException, match="the base is zero"):
        df.select(numbers.divide_or_fail("now", "before", "the base")).collect()


def test_parse_period_accepts_padded_and_unpadded_months(apply, either_sql_mode):
    january = date(2025, 1, 1)
    expected = {"2025-01": january, "2025-1": january, " 2025-1 ": january, None: None}
    assert apply(periods.parse_period, expected) == expected


@pytest.mark.parametrize(
    "written", ["2025-13", "2025-0", "2025", "2025-01-01", "25-01", ""]
)
def test_invalid_period_is_null_in_try_parse_but_raises_in_parse(
    apply, either_sql_mode, written
):
    assert apply(periods.try_parse_period, [written]) == {written: None}
    with pytest.raises(PySparkException, match="not a year and month"):
        apply(periods.parse_period, [written])


def test_make_period_raises_on_invalid_month(frame, either_sql_mode):
    with pytest.raises(PySparkException, match="not a month: 13"):
        frame("y int, m int", [(2020, 13)]).select(
            periods.make_period("y", "m")
        ).collect()


def test_date_functions_ignore_dst_in_session_time_zone(frame):
    before_dst = datetime(2017, 10, 14, 0, 30)
    in_dst_gap = datetime(2017, 10, 15, 0, 30, 0, 250)
    result_df = frame(
        "a timestamp_ntz, b timestamp_ntz", [(before_dst, in_dst_gap)]
    ).select(
        periods.seconds_between("a", "b"), periods.day_of("b"), periods.month_of("b")
    )
    assert tuple(result_df.first()) == (
        86400.00025,
        date(2017, 10, 15),
        date(2017, 10, 1),
    )


def test_surrogate_key_is_md5_of_concatenated_columns(frame):
    df = frame("day date, name string", [(date(2020, 1, 1), "Ñire")])
    key = df.select(keys.surrogate_key("day", "name")).first()[0]
    assert key == hashlib.md5("2020-01-01-Ñire".encode()).hexdigest()


def test_surrogate_key_distinguishes_null_from_empty_string(frame):
    df = frame(
        "a string, b string", [("x", None), (None, "x"), ("x", ""), (None, None)]
    )
    assert df.select(F.count_distinct(keys.surrogate_key("a", "b"))).first()[0] == 4


def test_positive_and_negative_zero_produce_same_key(frame):
    df = frame("value double", [(0.0,), (-0.0,)])
    assert (
        df.select(keys.surrogate_key(keys.unsigned_zero("value"))).distinct().count()
        == 1
    )
