"""Unit tests for the column rules on individual values. All malformed input is synthetic."""

import math
from datetime import datetime, timedelta, timezone
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from retail_lake.functions import geo, numbers, text, times
from retail_lake.operators.frames import create_small_dataframe
from retail_lake.plans import rules
from tests.conftest import create_session

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
ACCEPTED_TIMES = st.datetimes(datetime(2000, 1, 1), datetime(2025, 12, 31))
NON_DEFAULT_SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/Santiago",
}

CASES = {
    text.trimmed: {
        " a  b\r\n": "a  b",
        "\x1c\x85\u2028é\xa0\u3000": "é",
        "\u200bx\x00": "\u200bx\x00",
        "~tilde~": "~tilde~",
        "à": "à",
        "nan": "nan",
        **dict.fromkeys(["", "\t", " \u1680 "]),
    },
    text.city_form: {
        "são \t PAULO ": "São Paulo",
        "d'oeste": "D'oeste",
        "MOGI-GUACU": "Mogi-guacu",
        "água\xa0de lindóia": "Água De Lindóia",
        "a\u0301gua": "A\u0301gua",
        " ": None,
    },
    text.location_code: {" sp ": "BR-SP", "zz": "BR-ZZ", "\n": None},
    text.lower_case: {" Credit_CARD\t": "credit_card", "": None},
    text.without_accents: {
        "São José": "Sao Jose",
        "Sa\u0303o": "Sao",
        "Łódź ﬁ": "Łodz ﬁ",
    },
    text.words: {"Ótimo, ótimo!\r\nx2y 📦": ["ótimo", "ótimo", "x", "y"], "12": []},
    numbers.parse_double: {
        "58.90": 58.9,
        " +5.\xa0": 5.0,
        "-.5": -0.5,
        "1E3": 1000.0,
        "0" * 30 + "1": 1.0,
        **dict.fromkeys(
            [
                "1,5",
                "1d",
                "1f",
                "0x1p3",
                "inf",
                "NaN",
                "1e999",
                "9" * 400,
                "1_000",
                "١",
                ".",
                "",
                "1e",
            ]
        ),
    },
    numbers.parse_integer: {
        "3.9": 3,
        "-3.9": -3,
        "-0.5": 0,
        "2e3": 2000,
        str(-(2**63)): -(2**63),
        **dict.fromkeys([str(2**63), "1e30", "three"]),
    },
    rules.AMOUNT: {"0": 0.0, "-0.01": None},
    rules.QUANTITY: {"-0.5": 0, "-1": None},
    rules.SCORE: {"5.9": 5, "1": 1, "0": None, "6": None},
    rules.category_name: {
        " Casa ": "Casa",
        " ": "sem_categoria",
        None: "sem_categoria",
    },
    times.parse_timestamp: {
        "2000-01-01": datetime(2000, 1, 1),
        "2025-12-31 23:59:59.999999": datetime(2025, 12, 31, 23, 59, 59, 999999),
        "\t2022-09-11T00:30 ": datetime(2022, 9, 11, 0, 30),
        "2022-09-11 00:30:00Z": datetime(2022, 9, 11, 0, 30),
        "1999-12-31T23:00-03:00": datetime(2000, 1, 1, 2),
        "2020-01-01 00:00+18:00": datetime(2019, 12, 31, 6),
        "2022/9/11": datetime(2022, 9, 11),
        "02/10/2017": datetime(2017, 2, 10),
        "13/1/2017": datetime(2017, 1, 13),
        "20240229": datetime(2024, 2, 29),
        **dict.fromkeys(
            [
                "1999-12-31 23:59:59",
                "2026-01-01",
                "2025-12-31T23:00-01:00",
                "2017-02-30",
                "31/4/2020",
            ]
        ),
        **dict.fromkeys(
            [
                "2020-01-01 24:00:00",
                "2020-01-01 23:59:60",
                "2020-01-01 00:00+18:01",
                "2020-01-01Z",
            ]
        ),
        **dict.fromkeys(
            [
                "2020-1-1",
                "2020",
                "2020-01",
                "2020-01-01 10",
                "2020-01-01 10:00:00.1234567",
                "now",
                "",
            ]
        ),
    },
    times.read_time_leniently: {
        "2024-03-05T10:30Z": datetime(2024, 3, 5, 10, 30),
        "05/03/2024 10:30": datetime(2024, 5, 3, 10, 30),
        "13/03/2024 1:30:59": datetime(2024, 3, 13, 1, 30, 59),
        " 2022/9/11 0:30\t": datetime(2022, 9, 11, 0, 30),
        "29 fEB 2024": datetime(2024, 2, 29),
        **dict.fromkeys(
            [
                "29 Feb 2023",
                "5 March 2024",
                "5 Xyz 2024",
                "1/2/2024 24:00",
                "1/2/2024 10:5",
            ]
        ),
    },
}


def apply(spark, rule, values: list) -> list:
    df = create_small_dataframe(spark, [(value,) for value in values], "value string")
    return [row[0] for row in df.select(rule(col("value"))).collect()]


@pytest.mark.parametrize("rule", CASES)
@pytest.mark.parametrize("setting", [{}, NON_DEFAULT_SESSION_SETTINGS])
def test_rule(spark, rule, setting):
    expected = {None: None} | CASES[rule]
    # The shuffle prevents constant folding, so the test exercises Spark's generated code.
    df = create_small_dataframe(
        create_session(spark, setting), [(value,) for value in expected], "value string"
    ).repartition(1)
    assert dict(df.select("value", rule(col("value"))).collect()) == expected


def test_year_range_and_country_are_configurable(spark):
    parse_through_2030 = partial(times.parse_timestamp, last_year=2030)
    assert apply(spark, parse_through_2030, ["2028-01-01"]) == [datetime(2028, 1, 1)]
    assert apply(spark, lambda value: text.location_code(value, "MX"), ["jal"]) == [
        "MX-JAL"
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text(st.sampled_from(text.WHITE_SPACE + "aZéÇ-'~!1")), min_size=40))
def test_text_normalization_matches_python(spark, values):
    assert apply(spark, text.trimmed, values) == [
        value.strip() or None for value in values
    ]
    assert apply(spark, text.city_form, values) == [
        " ".join(map(str.capitalize, v.split())) or None for v in values
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.floats(), min_size=40))
def test_finite_numbers_round_trip(spark, values):
    expected = [value if math.isfinite(value) else None for value in values]
    assert apply(spark, numbers.parse_double, list(map(repr, values))) == expected


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(ACCEPTED_TIMES, st.integers(-18 * 60, 18 * 60)), min_size=20))
def test_timestamps_round_trip_with_any_utc_offset(spark, cases):
    localized = (
        ts.replace(tzinfo=timezone.utc).astimezone(timezone(timedelta(minutes=offset)))
        for ts, offset in cases
    )
    iso_strings = [ts.isoformat() for ts in localized]
    assert apply(spark, times.parse_timestamp, iso_strings) == [ts for ts, _ in cases]


def test_calendar_arithmetic_ignores_dst_transition(spread):
    interval = datetime(2022, 9, 11, 0, 30), datetime(2022, 9, 12, 12, 30)
    df = create_small_dataframe(spread, [interval], "a timestamp_ntz, b timestamp_ntz")
    row = df.select(
        times.hour_start("a"), times.month_key("a"), times.elapsed("a", "b")
    ).first()
    assert tuple(row) == (datetime(2022, 9, 11), "2022-09", 1.5)


def test_distances(spark):
    pairs = [
        (-23.5, -46.6, -23.5, -46.6),
        (0.0, 179.5, 0.0, -179.5),
        (90.0, 0.0, -90.0, 0.0),
        (None, 0.0, 0.0, 0.0),
    ]
    df = create_small_dataframe(
        spark, pairs, "a double, b double, c double, d double"
    ).select(geo.distance_km(*"abcd"))
    assert [row[0] for row in df.collect()] == [
        0.0,
        pytest.approx(111.19493),
        pytest.approx(6371 * math.pi),
        None,
    ]
