"""Test column expressions on hand-picked values."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from grantlake.functions import coercion, dates, text, vectors


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(request, frame, setting):
    """Return a helper that applies an expression to each value. Runs with ANSI mode on and off."""

    def evaluate_expression(expression, values, dtype="string"):
        df = frame(f"value {dtype}", *((value,) for value in values))
        with setting("spark.sql.ansi.enabled", request.param):
            return [row[0] for row in df.select(expression(F.col("value"))).collect()]

    return evaluate_expression


def test_trim_space_strips_unicode_whitespace(evaluate):
    cases = {"\t a b\xa0\u3000\n": "a b", " ": "", "\u200ba": "\u200ba", None: None}
    assert evaluate(text.trim_space, cases) == list(cases.values())


def test_country_key_normalizes_case_and_whitespace(evaluate):
    assert evaluate(text.country_key, ["Île de \xa0Vorn", "na", ""]) == [
        "ÎLE_DE_VORN",
        "NA",
        "",
    ]


def test_tokens_are_split_before_lowercasing(evaluate):
    actual = evaluate(text.tokens, ["It's a_b, X2 风能🌱Ж", "İz", "?!"])
    assert actual == [["it", "s", "a", "b", "x2", "风能", "ж"], ["i\u0307z"], []]


def test_to_timestamp_parses_only_valid_iso_dates(evaluate):
    valid = {
        " 2024-02-29 ": datetime(2024, 2, 29),
        "2023-03-12T02:30:00": datetime(2023, 3, 12, 2, 30),
    }
    invalid = [
        "2023-02-29",
        "2020",
        "2020-1-1",
        "2020-01-01 10:00",
        "01/02/2020",
        "0000-01-01",
        None,
    ]
    assert (
        evaluate(coercion.to_timestamp, [*valid, *invalid])
        == [*valid.values()] + [None] * 7
    )


def test_extra_date_formats_are_strict(evaluate):
    values = [
        "01/02/2020",
        "2020-02-01",
        "1/2/2020",
        "31/02/2020",
        "01/02/20",
        "01/02/2020 x",
    ]
    actual = evaluate(lambda col: coercion.to_timestamp(col, ["dd/MM/yyyy"]), values)
    assert actual == [datetime(2020, 2, 1)] * 2 + [None] * 4


def test_to_amount_parses_only_finite_decimals(evaluate):
    valid = {" 12.5 ": 12.5, "-1E2": -100, "+.5": 0.5, "7.": 7}
    invalid = ["1,5", "NaN", "inf", "12d", "1e999", "1 000", "1\n", ""]
    assert (
        evaluate(coercion.to_amount, [*valid, *invalid])
        == [*valid.values()] + [None] * 8
    )


def test_decimal_separator_is_not_parsed_as_thousands_separator(evaluate):
    actual = evaluate(
        lambda col: coercion.to_amount(col, ","), ["1,250", "2.5", "1.000,5", ",5"]
    )
    assert actual == [1.25, 2.5, None, None]


def test_to_integer_accepts_at_most_eighteen_ascii_digits(evaluate):
    actual = evaluate(
        coercion.to_integer, ["+007", "-0", "9" * 18, "9" * 19, "1.0", "٣"]
    )
    assert actual == [7, 0, 10**18 - 1, None, None, None]


def test_durations_are_floored_and_ignore_daylight_saving(evaluate):
    start = lit("2023-03-11 12:00:00").cast("timestamp_ntz")
    ends = [
        datetime(2023, 3, 12, 12),
        datetime(2023, 3, 12, 11),
        datetime(2023, 3, 11, 11),
        None,
    ]
    actual = evaluate(
        lambda end: dates.duration_days(start, end), ends, "timestamp_ntz"
    )
    assert actual == [1, 0, -1, None]


def test_calendar_parts_use_iso_week_at_year_boundary(evaluate):
    def build_date_parts(timestamp):
        return struct(
            dates.date_key(timestamp), *dates.calendar_parts(timestamp).values()
        )

    (actual,) = evaluate(
        build_date_parts, [datetime(2021, 1, 3, 23, 30)], "timestamp_ntz"
    )
    assert tuple(actual) == (20210103, 2021, 1, 1, "January", 53, 7)


def test_vector_validation_errors(evaluate):
    values = [
        None,
        [],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [0.0, -0.0],
        [0.0, -1.0],
    ]
    actual = evaluate(
        lambda vector: vectors.vector_validation_error(vector, 2),
        values,
        "array<float>",
    )
    assert actual == ["no_vector", "wrong_width", *["not_finite"] * 3, "zero", None]


def test_similarity_is_one_minus_cosine_distance(evaluate):
    def similarity_to_x_axis(vector):
        return vectors.distance_to_similarity(
            vectors.cosine_distance(vector, lit([2.0, 0.0]))
        )

    assert evaluate(similarity_to_x_axis, [[1.0, 1.0], [0.0, 0.0]], "array<float>") == [
        0.707107,
        None,
    ]
