"""Tests for column expressions against hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, lit

from macroframe.functions.arrays import histogram, sorted_median
from macroframe.functions.dates import (
    MIDNIGHT,
    format_date,
    timestamp_ntz_literal,
    month_start,
    parse_date,
    shift_months,
    time_bucket,
)
from macroframe.functions.messages import decode_payload, encode_payload
from macroframe.functions.numbers import cell_value, finite
from macroframe.functions.text import fill_template, tokens
from macroframe.functions.vectors import is_vector, unit_length
from macroframe.session import create_small_df
from tests.awkward_tables import INFINITY, NAN


@pytest.fixture
def evaluate(spark):
    def apply(column_fn, values, data_type="string"):
        df = create_small_df(
            spark, enumerate(values), f"position int, value {data_type}"
        )
        return [
            row[0]
            for row in df.orderBy("position").select(column_fn(col("value"))).collect()
        ]

    return apply


def test_cell_value_parses_numeric_strings(evaluate):
    cells = {
        "'3.5'": 3.5,
        "''4''": 4,
        "1e3": 1000,
        " 2 ": 2,
        "' -2 '": -2,
        "5.": 5,
        "+.5": 0.5,
        "1E-2": 0.01,
    }
    assert evaluate(cell_value, cells) == list(cells.values())


def test_cell_value_returns_null_for_invalid_numbers(evaluate):
    cells = [
        None,
        ".",
        "",
        "1,000",
        " '5' ",
        "1d",
        "1f",
        "0x1p3",
        "1_000",
        "NaN",
        "inf",
    ]
    cells += ["1e999", "9" * 400, "４", "5\n"]
    assert evaluate(cell_value, cells) == [None] * len(cells)


def test_finite(evaluate):
    assert (
        evaluate(
            lambda _: finite("value"), [-1.5, NAN, INFINITY, -INFINITY, None], "double"
        )
        == [-1.5] + [None] * 4
    )


def test_parse_date_requires_valid_date_in_exact_format(evaluate):
    date_strings = [
        "2020-02-29",
        "2023-02-29",
        "2023-1-02",
        "2023-01-02 ",
        "2023-01-02T00",
        "0000-01-01",
        "2023",
        None,
    ]
    assert evaluate(parse_date, date_strings) == [date(2020, 2, 29)] + [None] * 7


def test_staging_date_format_round_trips(evaluate):
    dates = [date(2000, 12, 31), date(999, 1, 2)]
    date_strings = evaluate(
        lambda date_col: format_date(date_col, MIDNIGHT), dates, "date"
    )
    assert date_strings == ["2000-12-31 00:00:00", "0999-01-02 00:00:00"]
    assert evaluate(lambda text: parse_date(text, MIDNIGHT), date_strings) == dates


def test_month_arithmetic(evaluate):
    def build_shifted_dates(date_col):
        return array(
            shift_months(date_col, -6),
            shift_months(date_col, -6, overflow=True),
            month_start(date_col, -1),
        )

    assert evaluate(build_shifted_dates, [date(2023, 8, 31)], "date") == [
        [date(2023, 2, 28), date(2023, 3, 3), date(2023, 7, 1)]
    ]


def test_time_buckets_ignore_daylight_saving(spark):
    before, after = (
        time_bucket(timestamp_ntz_literal(datetime(2023, 3, 12, hour, 30)), 600)
        for hour in (2, 3)
    )
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert spark.range(1).select(after - before).first()[0] == 6
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_tokens(evaluate):
    texts = ["The 10-year Yield, über_alles 明日📈", "?!", None]
    assert evaluate(tokens, texts) == [
        ["the", "10", "year", "yield", "über", "alles", "明日"],
        [],
        [],
    ]


def test_fill_template_inserts_values_literally_and_rejects_unknown_fields(evaluate):
    rendered = evaluate(
        lambda text: fill_template("{{{a}}} {b}", a=text, b=lit("end")),
        ["{b} %s", None],
    )
    assert rendered == ["{{b} %s} end", "{} end"]
    with pytest.raises(ValueError, match="unknown template field"):
        fill_template("{typo}", a=lit(""))


def test_array_helpers(evaluate):
    assert evaluate(
        sorted_median, [[1, 2, 3, 10], [1, 2, 9], [4], []], "array<double>"
    ) == [2.5, 2, 4, None]
    assert evaluate(lambda a: histogram(a, 4), [[3, 0, 3, 1], []], "array<int>") == [
        [1, 1, 0, 2],
        [0, 0, 0, 0],
    ]
    assert evaluate(unit_length, [[0, -2], [0, 0]], "array<int>") == [[0, -1], None]


def test_is_vector_requires_expected_length_and_finite_elements(evaluate):
    vectors = [
        [1, 2],
        [1],
        [1, 2, 3],
        [1, None],
        [NAN, 1],
        [1, INFINITY],
        [-INFINITY, 1],
        [],
        None,
    ]
    assert (
        evaluate(lambda vector: is_vector(vector, 2), vectors, "array<float>")
        == [True] + [False] * 8
    )


def test_payload_encoding_round_trips(evaluate):
    # Synthetic message contents.
    contents = ["", 'a "quoted"\nline \\ é 📈', '"}}, {"type": "x"}]']
    decoded = evaluate(
        lambda text: decode_payload(encode_payload(lit("ai"), text)), contents
    )
    assert decoded == [("ai", content) for content in contents]
