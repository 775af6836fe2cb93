from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tests.support import evaluate_expression, frame, rows
from wattmart import session
from wattmart.functions import cells
from wattmart.functions.measures import mean, middle_sum, percent_change, weighted_mean
from wattmart.functions.sql import is_one_of

AMOUNTS = st.decimals("-99999999.99", "99999999.99", places=2) | st.integers(
    -20, 20
).map(Decimal)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_sql_mode(spark, request):
    with session.settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def assert_converts(spark, expression, expected: dict):
    assert (
        dict(zip(expected, evaluate_expression(spark, expected, expression)))
        == expected
    )


def test_to_decimal_rounds_half_away_from_zero_without_precision_loss(
    spark, either_sql_mode
):
    expected = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999999999999999999999999999": "1.00",
        " +48 ": "48.00",
        ".5": "0.50",
        "5.": "5.00",
        "1.205E2": "120.50",
        "-0.004": "0.00",
        "999.994": "999.99",
        "0e50": "0.00",
        "1e-999999999": "0.00",
        "0" * 60 + "7": "7.00",
    }
    assert_converts(
        spark, lambda text: cells.to_decimal(text, DecimalType(5, 2)), expected
    )


def test_to_decimal_returns_null_for_malformed_or_overflowing_input(
    spark, either_sql_mode
):
    # Intentionally malformed test data.
    malformed = [
        "",
        ".",
        "1,5",
        "1 000",
        "0x1F",
        "1d",
        "inf",
        "NaN",
        "1e",
        "1\n",
        "\t1",
        "١",
    ]
    too_large = ["999.995", "1e3", "1e99999999999"]
    assert set(
        evaluate_expression(
            spark,
            malformed + too_large,
            lambda text: cells.to_decimal(text, DecimalType(5, 2)),
        )
    ) == {None}
    assert_converts(
        spark,
        cells.is_number,
        dict.fromkeys(malformed, False) | dict.fromkeys(too_large, True),
    )


def test_to_timestamp_parses_only_valid_iso_dates(spark, either_sql_mode):
    valid = {
        " 2024-02-29 ": "2024-02-29 00:00:00",
        "0001-01-01T23:59:59": "0001-01-01 23:59:59",
    }
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "2024",
        "2024-1-1",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00",
    ]
    assert_converts(
        spark,
        lambda text: cells.to_timestamp(text).cast("string"),
        valid | dict.fromkeys(invalid),
    )


def test_extra_date_formats_are_opt_in(spark):
    assert evaluate_expression(spark, ["06/01/2021"], cells.to_timestamp) == [None]
    with_format = evaluate_expression(
        spark, ["06/01/2021"], lambda text: cells.to_timestamp(text, ["MM/dd/yyyy"])
    )
    assert with_format == ["2021-06-01 00:00:00"]


def test_to_flag_returns_null_for_unrecognized_values(spark):
    unrecognized = dict.fromkeys(["yes", "t", " true", "true\n", "1.0", None])
    assert_converts(
        spark,
        cells.to_flag,
        {"True": True, "1": True, "fALSE": False, "0": False} | unrecognized,
    )


def test_fit_to_length_trims_only_excess_trailing_spaces(spark):
    varchar_cases = {
        "V": "V",
        "V ": "V ",
        "VA   ": "VA",
        "🔌🔌": "🔌🔌",
        "VAX": None,
        " VA": None,
        "VA\t": None,
    }
    assert_converts(spark, lambda text: cells.fit_to_length(text, 2), varchar_cases)
    assert_converts(
        spark,
        lambda text: cells.fit_to_length(text, 2, padded=True),
        varchar_cases | {"V": "V "},
    )


def test_missing_tokens_match_exactly(spark):
    unchanged = {text: text for text in (" ", " NA", "na", "none")}
    assert_converts(
        spark,
        lambda _: cells.nullify_missing("value"),
        dict.fromkeys(cells.MISSING_TOKENS) | unchanged,
    )


def test_small_decimals_are_formatted_without_scientific_notation(
    spark, either_sql_mode
):
    formatted = evaluate_expression(
        spark,
        ["0", "-1e-8", "1234"],
        lambda n: cells.to_plain_string(n, DecimalType(12, 8)),
        "decimal(12,8)",
    )
    assert formatted == ["0.00000000", "-0.00000001", "1234.00000000"]


def test_is_one_of_escapes_sql_literals(spark):
    unsafe_values = ["it's", "back\\slash", "') OR ('1' = '1"]
    assert evaluate_expression(
        spark, [*unsafe_values, "other"], lambda _: is_one_of("value", unsafe_values)
    ) == [True, True, True, False]
    assert evaluate_expression(spark, ["any"], lambda _: is_one_of("value", [])) == [
        False
    ]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    pairs=st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=30, max_size=60),
    digits=st.integers(0, 2),
)
def test_percent_change_matches_exact_arithmetic(spark, pairs, digits):
    amounts_df = frame(
        spark,
        "old decimal(10,2), new decimal(10,2)",
        [*pairs, (8, 9), (8, 7), (-8, -9)],
    )
    for old, new, change in amounts_df.select(
        "*", percent_change(F.col("old"), F.col("new"), digits)
    ).collect():
        if old == 0:
            assert change is None
        else:
            scaled_change = Fraction(new - old) / Fraction(old) * 100 * 10**digits
            assert change * 10**digits == int(
                scaled_change + Fraction(1 if scaled_change > 0 else -1, 2)
            )


def test_means_ignore_null_values_and_negative_weights(spark):
    sales_df = frame(
        spark,
        "price decimal(10,4), sales decimal(15,2)",
        [(1, 1), (2, 3), (2, -5), (None, 9)],
    )
    means_df = sales_df.agg(
        mean("price"), weighted_mean(F.col("price"), F.col("sales"))
    )
    assert rows(means_df) == [(5 / 3, 1.75)]
    assert rows(sales_df.limit(0).agg(mean("price"))) == [(None,)]


def test_middle_sum_is_twice_the_median(spark):
    assert evaluate_expression(
        spark, [[], [3], [1, 4], [1, 2, 9]], middle_sum, "array<int>"
    ) == [None, 6, 5, 4]
