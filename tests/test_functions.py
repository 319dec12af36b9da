import random
from math import inf, nan

from pyspark.sql import functions as F

from tastemill.functions import numbers, vectors
from tastemill.functions.ratings import clamp
from tests.datasets import make_df


def evaluate(spark, column_fn, values):
    df = make_df(spark, [(value,) for value in values], "x double")
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def test_short_text_formats_twelve_significant_digits(spark):
    rng = random.Random(1)
    values = [
        4.0,
        0.0,
        11 / 3,
        0.05,
        1 / 300,
        3 + 1 / 4096,
        3 + 3 / 4096,
        4.9999999999999,
    ]
    values += [rng.randint(1, 5000) / rng.randint(1000, 2000) for _ in range(500)]
    assert evaluate(spark, numbers.short_text, values) == [
        str(float(f"{x:.12g}")) for x in values
    ]


def test_full_text_formats_full_precision_without_unnecessary_exponents(spark):
    values = [5.1, -0.25, 0.0, 0.0001, -0.000123, 12345678.5, 3e12, 1 / 3]
    assert evaluate(spark, numbers.full_text, values) == [
        repr(value) for value in values
    ]


def test_truncation_to_tenths_preserves_exact_tenths(spark):
    values = [4.5, 4.58, 1.0, 0.1 + 0.7, 8.999999999999]
    assert evaluate(spark, numbers.cut_to_tenths, values) == [4.5, 4.5, 1.0, 0.8, 9.0]


def test_truncation_by_float_division_matches_python(spark):
    values = [n / 4 for n in range(4, 2000)]
    truncated = evaluate(
        spark, lambda x: numbers.cut_to_tenths(x, by_float_division=True), values
    )
    assert truncated == [(value // 0.1) / 10 for value in values]


def test_clamp_returns_null_for_nan_and_null(spark):
    assert evaluate(spark, clamp, [-1.0, 2.5, 7.0, nan, None]) == [
        0.0,
        2.5,
        5.0,
        None,
        None,
    ]


def test_is_finite_rejects_infinity_nan_and_null(spark):
    assert evaluate(spark, numbers.is_finite, [1e308, inf, -inf, nan, None]) == [
        True
    ] + 4 * [False]


def test_cosine_is_zero_for_zero_vector(spark):
    def cosine_with_diagonal(x):
        return vectors.cosine(F.array(x, x), F.lit([3.0, 3.0]))

    assert evaluate(spark, cosine_with_diagonal, [0.0, 2.0, -0.1]) == [0.0, 1.0, -1.0]
