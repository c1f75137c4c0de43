"""Parsing of readings and times, and exact half-away-from-zero means."""

import datetime as dt
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazewatch.functions.values import rounded_reading, scaled_mean_expr, snapshot_time


def test_reading_text(spark):
    texts = ["45", " 45 ", "80.5", "12.25", "-2.5", "NA", "na", "", " ", "-", "N/A", None, "1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(rounded_reading(F.col("t"))).collect()]
    assert got == [45, 45, 81, 12, -3, 0, 0, 0, 0, 0, 0, 0, 1000]


def test_snapshot_time_is_day_first_with_two_digits(spark):
    texts = ["05-03-2024 10:00:00", "5-3-2024 10:00:00", "2024-03-05T10:00:00", "31-02-2024 10:00:00", "", None, "05-03-2024 24:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(snapshot_time(F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 3, 5, 10), None, None, None, None, None, None]


def _half_away(fr: Fraction) -> int:
    return (2 * fr.numerator + fr.denominator) // (2 * fr.denominator)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=30))
def test_scaled_mean_is_exact(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x long")
    agg = df.agg(F.sum("x").alias("s"), F.count(F.lit(1)).alias("n"))
    got = agg.select(scaled_mean_expr("s", "n", 6)).first()[0]
    exact = Fraction(sum(values) * 10**6, len(values))
    sign = -1 if exact < 0 else 1
    assert got == sign * _half_away(abs(exact))
