"""Scoring functions on small hand-built rows, including NULLs, ties, negatives and band edges."""

from decimal import Decimal

from pyspark.sql import functions as F

from hazewatch.config import DEFAULT_SPEC
from hazewatch.functions.scoring import (
    band_color,
    coverage_gate,
    marker_radius,
    prominent_pollutant,
    register_sql_functions,
    rollup_index,
    station_index,
    truncate_or_zero,
)

M = DEFAULT_SPEC.measure_columns
SCHEMA = ", ".join(f"{c} double" for c in M)


def _row(spark, **values):
    return spark.createDataFrame([tuple(None if values.get(c) is None else float(values[c]) for c in M)], SCHEMA)


def test_all_null_gives_first_label_and_zero_gate(spark):
    r = _row(spark).select(prominent_pollutant().alias("p"), coverage_gate().alias("g"), station_index().alias("a")).first()
    assert (r.p, r.g, r.a) == ("PM25", 0, 0)


def test_negative_gas_counts_and_zero_does_not(spark):
    assert _row(spark, pm25_avg=1, so2_avg=-1, no2_avg=1).select(coverage_gate()).first()[0] == 3
    assert _row(spark, pm25_avg=-1, so2_avg=1, no2_avg=1).select(coverage_gate()).first()[0] == 2
    assert _row(spark, pm25_avg=5, so2_avg=0, no2_avg=1).select(coverage_gate()).first()[0] == 2


def test_gas_count_is_capped(spark):
    row = _row(spark, pm10_avg=3, so2_avg=1, no2_avg=1, nh3_avg=1, co_avg=1, o3_avg=1)
    assert row.select(coverage_gate()).first()[0] == 3


def test_tie_goes_to_earliest_measure(spark):
    assert _row(spark, pm10_avg=81, no2_avg=81, co_avg=12).select(prominent_pollutant()).first()[0] == "PM10"
    assert _row(spark, so2_avg=5, o3_avg=5).select(prominent_pollutant()).first()[0] == "SO2"


def test_truncation_toward_zero(spark):
    df = spark.createDataFrame([(2.7,), (-2.7,), (None,)], "x double")
    assert [r[0] for r in df.select(truncate_or_zero(F.col("x"))).collect()] == [2, -2, 0]


def test_station_index_is_largest_truncated_measure_when_gated(spark):
    row = _row(spark, pm25_avg=120.9, pm10_avg=95, so2_avg=10, no2_avg=40)
    assert row.select(station_index()).first()[0] == 120
    assert _row(spark, pm10_avg=200, co_avg=15).select(station_index()).first()[0] == 0


def test_rollup_index_gates_on_rounded_means(spark):
    df = spark.createDataFrame([(Decimal("50.5"), Decimal("0.4"), Decimal("3"))], "a decimal(22,6), b decimal(22,6), c decimal(22,6)")
    means = {c: F.lit(0).cast("decimal(22,6)") for c in M}
    means.update(pm25_avg=F.col("a"), so2_avg=F.col("b"), no2_avg=F.col("c"))
    rounded = {c: F.round(v, 0) for c, v in means.items()}
    gated = df.select(rollup_index(means, rounded).alias("x")).first().x
    ungated = df.select(rollup_index(means, means).alias("x")).first().x
    assert gated == 0 and ungated == Decimal("50.5")


def test_bands_and_radius(spark):
    values = [0, 50, 51, 100, 101, 150, 151, 200, 201, 300, 301, 13, 14]
    df = spark.createDataFrame([(v,) for v in values], "aqi long")
    got = [(r.c, r.r) for r in df.select(band_color(F.col("aqi")).alias("c"), marker_radius(F.col("aqi")).alias("r")).collect()]
    colors = [c for c, _ in got]
    assert colors[0] == colors[1] == [0, 228, 0, 160]
    assert colors[2] == colors[3] == [255, 255, 0, 160]
    assert colors[4] == colors[5] == [255, 126, 0, 160]
    assert colors[6] == colors[7] == [255, 0, 0, 160]
    assert colors[8] == colors[9] == [143, 63, 151, 160]
    assert colors[10] == [126, 0, 35, 160]
    assert got[11][1] == 2000 and got[12][1] == 2100


def test_sql_functions(spark):
    register_sql_functions(spark)
    r = spark.sql(
        "SELECT prominent_index(NULL, NULL, NULL, NULL, NULL, NULL, NULL) AS p, "
        "three_sub_index_criteria(1, 0, -1, 1, 0, 0, 0) AS g, get_int(-2.7) AS i, get_int(NULL) AS z"
    ).first()
    assert (r.p, r.g, r.i, r.z) == ("PM25", 3, -2, 0)
