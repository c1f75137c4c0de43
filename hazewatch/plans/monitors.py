"""Checks of single monitors against their surroundings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazewatch.config import DEFAULT_SPEC, LOCATION_COLUMNS, TS, AirQualitySpec
from hazewatch.functions.keys import surrogate_key
from hazewatch.functions.values import scaled_mean_expr, scaled_to_decimal
from hazewatch.operators.joins import cut_lineage
from hazewatch.operators.neighbours import nearest_neighbours
from hazewatch.plans.store import read_input


def hourly_values(stations: DataFrame, spec: AirQualitySpec = DEFAULT_SPEC) -> DataFrame:
    """Each station's largest value of every measure in a clock hour; 0 means missing and becomes NULL."""
    return stations.groupBy(surrogate_key(*LOCATION_COLUMNS).alias("station_key"), F.date_trunc("hour", TS).alias("hour")).agg(
        *[F.nullif(F.max(c), F.lit(0)).alias(c) for c in spec.measure_columns])


def neighbour_check(stations: DataFrame, spec: AirQualitySpec = DEFAULT_SPEC) -> DataFrame:
    """Every station beside its nearest neighbour, pollutant by pollutant.

    A monitor that drifts differs from its neighbour on average; one that is
    stuck doesn't move with it. Compared are the hours in which both have a
    value. Sums of whole numbers give exact means and correlations.
    """
    locations = cut_lineage(stations.select(*LOCATION_COLUMNS).distinct().withColumn("station_key", surrogate_key(*LOCATION_COLUMNS)))
    near = cut_lineage(nearest_neighbours(locations, "station_key", list(LOCATION_COLUMNS)))
    hourly = hourly_values(stations, spec)
    other = hourly.select(F.col("station_key").alias("neighbour"), "hour", *[F.col(c).alias(f"near_{c}") for c in spec.measure_columns])
    paired = hourly.join(near.select("station_key", "neighbour"), "station_key").join(other, ["neighbour", "hour"])

    sums = []
    for c in spec.measure_columns:
        a, b = F.col(c), F.col(f"near_{c}")
        shared = a.isNotNull() & b.isNotNull()
        terms = {"n": F.lit(1), "a": a, "b": b, "aa": a * a, "bb": b * b, "ab": a * b, "diff": a - b}
        sums += [F.coalesce(F.sum(F.when(shared, term.cast("long"))), F.lit(0)).alias(name) for name, term in terms.items()]
    n_terms = len(sums) // len(spec.measures)
    per_measure = [F.struct(F.lit(m.label).alias("pollutant"), *sums[i * n_terms:(i + 1) * n_terms]) for i, m in enumerate(spec.measures)]
    compared = paired.groupBy("station_key").agg(F.array(*per_measure).alias("measured"))
    # a station without any shared hour still has a row for each pollutant
    labels = F.array(*[F.struct(F.lit(m.label).alias("pollutant"), *[F.lit(0).cast("long").alias(name) for name in terms]) for m in spec.measures])
    rows = near.join(compared, "station_key", "left").select(
        "station_key", "neighbour", "distance_km", F.inline(F.coalesce("measured", labels)))

    def spread(one: str, two: str, product: str):
        n, x, y, xy = (F.col(c).cast("decimal(38,0)") for c in ("n", one, two, product))
        return (n * xy - x * y).cast("double")

    correlation = spread("a", "b", "ab") / F.sqrt(spread("a", "a", "aa")) / F.sqrt(spread("b", "b", "bb"))
    varied = (spread("a", "a", "aa") > 0) & (spread("b", "b", "bb") > 0)
    names = locations.select(F.col("station_key").alias("neighbour"), F.col("city").alias("neighbour_city"), F.col("station").alias("neighbour_station"))
    return rows.join(locations, "station_key").join(names, "neighbour").select(
        *LOCATION_COLUMNS, "pollutant", "neighbour_city", "neighbour_station", "distance_km",
        F.col("n").alias("shared_hours"),
        F.when(F.col("n") > 0, scaled_to_decimal(scaled_mean_expr("diff", "n", 6), 6)).alias("mean_difference"),
        F.when(varied, F.round(correlation, 6)).alias("correlation"))


def neighbour_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station of the station measures beside its nearest neighbour."""
    return neighbour_check(read_input(spark, tables_dir, "station_measures"))
