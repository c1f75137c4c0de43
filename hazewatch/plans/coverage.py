"""Coverage and spread analyses over the station rows.

* ``station_coverage``: per station and day, how many snapshots it sent, the
  share of them in which each pollutant was non-zero, and the share in which
  the coverage gate was met (the index could be published). Shows which
  stations keep their index at 0 for lack of data rather than clean air.
* ``city_day_spread``: per city and day, the city index beside the largest
  station index and the number of stations with a published index, since a city's
  index is a mean of means and can sit well below its worst station.

Both are single aggregations with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazewatch.config import DEFAULT_SPEC, LOCATION_COLUMNS, TS, AirQualitySpec
from hazewatch.functions.scoring import coverage_gate, station_index
from hazewatch.operators.joins import bounded_broadcast, cut_lineage

CITY_DAY_KEYS = ("measurement_date", "country", "state", "city")


def station_coverage(stations: DataFrame, spec: AirQualitySpec = DEFAULT_SPEC) -> DataFrame:
    """Per day and station location: snapshot count, non-zero share of each measure, gated share."""
    flags = stations.select(
        F.to_date(TS).alias("measurement_date"),
        *LOCATION_COLUMNS,
        *[F.when(F.coalesce(F.col(c), F.lit(0)) != 0, 1).otherwise(0).alias(c) for c in spec.measure_columns],
        F.when(coverage_gate(spec=spec) >= spec.gate_required, 1).otherwise(0).alias("_gated"),
    )
    grouped = flags.groupBy("measurement_date", *LOCATION_COLUMNS).agg(
        F.count(F.lit(1)).alias("snapshots"),
        *[F.sum(c).alias(f"_n_{c}") for c in spec.measure_columns],
        F.sum("_gated").alias("_n_gated"),
    )
    def share(n: str):
        return (F.col(n) / F.col("snapshots")).cast("double")

    return grouped.select(
        "measurement_date",
        *LOCATION_COLUMNS,
        "snapshots",
        *[share(f"_n_{c}").alias(c.replace("_avg", "_share")) for c in spec.measure_columns],
        share("_n_gated").alias("gated_share"),
    )


def city_day_spread(city_days: DataFrame, stations: DataFrame, spec: AirQualitySpec = DEFAULT_SPEC) -> DataFrame:
    """City-day index beside the largest station index of that city and day."""
    per_city = stations.groupBy(F.to_date(TS).alias("measurement_date"), "country", "state", "city").agg(
        F.max(station_index(spec=spec)).alias("max_station_aqi"),
        F.count_distinct(F.when(station_index(spec=spec) > 0, F.struct(*LOCATION_COLUMNS))).alias("published_stations"),
    )
    per_city = bounded_broadcast(cut_lineage(per_city), spec.broadcast_max_rows).select(
        *[F.col(k).alias(f"_{k}") for k in CITY_DAY_KEYS], "max_station_aqi", "published_stations"
    )
    on = None
    for k in CITY_DAY_KEYS:
        cond = city_days[k].eqNullSafe(per_city[f"_{k}"])
        on = cond if on is None else on & cond
    return city_days.join(per_city, on, "left").select(
        *CITY_DAY_KEYS,
        F.col("aqi").alias("city_aqi"),
        "prominent_pollutant",
        "max_station_aqi",
        F.coalesce(F.col("published_stations"), F.lit(0)).cast("long").alias("published_stations"),
    )
