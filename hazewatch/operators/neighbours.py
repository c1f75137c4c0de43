"""Nearest-neighbour join on the sphere: a grid of cells, searched outwards ring by ring."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazewatch.operators.joins import cut_lineage

EARTH_RADIUS_KM = 6371.0

# The first grid is fine enough for its fullest cell to hold so many places at most; later grids are wider.
FULLEST_CELL = 64
WIDER = 4


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two places in degrees, by the haversine formula."""
    north = F.sin(F.radians(lat2 - lat1) / 2)
    east = F.sin(F.radians(lon2 - lon1) / 2)
    part = north * north + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * east * east
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def _position() -> list[Column]:
    """A place as a point in space, in units of the Earth's radius; this has neither poles nor a date line."""
    lat, lon = F.radians("_lat"), F.radians("_lon")
    return [(F.cos(lat) * F.cos(lon)).alias("_x"), (F.cos(lat) * F.sin(lon)).alias("_y"), F.sin(lat).alias("_z")]


def _cell(width: float) -> list[Column]:
    return [F.floor(F.col(axis) / width).alias(f"_c{axis}") for axis in ("_x", "_y", "_z")]


def _fullest(places: DataFrame, width: float) -> int:
    """Places in the fullest cell of a grid."""
    return places.groupBy(*_cell(width)).count().agg(F.max("count")).first()[0] or 0


def nearest_neighbours(points: DataFrame, key: str, order: list[str], latitude: str = "latitude", longitude: str = "longitude") -> DataFrame:
    """The nearest other point of every point, with its great-circle distance.

    ``key`` identifies a point, and ties go to the first by the columns ``order``
    (NULL last). Points without coordinates take no part, and a point alone has
    no row. Returns ``key``, ``neighbour`` (its key) and ``distance_km``.

    Points are put into cubic cells in space. A point is compared with those in its
    own and the 26 cells around it, which hold everything within one cell's width;
    it is done if its nearest point is that close. Points that aren't done go on
    with wider cells. Those lie far apart, so few of them meet the many points of a
    dense cell. Points at one place are compared by place, so many of them make no
    more pairs.
    """
    ranked = F.struct(*[part for c in order for part in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c).alias(f"_{c}"))], F.col(key).alias("_key"))
    # each pole and each place on the date line has several longitudes; one stands for all
    lat, lon = F.col(latitude).cast("double"), F.col(longitude).cast("double")
    lon = F.when(F.abs(lat) == 90, 0.0).when(lon == -180, 180.0).otherwise(lon)
    placed = points.where(F.col(latitude).isNotNull() & F.col(longitude).isNotNull()).select(
        F.col(key).alias("_id"), ranked.alias("_rank"), lat.alias("_lat"), lon.alias("_lon"))

    # the first two points of each place stand for all of it: one of them is another point for every point there
    places = placed.groupBy("_lat", "_lon").agg(F.min("_rank").alias("_first"), F.count("*").alias("_n"))
    places = cut_lineage(places.select("*", *_position()))
    second = placed.join(places.where("_n > 1").select("_lat", "_lon", "_first"), ["_lat", "_lon"]).where("_rank != _first")
    second = second.groupBy("_lat", "_lon").agg(F.min("_rank").alias("_second"))
    together = placed.join(places.where("_n > 1").select("_lat", "_lon", "_first"), ["_lat", "_lon"]).join(second, ["_lat", "_lon"])
    other = F.when(F.col("_rank") == F.col("_first"), F.col("_second")).otherwise(F.col("_first"))
    found = [together.select("_id", other["_key"].alias("_near"), F.lit(0.0).alias("distance_km"))]

    open_ = places.where("_n = 1").select("_lat", "_lon", "_x", "_y", "_z")
    count = places.count()
    width = 2.0
    while _fullest(places, width) > FULLEST_CELL:
        width /= WIDER
    alone = placed.join(places.where("_n = 1").select("_lat", "_lon"), ["_lat", "_lon"]).select("_id", "_lat", "_lon")
    while count > 1 and not open_.isEmpty():
        cell = _cell(width)
        names = ["_c_x", "_c_y", "_c_z"]
        around = F.array(*[F.lit(step) for step in (-1, 0, 1)])
        asked = open_.select("_lat", "_lon", "_x", "_y", "_z", *cell)
        for name in names:
            asked = asked.withColumn("_step", F.explode(around)).withColumn(name, F.col(name) + F.col("_step")).drop("_step")
        there = places.select(F.col("_lat").alias("_lat2"), F.col("_lon").alias("_lon2"), F.col("_first").alias("_rank2"), *cell)
        km = F.round(great_circle_km(F.col("_lat"), F.col("_lon"), F.col("_lat2"), F.col("_lon2")), 9)
        pairs = asked.join(there, names).where("_lat != _lat2 or _lon != _lon2")
        best = pairs.groupBy("_lat", "_lon").agg(F.min(F.struct(km.alias("km"), "_rank2")).alias("_best"))
        # a straight line of one width under the surface spans this arc
        reach = 2 * EARTH_RADIUS_KM * math.asin(min(1.0, width / 2)) * (1 - 1e-9)
        best = cut_lineage(best.where(F.col("_best.km") < reach) if width < 2 else best)
        found.append(alone.join(best, ["_lat", "_lon"]).select(
            "_id", F.col("_best._rank2._key").alias("_near"), F.col("_best.km").alias("distance_km")))
        open_ = cut_lineage(open_.join(best, ["_lat", "_lon"], "left_anti"))
        width *= WIDER
    all_found = found[0]
    for more in found[1:]:
        all_found = all_found.unionByName(more)
    return all_found.select(F.col("_id").alias(key), F.col("_near").alias("neighbour"), "distance_km")
