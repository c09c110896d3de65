"""The nearest station to a position, found through cells of growing size instead of comparing all pairs."""

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tripyard.operators import materialize, sized_broadcast

EARTH_KM = 6371.0
SAME_KM = 1e-6  # stations this much farther away than the nearest count as equally near


def distance_km(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Great-circle distance on a sphere."""
    lat, lng, other_lat, other_lng = map(F.radians, (lat, lng, other_lat, other_lng))
    half = F.pow(F.sin((other_lat - lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((other_lng - lng) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def on_earth(lat: str, lng: str) -> Column:
    return F.coalesce(F.col(lat).between(-90, 90) & F.col(lng).between(-180, 180), F.lit(False))


def _cells(lat: str, lng: str, size: float) -> list[Column]:
    """The cube that holds a position on the unit sphere; cubes know neither poles nor a date line."""
    lat, lng = F.radians(lat), F.radians(lng)
    return [F.floor(c / size).cast("int") for c in (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))]


def nearest_stations(positions: DataFrame, stations: DataFrame, first_km: float = 0.3) -> DataFrame:
    """(lat, lng, station_id, distance_km) for each distinct position, however far the nearest station is.

    Stations are entered in their cube and its 26 neighbours. What lies within one cube's width is sure to
    be among those a position meets; positions without a station that near go on to cubes four times as wide,
    until one holds the whole earth. Of equally near stations the smallest ID wins.
    """
    left = materialize(positions.where(on_earth("lat", "lng")).select("lat", "lng").distinct())
    places = materialize(stations.where(on_earth("lat", "lng")).select("station_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")))
    rows = places.count()
    found, size = [], first_km / EARTH_KM
    while rows and not left.isEmpty():
        around = F.sequence(F.lit(-1), F.lit(1))
        x, y, z = _cells("s_lat", "s_lng", size)
        near = places.select("*", x.alias("x0"), y.alias("y0"), z.alias("z0"))
        for axis in "xyz":
            near = near.withColumn("move", F.explode(around)).withColumn(axis, F.col(f"{axis}0") + F.col("move")).drop("move", f"{axis}0")
        x, y, z = _cells("lat", "lng", size)
        met = left.select("*", x.alias("x"), y.alias("y"), z.alias("z")).join(sized_broadcast(near, rows=27 * rows), ["x", "y", "z"])
        km = distance_km(F.col("lat"), F.col("lng"), F.col("s_lat"), F.col("s_lng"))
        met = met.select("lat", "lng", "station_id", km.alias("km"))
        least = met.groupBy("lat", "lng").agg(F.min("km").alias("least"))
        sure = least if size > 2 else least.where(F.col("least") + 2 * SAME_KM <= size * EARTH_KM)
        done = materialize(met.join(sure, ["lat", "lng"]).where(F.col("km") <= F.col("least") + SAME_KM)
                           .groupBy("lat", "lng").agg(F.min(F.struct("station_id", "km")).alias("best"))
                           .select("lat", "lng", "best.station_id", F.col("best.km").alias("distance_km")))
        found.append(done)
        left = materialize(left.join(done, ["lat", "lng"], "left_anti"))
        size *= 4
    empty = positions.sparkSession.createDataFrame([], "lat double, lng double, station_id string, distance_km double")
    return reduce(DataFrame.unionByName, found, empty)
