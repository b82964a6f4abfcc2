"""The nearest site of each point on a sphere, without comparing every point with every site."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostwell.session import written

EARTH_KM = 6371.0
#: Widths of the cells that sites are grouped by, as halvings of the sphere's radius: from its diameter down to 50 m.
CELL_HALVINGS = (-1, 2, 5, 8, 11, 14, 17)
#: Straight distances, in radii, that differ by less may be equal.
SLACK = 1e-12

POINT = ["latitude", "longitude"]


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance of two points in degrees on a sphere of ``EARTH_KM``."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _placed(frame: DataFrame) -> DataFrame:
    """The rows with both coordinates, and their place ``x``, ``y``, ``z`` on the unit sphere."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    known = "abs(latitude) < double('infinity') and abs(longitude) < double('infinity')"
    return frame.where(known).withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cell(halvings: int) -> Column:
    """Number of the cell that holds a place; narrower cells lie within wider ones."""
    x, y, z = (F.floor((F.col(axis) + 1) * 2**halvings) for axis in "xyz")
    return (x * 2**20 + y) * 2**20 + z


def _boxes(sites: DataFrame, wider: int, halvings: int) -> DataFrame:
    """The box around the sites of every cell, from the lowest to the highest place on each axis."""
    return sites.groupBy(_cell(wider).alias("wider"), _cell(halvings).alias("cell")).agg(
        *[F.min(axis).alias(f"low_{axis}") for axis in "xyz"], *[F.max(axis).alias(f"high_{axis}") for axis in "xyz"])


def _length(parts: list[Column]) -> Column:
    return F.sqrt(parts[0] * parts[0] + parts[1] * parts[1] + parts[2] * parts[2])


def near_pairs(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Every distinct location of ``points`` with the few sites that may be its nearest, as ``site``, ``site_latitude``, ``site_longitude``.

    Sites are grouped by cells, and a location keeps the cells whose box begins no farther away than the nearest box ends.
    Only these are looked at by narrower cells, and at last by site.
    """
    sites = written(_placed(sites.select("site", *POINT).distinct()), "sites")
    # Few bytes, but many comparisons: a fixed number of partitions is not merged into one.
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = _placed(points.select(*POINT).distinct().repartition(tasks, *POINT))
    near = near.withColumn("reach", F.lit(2.0)).crossJoin(F.broadcast(sites.select(_cell(CELL_HALVINGS[0]).alias("cell")).distinct()))
    begins = _length([F.greatest(F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0.0)) for a in "xyz"])
    ends = _length([F.greatest(F.col(a) - F.col(f"low_{a}"), F.col(f"high_{a}") - F.col(a)) for a in "xyz"])
    in_reach = F.col("begins") <= F.col("reach") + SLACK
    for wider, halvings in pairwise(CELL_HALVINGS):
        near = near.withColumnRenamed("cell", "wider").join(_boxes(sites, wider, halvings), "wider")
        near = near.select(*POINT, *"xyz", "cell", "reach", begins.alias("begins"), ends.alias("ends")).where(in_reach)
        near = near.withColumn("reach", F.min("ends").over(Window.partitionBy(*POINT))).where(in_reach).drop("begins", "ends")
    named = sites.select(_cell(CELL_HALVINGS[-1]).alias("cell"), "site", F.col("latitude").alias("site_latitude"), F.col("longitude").alias("site_longitude"))
    return near.join(named, "cell").select(*POINT, "site", "site_latitude", "site_longitude")


def nearest_sites(points: DataFrame, sites: DataFrame) -> DataFrame:
    """``latitude``, ``longitude``, ``site`` and ``distance_km`` for every distinct location of ``points``.

    ``sites`` has ``site`` and its coordinates.  Distances that agree to a millionth of a metre tie, and
    the smallest site text wins.  Locations and sites without both coordinates are left out.
    """
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("site_latitude"), F.col("site_longitude"))
    near = near_pairs(points, sites).withColumn("km", distance).groupBy(*POINT).agg(
        F.min(F.struct(F.round("km", 9).alias("rounded"), "site", "km")).alias("best"))
    return near.select(*POINT, "best.site", F.col("best.km").alias("distance_km"))
