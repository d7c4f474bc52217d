"""Route operators: start points, decoded points, bounding boxes and heat cells.

Decoding happens where the route is stored, row by row inside each task; no
operator here shuffles points except the heat-cell count, which aggregates
partially before its shuffle so a task sends one row per (athlete, cell).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelab.functions import polyline


def start_points(runs: DataFrame) -> DataFrame:
    """First point of each run's route; NULL when absent, empty or malformed."""
    lat, lon = polyline.first_point(F.col("summary_polyline"))
    return runs.select("activity_id", lat.alias("latitude"), lon.alias("longitude"))


def route_point_units(runs: DataFrame) -> DataFrame:
    """(activity_id, athlete_id, seq, lat_e5, lon_e5) for every well-formed route."""
    shaped = runs.filter(polyline.is_well_formed(F.col("summary_polyline")))
    pts = shaped.select("activity_id", "athlete_id",
                        F.posexplode(polyline.point_units(F.col("summary_polyline")))
                        .alias("seq", "p"))
    return pts.select("activity_id", "athlete_id", F.col("seq").cast("int").alias("seq"),
                      F.col("p.lat_e5").alias("lat_e5"), F.col("p.lon_e5").alias("lon_e5"))


def route_points(runs: DataFrame) -> DataFrame:
    """Every point of every well-formed route, in order, in degrees."""
    scale = float(polyline.UNITS_PER_DEGREE)
    return route_point_units(runs).select(
        "activity_id", "athlete_id", "seq",
        (F.col("lat_e5") / scale).alias("lat"), (F.col("lon_e5") / scale).alias("lon"))


def route_bounds(runs: DataFrame) -> DataFrame:
    """Per run with a well-formed route, the bounding box of its points, each
    axis bounded on its own.

    Computed on each route's decoded point array where the run is stored, so
    points are never exploded or shuffled. A well-formed route always has at
    least one point.
    """
    scale = float(polyline.UNITS_PER_DEGREE)
    shaped = runs.filter(polyline.is_well_formed(F.col("summary_polyline")))
    pts = shaped.select("activity_id", "athlete_id",
                        polyline.point_units(F.col("summary_polyline")).alias("p"))
    lat = F.transform("p", lambda x: x["lat_e5"])
    lon = F.transform("p", lambda x: x["lon_e5"])
    return pts.select(
        "activity_id", "athlete_id",
        (F.array_min(lat) / scale).alias("min_lat"), (F.array_max(lat) / scale).alias("max_lat"),
        (F.array_min(lon) / scale).alias("min_lon"), (F.array_max(lon) / scale).alias("max_lon"))


def route_heat_cells(point_units: DataFrame, cell_units: int = 1000) -> DataFrame:
    """Points per athlete on a grid of ``cell_units`` x 1e-5 degrees (0.01 deg).

    Cells are floor(units / cell_units) of the decoder's exact integer sums, so
    a point on a cell edge always lands in the same cell.
    """
    c = F.lit(cell_units).cast("bigint")
    cells = point_units.select(
        "athlete_id",
        F.floor(F.col("lat_e5") / c).cast("bigint").alias("cell_lat"),
        F.floor(F.col("lon_e5") / c).cast("bigint").alias("cell_lon"))
    return cells.groupBy("athlete_id", "cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("points"))
