"""The nearest earthquakes of every point, at whatever distance they lie.

No radius suits all points: around a quiet one it finds nothing, around a busy
one a large part of the catalog. So the globe is set into a cube that is
divided again and again, and only the counts of earthquakes in its cells are
read on the way down. Cells that can't hold one of a point's k nearest are
dropped at each step, so that in the end a point meets few earthquakes.
Straight distances through the globe order places as surface distances do and
know no antimeridian and no poles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremor.functions.geo import EARTH_RADIUS_KM, haversine_km
from tremor.operators.spatial import BROADCAST_CELL_ROWS, fits
from tremor.session import checkpointed

#: Side of the smallest cells. Each level's cells are four times as wide, and one cell of the last level holds the globe.
CELL_KM, LEVELS = 0.2, 8
#: Kept beyond the k-th distance, as distances that agree when rounded to metres are ties.
TIE_KM = 0.002
#: Cells are divided until no point has more earthquakes left than this many times k.
ENOUGH = 20

_AXES = ("x", "y", "z")


def _position(latitude: str, longitude: str) -> dict[str, Column]:
    """Kilometres along three axes, none below 0."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    unit = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return {axis: EARTH_RADIUS_KM * (1 + u) + CELL_KM for axis, u in zip(_AXES, unit)}


def _cell(level: int) -> list[Column]:
    """The cell of a level that holds a smallest cell."""
    return [F.shiftright(f"cell_{axis}", 2 * level).alias(f"cell_{axis}") for axis in _AXES]


def _to_cell(level: int) -> tuple[Column, Column]:
    """Least and greatest distance from a point to the places in a cell."""
    side = CELL_KM * 4 ** level
    near = far = F.lit(0.0)
    for axis in _AXES:
        below = F.col(f"cell_{axis}") * side - F.col(axis)  # from the point up to the cell's lower face
        near += F.pow(F.greatest(below, -below - side, F.lit(0.0)), 2)
        far += F.pow(F.greatest(F.abs(below), F.abs(below + side)), 2)
    return F.sqrt(near), F.sqrt(far)


def _few(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if fits(rows, BROADCAST_CELL_ROWS) else rows


def nearest_earthquakes(quakes: DataFrame, points: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest of ``quakes`` for each of ``points``, or all if there are fewer.

    ``quakes`` has one row per ``id`` with ``event_time``, ``latitude``,
    ``longitude``, ``magnitude`` and ``depth_km``; ``points`` has
    ``request_id``, ``latitude`` and ``longitude``, all valid. ``distance_km``
    is rounded to metres, and ``rank`` counts from 1 by it, then by ``id``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Of earthquakes at one and the same place only the first k ids can be among the nearest.
    same_place = Window.partitionBy("latitude", "longitude").orderBy("id")
    events = checkpointed(
        quakes.select("id", "event_time", "latitude", "longitude", "magnitude", "depth_km")
        .withColumn("place_rank", F.row_number().over(same_place)).where(F.col("place_rank") <= k).drop("place_rank")
        .withColumns({f"cell_{axis}": F.floor(km / CELL_KM).cast("int") for axis, km in _position("latitude", "longitude").items()}))
    cells = [f"cell_{axis}" for axis in _AXES]
    smallest = checkpointed(events.groupBy(*cells).agg(F.count(F.lit(1)).alias("n")))

    place = ["p_latitude", "p_longitude"]
    asked = points.select("request_id", F.col("latitude").alias("p_latitude"), F.col("longitude").alias("p_longitude"))
    left = asked.select(*place).distinct().withColumns(_position(*place)).withColumns({f"in_{c}": F.lit(0) for c in cells})
    few_cells = fits(smallest, BROADCAST_CELL_ROWS)  # no level has more
    level = LEVELS
    while level:
        level -= 1
        counts = smallest.groupBy(*_cell(level)).agg(F.sum("n").alias("n")).withColumns({f"in_{c}": F.shiftright(c, 2) for c in cells})
        near, far = _to_cell(level)
        met = left.drop("n").join(F.broadcast(counts) if few_cells else counts, [f"in_{c}" for c in cells]).withColumns({"near": near, "far": far})
        # Within this distance lie k earthquakes for certain.
        met = met.withColumn("sure", F.sum("n").over(Window.partitionBy(*place).orderBy("far")) >= k)
        met = met.withColumn("reach", F.min(F.when(F.col("sure"), F.col("far"))).over(Window.partitionBy(*place)))
        left = (met.where(F.col("reach").isNull() | (F.col("near") <= F.col("reach") + TIE_KM))
                .select(*place, *_AXES, "n", *[F.col(c).alias(f"in_{c}") for c in cells]))
        if level % 2:
            continue
        left = checkpointed(left)
        most = left.groupBy(*place).agg(F.sum("n").alias("n")).agg(F.max("n")).first()[0]
        if not most or most <= ENOUGH * k:
            break

    held = events.withColumns({f"in_{c}": F.shiftright(c, 2 * level) for c in cells}).drop(*cells)
    pairs = held.join(_few(left.select(*place, *[f"in_{c}" for c in cells])), [f"in_{c}" for c in cells])
    pairs = pairs.withColumn("distance_km", F.round(haversine_km(*place, "latitude", "longitude"), 3))
    order = Window.partitionBy(*place).orderBy("distance_km", "id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return asked.join(ranked, place).select("request_id", "rank", "id", "event_time", "magnitude", "depth_km", "distance_km")
