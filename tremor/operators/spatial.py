"""Distance columns and the join of events with circles.

A join on distance alone plans as a nested-loop join: every event against
every circle. Here each circle is instead expanded into the one-degree
grid cells (latitude band x longitude cell) that its bounding box touches,
each event gets the one cell it lies in, and the two meet in an equi-join
on the cell. The exact great-circle test is the residual condition, so no
pair is lost and, since an event lies in one cell, no pair repeats.

The expanded circles are broadcast only when a bounded count proves they
are few (``limit(n + 1).count()`` never reads more than n + 1 rows);
otherwise the join is a shuffle on the cell key, where adaptive execution
splits the cells that hold a large share of the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.functions.geo import circle_bands, circle_cells, haversine_km, lat_band, lon_cell

# Largest number of expanded circle cells that is broadcast to every task.
# Each row is a handful of numbers, so this stays within a few tens of MB.
BROADCAST_CELL_ROWS = 1_000_000

BAND = "_band"
CELL = "_cell"


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def with_distance(catalog: DataFrame, lat: float, lon: float, name: str = "distance_km") -> DataFrame:
    """Add the great-circle distance in km from (lat, lon) to every row."""
    return catalog.withColumn(name, haversine_km(F.lit(float(lat)), F.lit(float(lon)), "latitude", "longitude"))


def circle_cell_rows(circles: DataFrame, lat: str = "c_latitude", lon: str = "c_longitude",
                     radius: str = "c_radius_km") -> DataFrame:
    """One row per (circle, grid cell) the circle's bounding box touches."""
    return (
        circles.withColumn(BAND, F.explode(circle_bands(F.col(lat), F.col(radius))))
        .withColumn(CELL, F.explode(circle_cells(F.col(lat), F.col(lon), F.col(radius))))
    )


def join_circles(
    events: DataFrame,
    circles: DataFrame,
    lat: str = "c_latitude",
    lon: str = "c_longitude",
    radius: str = "c_radius_km",
    distance: str = "distance_km",
    broadcast_rows: int = BROADCAST_CELL_ROWS,
) -> DataFrame:
    """Pair each event with each circle that holds it (distance <= radius).

    ``events`` needs ``latitude`` and ``longitude``; ``circles`` needs the
    columns named by ``lat``, ``lon`` and ``radius``, and no column name in
    common with ``events``. The result has the columns of both and the
    distance.
    """
    cells = circle_cell_rows(circles, lat, lon, radius)
    keyed = events.withColumn(BAND, lat_band("latitude")).withColumn(CELL, lon_cell("longitude"))
    if fits(cells, broadcast_rows):
        cells = F.broadcast(cells)
    joined = keyed.join(cells, [BAND, CELL])
    dist = haversine_km(F.col(lat), F.col(lon), F.col("latitude"), F.col("longitude"))
    return joined.withColumn(distance, dist).where(F.col(distance) <= F.col(radius)).drop(BAND, CELL)


def as_circles(requests: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rename a request table's point and radius to the circle column names."""
    keep = keep or []
    return requests.select(
        "request_id",
        F.col("latitude").alias("c_latitude"),
        F.col("longitude").alias("c_longitude"),
        F.col("radius_km").alias("c_radius_km"),
        *keep,
    )
