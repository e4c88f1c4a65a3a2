"""Tying aftershocks to their mainshocks by the windows of Gardner and Knopoff.

The stronger an earthquake, the farther and longer it has aftershocks. An
earthquake belongs to the strongest one in whose window it lies, so possible
mainshocks are tried from the strongest magnitudes down, one band of
magnitudes at a time, and an earthquake that has found its mainshock is not
compared with weaker ones. Around a busy place nearly every small earthquake
is settled by the few strong ones, so that the many weak ones never meet each
other pair by pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.functions.geo import circle_bands, circle_cells, haversine_km, lat_band, lon_cell
from tremor.operators.spatial import BROADCAST_CELL_ROWS, fits
from tremor.session import checkpointed

#: Magnitudes from here on form one band; each whole magnitude below is a band of its own.
STRONGEST_BAND = 8


def aftershock_radius_km(magnitude: Column) -> Column:
    """How far from an earthquake its aftershocks lie."""
    return F.pow(F.lit(10.0), 0.1238 * magnitude + 0.983)


def aftershock_days(magnitude: Column) -> Column:
    """How many days after an earthquake its aftershocks end."""
    strong = F.pow(F.lit(10.0), 0.032 * magnitude + 2.7389)
    return F.when(magnitude < 6.5, F.pow(F.lit(10.0), 0.5409 * magnitude - 0.547)).otherwise(strong)


def mark_aftershocks(quakes: DataFrame, min_magnitude: float = 2.5) -> DataFrame:
    """Each earthquake of at least ``min_magnitude`` with the strongest one that it follows.

    ``quakes`` has one row per ``id`` with ``event_time``, ``latitude``,
    ``longitude`` and ``magnitude``. Adds ``mainshock_id`` and ``distance_km``,
    null where no earthquake of at least the same magnitude came before within
    its window. Ties go to the earliest, then to the smallest id.
    """
    events = checkpointed(
        quakes.where((F.col("magnitude") >= float(min_magnitude)) & ~F.isnan("magnitude"))
        .select("id", "event_time", "latitude", "longitude", "magnitude",
                F.least(F.floor("magnitude"), F.lit(STRONGEST_BAND)).cast("int").alias("strength")))
    longest = {r["strength"]: r["days"] for r in events.groupBy("strength").agg(
        F.max(aftershock_days(F.col("magnitude"))).alias("days")).collect()}
    columns = ["id", "mainshock_id", "distance_km"]
    found = [events.sparkSession.createDataFrame([], "id string, mainshock_id string, distance_km double")]
    unsettled = events
    for strength in sorted(longest, reverse=True):
        seconds = int(longest[strength] * 86400) + 1
        matched = checkpointed(_strongest_before(
            unsettled.where(F.col("strength") <= strength), events.where(F.col("strength") == strength), seconds).select(*columns))
        found.append(matched)
        unsettled = unsettled.join(matched.select("id"), "id", "left_anti")
    return events.drop("strength").join(reduce(DataFrame.unionByName, found), "id", "left")


def _strongest_before(quakes: DataFrame, mainshocks: DataFrame, seconds: int) -> DataFrame:
    """The strongest of ``mainshocks`` for each earthquake in the window of one; ``seconds`` is the longest window."""
    second = F.unix_seconds("event_time")
    main = mainshocks.select(
        F.struct((-F.col("magnitude")).alias("weakness"), F.col("event_time").alias("time"), "id", "latitude", "longitude").alias("main"),
        aftershock_radius_km(F.col("magnitude")).alias("reach_km"), second.alias("start"),
        (aftershock_days(F.col("magnitude")) * 86400).alias("lasts"))
    latitude, longitude = F.col("main.latitude"), F.col("main.longitude")
    spread = (main.withColumn("band", F.explode(circle_bands(latitude, F.col("reach_km"))))
              .withColumn("cell", F.explode(circle_cells(latitude, longitude, F.col("reach_km"))))
              .withColumn("period", F.explode(F.array(F.floor(F.col("start") / seconds), F.floor(F.col("start") / seconds) + 1))))
    if fits(spread, BROADCAST_CELL_ROWS):
        spread = F.broadcast(spread)
    placed = quakes.withColumns({"band": lat_band("latitude"), "cell": lon_cell("longitude"), "period": F.floor(second / seconds)})
    distance = haversine_km(latitude, longitude, F.col("latitude"), F.col("longitude"))
    earlier = F.struct("main.time", "main.id") < F.struct(F.col("event_time").alias("time"), "id")
    pairs = (placed.join(spread, ["band", "cell", "period"])
             .where(earlier & (-F.col("main.weakness") >= F.col("magnitude")) & (second - F.col("start") <= F.col("lasts")))
             .withColumn("distance_km", distance).where(F.col("distance_km") <= F.col("reach_km")))
    best = pairs.groupBy("id").agg(F.min(F.struct("main", "distance_km")).alias("best"))
    return best.select("id", F.col("best.main.id").alias("mainshock_id"), "best.distance_km")
