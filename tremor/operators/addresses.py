"""Finding the town of a free-text address in a gazetteer."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.operators.spatial import BROADCAST_CELL_ROWS, fits
from tremor.session import ship_by_value

ship_by_value(__name__)

#: Why an address has no town: no gazetteer row has its name and region, or several have.
UNKNOWN, AMBIGUOUS = "unknown", "ambiguous"


def town_key(address: str | None) -> str | None:
    """The last two comma-separated parts without accents, case and needless spaces; None if there are not two."""
    parts = (address or "").split(",")[-2:]
    if len(parts) < 2:
        return None
    letters = (c for c in unicodedata.normalize("NFD", ",".join(" ".join(p.split()) for p in parts)) if unicodedata.category(c)[0] != "M")
    return "".join(letters).casefold()


def place_addresses(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Each address with its town's ``place_id``, ``latitude`` and ``longitude``, or the ``reason`` why it has none.

    Gazetteer rows without a valid coordinate don't count. Spark has no
    function that decomposes letters, so the keys are made in Python by batch.
    """
    @F.pandas_udf("string")
    def keys(texts: pd.Series) -> pd.Series:
        return texts.map(town_key).astype(object)

    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)  # NaN is above every number
    towns = (gazetteer.where(valid & ~F.concat("name", "region").contains(","))
             .withColumn("town", keys(F.concat_ws(",", "name", "region")))
             .groupBy("town").agg(F.count(F.lit(1)).alias("towns"), F.min(F.struct("place_id", "latitude", "longitude")).alias("at")))
    if fits(towns, BROADCAST_CELL_ROWS):
        towns = F.broadcast(towns)
    found = addresses.select("address_id", keys("address").alias("town")).join(towns, "town", "left")
    reason = F.when(F.col("towns").isNull(), UNKNOWN).when(F.col("towns") > 1, AMBIGUOUS)
    at = F.when(F.col("towns") == 1, F.col("at"))
    return found.select("address_id", *[at[c].alias(c) for c in ("place_id", "latitude", "longitude")], reason.alias("reason"))
