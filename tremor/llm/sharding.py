"""Shards of near-equal size by sampled splitters.

Keys drawn with a chance proportional to their rows' size estimate where the
bytes lie; their quantiles split the key order into many narrow ranges.
Ranges that still come out too heavy (one key repeated many times) are
divided further by a hash of the whole row. The exact sums of the ranges then
place every row on one running scale of bytes, which is cut into shards.
Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.llm.frames import bins_for, free_name, uniform, with_running_total

#: Sampled keys for each range.
OVERSAMPLING = 8


def sampled_splitters(rows: DataFrame, key: str, size: str, ranges: int, total: int) -> list[float]:
    """Key values that cut the rows into about ``ranges`` parts of equal size."""
    chance = F.col(size) * (ranges * OVERSAMPLING / max(1, total))
    drawn = rows.filter(F.col(key).isNotNull() & (uniform(F.col(key), F.col(size)) < chance))
    keys = sorted(r[0] for r in drawn.select(F.col(key).cast("double")).collect())
    return sorted(set(keys[OVERSAMPLING::OVERSAMPLING]))


def shard_by_size(rows: DataFrame, key: str, size: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, 2 ... inside the shard).

    ``key`` is a numeric column that orders the rows; neighbours share a
    shard. ``size`` is a whole number above 0. Shard sizes differ by less
    than the largest row. Rows with a null key come last, equal rows take any
    order among themselves, an empty table gives an empty result. Columns
    already named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop(*({"shard", "slot"} - {key, size}))
    names = {base: free_name(rows, base) for base in ("range", "part", "parts", "tie", "ahead", "rank")}
    span, part, parts, tie, ahead, rank = names.values()
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    ranges = bins_for(count)
    cuts = sampled_splitters(rows, key, size, ranges, total)
    number = free_name(rows, "number")
    splits = [float("-inf"), *(cuts or [0.0]), float("inf")]
    cut = Bucketizer(splits=splits, inputCol=number, outputCol=span, handleInvalid="keep")
    ranged = cut.transform(rows.withColumn(tie, F.xxhash64(*rows.columns))
                           .withColumn(number, F.col(key).cast("double"))).drop(number)
    # A null key has no range; its rows get one after all others, that of NaN included.
    ranged = ranged.withColumn(span, F.coalesce(F.col(span), F.lit(float(len(splits)))))
    heavy = (ranged.groupBy(F.col(span).alias("_range")).agg(F.sum(size).alias("_size"))
             .select("_range", F.ceil(F.col("_size") * ranges / (2 * max(1, total))).alias(parts)))
    divided = (ranged.join(heavy, ranged[span] == heavy["_range"]).drop("_range")
               .withColumn(part, F.pmod(F.col(tie), F.col(parts))))
    placed = with_running_total(divided, [], [span, part], [F.col(key), F.col(tie)], size, ahead, rank)
    middle = (F.col(ahead) + F.col(size) / 2) / max(1, total)
    placed = placed.withColumn("shard", F.least(F.floor(middle * shards), F.lit(shards - 1)).cast("int"))
    first = placed.groupBy(F.col("shard").alias("_shard")).agg(F.min(rank).alias("_first"))
    return (placed.join(F.broadcast(first), placed["shard"] == first["_shard"])
            .withColumn("slot", F.col(rank) - F.col("_first"))
            .drop("_shard", "_first", *names.values()))
