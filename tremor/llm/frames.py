"""Small helpers the corpus operators share."""

from __future__ import annotations

import math
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F



def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Let Python code in tasks import this package, whether or not executors have it installed."""
    application = spark.sparkContext.applicationId
    if application not in _shipped:
        package = Path(__file__).resolve().parents[1]
        folder = tempfile.mkdtemp(prefix=f"{package.name}-package-")
        spark.sparkContext.addPyFile(shutil.make_archive(f"{folder}/{package.name}", "zip", package.parent, package.name))
        _shipped.add(application)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def uniform(*columns: Column) -> Column:
    """A number in [0, 1) fixed by the values of ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def bins_for(rows: int) -> int:
    """Bins for a running total over ``rows``: as many bins as rows in each."""
    return max(1, math.isqrt(rows))


def with_running_total(rows: DataFrame, group: list[str], bins: list[str], order: list[Column],
                       weight: str, total: str, rank: str) -> DataFrame:
    """Add what lies ahead of each row in its group: the summed ``weight`` and the number of rows.

    A group is ordered by ``bins``, then ``order``. No task holds a whole
    group: the sums of its bins give each bin its start, and only the rows
    inside a bin are ordered by a window. Groups and bins must not be null.
    """
    keys = [*group, *bins]
    ahead = Window.partitionBy(*(group or [F.lit(0)])).orderBy(*bins).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*keys).agg(F.sum(weight).alias("_sum"), F.count(F.lit(1)).alias("_rows"))
        .select(*[F.col(k).alias(f"_{k}") for k in keys],
                F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_total_ahead"),
                F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_rows_ahead"))
    )
    same = [rows[k] == starts[f"_{k}"] for k in keys]
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(starts, same)
        .withColumn(total, F.col("_total_ahead") + F.coalesce(F.sum(weight).over(inside), F.lit(0)))
        .withColumn(rank, F.col("_rows_ahead") + F.count(F.lit(1)).over(inside))
        .drop(*[f"_{k}" for k in keys], "_total_ahead", "_rows_ahead")
    )
