"""Correlations and serial-correlation statistics over the whole catalog.

Everything here is distributed: Pearson correlations are one aggregation
with a partial step; Spearman correlations rank distinct values (counted
with a partial aggregation, so repeated values cause no skew) and join the
ranks back; the approximate Spearman variant uses quantile buckets instead;
the Durbin-Watson statistic sorts the residuals across the cluster and sums
neighbour differences task by task, so no step sees all rows in one place.
"""

from __future__ import annotations

from itertools import product
from typing import Iterator

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tremor.session import checkpoint_root, ship_by_value

PAIR_SCHEMA = T.StructType([
    T.StructField("feature_a", T.StringType()),
    T.StructField("feature_b", T.StringType()),
    T.StructField("corr", T.DoubleType()),
])

ship_by_value(__name__)


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation as an aggregate; null when either column is constant.

    Built from ``covar_pop`` and ``var_pop`` (both numerically stable,
    mergeable aggregates) with a division that gives null instead of failing.
    """
    return F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))


def _long_table(spark: SparkSession, features: list[str], value) -> DataFrame:
    rows = [(a, b, value(a, b)) for a, b in product(features, features)]
    return spark.createDataFrame(rows, PAIR_SCHEMA)


def pearson_matrix(df: DataFrame, features: list[str]) -> DataFrame:
    """``feature_a, feature_b, corr`` for every ordered pair: one pass over the rows."""
    aggs = []
    for i, a in enumerate(features):
        aggs.append(F.var_pop(a).alias(f"v{i}"))
        for j in range(i + 1, len(features)):
            aggs.append(pearson(F.col(a), F.col(features[j])).alias(f"c{i}_{j}"))
    row = df.agg(*aggs).first()
    return _long_table(df.sparkSession, features, _matrix_value(features, row))


def _matrix_value(features: list[str], row):
    index = {f: i for i, f in enumerate(features)}

    def value(a: str, b: str):
        i, j = sorted((index[a], index[b]))
        if i == j:
            v = row[f"v{i}"]
            return 1.0 if v is not None and v > 0 else None
        c = row[f"c{i}_{j}"]
        return None if c is None or c != c else float(c)

    return value


# Distinct-value rank tables up to this many rows are broadcast to the row side.
BROADCAST_RANK_ROWS = 2_000_000

_TASK_BITS = 33  # monotonically_increasing_id: task index in the upper bits


def average_ranks(df: DataFrame, features: list[str]) -> DataFrame:
    """``feature, value, rank``: each feature's distinct values with the average rank of their rows.

    One pass counts the rows of every (feature, value) pair (a partial
    aggregation, so a value held by a third of the rows costs one counter
    per task). The pairs are then range-sorted (no pair repeats, so the
    tasks are balanced); a value's rank is the number of rows of its
    feature with smaller values in earlier tasks (a table of one row per
    feature and task), plus those before it in its own task, plus the
    middle of its own run. Ranks start at 1; tied rows share their average.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features
    ])).alias("_p")).select("_p.feature", "_p.value")
    counts = pairs.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_n"))
    checkpoint_root(df.sparkSession)
    tagged = (
        counts.orderBy("feature", "value")
        .withColumn("_task", F.shiftright(F.monotonically_increasing_id(), _TASK_BITS))
        .checkpoint(eager=True)
    )
    per_task = tagged.groupBy("feature", "_task").agg(F.sum("_n").alias("_t"))
    earlier_tasks = Window.partitionBy("feature").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("feature", "_task", F.coalesce(F.sum("_t").over(earlier_tasks), F.lit(0)).alias("_off"))
    earlier_values = Window.partitionBy("feature", "_task").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_off") + F.coalesce(F.sum("_n").over(earlier_values), F.lit(0))
    return tagged.join(F.broadcast(offsets), ["feature", "_task"]).select(
        "feature", "value", (before + (F.col("_n") + 1) / 2.0).alias("rank")
    )


def spearman_matrix(df: DataFrame, features: list[str]) -> DataFrame:
    """Spearman rank correlations: Pearson correlations of average ranks (ties share their average).

    Exact and skew-safe (see :func:`average_ranks`); the rows are read twice,
    once to count values and once to correlate. Each feature's rank table is
    joined back to the rows, broadcast when a bounded count proves it small,
    else by a shuffle join in which adaptive execution splits any heavily
    repeated value.
    """
    from tremor.operators.spatial import fits

    ranks = average_ranks(df, features)
    ranked = df.select(*features)
    for f in features:
        table = ranks.where(F.col("feature") == f).select(F.col("value").alias(f), F.col("rank").alias(f"_r_{f}"))
        if fits(table, BROADCAST_RANK_ROWS):
            table = F.broadcast(table)
        ranked = ranked.join(table, f)
    return pearson_matrix(ranked.select(*[F.col(f"_r_{f}").alias(f) for f in features]), features)


APPROX_BUCKETS = 1000


def approx_spearman_matrix(df: DataFrame, features: list[str], buckets: int = APPROX_BUCKETS,
                           relative_error: float = 1e-3) -> DataFrame:
    """Spearman correlations from quantile buckets instead of a full ranking.

    Three passes over the rows. (1) Each feature is cut at approximate
    quantiles (a bounded sketch per task). (2) One aggregate counts the rows
    of every (feature, bucket); from those at most ``buckets`` counts per
    feature each bucket gets the average rank of its rows. (3) Every value
    is replaced by its bucket's rank and the Pearson correlations of the
    ranks are taken. With equal-frequency buckets a value's rank moves by at
    most about n / buckets, which keeps every correlation well within 0.01
    of the exact one.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(features, probs, relative_error)
    bucketed = df.select(*features)
    for f, c in zip(features, cuts):
        splits = [float("-inf")] + (sorted(set(c)) or [0.0]) + [float("inf")]
        bucketed = Bucketizer(splits=splits, inputCol=f, outputCol=f"_b_{f}", handleInvalid="keep").transform(bucketed)
    sizes = (
        bucketed.select(F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f"_b_{f}").cast("int").alias("bucket")) for f in features
        ])).alias("fb"))
        .groupBy("fb.feature", "fb.bucket").agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    # At most ``buckets`` sizes per feature: average rank of each bucket, in bucket order.
    ranks = {}
    for f in features:
        counts = sorted((r.bucket, r.n) for r in sizes if r.feature == f)
        table, before = {}, 0
        for bucket, n in counts:
            table[bucket] = before + (n + 1) / 2.0
            before += n
        ranks[f] = [table.get(b, 0.0) for b in range(max(table) + 1)] if table else [0.0]
    ranked = bucketed.select(*[
        F.element_at(F.array(*[F.lit(v) for v in ranks[f]]), F.col(f"_b_{f}").cast("int") + 1).alias(f)
        for f in features
    ])
    return pearson_matrix(ranked, features)


# ---------------------------------------------------------------------------
# Durbin-Watson statistic in a global order.

def _neighbour_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per task: row count, first and last residual, sums of squared differences and squares."""
    task, n, first, last, diff_sq, sq = None, 0, None, None, 0.0, 0.0
    for pdf in batches:
        if pdf.empty:
            continue
        e = pdf["residual"].to_numpy(dtype="float64")
        task = int(pdf["_task"].iloc[0])
        if last is not None:
            diff_sq += float((e[0] - last) ** 2)
        else:
            first = float(e[0])
        if len(e) > 1:
            d = e[1:] - e[:-1]
            diff_sq += float((d * d).sum())
        sq += float((e * e).sum())
        n += len(e)
        last = float(e[-1])
    if n:
        yield pd.DataFrame({"task": [task], "n": [n], "first": [first], "last": [last],
                            "diff_sq": [diff_sq], "sq": [sq]})


def durbin_watson(residuals: DataFrame, order: list[Column]) -> DataFrame:
    """One row ``n_test, durbin_watson`` over ``residual`` in the given total order.

    The rows are range-partitioned and sorted across the cluster; each task
    sums the squared differences of its consecutive residuals and reports
    its first and last one (one small row per task). The differences across
    task edges are added from those rows. Null with fewer than two rows or
    when every residual is 0.
    """
    ordered = residuals.orderBy(*order).select(F.spark_partition_id().alias("_task"), "residual")
    parts = ordered.mapInPandas(
        _neighbour_sums, "task int, n long, first double, last double, diff_sq double, sq double"
    )
    by_task = Window.orderBy("task")
    edges = parts.withColumn("_prev_last", F.lag("last").over(by_task)).withColumn(
        "_edge", F.coalesce(F.pow(F.col("first") - F.col("_prev_last"), 2), F.lit(0.0))
    )
    totals = edges.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_test"),
        F.sum(F.col("diff_sq") + F.col("_edge")).alias("_num"),
        F.sum("sq").alias("_den"),
    )
    dw = F.when((F.col("n_test") >= 2) & (F.col("_den") > 0), F.col("_num") / F.col("_den"))
    return totals.select("n_test", dw.alias("durbin_watson"))
