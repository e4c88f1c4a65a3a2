"""The linear model of magnitude on latitude, longitude and depth.

The model is an elastic-net least-squares fit (regularization 0.001, L1
share 0.0001, standardized features, intercept).
With three features its solution has a closed form in the features' means,
variances and covariances, so fitting is one distributed aggregation
(numerically stable, mergeable ``var_pop``/``covar_pop``) followed by a 3x3
solve on those few numbers: one scan whatever the catalog size, and exact
rather than iterated to a tolerance. MLlib's ``LinearRegression`` with the
same settings converges to the same coefficients; it is kept for the
per-iteration objective report. Scoring is a column expression, and a
model is saved as a one-row table.

Rows are split into training and test sides by a hash of the event id, so
the split is the same on every run, for every partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremor.functions.hashing import SPLIT_SEED, TRAIN_THRESHOLD_HEX, trains
from tremor.operators.filters import filter_earthquakes

FEATURES = ["latitude", "longitude", "depth_km"]
LABEL = "magnitude"

# Settings of the regression: regularization, L1 share, and the iteration limits of the MLlib fit.
REG_PARAM = 0.001
ELASTIC_NET_PARAM = 0.0001
MAX_ITER = 100
TOLERANCE = 1e-24


def _finite(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) < F.lit(float("inf")))


def magnitude_features(catalog: DataFrame) -> DataFrame:
    """``id, event_time, latitude, longitude, depth_km, magnitude`` of every earthquake row with finite features."""
    quakes = filter_earthquakes(catalog)
    cond = _finite(FEATURES[0]) & _finite(FEATURES[1]) & _finite(FEATURES[2])
    return quakes.where(cond).select("id", "event_time", *FEATURES, LABEL)


def with_side(features: DataFrame, seed: int = SPLIT_SEED, threshold_hex: str = TRAIN_THRESHOLD_HEX) -> DataFrame:
    """Add ``side``: 'train' or 'test', from the hash of the id."""
    return features.withColumn(
        "side", F.when(trains("id", seed, threshold_hex), F.lit("train")).otherwise(F.lit("test"))
    )


def train_test_split(features: DataFrame, seed: int = SPLIT_SEED,
                     threshold_hex: str = TRAIN_THRESHOLD_HEX) -> tuple[DataFrame, DataFrame]:
    """Disjoint training and test rows (about 70/30), decided by the id alone."""
    flag = trains("id", seed, threshold_hex)
    return features.where(flag), features.where(~flag)


@dataclass
class MagnitudeModel:
    """A fitted magnitude model: coefficients, intercept and training row count."""

    coefficients: dict[str, float]
    intercept: float
    n_train: int

    def prediction(self) -> Column:
        """``intercept + coef_latitude * latitude + coef_longitude * longitude + coef_depth_km * depth_km``."""
        expr = F.lit(self.intercept)
        for f in FEATURES:
            expr = expr + F.lit(self.coefficients[f]) * F.col(f)
        return expr

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a one-row table (overwriting ``path``)."""
        spark.createDataFrame([self._row()], MODEL_SCHEMA).coalesce(1).write.mode("overwrite").json(path)

    def _row(self) -> tuple:
        return (*[self.coefficients[f] for f in FEATURES], self.intercept, self.n_train)


MODEL_SCHEMA = T.StructType(
    [T.StructField(f"coef_{f}", T.DoubleType()) for f in FEATURES]
    + [T.StructField("intercept", T.DoubleType()), T.StructField("n_train", T.LongType())]
)


def _moments(train: DataFrame):
    """One pass: count, means, population (co)variances of the features and the label."""
    cols = FEATURES + [LABEL]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"mean_{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            expr = F.var_pop(a) if i == j else F.covar_pop(a, cols[j])
            aggs.append(expr.alias(f"c_{i}_{j}"))
    return train.agg(*aggs).first(), len(cols)


def solve_elastic_net(row, k: int) -> tuple[list[float], float]:
    """The elastic-net solution with standardized features from the moments of one aggregate.

    With R the features' correlation matrix, r their correlations with the
    label, s population standard deviations, L = REG_PARAM / s_label and
    a = ELASTIC_NET_PARAM: solve (R + L(1 - a)I) w = r - La sign(w), the
    signs taken from the solve without the last term; coef_j = w_j s_label / s_j
    and intercept = mean label - sum of coef_j * mean feature_j. Constant
    features get coefficient 0. Only the k + 1 moments are used here, so the
    solve is tiny whatever the number of rows.
    """
    p = k - 1
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = row[f"c_{i}_{j}"]
            cov[i, j] = cov[j, i] = 0.0 if v is None else float(v)
    means = np.array([float(row[f"mean_{i}"] or 0.0) for i in range(k)])
    sd = np.sqrt(np.maximum(np.diag(cov), 0.0))
    coef = np.zeros(p)
    used = [j for j in range(p) if sd[j] > 0]
    if sd[p] > 0 and used:
        corr = cov[np.ix_(used, used)] / np.outer(sd[used], sd[used])
        r = cov[used, p] / (sd[used] * sd[p])
        lam = REG_PARAM / sd[p]
        a = np.eye(len(used)) * lam * (1 - ELASTIC_NET_PARAM) + corr
        w = np.linalg.solve(a, r)
        w = np.linalg.solve(a, r - lam * ELASTIC_NET_PARAM * np.sign(w))
        coef[used] = w * sd[p] / sd[used]
    intercept = means[p] - float(coef @ means[:p])
    return [float(c) for c in coef], float(intercept)


def fit_magnitude_model(train: DataFrame) -> MagnitudeModel:
    """Fit the model on training rows (``latitude, longitude, depth_km, magnitude``): one aggregation."""
    row, k = _moments(train.select(*FEATURES, LABEL))
    coef, intercept = solve_elastic_net(row, k)
    return MagnitudeModel(dict(zip(FEATURES, coef)), intercept, int(row["n"]))


def load_magnitude_model(spark: SparkSession, path: str) -> MagnitudeModel:
    """Read a model written by :meth:`MagnitudeModel.save`."""
    row = spark.read.schema(MODEL_SCHEMA).json(path).first()
    return MagnitudeModel({f: row[f"coef_{f}"] for f in FEATURES}, row["intercept"], int(row["n_train"]))


def score(model: MagnitudeModel, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` to rows with the three features; the prediction is not clamped."""
    return rows.withColumn("prediction", model.prediction())


def mllib_fit(train: DataFrame):
    """The same regression fitted by MLlib (its solver reports an objective per iteration)."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="skip")
    regression = LinearRegression(
        featuresCol="features", labelCol=LABEL, predictionCol="prediction",
        regParam=REG_PARAM, elasticNetParam=ELASTIC_NET_PARAM, maxIter=MAX_ITER, tol=TOLERANCE,
    )
    return Pipeline(stages=[assembler, regression]).fit(train.select(*FEATURES, LABEL)).stages[-1]


def with_residuals(scored: DataFrame) -> DataFrame:
    """Add ``residual = magnitude - prediction``."""
    return scored.withColumn("residual", F.col(LABEL) - F.col("prediction"))


def training_fit(model: MagnitudeModel, train: DataFrame) -> DataFrame:
    """One row ``n_train, rmse, r2, adj_r2`` of the model on its training rows.

    One aggregation: the residual sum of squares and the label's population
    variance give R squared; the adjusted value accounts for three features
    and the intercept.
    """
    scored = with_residuals(score(model, train))
    n = F.count(F.lit(1))
    sse = F.sum(F.col("residual") * F.col("residual"))
    sst = F.var_pop(LABEL) * n
    agg = scored.agg(
        n.cast("long").alias("n_train"),
        F.sqrt(sse / n).alias("rmse"),
        (F.lit(1.0) - F.try_divide(sse, sst)).alias("r2"),
    )
    adj = F.lit(1.0) - (F.lit(1.0) - F.col("r2")) * (F.col("n_train") - 1) / (F.col("n_train") - 4)
    return agg.withColumn("adj_r2", F.when(F.col("n_train") > 4, adj))


def residual_band_count(residuals: DataFrame, low: float, high: float) -> DataFrame:
    """One row ``n_test, n_outside``: residuals below ``low`` or above ``high`` (bounds are inside)."""
    r = F.col("residual")
    return residuals.agg(
        F.count(F.lit(1)).cast("long").alias("n_test"),
        F.count_if((r < F.lit(float(low))) | (r > F.lit(float(high)))).cast("long").alias("n_outside"),
    )
