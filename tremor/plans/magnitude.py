"""The magnitude study: features, split, model, fit report, hold-out checks, scoring.

The model is fitted once per job on the training side of the hash split
and saved under the session's checkpoint root (or a path you give);
scoring tables load the saved model, so every point is scored by the same
fit.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremor.operators import model as m
from tremor.operators import nearest, stats
from tremor.operators.filters import filter_earthquakes
from tremor.operators.validation import (
    check_request,
    magnitude_point_rules,
    valid_requests,
    validate_magnitude_points as mark_points,
)
from tremor.operators.versions import latest_versions, versioned_rows
from tremor.session import scratch_path, use_utc
from tremor.sources.tables import load_catalog, read_raw_exports, read_table

SAMPLE_POINT = dict(latitude=67.5132, longitude=-160.9215, depth_km=700.0)
SAMPLE_BAND = (-1.0, 1.0)
# Order of the hold-out rows for the serial-correlation check.
TIME_ORDER = ["event_time", "id", "latitude", "longitude", "depth_km", "magnitude"]


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return m.magnitude_features(load_catalog(spark, folder))


def magnitude_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each earthquake's id, time, three features and magnitude."""
    return _features(spark, folder)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each earthquake row's side, 'train' or 'test', from the hash of its id."""
    return m.with_side(_features(spark, folder)).select("id", "event_time", "side")


def fit(spark: SparkSession, folder: str) -> tuple[m.MagnitudeModel, DataFrame, DataFrame]:
    """Fit the model on the training side; returns the model and both sides."""
    train, test = m.train_test_split(_features(spark, folder))
    return m.fit_magnitude_model(train), train, test


def _coefficient_row(spark: SparkSession, model: m.MagnitudeModel) -> DataFrame:
    c = model.coefficients
    schema = T.StructType([
        T.StructField("coef_latitude", T.DoubleType()), T.StructField("coef_longitude", T.DoubleType()),
        T.StructField("coef_depth_km", T.DoubleType()), T.StructField("intercept", T.DoubleType()),
        T.StructField("n_train", T.LongType()),
    ])
    return spark.createDataFrame(
        [(c["latitude"], c["longitude"], c["depth_km"], model.intercept, model.n_train)], schema
    )


def fit_magnitude_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fit, save the model, and return its coefficients, intercept and training row count."""
    model, _, _ = fit(spark, folder)
    model.save(spark, model_path or scratch_path(spark, "magnitude-model"))
    return _coefficient_row(spark, model)


def model_convergence_history(spark: SparkSession, folder: str) -> DataFrame:
    """``iteration, objective`` of MLlib's iterative fit of the same model, and its iteration count.

    The closed-form fit has no iterations; this reports how MLlib's solver
    converges to the same coefficients on the same training rows.
    """
    train, _ = m.train_test_split(_features(spark, folder))
    summary = m.mllib_fit(train).summary
    total = int(summary.totalIterations)
    rows = [(i, float(v), total) for i, v in enumerate(summary.objectiveHistory)]
    schema = "iteration int, objective double, total_iterations int"
    return spark.createDataFrame(rows, schema)


def training_summary(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE, R squared and adjusted R squared of the model on its training rows."""
    model, train, _ = fit(spark, folder)
    return m.training_fit(model, train)


def score_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Every test-side earthquake with its actual and predicted magnitude."""
    model, _, test = fit(spark, folder)
    return m.score(model, test).select("id", "event_time", *m.FEATURES, "magnitude", "prediction")


def holdout_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """The scored test rows with ``residual = magnitude - prediction``."""
    return m.with_residuals(score_holdout(spark, folder))


def residual_band_count(spark: SparkSession, folder: str, low: float = SAMPLE_BAND[0],
                        high: float = SAMPLE_BAND[1]) -> DataFrame:
    """How many test residuals fall below ``low`` or above ``high``."""
    return m.residual_band_count(holdout_residuals(spark, folder), low, high)


def residual_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Durbin-Watson statistic of the test residuals in time order, flagged outside 1.5-2.5."""
    dw = stats.durbin_watson(holdout_residuals(spark, folder), [F.col(c).asc() for c in TIME_ORDER])
    d = F.col("durbin_watson")
    return dw.withColumn("autocorrelated", F.when(d.isNotNull(), (d < 1.5) | (d > 2.5)))


def pearson_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations among the features over all earthquakes (nine rows)."""
    return stats.pearson_matrix(_features(spark, folder), m.FEATURES)


def spearman_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman rank correlations among the features over all earthquakes (nine rows)."""
    return stats.spearman_matrix(_features(spark, folder), m.FEATURES)


def approx_spearman_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman correlations from quantile buckets (within 0.01 of the exact values)."""
    return stats.approx_spearman_matrix(_features(spark, folder), m.FEATURES)


def model_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """One row gathering the study: split sizes, correlations, model, fit and Durbin-Watson."""
    use_utc(spark)
    # The report makes several passes over the same features: keep them for its duration.
    features = _features(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _diagnostics(spark, features)
    finally:
        features.unpersist()


def _diagnostics(spark: SparkSession, features: DataFrame) -> DataFrame:
    train, test = m.train_test_split(features)
    model = m.fit_magnitude_model(train)
    fit_row = m.training_fit(model, train).first()
    residuals = m.with_residuals(m.score(model, test))
    dw_row = stats.durbin_watson(residuals, [F.col(c).asc() for c in TIME_ORDER]).first()
    pear = {(r.feature_a, r.feature_b): r.corr for r in stats.pearson_matrix(features, m.FEATURES).collect()}
    spear = {(r.feature_a, r.feature_b): r.corr for r in stats.spearman_matrix(features, m.FEATURES).collect()}
    pairs = [("latitude", "longitude"), ("latitude", "depth_km"), ("longitude", "depth_km")]
    c = model.coefficients
    row = (
        int(fit_row.n_train), int(dw_row.n_test),
        *[pear[p] for p in pairs], *[spear[p] for p in pairs],
        c["latitude"], c["longitude"], c["depth_km"], model.intercept,
        fit_row.rmse, fit_row.r2, fit_row.adj_r2, dw_row.durbin_watson,
    )
    schema = (
        "n_train long, n_test long, pearson_lat_lon double, pearson_lat_depth double, "
        "pearson_lon_depth double, spearman_lat_lon double, spearman_lat_depth double, "
        "spearman_lon_depth double, coef_latitude double, coef_longitude double, coef_depth_km double, "
        "intercept double, rmse double, r2 double, adj_r2 double, durbin_watson double"
    )
    return spark.createDataFrame([row], schema)


def predict_magnitude(spark: SparkSession, folder: str, latitude: float = SAMPLE_POINT["latitude"],
                      longitude: float = SAMPLE_POINT["longitude"],
                      depth_km: float = SAMPLE_POINT["depth_km"]) -> DataFrame:
    """One row: the point and the model's (unclamped) predicted magnitude; raises for a bad point."""
    check_request(magnitude_point_rules(), latitude=latitude, longitude=longitude, depth_km=depth_km)
    model, _, _ = fit(spark, folder)
    point = spark.createDataFrame([(float(latitude), float(longitude), float(depth_km))],
                                  "latitude double, longitude double, depth_km double")
    return m.score(model, point).select("latitude", "longitude", "depth_km", "prediction")


def validate_magnitude_points(spark: SparkSession, folder: str) -> DataFrame:
    """The points to score, each marked with the first rule it breaks."""
    return mark_points(read_table(spark, folder, "magnitude_points"))


def nearest_earthquakes(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest earthquakes of every valid point, to judge its predicted magnitude by."""
    use_utc(spark)
    current = latest_versions(versioned_rows(read_raw_exports(spark, folder)))
    points = valid_requests(read_table(spark, folder, "magnitude_points"), magnitude_point_rules())
    return nearest.nearest_earthquakes(filter_earthquakes(current), points, k)


def batch_predict_magnitude(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Score every valid point of ``magnitude_points`` with one saved fit of the model."""
    model, _, _ = fit(spark, folder)
    path = model_path or scratch_path(spark, "magnitude-model")
    model.save(spark, path)
    saved = m.load_magnitude_model(spark, path)
    points = valid_requests(read_table(spark, folder, "magnitude_points"), magnitude_point_rules())
    return m.score(saved, points).select("request_id", "latitude", "longitude", "depth_km", "prediction")
