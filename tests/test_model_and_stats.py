"""The magnitude model against its closed form; statistics against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tremor.operators import model as m
from tremor.operators import stats
from tremor.operators.ranking import number_within_groups
from tremor.plans import magnitude
from tremor.sources.tables import load_catalog


@pytest.fixture(scope="module")
def features(spark, sf001):
    return m.magnitude_features(load_catalog(spark, sf001))


def closed_form(train: pd.DataFrame):
    """Elastic-net fit with standardized features, for three features (no shrinkage to zero)."""
    x = train[m.FEATURES].to_numpy()
    y = train[m.LABEL].to_numpy()
    sx, sy = x.std(axis=0), y.std()
    R = np.corrcoef(x, rowvar=False)
    r = np.array([np.corrcoef(x[:, j], y)[0, 1] for j in range(3)])
    lam, alpha = 0.001 / sy, 0.0001
    A = R + lam * (1 - alpha) * np.eye(3)
    w = np.linalg.solve(A, r)
    w = np.linalg.solve(A, r - lam * alpha * np.sign(w))
    coef = w * sy / sx
    return coef, y.mean() - coef @ x.mean(axis=0)


def test_split_is_disjoint_complete_and_by_id(features):
    train, test = m.train_test_split(features)
    n, a, b = features.count(), train.count(), test.count()
    assert a + b == n
    assert train.join(test, "id").count() == 0
    assert 0.6 < a / n < 0.8
    again, _ = m.train_test_split(features.repartition(3))
    assert sorted(r.id for r in again.collect()) == sorted(r.id for r in train.collect())


def test_model_matches_closed_form(features):
    train, _ = m.train_test_split(features)
    fitted = m.fit_magnitude_model(train)
    coef, intercept = closed_form(train.toPandas())
    got = np.array([fitted.coefficients[f] for f in m.FEATURES])
    assert np.allclose(got, coef, rtol=1e-9, atol=0.0)
    assert abs(fitted.intercept - intercept) < 1e-11
    assert fitted.n_train == train.count()


def test_mllib_converges_to_the_same_model(features):
    train, _ = m.train_test_split(features)
    fitted = m.fit_magnitude_model(train)
    mllib = m.mllib_fit(train)
    assert np.allclose(mllib.coefficients.toArray(), [fitted.coefficients[f] for f in m.FEATURES], rtol=1e-4)
    assert abs(mllib.intercept - fitted.intercept) < 1e-6
    assert len(mllib.summary.objectiveHistory) >= 1


def test_saved_model_scores_the_same(spark, features, tmp_path):
    train, test = m.train_test_split(features)
    fitted = m.fit_magnitude_model(train)
    fitted.save(spark, str(tmp_path / "model"))
    loaded = m.load_magnitude_model(spark, str(tmp_path / "model"))
    a = m.score(fitted, test).select("prediction").collect()
    b = m.score(loaded, test).select("prediction").collect()
    assert a == b
    row = test.first()
    expected = (fitted.intercept + fitted.coefficients["latitude"] * row.latitude
                + fitted.coefficients["longitude"] * row.longitude + fitted.coefficients["depth_km"] * row.depth_km)
    assert m.score(fitted, test.limit(1)).first().prediction == expected


def test_training_fit_and_residual_checks(features):
    train, test = m.train_test_split(features)
    fitted = m.fit_magnitude_model(train)
    row = m.training_fit(fitted, train).first()
    pdf = m.score(fitted, train).toPandas()
    resid = pdf["magnitude"] - pdf["prediction"]
    r2 = 1 - (resid ** 2).sum() / ((pdf["magnitude"] - pdf["magnitude"].mean()) ** 2).sum()
    assert abs(row.rmse - np.sqrt((resid ** 2).mean())) < 1e-9
    assert abs(row.r2 - r2) < 1e-9
    n = len(pdf)
    assert abs(row.adj_r2 - (1 - (1 - r2) * (n - 1) / (n - 4))) < 1e-9
    residuals = m.with_residuals(m.score(fitted, test))
    band = m.residual_band_count(residuals, -1.0, 1.0).first()
    rp = residuals.toPandas()["residual"]
    assert band.n_test == len(rp) and band.n_outside == int(((rp < -1.0) | (rp > 1.0)).sum())
    assert m.residual_band_count(residuals, 1.0, -1.0).first().n_outside == len(rp)


def test_durbin_watson_equals_brute_force(spark, features):
    train, test = m.train_test_split(features)
    fitted = m.fit_magnitude_model(train)
    residuals = m.with_residuals(m.score(fitted, test)).repartition(5)
    order = [F.col(c).asc() for c in magnitude.TIME_ORDER]
    got = stats.durbin_watson(residuals, order).first()
    pdf = residuals.toPandas().sort_values(magnitude.TIME_ORDER)
    e = pdf["residual"].to_numpy()
    assert got.n_test == len(e)
    assert abs(got.durbin_watson - ((e[1:] - e[:-1]) ** 2).sum() / (e ** 2).sum()) < 1e-9


def test_durbin_watson_small_inputs(spark):
    schema = "t long, residual double"
    one = spark.createDataFrame([(1, 0.5)], schema)
    zeros = spark.createDataFrame([(1, 0.0), (2, 0.0)], schema)
    assert stats.durbin_watson(one, [F.col("t")]).first().durbin_watson is None
    assert stats.durbin_watson(zeros, [F.col("t")]).first().durbin_watson is None
    none = spark.createDataFrame([], schema)
    assert stats.durbin_watson(none, [F.col("t")]).first().n_test == 0


def test_pearson_and_spearman(spark, features):
    pdf = features.toPandas()
    pear = {(r.feature_a, r.feature_b): r.corr for r in stats.pearson_matrix(features, m.FEATURES).collect()}
    spear = {(r.feature_a, r.feature_b): r.corr for r in stats.spearman_matrix(features, m.FEATURES).collect()}
    approx = {(r.feature_a, r.feature_b): r.corr for r in stats.approx_spearman_matrix(features, m.FEATURES).collect()}
    for a in m.FEATURES:
        for b in m.FEATURES:
            assert abs(pear[(a, b)] - pdf[a].corr(pdf[b])) < 1e-9
            assert abs(spear[(a, b)] - pdf[a].rank().corr(pdf[b].rank())) < 1e-9
            assert abs(approx[(a, b)] - spear[(a, b)]) < 0.01
            assert approx[(a, b)] == approx[(b, a)]
        assert pear[(a, a)] == 1.0 and approx[(a, a)] == 1.0


def test_constant_column_gives_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (1.0, 3.0, 1.0), (1.0, 5.0, 2.0)],
                               "latitude double, longitude double, depth_km double")
    pear = {(r.feature_a, r.feature_b): r.corr for r in stats.pearson_matrix(df, m.FEATURES).collect()}
    assert pear[("latitude", "longitude")] is None and pear[("latitude", "latitude")] is None
    assert pear[("longitude", "depth_km")] is not None
    spear = {(r.feature_a, r.feature_b): r.corr for r in stats.spearman_matrix(df, m.FEATURES).collect()}
    assert spear[("latitude", "depth_km")] is None


def test_numbering_within_groups_matches_a_window(spark):
    rows = [(g, i % 7, f"id{i}") for g in range(3) for i in range(200)] + [(9, 1, "x"), (9, 1, "x")]
    df = spark.createDataFrame(rows, "g long, v long, id string").repartition(4)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = number_within_groups(df, ["g"], order, "rank")
    pdf = got.toPandas().sort_values(["g", "rank"])
    for g, part in pdf.groupby("g"):
        assert list(part["rank"]) == list(range(1, len(part) + 1))
        expected = part.sort_values(["v", "id"], ascending=[False, True])
        assert list(expected["v"]) == list(part["v"]) and list(expected["id"]) == list(part["id"])
    assert got.count() == len(rows)


def test_spearman_with_a_heavily_repeated_value(spark):
    import random

    rng = random.Random(5)
    rows = [(10.0 if i % 3 else rng.uniform(0, 700), rng.uniform(-90, 90), float(rng.randint(0, 40)))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "depth_km double, latitude double, longitude double").repartition(7)
    got = {(r.feature_a, r.feature_b): r.corr for r in stats.spearman_matrix(df, m.FEATURES).collect()}
    pdf = pd.DataFrame(rows, columns=["depth_km", "latitude", "longitude"])
    for a in m.FEATURES:
        for b in m.FEATURES:
            assert abs(got[(a, b)] - pdf[a].rank().corr(pdf[b].rank())) < 1e-12
    ranks = {r.value: r.rank for r in stats.average_ranks(df, ["depth_km"]).collect()}
    assert ranks[10.0] == pdf["depth_km"].rank()[pdf["depth_km"] == 10.0].iloc[0]
