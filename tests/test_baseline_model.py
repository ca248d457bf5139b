"""Per-station baseline model: exact recovery, least-norm solutions, scores
and the training checks."""

import warnings

import numpy as np
import pytest
from pyspark.sql import functions as F

from sunscore import config
from sunscore.operators.regression import NoTrainingDaysError, solve_baseline
from sunscore.plans.anomaly import score_feature_table

COLS = config.feature_columns()


def table_of(spark, rows):
    return spark.createDataFrame(rows, ["station_id", "day"] + COLS)


def planted(day, station=7):
    """Label 3 + 2*x1 - x2 with x1 = day, x2 = day^2 mod 17, every other
    feature constant; day 75 carries a +10 anomaly."""
    vals = {c: 1.0 for c in COLS}
    vals["omega_1"] = float(day)
    vals["phase_1"] = float(day * day % 17)
    vals["amplitude_1"] = 3 + 2 * day - (day * day % 17) + (10.0 if day == 75 else 0.0)
    return [station, float(day)] + [vals[c] for c in COLS]


def test_planted_relation_recovered(spark):
    res = score_feature_table(table_of(spark, [planted(d) for d in range(1, 91)]))
    models = res.models.first()
    assert models["n_train"] == 31
    preds = config.predictor_columns()
    coef = dict(zip(preds, models["coefficients"]))
    assert models["intercept"] == pytest.approx(3.0, abs=1e-8)
    assert coef["omega_1"] == pytest.approx(2.0, abs=1e-10)
    assert coef["phase_1"] == pytest.approx(-1.0, abs=1e-10)
    assert all(v == 0.0 for k, v in coef.items() if k not in ("omega_1", "phase_1"))
    scores = {r["day"]: r["squared_residual"] for r in res.scores.collect()}
    assert len(scores) == 59 and 30.0 not in scores and 29.0 in scores and 61.0 in scores
    assert scores[75.0] == pytest.approx(100.0, abs=1e-6)
    assert max(v for d, v in scores.items() if d != 75.0) < 1e-12
    m = res.metrics.first()
    assert m["rmse"] == pytest.approx(0.0, abs=1e-9) and m["r2"] == pytest.approx(1.0)


def test_least_norm_on_standardized_features():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(10, 37)) * rng.uniform(0.5, 20, 37) + rng.uniform(-5, 5, 37)
    x[:, 5] = 2.5  # constant feature
    y = rng.normal(size=10)
    intercept, coef = solve_baseline(x, y)
    keep = np.arange(37) != 5
    mean, std = x.mean(0), x.std(0)
    z = (x[:, keep] - mean[keep]) / std[keep]
    beta = np.linalg.pinv(z, rtol=1e-10) @ (y - y.mean())
    assert coef[5] == 0.0
    np.testing.assert_allclose(coef[keep] * std[keep], beta, atol=1e-9)
    np.testing.assert_allclose(intercept + x @ coef, y, atol=1e-8)


def test_ridge_matches_closed_form():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(25, 37))
    y = rng.normal(size=25)
    lam = 0.1
    intercept, coef = solve_baseline(x, y, lam)
    mean, std = x.mean(0), x.std(0)
    z = (x - mean) / std
    beta = np.linalg.solve(z.T @ z / 25 + lam * np.eye(37), z.T @ (y - y.mean()) / 25)
    np.testing.assert_allclose(coef * std, beta, atol=1e-10)


def test_no_training_day_fails_clearly(spark):
    t = table_of(spark, [planted(d) for d in range(70, 90)])
    with pytest.raises(NoTrainingDaysError):
        score_feature_table(t)


def test_few_training_days_warn(spark):
    t = table_of(spark, [planted(d) for d in range(25, 70)])
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        score_feature_table(t)
    assert any("training days" in str(w.message) for w in caught)


def test_day_lacking_one_ratio_is_incomplete(spark):
    from sunscore.operators.features import assemble_feature_table

    fits = spark.createDataFrame(
        [(1, c, 5.0, 10, 900.0, 6.0, 0.5, 0.1) for c in range(1, 7)],
        "station_id long, channel int, day double, n long, amplitude double, omega double, phase double, fit_error double")
    ratio = spark.createDataFrame([(1, c, 5.0, 1000, 2.0, 0.1) for c in (1, 2, 3, 5, 6)],
                                  "station_id long, channel int, day double, n long, ratio_mean double, ratio_std double")
    var = spark.createDataFrame([(1, 5.0, 1000, 0.4, 0.1)],
                                "station_id long, day double, n long, variability_mean double, variability_std double")
    assert assemble_feature_table(fits, ratio, var).count() == 0
    from sunscore.operators.features import feature_union_long
    assert feature_union_long(fits, ratio, var).count() == 36
