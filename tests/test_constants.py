"""Constant features and labels, whose computed spread is often not exactly 0."""

import numpy as np
import pytest

from sunscore import config
from sunscore.operators.features import feature_correlation_matrix, feature_standardization_stats
from sunscore.operators.regression import solve_baseline, training_metrics
from sunscore.operators.trends import ratio_trend_per_channel


@pytest.mark.parametrize("constant", [0.1, 0.3, 900.7])
@pytest.mark.parametrize("penalty", [0.0, 0.1])
def test_constant_feature_gets_no_coefficient(constant, penalty):
    x = np.random.default_rng(1).normal(size=(31, 3))
    x[:, 1] = constant
    _, coefficients = solve_baseline(x, x[:, 0] * 2 + 5, penalty)
    assert coefficients[1] == 0
    assert abs(coefficients[0]) > 1


@pytest.mark.parametrize("constant", [0.1, 0.3, 900.7])
def test_constants_over_several_partitions(spark, constant):
    names = config.feature_columns(config.CHANNELS)
    rows = [(1, float(d), *[constant if i % 2 else float(d * i % 7) for i in range(len(names))]) for d in range(30, 61)]
    table = spark.createDataFrame(rows, ["station_id", "day", *names]).repartition(7)
    spreads = {r["feature"]: r["std"] for r in feature_standardization_stats(table).collect()}
    assert all(spreads[n] == 0 for n in names[1::2]) and spreads[names[2]] > 0
    for r in feature_correlation_matrix(table).where(f"feature_a = '{names[1]}'").collect():
        assert r["correlation"] is None
    scored = table.selectExpr("station_id", f"{constant}D AS label", "day AS prediction")
    assert training_metrics(scored).first()["r2"] is None
    ratios = table.selectExpr("station_id", "1 AS channel", "day", f"{constant}D AS ratio_mean")
    assert ratio_trend_per_channel(ratios).first()["r2"] is None
