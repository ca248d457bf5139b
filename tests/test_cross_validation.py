"""Held-out errors of the baseline model."""

import numpy as np
import pytest

from sunscore import config
from sunscore.operators.regression import cross_validate


def test_heldout_error_against_direct_ridge_solves(spark):
    columns = config.feature_columns()
    draw = np.random.default_rng(4)
    values = draw.normal(size=(6, len(columns)))
    values[:, 5] = 0.3
    rows = [(1, 30.0 + i, *map(float, v)) for i, v in enumerate(values)] + [(2, 40.0, *map(float, values[0]))]
    table = spark.createDataFrame(rows, "station_id long, day double, " + ", ".join(f"{c} double" for c in columns))
    got = {r["reg_param"]: r for r in cross_validate(table, (0.1, 10.0)).collect()}
    y = values[:, columns.index(config.LABEL)]
    x = np.delete(values, [columns.index(config.LABEL), 5], axis=1)
    errors = {}
    for penalty in (0.1, 10.0):
        squares = []
        for day in range(6):
            rest = np.arange(6) != day
            mean, spread = x[rest].mean(0), x[rest].std(0)
            z = (x[rest] - mean) / spread
            beta = np.linalg.solve(z.T @ z / 5 + penalty * np.eye(z.shape[1]), z.T @ (y[rest] - y[rest].mean()) / 5)
            squares.append((y[rest].mean() + (x[day] - mean) / spread @ beta - y[day]) ** 2)
        errors[penalty] = np.sqrt(np.mean(squares))
        assert got[penalty]["heldout_rmse"] == pytest.approx(errors[penalty])
        assert (got[penalty]["station_id"], got[penalty]["n_train"]) == (1, 6)
    assert [p for p, r in got.items() if r["best"]] == [min(errors, key=errors.get)]
