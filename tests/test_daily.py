"""Screens and daily statistics on hand-computed cases."""

import math

import pytest

from sunscore.operators import daily
from sunscore.operators.screening import filter_clear, filter_stable, filter_sunny

NAN = float("nan")
CASES = [  # day_frac, variability, sunny/stable kept, clear kept
    (0.3, 0.05, True, True), (0.7, 0.0, True, True), (0.2999, 0.01, False, False),
    (0.7001, 0.01, False, False), (0.5, 0.0501, False, True), (0.5, 1.0, False, False),
    (0.5, -1.0, True, True), (0.5, NAN, False, False), (NAN, 0.01, False, False),
    (0.5, None, False, False), (None, 0.01, False, False), (0.5, -9999.0, True, True),
]


def test_screens(spark):
    irr = spark.createDataFrame([(1, 1, 1.0, f, v, 5.0, i) for i, (f, v, _, _) in enumerate(CASES)],
                                "station_id long, channel int, day double, day_frac double, variability double, "
                                "irradiance double, delivery_id long")
    ratio = irr.withColumnRenamed("irradiance", "ratio")
    var = irr.drop("channel", "irradiance")
    sunny = {r["delivery_id"] for r in filter_sunny(irr).collect()}
    stable = {r["delivery_id"] for r in filter_stable(ratio).collect()}
    clear = {r["delivery_id"] for r in filter_clear(var).collect()}
    assert sunny == stable == {i for i, c in enumerate(CASES) if c[2]}
    assert clear == {i for i, c in enumerate(CASES) if c[3]}


def test_population_statistics_and_minimum(spark):
    vals = [2, 4, 4, 4, 5, 5, 7, 9] * 125
    rows = [(1, 2, 10.0, 0.5, float(v), 0.01, 1) for v in vals]
    ratio = spark.createDataFrame(rows, "station_id long, channel int, day double, day_frac double, ratio double, "
                                        "variability double, delivery_id long")
    r = daily.ratio_daily_stats(ratio).first()
    assert (r["n"], r["ratio_mean"]) == (1000, 5.0)
    assert r["ratio_std"] == pytest.approx(2.0, abs=1e-12)
    assert daily.ratio_daily_stats(ratio.limit(999)).count() == 0
    with_null = ratio.unionByName(spark.createDataFrame([(1, 2, 10.0, 0.5, None, 0.01, 1)], ratio.schema))
    r = daily.ratio_daily_stats(with_null).first()
    assert r["n"] == 1001 and math.isnan(r["ratio_mean"]) and math.isnan(r["ratio_std"])


def test_cadence_gaps_ignore_repeats(spark):
    rows = [(1, 1, 1.0, f, 0.0, 1.0, 1) for f in (0.30, 0.30, 0.31, 0.40, float("nan"))]
    irr = spark.createDataFrame(rows, "station_id long, channel int, day double, day_frac double, variability double, "
                                      "irradiance double, delivery_id long")
    r = daily.sample_cadence_gaps(irr).first()
    assert r["n_times"] == 3 and r["max_gap"] == pytest.approx(0.09) and r["n_long_gaps"] == 2
