"""The moment-based cosine fit against a brute-force least-squares search."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sunscore.operators.cosine import cosine_fit, daily_cosine_fit
from sunscore.operators.screening import filter_sunny
from sunscore.sources.tables import read_irradiance

SCHEMA = "station_id long, channel int, day double, day_frac double, irradiance double, variability double"


def brute_force(x, y, lo=1.0, hi=12.0):
    """Global least squares of y = A cos(w (x - p)) by a fine scan of w (the
    model is linear in (a, b) for fixed w) and golden-section refinement."""
    x = np.asarray(x, float)
    y = np.asarray(y, float)

    def profile(w):
        m = np.stack([np.cos(w * x), np.sin(w * x)], axis=1)
        coef, *_ = np.linalg.lstsq(m, y, rcond=None)
        r = y - m @ coef
        return float(r @ r), coef

    grid = np.arange(lo, hi + 1e-12, 1e-3)
    c, s_ = np.cos(np.outer(grid, x)), np.sin(np.outer(grid, x))
    scc, sss, scs = (c * c).sum(1), (s_ * s_).sum(1), (c * s_).sum(1)
    yc, ys = c @ y, s_ @ y
    det = scc * sss - scs * scs
    with np.errstate(divide="ignore", invalid="ignore"):
        explained = np.where(det > 0, (sss * yc * yc - 2 * scs * yc * ys + scc * ys * ys) / det, -np.inf)
    k = int(np.argmax(explained))
    a, b = grid[max(k - 1, 0)], grid[min(k + 1, len(grid) - 1)]
    g = (math.sqrt(5) - 1) / 2
    for _ in range(80):
        c, d = b - g * (b - a), a + g * (b - a)
        if profile(c)[0] < profile(d)[0]:
            b = d
        else:
            a = c
    w = (a + b) / 2
    s, (ca, cb) = profile(w)
    amp = math.hypot(ca, cb)
    peak = math.atan2(cb, ca) / w
    period = 2 * math.pi / w
    peak -= round((peak - 0.5) / period) * period
    return amp, w, peak, s


def test_exact_curves_recovered(spark):
    xs = np.round(np.arange(0.3, 0.7000001, 0.001), 3)
    curves = [(900, 6, 0.5), (900, 6, 0.1), (150, 4, 0.5), (1.2, 5, 0.52), (-900, 6, 0.5 - math.pi / 6)]
    rows = [(1, i, 1.0, float(x), float(a * math.cos(w * (x - p))), 0.0)
            for i, (a, w, p) in enumerate(curves) for x in xs]
    got = {r["channel"]: r for r in cosine_fit(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = [(900, 6, 0.5), (900, 6, 0.1), (150, 4, 0.5), (1.2, 5, 0.52), (900, 6, 0.5)]
    for i, (a, w, p) in enumerate(expected):
        r = got[i]
        assert r["converged"] and r["n"] == len(xs)
        assert r["amplitude"] == pytest.approx(a, abs=1e-6)
        assert r["omega"] == pytest.approx(w, abs=1e-6)
        assert r["phase"] == pytest.approx(p, abs=1e-6)
        assert r["fit_error"] == pytest.approx(0.0, abs=1e-9)


def test_unfittable_groups_do_not_fail(spark):
    rows = [
        (1, 1, 1.0, 0.5, 1.0, 0.0), (1, 1, 1.0, 0.6, 2.0, 0.0),                              # two samples
        (1, 2, 1.0, 0.5, 1.0, 0.0), (1, 2, 1.0, 0.5, 3.0, 0.0), (1, 2, 1.0, 0.5, 2.0, 0.0),  # one time
        (1, 3, 1.0, 0.4, 1.0, 0.0), (1, 3, 1.0, 0.5, float("nan"), 0.0), (1, 3, 1.0, 0.6, 2.0, 0.0),
        (1, 4, 1.0, 0.4, 1.0, 0.0), (1, 4, 1.0, 0.5, None, 0.0), (1, 4, 1.0, 0.6, 2.0, 0.0),
        (1, 5, 1.0, 0.4, 1.0, 0.0), (1, 5, 1.0, 0.4, 1.0, 0.0), (1, 5, 1.0, 0.6, 2.0, 0.0),  # repeats
    ]
    got = {r["channel"]: r for r in cosine_fit(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    for c in got:
        assert got[c]["converged"] is False
        assert got[c]["amplitude"] is None and got[c]["fit_error"] is None
    assert got[5]["n"] == 3


def test_duplicates_count_twice(spark):
    rng = np.random.default_rng(3)
    xs = rng.uniform(0.3, 0.7, 40)
    ys = 800 * np.cos(6.2 * (xs - 0.48)) + rng.normal(0, 20, 40)
    rows = [(1, 1, 1.0, float(x), float(y), 0.0) for x, y in zip(xs, ys)]
    rows += rows[:10]
    r = cosine_fit(spark.createDataFrame(rows, SCHEMA)).first()
    amp, w, p, sse = brute_force(np.r_[xs, xs[:10]], np.r_[ys, ys[:10]])
    assert r["n"] == 50
    assert r["fit_error"] == pytest.approx(math.sqrt(sse) / 50, rel=1e-7)
    assert r["amplitude"] == pytest.approx(amp, rel=1e-6)
    assert r["omega"] == pytest.approx(w, rel=1e-6)


def test_matches_brute_force_on_every_group(spark, sf001):
    irr = read_irradiance(spark, sf001)
    fits = daily_cosine_fit(irr).where("converged").toPandas()
    pts = filter_sunny(irr).select("station_id", "channel", "day", "day_frac", "irradiance").toPandas()
    groups = {k: g for k, g in pts.groupby(["station_id", "channel", "day"])}
    assert len(fits) > 100
    for row in fits.itertuples():
        g = groups[(row.station_id, row.channel, row.day)]
        amp, w, p, sse = brute_force(g["day_frac"], g["irradiance"])
        ours = g["irradiance"] - row.amplitude * np.cos(row.omega * (g["day_frac"] - row.phase))
        our_sse = float(ours @ ours)
        # our optimum is at least as good as the scan's, to rounding
        assert our_sse <= sse * (1 + 1e-8) + 1e-9
        assert row.fit_error == pytest.approx(math.sqrt(our_sse) / len(g), rel=1e-7, abs=1e-12)
        assert row.amplitude > 0 and 1.0 <= row.omega <= 12.0
        assert abs(row.phase - 0.5) <= math.pi / row.omega + 1e-9
        if sse > 0 and abs(our_sse - sse) <= 1e-6 * sse:
            assert row.omega == pytest.approx(w, rel=1e-3, abs=1e-3)


def test_order_and_partitioning_do_not_matter(spark, sf001):
    irr = read_irradiance(spark, sf001)
    a = daily_cosine_fit(irr).toPandas().sort_values(["station_id", "channel", "day"]).reset_index(drop=True)
    shuffled = irr.repartition(13, F.rand(7)).orderBy(F.rand(11))
    b = daily_cosine_fit(shuffled).toPandas().sort_values(["station_id", "channel", "day"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_exact=False, rtol=1e-9, atol=1e-9)


def test_samples_are_scanned_once(spark, sf001):
    fits = daily_cosine_fit(read_irradiance(spark, sf001))
    fits.collect()
    plan = fits._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("ReusedExchange") == 1
