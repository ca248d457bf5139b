"""Daily cosine fit of midday irradiance: ``y = A * cos(w * (x - p))``.

The fit is computed from sufficient statistics instead of gathering each
day's samples into one task:

1. Samples are aggregated per distinct ``x`` (time of day) within each group:
   count, mean and centred sum of squares of ``y``. Exact repeats collapse
   here, and the exchange is keyed by the group *and* ``x``, so a group with
   very many rows is spread over many tasks.
2. These rows are aggregated per group into power moments
   ``P_m = sum t^m`` and ``Q_m = sum y t^m`` of the scaled time
   ``t = (x - centre) / half_width`` (partial aggregation, one small row per
   group).
3. A vectorised NumPy solve runs over batches of moment rows: the trigonometric
   sums the least-squares problem needs at any frequency are Taylor series in
   these moments. For fixed ``w`` the model is linear in
   ``(a, b) = (A cos wp', A sin wp')``, so the global optimum over the
   admissible frequency band is bracketed on a grid of the profile objective
   and refined by bounded Gauss-Newton steps.
4. The sum of squared residuals is computed from the per-``x`` rows against the
   fitted curve, so ``fit_error`` has no cancellation error.

The result has ``A > 0``, ``w`` inside ``omega_bounds`` and the peak ``p``
nearest 0.5.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sunscore import config
from sunscore.functions import in_window, is_finite_value
from sunscore.operators.screening import filter_sunny

FIT_KEYS = ("station_id", "channel", "day")
_TAYLOR_TOL = 1e-18


def _taylor_terms(max_arg: float) -> int:
    """Number of Taylor terms so that the first omitted term of
    ``cos/sin(s t)``, ``|t| <= 1``, is below ``_TAYLOR_TOL``."""
    m, term = 0, 1.0
    while term > _TAYLOR_TOL or m < 4:
        m += 1
        term *= max_arg / m
    return m + 1


def _plan(window, omega_bounds):
    lo, hi = window
    centre, half = (lo + hi) / 2.0, (hi - lo) / 2.0
    if half <= 0:
        raise ValueError("the fitting window must have positive width")
    w_lo, w_hi = omega_bounds
    if not (0 < w_lo <= w_hi):
        raise ValueError("omega bounds must satisfy 0 < low <= high")
    n_p = _taylor_terms(2.0 * w_hi * half)  # sums at twice the frequency
    n_q = _taylor_terms(w_hi * half)
    return centre, half, n_p, n_q


def _sample_points(samples: DataFrame, keys, x, y, window) -> DataFrame:
    """Per group and distinct time: count, mean and centred sum of squares of the
    value; the last is null if any value is missing or not finite."""
    good = F.when(is_finite_value(y), F.col(y))
    return (
        samples.where(in_window(x, window))
        .select(*keys, x, y)
        .groupBy(*keys, x)
        .agg(
            F.count(F.lit(1)).alias("_cnt"),
            F.avg(good).alias("_ym"),
            F.when(F.count(good) == F.count(F.lit(1)), F.var_pop(good) * F.count(good)).alias("_m2"),
        )
    )


def _moments(points: DataFrame, keys, x, centre, half, n_p, n_q) -> DataFrame:
    t = (F.col(x) - F.lit(centre)) / F.lit(half)
    cnt = F.col("_cnt").cast("double")
    wy = F.coalesce(cnt * F.col("_ym"), F.lit(0.0))
    base = points.select(*keys, t.alias("_t"), cnt.alias("_w"), wy.alias("_wy"), "_m2")
    powers = [F.lit(1.0), F.col("_t")] + [
        F.pow(F.col("_t"), F.lit(float(m))) for m in range(2, max(n_p + 2, n_q + 1) + 1)
    ]
    aggs = [
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum("_w").cast("long").alias("n"),
        F.count_if(F.col("_m2").isNull()).alias("n_bad"),
    ]
    aggs += [F.sum(F.col("_w") * powers[m]).alias(f"p{m}") for m in range(n_p + 2)]
    aggs += [F.sum(F.col("_wy") * powers[m]).alias(f"q{m}") for m in range(n_q + 1)]
    return base.groupBy(*keys).agg(*aggs)


def _coeffs(s: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Taylor coefficients of cos(s t) and sin(s t) in powers of t, for each
    value of ``s`` (rows)."""
    s = np.asarray(s, dtype=float)
    c = np.empty(s.shape + (terms,))
    c[..., 0] = 1.0
    for m in range(1, terms):
        c[..., m] = c[..., m - 1] * s / m
    sign = np.array([1.0, 1.0, -1.0, -1.0] * (terms // 4 + 1))[:terms]
    c = c * sign
    even = (np.arange(terms) % 2 == 0).astype(float)
    return c * even, c * (1.0 - even)


def _trig(mom: np.ndarray, s: np.ndarray, shift: int, terms: int):
    """Per-group ``sum t^shift cos(s t)`` and ``sum t^shift sin(s t)``, with
    ``s`` one value per group."""
    cc, cs = _coeffs(s, terms)
    block = mom[:, shift:shift + terms]
    return np.einsum("gm,gm->g", block, cc), np.einsum("gm,gm->g", block, cs)


def _normal_terms(P, Q, a, b, nu, n_p, n_q):
    C0, S0 = _trig(P, 2 * nu, 0, n_p)
    C1, S1 = _trig(P, 2 * nu, 1, n_p)
    C2, S2 = _trig(P, 2 * nu, 2, n_p)
    Yc0, Ys0 = _trig(Q, nu, 0, n_q)
    Yc1, Ys1 = _trig(Q, nu, 1, n_q)
    P0, P1, P2 = P[:, 0], P[:, 1], P[:, 2]
    jcc = (P0 + C0) / 2
    jss = (P0 - C0) / 2
    jcs = S0 / 2
    jcg = -a * S1 / 2 + b * (P1 + C1) / 2
    jsg = -a * (P1 - C1) / 2 + b * S1 / 2
    jgg = a * a * (P2 - C2) / 2 - a * b * S2 + b * b * (P2 + C2) / 2
    jty = np.stack([Yc0, Ys0, -a * Ys1 + b * Yc1], axis=1)
    jtf = np.stack([a * jcc + b * jcs, a * jcs + b * jss, a * jcg + b * jsg], axis=1)
    jtj = np.stack(
        [
            np.stack([jcc, jcs, jcg], axis=1),
            np.stack([jcs, jss, jsg], axis=1),
            np.stack([jcg, jsg, jgg], axis=1),
        ],
        axis=1,
    )
    explained = 2 * (a * Yc0 + b * Ys0) - (a * a * jcc + 2 * a * b * jcs + b * b * jss)
    return jtj, jty - jtf, explained


def _linear_at(P, Q, nu, n_p, n_q):
    """Best (a, b) for a fixed frequency and the explained sum of squares."""
    C0, S0 = _trig(P, 2 * nu, 0, n_p)
    Yc0, Ys0 = _trig(Q, nu, 0, n_q)
    P0 = P[:, 0]
    scc, sss, scs = (P0 + C0) / 2, (P0 - C0) / 2, S0 / 2
    det = scc * sss - scs * scs
    with np.errstate(divide="ignore", invalid="ignore"):
        a = (sss * Yc0 - scs * Ys0) / det
        b = (scc * Ys0 - scs * Yc0) / det
    explained = a * Yc0 + b * Ys0
    ok = np.isfinite(explained) & (det > 1e-12 * np.maximum(P0 * P0, 1e-300))
    return a, b, np.where(ok, explained, -np.inf)


def _grid_start(P, Q, nu_lo, nu_hi, n_p, n_q):
    k = max(int(math.ceil((nu_hi - nu_lo) / 0.02)) + 1, 2)
    grid = np.linspace(nu_lo, nu_hi, k)
    g = P.shape[0]
    best = np.full(g, -np.inf)
    best_nu = np.full(g, nu_lo)
    for nu_k in grid:
        nu = np.full(g, nu_k)
        _, _, expl = _linear_at(P, Q, nu, n_p, n_q)
        better = expl > best
        best = np.where(better, expl, best)
        best_nu = np.where(better, nu_k, best_nu)
    a, b, expl = _linear_at(P, Q, best_nu, n_p, n_q)
    return a, b, best_nu, expl


def solve_moments(P: np.ndarray, Q: np.ndarray, half: float, omega_bounds, n_p: int, n_q: int,
                  start=None, centre: float = 0.5, max_steps: int = 60):
    """Least-squares cosine parameters for each row of moment matrices.

    Returns ``(a, b, nu, ok)`` in scaled time; see ``_to_curve``.
    """
    nu_lo, nu_hi = omega_bounds[0] * half, omega_bounds[1] * half
    if start is None:
        a, b, nu, expl = _grid_start(P, Q, nu_lo, nu_hi, n_p, n_q)
    else:
        amp0, w0, p0 = start
        nu = np.full(P.shape[0], float(np.clip(w0 * half, nu_lo, nu_hi)))
        phi = (w0) * (p0 - centre)
        a = np.full(P.shape[0], amp0 * math.cos(phi))
        b = np.full(P.shape[0], amp0 * math.sin(phi))
        _, _, expl = _normal_terms(P, Q, a, b, nu, n_p, n_q)
    lam = np.full(P.shape[0], 1e-9)
    active = np.isfinite(expl)
    for _ in range(max_steps):
        if not active.any():
            break
        jtj, jtr, expl = _normal_terms(P, Q, a, b, nu, n_p, n_q)
        diag = np.einsum("gii->gi", jtj)
        damped = jtj + lam[:, None, None] * np.einsum("gi,ij->gij", np.maximum(diag, 1e-300), np.eye(3))
        with np.errstate(all="ignore"):
            try:
                step = np.linalg.solve(damped, jtr[..., None])[..., 0]
            except np.linalg.LinAlgError:
                step = np.stack([np.linalg.lstsq(m, r, rcond=None)[0] for m, r in zip(damped, jtr)])
        step = np.where(np.isfinite(step), step, 0.0)
        na, nb, nnu = a + step[:, 0], b + step[:, 1], nu + step[:, 2]
        clipped = (nnu < nu_lo) | (nnu > nu_hi)
        nnu = np.clip(nnu, nu_lo, nu_hi)
        la, lb, _ = _linear_at(P, Q, nnu, n_p, n_q)
        na = np.where(clipped, la, na)
        nb = np.where(clipped, lb, nb)
        _, _, nexpl = _normal_terms(P, Q, na, nb, nnu, n_p, n_q)
        accept = active & np.isfinite(nexpl) & (nexpl >= expl - 1e-15 * np.abs(expl))
        small = np.abs(nnu - nu) <= 1e-14 * np.maximum(1.0, np.abs(nu))
        small &= np.abs(na - a) <= 1e-12 * np.maximum(1.0, np.abs(a))
        small &= np.abs(nb - b) <= 1e-12 * np.maximum(1.0, np.abs(b))
        a = np.where(accept, na, a)
        b = np.where(accept, nb, b)
        nu = np.where(accept, nnu, nu)
        lam = np.where(accept, np.maximum(lam / 10, 1e-12), lam * 10)
        done = (accept & small) | (lam > 1e12)
        active &= ~done
    ok = np.isfinite(a) & np.isfinite(b) & np.isfinite(nu)
    return a, b, nu, ok


def _to_curve(a, b, nu, half, centre):
    """Amplitude, angular frequency in day-fraction units and the peak nearest 0.5."""
    amp = np.hypot(a, b)
    omega = nu / half
    with np.errstate(divide="ignore", invalid="ignore"):
        peak = centre + np.arctan2(b, a) / omega
        period = 2 * np.pi / omega
        peak = peak - np.round((peak - 0.5) / period) * period
    return amp, omega, peak


def _fit_schema(keys_schema: Sequence[T.StructField]) -> T.StructType:
    return T.StructType(
        list(keys_schema)
        + [
            T.StructField("n", T.LongType()),
            T.StructField("converged", T.BooleanType()),
            T.StructField("amplitude", T.DoubleType()),
            T.StructField("omega", T.DoubleType()),
            T.StructField("phase", T.DoubleType()),
        ]
    )


def cosine_parameters(samples: DataFrame, *, keys: Sequence[str] = FIT_KEYS, x: str = "day_frac",
                      y: str = "irradiance", window=config.WINDOW,
                      omega_bounds=config.OMEGA_BOUNDS, start=None) -> DataFrame:
    """Per group: ``n``, ``converged`` and the curve parameters (no error).

    Points outside ``window`` are ignored. ``converged`` is false, with null
    parameters, for fewer than 3 distinct times or any non-finite value.
    """
    keys = list(keys)
    points = _sample_points(samples, keys, x, y, window)
    return _parameters_from_points(points, keys=keys, x=x, window=window,
                                   omega_bounds=omega_bounds, start=start)


def _parameters_from_points(points: DataFrame, *, keys, x, window, omega_bounds, start) -> DataFrame:
    centre, half, n_p, n_q = _plan(window, omega_bounds)
    moments = _moments(points, keys, x, centre, half, n_p, n_q)
    key_fields = [moments.schema[k] for k in keys]
    schema = _fit_schema(key_fields)
    p_cols = [f"p{m}" for m in range(n_p + 2)]
    q_cols = [f"q{m}" for m in range(n_q + 1)]

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = pdf[keys].copy()
            out["n"] = pdf["n"].astype("int64")
            fittable = ((pdf["n_distinct"] >= 3) & (pdf["n_bad"] == 0)).to_numpy()
            amp = np.full(len(pdf), np.nan)
            omega = amp.copy()
            peak = amp.copy()
            ok = np.zeros(len(pdf), dtype=bool)
            if fittable.any():
                P = pdf.loc[fittable, p_cols].to_numpy(dtype=float)
                Q = pdf.loc[fittable, q_cols].to_numpy(dtype=float)
                a, b, nu, good = solve_moments(P, Q, half, omega_bounds, n_p, n_q, start, centre)
                A, W, Ph = _to_curve(a, b, nu, half, centre)
                good &= np.isfinite(A) & np.isfinite(W) & np.isfinite(Ph)
                amp[fittable], omega[fittable], peak[fittable] = A, W, Ph
                ok[fittable] = good
            out["converged"] = ok
            out["amplitude"] = np.where(ok, amp, np.nan)
            out["omega"] = np.where(ok, omega, np.nan)
            out["phase"] = np.where(ok, peak, np.nan)
            for c in ("amplitude", "omega", "phase"):
                out[c] = out[c].where(ok, None)
            yield out

    return moments.mapInPandas(solve, schema)


def _curve(amplitude, omega, phase, x):
    return amplitude * F.cos(omega * (x - phase))


def cosine_fit(samples: DataFrame, *, keys: Sequence[str] = FIT_KEYS, x: str = "day_frac",
               y: str = "irradiance", window=config.WINDOW, omega_bounds=config.OMEGA_BOUNDS,
               start=None) -> DataFrame:
    """Least-squares cosine fit per group, with
    ``fit_error = sqrt(sum of squared residuals) / n``.

    Columns: keys, n, converged, amplitude, omega, phase, fit_error.
    """
    keys = list(keys)
    points = _sample_points(samples, keys, x, y, window)
    params = _parameters_from_points(points, keys=keys, x=x, window=window,
                                     omega_bounds=omega_bounds, start=start)
    # The per-time rows meet their group's parameters once: a left join from
    # the rows keeps the row side free of inferred filters. Both uses of the rows
    # need the same columns, so they share one scan and one exchange.
    fitted = _curve(F.col("amplitude"), F.col("omega"), F.col("phase"), F.col(x))
    term = F.when(F.col("converged"), F.coalesce(F.col("_m2"), F.lit(0.0))
                  + F.col("_cnt") * F.pow(F.col("_ym") - fitted, 2))
    out = (
        points.join(params, keys, "left")
        .groupBy(*keys)
        .agg(F.max("n").alias("n"), F.max("converged").alias("converged"),
             F.max("amplitude").alias("amplitude"), F.max("omega").alias("omega"),
             F.max("phase").alias("phase"), F.sum(term).alias("_sse"))
    )
    err = F.when(F.col("_sse") <= 0, F.lit(0.0)).otherwise(F.sqrt("_sse") / F.col("n"))
    return out.select(*keys, "n", "converged", "amplitude", "omega", "phase",
                      F.when(F.col("converged"), err).alias("fit_error"))


def daily_cosine_fit(irradiance: DataFrame, *, window=config.WINDOW,
                     max_variability=config.MAX_VARIABILITY,
                     omega_bounds=config.OMEGA_BOUNDS, start=None) -> DataFrame:
    """Cosine fit of each station, channel and day's sunny midday samples."""
    sunny = filter_sunny(irradiance, window, max_variability)
    return cosine_fit(sunny, window=window, omega_bounds=omega_bounds, start=start)


def converged_cosine_fits(fits: DataFrame) -> DataFrame:
    """Only the fits that succeeded, without the ``converged`` flag."""
    return fits.where("converged").drop("converged")


def fit_features_long(converged: DataFrame) -> DataFrame:
    """Four rows per fit: feature in (amplitude, omega, phase, fit_error)."""
    return converged.unpivot(
        ["station_id", "day", "channel"], ["amplitude", "omega", "phase", "fit_error"],
        "feature", "value",
    )


def cosine_fit_residuals(irradiance: DataFrame, fits: DataFrame, *, window=config.WINDOW,
                         max_variability=config.MAX_VARIABILITY) -> DataFrame:
    """Each counted sample of a converged group with its fitted value and
    residual; duplicate samples stay."""
    sunny = filter_sunny(irradiance, window, max_variability)
    conv = fits.where("converged").select(*FIT_KEYS, "amplitude", "omega", "phase")
    fitted = _curve(F.col("amplitude"), F.col("omega"), F.col("phase"), F.col("day_frac"))
    return (
        sunny.select(*FIT_KEYS, "day_frac", "irradiance")
        .join(conv, list(FIT_KEYS))
        .select(*FIT_KEYS, "day_frac", "irradiance", fitted.alias("fitted"),
                (F.col("irradiance") - fitted).alias("residual"))
    )
