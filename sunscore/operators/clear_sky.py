"""Clear and cloudy times told apart by the irradiance alone.

Clouds darken single samples, while the clear sky's irradiance follows a smooth
curve over the day. That curve is fitted to the brightest sample of every short
stretch of a day first, then again to all samples near it, and samples near the
second curve are clear. No other measurement is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunscore import config
from sunscore.functions import in_window, is_finite_value
from sunscore.operators.cosine import FIT_KEYS, cosine_parameters

#: Stretches of the window that give one bright sample each.
STRETCHES = 16
#: Largest relative distance of a clear sample from the first and the last curve.
NEAR_FIRST, NEAR_LAST = 0.1, 0.05


def _near_curve(samples: DataFrame, chosen: DataFrame, near: float, window) -> DataFrame:
    """``samples`` with ``clear``: whether each is near the curve fitted to the
    ``chosen`` samples of its day or, if those give no curve, near the brightest
    of them."""
    curves = cosine_parameters(chosen, window=window).select(*FIT_KEYS, "amplitude", "omega", "phase")
    tops = chosen.groupBy(*FIT_KEYS).agg(F.max("irradiance").alias("_top"))
    known = samples.join(curves.join(tops, list(FIT_KEYS)), list(FIT_KEYS), "left")
    curve = F.coalesce(F.col("amplitude") * F.cos(F.col("omega") * (F.col("day_frac") - F.col("phase"))), F.col("_top"))
    clear: Column = F.abs(F.col("irradiance") - curve) <= near * curve
    return known.select(*samples.columns, F.coalesce(clear, F.lit(False)).alias("clear"))


def detect_clear_sky(irradiance: DataFrame, *, window=config.WINDOW) -> DataFrame:
    """Every midday sample with a finite irradiance, repeats included, with
    ``clear``. Equal samples of a day get the same answer; a sample without a
    day, station or channel, or of a day without any light, is not clear."""
    columns = ["station_id", "channel", "day", "day_frac", "irradiance", "delivery_id"]
    samples = irradiance.where(in_window("day_frac", window) & is_finite_value("irradiance")).select(*columns)
    low, high = window
    stretch = F.floor((F.col("day_frac") - low) / (high - low) * STRETCHES)
    brightest = (samples.where(F.col("irradiance") > 0).groupBy(*FIT_KEYS, stretch.alias("_stretch"))
                 .agg(F.max(F.struct("irradiance", "day_frac")).alias("_s")).select(*FIT_KEYS, "_s.*"))
    near_first = _near_curve(samples, brightest, NEAR_FIRST, window).where("clear").drop("clear")
    return _near_curve(samples, near_first, NEAR_LAST, window)
