"""Long-term behaviour of the daily fits and statistics: trends, levels
relative to the baseline period and the onset of level drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunscore import config
from sunscore.functions import is_finite_value
from sunscore.operators.features import in_train_days

CHANNEL_KEYS = ["station_id", "channel"]


def _ols(points: DataFrame, y: str, keys=CHANNEL_KEYS) -> DataFrame:
    return (points.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_days"), F.regr_slope(y, "day").alias("slope"),
        F.regr_intercept(y, "day").alias("intercept"), F.avg(y).alias("_ymean"),
        F.var_pop("day").alias("_vx"), F.var_pop(y).alias("_vy"), F.covar_pop(y, "day").alias("_cxy"),
        (F.max(y) > F.min(y)).alias("_varies"))
        .where(F.col("_vx") > 0))


def channel_amplitude_trend(converged: DataFrame) -> DataFrame:
    """OLS trend of fitted amplitude over days per station and channel, and the
    slope relative to the mean amplitude."""
    pts = converged.where(is_finite_value("amplitude") & is_finite_value("day"))
    return _ols(pts, "amplitude").select(
        *CHANNEL_KEYS, "n_days", "slope", "intercept",
        F.try_divide(F.col("slope"), F.col("_ymean")).alias("relative_slope"))


def ratio_trend_per_channel(ratio_stats: DataFrame) -> DataFrame:
    """OLS trend of the daily mean ratio over days, with R^2 (null when the
    means are all equal)."""
    pts = ratio_stats.where(is_finite_value("ratio_mean") & is_finite_value("day"))
    r2 = F.when(F.col("_varies"), F.pow(F.col("_cxy"), 2) / (F.col("_vx") * F.col("_vy")))
    return _ols(pts, "ratio_mean").select(*CHANNEL_KEYS, "n_days", "slope", "intercept", r2.alias("r2"))


def relative_amplitude_level(converged: DataFrame, *, train_days=config.TRAIN_DAYS) -> DataFrame:
    """Amplitude over the median amplitude of the baseline days, per station
    and channel (exact median). The window holds one row per day, and the fits
    are computed once."""
    return (_with_usual(converged, "amplitude", "baseline", train_days).where("baseline IS NOT NULL")
            .select(*CHANNEL_KEYS, "day", "amplitude", "baseline",
                    F.try_divide(F.col("amplitude"), F.col("baseline")).alias("level")))


def _with_usual(converged: DataFrame, value: str, name: str, train_days) -> DataFrame:
    """Adds the median of ``value`` over the baseline days of a channel."""
    usual = F.median(F.when(in_train_days(train_days) & is_finite_value(value), F.col(value)))
    return converged.withColumn(name, usual.over(Window.partitionBy(*CHANNEL_KEYS)))


def _with_run(days: DataFrame, keys, state) -> DataFrame:
    """Adds ``run``, which numbers the longest runs of successive days of equal
    ``state`` per ``keys``; days without a row do not end a run."""
    w = Window.partitionBy(*keys).orderBy("day")
    begins = F.when(F.col("_state").eqNullSafe(F.lag("_state").over(w)), 0).otherwise(1)
    return days.withColumn("_state", state).withColumn("_begins", begins).withColumn("run", F.sum("_begins").over(w)).drop("_begins")


def lasting_losses(levels: DataFrame, *, threshold: float = 0.9, run_days: int = 3) -> DataFrame:
    """Longest runs of at least ``run_days`` successive days with a level, all
    below ``threshold``: first and last day, number of days, lowest level."""
    low = F.coalesce(F.col("level") < F.lit(float(threshold)), F.lit(False))
    return (_with_run(levels.where(~F.isnan("day")), CHANNEL_KEYS, low).where("_state").groupBy(*CHANNEL_KEYS, "run")
            .agg(F.min("day").alias("loss_start"), F.max("day").alias("loss_end"),
                 F.count(F.lit(1)).alias("n_days"), F.min("level").alias("min_level"))
            .where(F.col("n_days") >= run_days).drop("run"))


def noon_shifts(converged: DataFrame, *, train_days=config.TRAIN_DAYS, least_channels: int = 4) -> DataFrame:
    """Per station and day, how far the fitted solar noon lies from its usual
    time (the median over the baseline days): the median over the channels that
    have both, where at least ``least_channels`` do."""
    phases = _with_usual(converged.where(~F.isnan("day")), "phase", "_usual", train_days)
    return (phases.groupBy("station_id", "day")
            .agg(F.count("_usual").alias("_n"), F.median(F.col("phase") - F.col("_usual")).alias("shift"))
            .where(F.col("_n") >= least_channels).select("station_id", "day", "shift"))


def misaligned_spans(shifts: DataFrame, *, tolerance: float = 0.02) -> DataFrame:
    """Longest runs of successive days whose noon is off by more than
    ``tolerance`` to the same side, with the mean shift in minutes."""
    side = F.when(F.col("shift") > tolerance, 1).when(F.col("shift") < -tolerance, -1).otherwise(0)
    return (_with_run(shifts, ["station_id"], side).where("_state <> 0").groupBy("station_id", "run")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("n_days"),
                 (1440 * F.avg("shift")).alias("shift_minutes")).drop("run"))


def level_drop_onset(levels: DataFrame, *, threshold: float = 0.9, run_days: int = 3) -> DataFrame:
    """Earliest day from which ``run_days`` consecutive converged days (gaps
    allowed) all have level below ``threshold``."""
    w = Window.partitionBy(*CHANNEL_KEYS).orderBy("day").rowsBetween(0, run_days - 1)
    low = F.when(F.col("level") < F.lit(float(threshold)), 1).otherwise(0)
    runs = (levels.where(~F.isnan("day"))
            .withColumn("_n", F.count(F.lit(1)).over(w))
            .withColumn("_low", F.sum(low).over(w)))
    starts = runs.where((F.col("_n") == run_days) & (F.col("_low") == run_days))
    return (starts.groupBy(*CHANNEL_KEYS)
            .agg(F.min_by(F.struct("day", "level"), F.col("day")).alias("_s"))
            .select(*CHANNEL_KEYS, F.col("_s.day").alias("onset_day"), F.col("_s.level").alias("onset_level")))


def fit_features_by_wavelength(converged: DataFrame, stations: DataFrame) -> DataFrame:
    """Each converged fit with its channel's nominal wavelength (null when the
    station or the array element is missing)."""
    st = stations.select("station_id", "channel_nm")
    return (converged.join(st, "station_id", "left")
            .select("station_id", "channel", "day",
                    F.get(F.col("channel_nm"), F.col("channel") - 1).cast("int").alias("wavelength_nm"),
                    "amplitude", "omega", "phase", "fit_error"))
