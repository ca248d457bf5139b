"""The daily feature table and its long and model-ready forms.

A station-day has 38 features: per channel the four cosine-fit values and the
two ratio statistics, plus the variability mean and spread. The wide table is
built by conditional aggregation per (station, day) - one partial
aggregate per source - and two inner equi-joins on (station, day), all three
inputs already clustered on that key.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunscore import config
from sunscore.functions import is_finite_value

STATION_DAY = ["station_id", "day"]


def _wide_by_channel(df: DataFrame, features, channels) -> DataFrame:
    aggs = [
        F.max(F.when(F.col("channel") == F.lit(c), F.col(f))).alias(f"{f}_{c}")
        for f in features for c in channels
    ]
    return df.groupBy(*STATION_DAY).agg(*aggs)


def assemble_feature_table(converged_fits: DataFrame, ratio_stats: DataFrame,
                           variability_stats: DataFrame, *, channels=config.CHANNELS) -> DataFrame:
    """One row per station and day having all 38 features finite, in table
    order (amplitude_1..6, omega_1..6, phase_1..6, fit_error_1..6,
    ratio_mean_1..6, ratio_std_1..6, variability_mean, variability_std).

    Channels outside ``channels`` are ignored; a channel that is absent makes
    the day incomplete rather than narrowing the table."""
    channels = list(channels)
    fits = _wide_by_channel(converged_fits.where(F.col("channel").isin(channels)),
                            config.FIT_FEATURES, channels)
    ratios = _wide_by_channel(ratio_stats.where(F.col("channel").isin(channels)),
                              config.RATIO_FEATURES, channels)
    var = variability_stats.select(*STATION_DAY, *config.VARIABILITY_FEATURES)
    cols = config.feature_columns(channels)
    table = fits.join(ratios, STATION_DAY).join(var, STATION_DAY)
    complete = F.lit(True)
    for c in cols:
        complete = complete & is_finite_value(c)
    return table.where(complete).select(*STATION_DAY, *cols)


def feature_union_long(converged_fits: DataFrame, ratio_stats: DataFrame,
                       variability_stats: DataFrame) -> DataFrame:
    """All daily features as (station_id, day, feature, value) rows,
    incomplete days included; feature names carry the channel suffix."""
    def by_channel(df, features):
        longf = df.unpivot(["station_id", "day", "channel"], list(features), "_f", "value")
        return longf.select("station_id", "day",
                            F.concat_ws("_", "_f", F.col("channel").cast("string")).alias("feature"),
                            F.col("value").cast("double"))

    var = variability_stats.unpivot(STATION_DAY, list(config.VARIABILITY_FEATURES), "feature", "value")
    return (by_channel(converged_fits, config.FIT_FEATURES)
            .unionByName(by_channel(ratio_stats, config.RATIO_FEATURES))
            .unionByName(var.select("station_id", "day", "feature", F.col("value").cast("double"))))


def complete_feature_days(union_long: DataFrame, *, n_expected: int = 38) -> DataFrame:
    """Per station-day with any feature: how many distinct names have a finite
    value and whether that is all of them."""
    return (
        union_long.groupBy(*STATION_DAY)
        .agg(F.count_distinct(F.when(is_finite_value("value"), F.col("feature"))).cast("int").alias("n_features"))
        .withColumn("complete", F.col("n_features") == F.lit(n_expected))
    )


def missing_feature_days(listed_days: DataFrame, union_long: DataFrame, *,
                         channels=config.CHANNELS) -> DataFrame:
    """Listed (station, day) pairs lacking any of the 38 features: the number
    present and the sorted list of absent names."""
    names = F.array(*[F.lit(n) for n in config.feature_columns(channels)])
    present = (union_long.where(is_finite_value("value"))
               .groupBy(*STATION_DAY).agg(F.collect_set("feature").alias("_present")))
    days = listed_days.select("station_id", "day").where(~F.isnan("day")).distinct()
    have = F.coalesce(F.col("_present"), F.array().cast("array<string>"))
    have_known = F.array_intersect(have, names)
    return (
        days.join(present, STATION_DAY, "left")
        .select(*STATION_DAY, F.size(have_known).cast("int").alias("n_features"),
                F.array_sort(F.array_except(names, have)).alias("missing"))
        .where(F.size("missing") > 0)
    )


def model_frame(table: DataFrame, *, label: str = config.LABEL,
                channels=config.CHANNELS, keys=STATION_DAY) -> DataFrame:
    """Rows of (station_id, day, label, features): the label feature and the
    other 37 as an ordered array. ``keys`` names other key columns."""
    preds = config.predictor_columns(label, channels)
    return table.select(*keys, F.col(label).alias("label"),
                        F.array(*[F.col(c) for c in preds]).alias("features"))


def in_train_days(train_days=config.TRAIN_DAYS, day: str = "day"):
    lo, hi = train_days
    return F.col(day).isNotNull() & ~F.isnan(day) & (F.col(day) >= F.lit(float(lo))) & (F.col(day) <= F.lit(float(hi)))


def in_test_days(train_days=config.TRAIN_DAYS, day: str = "day"):
    """Outside the training range; a NaN day is in neither set."""
    lo, hi = train_days
    return F.col(day).isNotNull() & ~F.isnan(day) & ((F.col(day) < F.lit(float(lo))) | (F.col(day) > F.lit(float(hi))))


def split_train(table: DataFrame, train_days=config.TRAIN_DAYS) -> DataFrame:
    return table.where(in_train_days(train_days))


def split_test(table: DataFrame, train_days=config.TRAIN_DAYS) -> DataFrame:
    return table.where(in_test_days(train_days))


def baseline_day_split(table: DataFrame, train_days=config.TRAIN_DAYS) -> DataFrame:
    """Role 'train' or 'test' for every complete station-day."""
    return (table.where(~F.isnan("day"))
            .select(*STATION_DAY, F.when(in_train_days(train_days), "train").otherwise("test").alias("role")))


def feature_long(table: DataFrame, *, channels=config.CHANNELS) -> DataFrame:
    return table.unpivot(STATION_DAY, config.feature_columns(channels), "feature", "value")


def feature_standardization_stats(table: DataFrame, *, train_days=config.TRAIN_DAYS,
                                  channels=config.CHANNELS) -> DataFrame:
    """Per station and feature, the training-day count, mean and population
    standard deviation."""
    return (
        feature_long(split_train(table, train_days), channels=channels)
        .groupBy("station_id", "feature")
        .agg(F.count(F.lit(1)).alias("n_train"), F.avg("value").alias("mean"),
             F.when(F.max("value") > F.min("value"), F.stddev_pop("value")).otherwise(0.0).alias("std"))
    )


def feature_correlation_matrix(table: DataFrame, *, channels=config.CHANNELS) -> DataFrame:
    """Population Pearson correlation of every ordered pair of distinct
    features per station over complete days; null when either is constant.

    Each day row emits one value pair per unordered feature pair (a fixed
    703, independent of the data), aggregated with partial aggregation; the
    mirrored half is a union, so (a, b) and (b, a) are equal exactly."""
    cols = config.feature_columns(channels)
    pairs = F.inline(F.array(*[
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                 F.col(a).alias("xa"), F.col(b).alias("xb"))
        for a, b in combinations(cols, 2)
    ]))
    stats = (
        table.select("station_id", pairs)
        .groupBy("station_id", "feature_a", "feature_b")
        .agg(F.count(F.lit(1)).alias("n_days"), F.covar_pop("xa", "xb").alias("_cov"),
             F.stddev_pop("xa").alias("_sa"), F.stddev_pop("xb").alias("_sb"),
             ((F.max("xa") > F.min("xa")) & (F.max("xb") > F.min("xb"))).alias("_vary"))
    )
    corr = F.try_divide(F.col("_cov"), F.col("_sa") * F.col("_sb"))
    half = stats.select("station_id", "feature_a", "feature_b", "n_days",
                        F.when(F.col("_vary"), F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0))).alias("correlation"))
    mirror = half.select("station_id", F.col("feature_b").alias("feature_a"),
                         F.col("feature_a").alias("feature_b"), "n_days", "correlation")
    return half.unionByName(mirror)
