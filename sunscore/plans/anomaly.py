"""The anomaly-scoring job, composed from the operators.

samples -> screening -> daily fits and statistics -> feature table
(materialized once) -> per-station baseline models (materialized) -> scores.

The sample tables are scanned once per plan; everything after the feature
table works on one row per station-day.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunscore import config
from sunscore.functions import is_finite_value
from sunscore.operators.cosine import converged_cosine_fits, daily_cosine_fit
from sunscore.operators.daily import ratio_daily_stats, variability_daily_stats
from sunscore.operators.features import assemble_feature_table, in_train_days, model_frame
from sunscore.operators.regression import (
    baseline_models,
    check_training,
    predict,
    score_test_days,
    training_metrics,
)
from sunscore.plans.storage import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Params:
    """Parameters of the job; defaults from ``sunscore.config``."""

    window: tuple = config.WINDOW
    max_variability: float = config.MAX_VARIABILITY
    clear_below: float = config.CLEAR_BELOW
    min_samples: int = config.MIN_SAMPLES
    train_days: tuple = config.TRAIN_DAYS
    channels: tuple = config.CHANNELS
    omega_bounds: tuple = config.OMEGA_BOUNDS
    label: str = config.LABEL
    reg_param: float = 0.0


def daily_features(irradiance: DataFrame, ratio: DataFrame, variability: DataFrame,
                   p: Params = Params()) -> DataFrame:
    """The wide feature table (complete station-days only), lazily."""
    fits = converged_cosine_fits(daily_cosine_fit(
        irradiance, window=p.window, max_variability=p.max_variability, omega_bounds=p.omega_bounds))
    rs = ratio_daily_stats(ratio, min_samples=p.min_samples, window=p.window, max_variability=p.max_variability)
    vs = variability_daily_stats(variability, min_samples=p.min_samples, window=p.window,
                                 clear_below=p.clear_below)
    return assemble_feature_table(fits, rs, vs, channels=p.channels)


def measured_features(irradiance: DataFrame, ratio: DataFrame, variability: DataFrame,
                      p: Params = Params()) -> DataFrame:
    """The feature table that scores are computed from: samples without a finite
    measurement do not count, where ``daily_features`` finds their day incomplete."""
    return daily_features(irradiance.where(is_finite_value("irradiance")), ratio.where(is_finite_value("ratio")),
                          variability.where(is_finite_value("variability")), p)


@dataclass
class ScoringResult:
    table: DataFrame
    models: DataFrame
    scores: DataFrame
    metrics: DataFrame


def score_feature_table(table: DataFrame, p: Params = Params(), *, require_training: bool = True) -> ScoringResult:
    """Fit the baseline models on ``table`` and score its test days.

    Warns of stations whose training days do not outnumber the coefficients.
    With ``require_training`` the call fails with ``NoTrainingDaysError`` when
    no station has a training day."""
    models = materialize(baseline_models(table, label=p.label, train_days=p.train_days,
                                         channels=p.channels, reg_param=p.reg_param))
    check_training(models, n_coefficients=len(config.feature_columns(p.channels)), require=require_training)
    scores = score_test_days(table, models, label=p.label, train_days=p.train_days, channels=p.channels)
    train = model_frame(table.where(in_train_days(p.train_days)), label=p.label, channels=p.channels)
    metrics = training_metrics(predict(train, models))
    return ScoringResult(table, models, scores, metrics)


def anomaly_scores(irradiance: DataFrame, ratio: DataFrame, variability: DataFrame,
                   p: Params = Params(), *, require_training: bool = True) -> ScoringResult:
    """The whole job on typed samples."""
    table = materialize(measured_features(irradiance, ratio, variability, p))
    return score_feature_table(table, p, require_training=require_training)


def report_metrics(metrics: DataFrame) -> list:
    """Log (and return) the per-station training RMSE and R^2; one small row
    per station."""
    rows = metrics.orderBy("station_id").collect()
    for r in rows:
        log.warning("station %s: training RMSE %s, R2 %s over %s days", r["station_id"], r["rmse"],
                    r["r2"], r["n_train"])
    return rows


def write_results(result: ScoringResult, out_dir: str) -> DataFrame:
    """Write the scores keyed by station and day (``out_dir/scores``) and the
    training RMSE and R^2 per station (``out_dir/training_metrics``, also
    logged), and read the scores back."""
    spark = result.scores.sparkSession
    write_keyed(result.scores, f"{out_dir}/scores")
    result.metrics.write.mode("overwrite").parquet(f"{out_dir}/training_metrics")
    report_metrics(spark.read.parquet(f"{out_dir}/training_metrics"))
    return spark.read.parquet(f"{out_dir}/scores")


def write_keyed(df: DataFrame, path: str, keys=("station_id", "day")) -> None:
    """Write a result table as Parquet, range-partitioned and sorted by its key
    (range bounds are sampled, so a station with many rows does not make one
    oversized file)."""
    df.repartitionByRange(*[F.col(k) for k in keys]).sortWithinPartitions(*keys).write.mode(
        "overwrite").parquet(path)
