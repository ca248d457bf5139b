"""Named jobs over a folder of radiometer tables.

Every function takes a ``SparkSession`` and the folder holding the tables
(``irradiance_obs``, ``ratio_obs``, ``variability_obs``, ``deliveries``,
``raw_lines``, ``stations``, ``service_log``) and returns a lazy DataFrame
computed over the whole tables. Parameters default to ``sunscore.config``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunscore import config
from sunscore.operators import clear_sky, cosine, daily, features, optics, quality, regression, service, trends
from sunscore.operators.screening import filter_clear, filter_stable, filter_sunny
from sunscore.plans import anomaly, export, files, history, incremental, quarantine
from sunscore.plans.anomaly import Params
from sunscore.plans.storage import materialize, stored, work_path
from sunscore.sources import lines
from sunscore.sources.tables import read_table

log = logging.getLogger(__name__)


def _t(spark, base, name):
    return read_table(spark, base, name)


def _fits(spark, base, p: Params = Params()):
    return cosine.daily_cosine_fit(_t(spark, base, "irradiance_obs"), window=p.window,
                                   max_variability=p.max_variability, omega_bounds=p.omega_bounds)


def _converged(spark, base, p: Params = Params()):
    return cosine.converged_cosine_fits(_fits(spark, base, p))


def _ratio_stats(spark, base, p: Params = Params()):
    return daily.ratio_daily_stats(_t(spark, base, "ratio_obs"), min_samples=p.min_samples,
                                   window=p.window, max_variability=p.max_variability)


def _variability_stats(spark, base, p: Params = Params()):
    return daily.variability_daily_stats(_t(spark, base, "variability_obs"), min_samples=p.min_samples,
                                         window=p.window, clear_below=p.clear_below)


def _table(spark, base, p: Params = Params()):
    return anomaly.daily_features(_t(spark, base, "irradiance_obs"), _t(spark, base, "ratio_obs"),
                                  _t(spark, base, "variability_obs"), p)


def _measured(spark, base, p: Params = Params()):
    return anomaly.measured_features(_t(spark, base, "irradiance_obs"), _t(spark, base, "ratio_obs"),
                                     _t(spark, base, "variability_obs"), p)


def _small_sample(spark, base, min_samples: int | None = None) -> Params:
    """Parameters with the minimum sample count scaled to the sampling interval."""
    if min_samples is None:
        min_samples = daily.scaled_min_samples(_t(spark, base, "ratio_obs"))
    log.warning("at least %s samples make a ratio or variability day", min_samples)
    return Params(min_samples=min_samples)


def _union_long(spark, base, p: Params = Params()):
    return features.feature_union_long(_converged(spark, base, p), _ratio_stats(spark, base, p),
                                       _variability_stats(spark, base, p))


def _scored(spark, base, p: Params = Params(), *, require_training: bool = True):
    return anomaly.anomaly_scores(_t(spark, base, "irradiance_obs"), _t(spark, base, "ratio_obs"),
                                  _t(spark, base, "variability_obs"), p, require_training=require_training)


# --- screening ---------------------------------------------------------------

def sunny_irradiance_samples(spark: SparkSession, base: str) -> DataFrame:
    return filter_sunny(_t(spark, base, "irradiance_obs"))


def stable_ratio_samples(spark: SparkSession, base: str) -> DataFrame:
    return filter_stable(_t(spark, base, "ratio_obs"))


def clear_variability_samples(spark: SparkSession, base: str) -> DataFrame:
    return filter_clear(_t(spark, base, "variability_obs"))


def clear_sky_detection(spark: SparkSession, base: str) -> DataFrame:
    """Midday irradiance samples with ``clear``, found without the variability that
    some instruments' files lack."""
    return clear_sky.detect_clear_sky(_t(spark, base, "irradiance_obs"))


# --- daily statistics ----------------------------------------------------------

def daily_ratio_stats(spark: SparkSession, base: str, min_samples: int = config.MIN_SAMPLES) -> DataFrame:
    return _ratio_stats(spark, base, Params(min_samples=min_samples)).select(
        "station_id", "channel", "day", "n", "ratio_mean", "ratio_std")


def daily_variability_stats(spark: SparkSession, base: str, min_samples: int = config.MIN_SAMPLES) -> DataFrame:
    return _variability_stats(spark, base, Params(min_samples=min_samples)).select(
        "station_id", "day", "n", "variability_mean", "variability_std")


def min_sample_groups(spark: SparkSession, base: str, min_samples: int = config.MIN_SAMPLES) -> DataFrame:
    return daily.min_sample_groups(_t(spark, base, "ratio_obs"), _t(spark, base, "variability_obs"),
                                   min_samples=min_samples)


def daily_series(spark: SparkSession, base: str) -> DataFrame:
    return daily.daily_series(_t(spark, base, "irradiance_obs"))


def clear_sky_fraction(spark: SparkSession, base: str) -> DataFrame:
    return daily.clear_sky_fraction(_t(spark, base, "irradiance_obs"))


def daily_sample_coverage(spark: SparkSession, base: str) -> DataFrame:
    return daily.daily_sample_coverage(_t(spark, base, "irradiance_obs"))


def sample_cadence_gaps(spark: SparkSession, base: str, gap_minutes: float = 5.0) -> DataFrame:
    return daily.sample_cadence_gaps(_t(spark, base, "irradiance_obs"), gap_minutes=gap_minutes)


def diurnal_irradiance_profile(spark: SparkSession, base: str) -> DataFrame:
    return daily.diurnal_irradiance_profile(_t(spark, base, "irradiance_obs"))


def approx_sample_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return daily.approx_sample_quantiles(_t(spark, base, "irradiance_obs"))


def approx_daily_ratio_median(spark: SparkSession, base: str) -> DataFrame:
    return daily.approx_daily_ratio_median(_t(spark, base, "ratio_obs"))


def variability_clear_day_agreement(spark: SparkSession, base: str) -> DataFrame:
    return daily.variability_clear_day_agreement(_t(spark, base, "variability_obs"),
                                                 _t(spark, base, "irradiance_obs"))


# --- cosine fits -----------------------------------------------------------------

def daily_cosine_fit(spark: SparkSession, base: str) -> DataFrame:
    return _fits(spark, base)


def converged_cosine_fits(spark: SparkSession, base: str) -> DataFrame:
    return _converged(spark, base)


def fit_features_long(spark: SparkSession, base: str) -> DataFrame:
    return cosine.fit_features_long(_converged(spark, base)).select(
        "station_id", "day", "channel", "feature", "value")


def cosine_fit_residuals(spark: SparkSession, base: str) -> DataFrame:
    return cosine.cosine_fit_residuals(_t(spark, base, "irradiance_obs"), materialize(_fits(spark, base)))


def fit_features_by_wavelength(spark: SparkSession, base: str) -> DataFrame:
    return trends.fit_features_by_wavelength(_converged(spark, base), _t(spark, base, "stations"))


def channel_amplitude_trend(spark: SparkSession, base: str) -> DataFrame:
    return trends.channel_amplitude_trend(_converged(spark, base))


def relative_amplitude_level(spark: SparkSession, base: str) -> DataFrame:
    return trends.relative_amplitude_level(_converged(spark, base))


def level_drop_onset(spark: SparkSession, base: str, threshold: float = 0.9, run_days: int = 3) -> DataFrame:
    return trends.level_drop_onset(trends.relative_amplitude_level(_converged(spark, base)),
                                   threshold=threshold, run_days=run_days)


def ratio_trend_per_channel(spark: SparkSession, base: str) -> DataFrame:
    return trends.ratio_trend_per_channel(_ratio_stats(spark, base))


def optical_depth_retrieval(spark: SparkSession, base: str) -> DataFrame:
    """The atmosphere's optical depth per station, channel and day, with every
    channel calibrated against the sun."""
    return optics.optical_depth(_t(spark, base, "irradiance_obs"), _t(spark, base, "ratio_obs"), _t(spark, base, "stations"))


# --- feature table ---------------------------------------------------------------

def daily_feature_table(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The 38 features of every complete station-day, written keyed (partitioned
    by range and sorted) by station and day."""
    path = out_dir or work_path(spark, "features")
    anomaly.write_keyed(_table(spark, base), path)
    return spark.read.parquet(path)


def feature_union_long(spark: SparkSession, base: str) -> DataFrame:
    return _union_long(spark, base)


def complete_feature_days(spark: SparkSession, base: str) -> DataFrame:
    return features.complete_feature_days(_union_long(spark, base))


def missing_feature_days(spark: SparkSession, base: str) -> DataFrame:
    listed = lines.accepted(lines.scan_kind_lines(_t(spark, base, "raw_lines"), _t(spark, base, "deliveries"), "days"))
    return features.missing_feature_days(listed, _union_long(spark, base))


def baseline_day_split(spark: SparkSession, base: str) -> DataFrame:
    return features.baseline_day_split(_table(spark, base))


def model_frame(spark: SparkSession, base: str) -> DataFrame:
    return features.model_frame(_table(spark, base))


def feature_standardization_stats(spark: SparkSession, base: str) -> DataFrame:
    return features.feature_standardization_stats(_table(spark, base))


def feature_correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    return features.feature_correlation_matrix(_table(spark, base))


def daily_total_irradiation(spark: SparkSession, base: str) -> DataFrame:
    """Energy received per station, channel and day, diffuse and direct."""
    return daily.total_irradiation(_t(spark, base, "irradiance_obs"), _t(spark, base, "ratio_obs"))


def sample_quarantine(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Split the sample tables into clean and quarantined rows, both written, and
    return the latter."""
    return _split_samples(spark, base, out_dir or work_path(spark, "quarantine"))[1]


def _split_samples(spark, base, out_dir):
    tables = {name: _t(spark, base, name) for name in quality.TABLE_KINDS}
    return quarantine.split_samples(spark, tables, _t(spark, base, "deliveries"), out_dir)


# --- baseline model and scores ------------------------------------------------------

def anomaly_scores(spark: SparkSession, base: str, out_dir: str | None = None, p: Params = Params()) -> DataFrame:
    """Flagship: per station, the squared error of the baseline model on every
    complete test day. Writes the scores keyed by station and day and the training
    metrics (see ``anomaly.write_results``). Fails when no station has a training
    day."""
    return anomaly.write_results(_scored(spark, base, p), out_dir or work_path(spark, "scores"))


def anomaly_scores_small_sample(spark: SparkSession, base: str, min_samples: int | None = None) -> DataFrame:
    """The flagship with the minimum sample count scaled to the data's sampling
    interval, so that coarsely sampled data is scored too. Scores and training
    metrics are written, then the scores read back."""
    return anomaly_scores(spark, base, p=_small_sample(spark, base, min_samples))


def score_history(spark: SparkSession, base: str, min_samples: int | None = None) -> DataFrame:
    """The scores of ``anomaly_scores_small_sample`` on deduplicated samples, as they
    stood at the start of each month, and how late and re-sent files changed them."""
    samples = {kind: _t(spark, base, name) for name, kind in quality.TABLE_KINDS.items()}
    return history.score_history(samples, _t(spark, base, "deliveries"), _small_sample(spark, base, min_samples))


def anomaly_explanations(spark: SparkSession, base: str, min_samples: int | None = None) -> DataFrame:
    """What each feature adds to the scores of ``anomaly_scores_small_sample``."""
    p = _small_sample(spark, base, min_samples)
    result = _scored(spark, base, p)
    return regression.explain_scores(result.table, result.models, label=p.label, train_days=p.train_days, channels=p.channels)


def test_day_predictions(spark: SparkSession, base: str) -> DataFrame:
    return _scored(spark, base, require_training=False).scores.select("station_id", "day", "label", "prediction")


def baseline_training_metrics(spark: SparkSession, base: str) -> DataFrame:
    return _scored(spark, base, require_training=False).metrics


def train_baseline_models(spark: SparkSession, base: str, model_dir: str | None = None) -> DataFrame:
    """Fit, save (Parquet, one row per station and term) and return the models of
    the complete days of ``daily_feature_table``."""
    return _save_models(materialize(_table(spark, base)), model_dir or work_path(spark, "models"))


def _save_models(table: DataFrame, path: str) -> DataFrame:
    models = materialize(regression.baseline_models(table))
    regression.check_training(models, require=False)
    regression.models_long(models).write.mode("overwrite").parquet(path)
    return table.sparkSession.read.parquet(path)


def score_with_saved_model(spark: SparkSession, base: str, model_dir: str | None = None) -> DataFrame:
    """Score test days with saved models, without refitting; the scores are
    written keyed by station and day. Without a model folder, models are first
    fitted and saved to a new work folder."""
    table = materialize(_table(spark, base))
    saved = spark.read.parquet(model_dir) if model_dir else _save_models(table, work_path(spark, "models"))
    path = work_path(spark, "scores")
    anomaly.write_keyed(regression.score_test_days(table, regression.models_from_long(saved)), path)
    return spark.read.parquet(path)


def ridge_anomaly_scores(spark: SparkSession, base: str, reg_param: float = 0.1) -> DataFrame:
    if reg_param <= 0:
        raise ValueError("reg_param must be positive")
    return _scored(spark, base, Params(reg_param=reg_param), require_training=False).scores


def all_channel_anomaly_scores(spark: SparkSession, base: str) -> DataFrame:
    return regression.all_channel_scores(materialize(_measured(spark, base)))


def baseline_cross_validation(spark: SparkSession, base: str,
                              reg_params: tuple[float, ...] = (0.01, 0.1, 1.0, 10.0)) -> DataFrame:
    """How well the baseline model predicts training days it has not seen, per
    station and ridge penalty, on clean samples. The minimum sample count
    follows the sampling interval."""
    clean, _ = _split_samples(spark, base, work_path(spark, "clean-samples"))
    p = Params(min_samples=daily.scaled_min_samples(_t(spark, base, "ratio_obs")))
    return regression.cross_validate(anomaly.daily_features(clean["irradiance_obs"], clean["ratio_obs"], clean["variability_obs"], p), reg_params)


def rolling_baseline_scores(spark: SparkSession, base: str, window_days: int = 31) -> DataFrame:
    return regression.rolling_scores(materialize(_measured(spark, base)), window_days=window_days)


def top_anomalous_days(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return service.top_anomalous_days(_scored(spark, base, require_training=False).scores, k=k)


def anomaly_scores_clean_input(spark: SparkSession, base: str) -> DataFrame:
    d = _t(spark, base, "deliveries")
    irr = quality.deduplicate_samples(_t(spark, base, "irradiance_obs"), d, "irradiance")
    rat = quality.deduplicate_samples(_t(spark, base, "ratio_obs"), d, "ratio")
    var = quality.deduplicate_samples(_t(spark, base, "variability_obs"), d, "variability")
    return anomaly.write_results(anomaly.anomaly_scores(irr, rat, var, require_training=False), work_path(spark, "scores"))


# --- service log ---------------------------------------------------------------------

def service_log_normalized(spark: SparkSession, base: str) -> DataFrame:
    return service.service_log_normalized(_t(spark, base, "service_log"))


def fault_log_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Lasting losses of signal against the operators' logged faults."""
    levels = materialize(trends.relative_amplitude_level(_converged(spark, base)))
    entries = service.service_log_normalized(_t(spark, base, "service_log"))
    return service.reconcile_faults(trends.lasting_losses(levels), levels, entries)


def alignment_faults(spark: SparkSession, base: str) -> DataFrame:
    """Spans of days on which solar noon moved in all channels together, as it
    does under a misaligned shadowband, and whether operators logged them."""
    spans = materialize(trends.misaligned_spans(trends.noon_shifts(_converged(spark, base))))
    entries = service.service_log_normalized(_t(spark, base, "service_log"))
    return service.with_log(spans, entries, "shadowband")


def service_window_scores(spark: SparkSession, base: str) -> DataFrame:
    entries = service.service_log_normalized(_t(spark, base, "service_log"))
    return service.service_window_scores(entries, _scored(spark, base, require_training=False).scores)


def anomaly_detection_quality(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    entries = service.service_log_normalized(_t(spark, base, "service_log"))
    top = service.top_anomalous_days(_scored(spark, base, require_training=False).scores, k=k)
    return service.anomaly_detection_quality(top, entries)


def station_summary_report(spark: SparkSession, base: str) -> DataFrame:
    irr = _t(spark, base, "irradiance_obs")
    res = _scored(spark, base, require_training=False)
    days = irr.groupBy("station_id").agg(F.count_distinct("day").alias("n_sample_days"))
    complete = _table(spark, base).groupBy("station_id").agg(F.count(F.lit(1)).alias("n_complete_days"))
    worst = res.scores.groupBy("station_id").agg(
        F.max_by(F.struct("squared_residual", "day"),
                 F.struct(F.col("squared_residual"), -F.col("day"))).alias("_w"))
    st = _t(spark, base, "stations").select(
        "station_id", "site_code", F.regexp_replace("site_name", r"(?U)^\s+|\s+$", "").alias("site_name"))
    return (days.join(st, "station_id", "left").join(complete, "station_id", "left")
            .join(worst, "station_id", "left")
            .select("station_id", "site_code", "site_name", "n_sample_days",
                    F.coalesce(F.col("n_complete_days"), F.lit(0)).cast("long").alias("n_complete_days"),
                    F.col("_w.squared_residual").alias("max_score"), F.col("_w.day").alias("max_day")))


# --- deliveries and data quality ----------------------------------------------------------

def deduplicated_samples(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Irradiance samples without re-sent files and exact repeats, written as a
    table."""
    path = out_dir or work_path(spark, "deduplicated")
    quality.deduplicate_samples(_t(spark, base, "irradiance_obs"), _t(spark, base, "deliveries"), "irradiance").write.parquet(path)
    return spark.read.parquet(path)


def duplicate_sample_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_sample_report(_t(spark, base, "irradiance_obs"), _t(spark, base, "deliveries"))


def delivery_freshness(spark: SparkSession, base: str) -> DataFrame:
    return quality.delivery_freshness(_t(spark, base, "deliveries"))


def late_delivery_report(spark: SparkSession, base: str, max_delay_days: float = 7.0) -> DataFrame:
    return quality.late_delivery_report(_t(spark, base, "deliveries"), max_delay_days=max_delay_days)


def delivery_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return quality.delivery_reconciliation(_t(spark, base, "deliveries"), _t(spark, base, "irradiance_obs"),
                                           _t(spark, base, "ratio_obs"), _t(spark, base, "variability_obs"),
                                           _t(spark, base, "raw_lines"))


def sample_quality_audit(spark: SparkSession, base: str) -> DataFrame:
    return quality.sample_quality_audit({n: _t(spark, base, n) for n in
                                         ("irradiance_obs", "ratio_obs", "variability_obs")})


# --- delivered CSV lines ------------------------------------------------------------------

def _scan(spark: SparkSession, base: str, kind: str) -> DataFrame:
    """Accepted lines of a kind. Rejected ones are written with their reason to a
    work table, and their number per reason is logged."""
    parsed = lines.parse_once(lines.scan_kind_lines(_t(spark, base, "raw_lines"), _t(spark, base, "deliveries"), kind))
    rejected = stored(lines.rejected(parsed), f"rejected-{kind}")
    counts = {r["reason"]: r["count"] for r in rejected.groupBy("reason").count().collect()}
    log.warning("rejected %s lines: %s", kind, counts or "none")
    return lines.accepted(parsed).select(*lines.SCAN_COLUMNS[kind])


def scan_irradiance_lines(spark: SparkSession, base: str) -> DataFrame:
    return _scan(spark, base, "irradiance")


def scan_ratio_lines(spark: SparkSession, base: str) -> DataFrame:
    return _scan(spark, base, "ratio")


def scan_variability_lines(spark: SparkSession, base: str) -> DataFrame:
    return _scan(spark, base, "variability")


def scan_day_list(spark: SparkSession, base: str) -> DataFrame:
    return _scan(spark, base, "days")


def parse_error_summary(spark: SparkSession, base: str) -> DataFrame:
    _, bad = lines.ingest_lines(_t(spark, base, "raw_lines"), _t(spark, base, "deliveries"))
    return lines.parse_error_summary(bad.where(F.col("reason").isin("too_few_fields", "not_a_number")))


def anomaly_scores_from_files(spark: SparkSession, base: str, out_dir: str | None = None,
                              p: Params = Params()) -> DataFrame:
    """End to end from delivered CSV lines: parse (quarantining bad lines),
    build the daily features, fit the baseline models, write the test days and
    scores as line-aligned text, print training RMSE and R^2 and return the
    scores."""
    return files.score_delivered_lines(spark, _t(spark, base, "raw_lines"), _t(spark, base, "deliveries"),
                                       out_dir or work_path(spark, "scores"), p)


def ingest_raw_files(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Parse the delivered lines that ``store`` does not hold yet into typed
    samples per kind and rejected lines with their reason (see
    ``incremental.ingest_new_lines``), and return all samples."""
    store = store or work_path(spark, "ingested-lines")
    incremental.ingest_new_lines(spark, store, _t(spark, base, "raw_lines"), _t(spark, base, "deliveries"))
    return incremental.read_ingested_lines(spark, store).select(*lines.INGESTED_COLUMNS)


def export_test_days(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every station's scored test days written as text, one folder per station,
    read back as (station_id, line_no, day)."""
    path = out_dir or work_path(spark, "test-days")
    export.write_test_days(_scored(spark, base, require_training=False).scores, path, by_station=True)
    return export.read_station_lines(spark, path, "day")


def export_scores(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every station's squared residuals in test-day order as text, read back as
    (station_id, line_no, squared_residual)."""
    path = out_dir or work_path(spark, "scores-text")
    export.write_scores(_scored(spark, base, require_training=False).scores, path, by_station=True)
    return export.read_station_lines(spark, path, "squared_residual")
