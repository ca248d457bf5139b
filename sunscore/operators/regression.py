"""Per-station baseline linear models and the anomaly scores they give.

Each station's model predicts the label feature from the other 37 over its
training days. Training rows per station are bounded by the number of days
in the training range, so the solve is one small grouped NumPy call per
station (``applyInPandas``); scoring is a JVM-side dot product after joining
one coefficient row per station.

The least-squares solution is the one of least norm on standardized
predictors (training mean 0, population standard deviation 1), with
constant predictors given 0 and the intercept not penalized; with
``reg_param > 0`` it is the ridge solution of
``(1/(2n)) |r|^2 + (reg_param/2) |beta|^2`` on the same scale.
"""

from __future__ import annotations

import logging
import warnings

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sunscore import config
from sunscore.operators.features import in_test_days, in_train_days, model_frame

log = logging.getLogger(__name__)


class NoTrainingDaysError(ValueError):
    """No station has a complete day in the training range."""


# Singular values of the standardized training matrix below this fraction of
# the largest count as zero: the numerical rank used for the least-norm
# solution (features carry about ten significant digits after the fit).
RANK_RTOL = 1e-10


def solve_baseline(x: np.ndarray, y: np.ndarray, reg_param: float = 0.0):
    """Intercept and coefficients (original units) of the baseline model."""
    n, p = x.shape
    mean = x.mean(axis=0) if n else np.zeros(p)
    std = x.std(axis=0) if n else np.zeros(p)
    # the spread of a constant column need not come out as exactly 0
    keep = x.max(axis=0) > x.min(axis=0) if n else np.zeros(p, bool)
    ybar = float(y.mean()) if n else float("nan")
    beta = np.zeros(p)
    if keep.any() and n:
        z = (x[:, keep] - mean[keep]) / std[keep]
        yc = y - ybar
        if reg_param > 0:
            gram = z.T @ z / n + reg_param * np.eye(z.shape[1])
            beta[keep] = np.linalg.solve(gram, z.T @ yc / n)
        else:
            u, sv, vt = np.linalg.svd(z, full_matrices=False)
            rank = int(np.sum(sv > RANK_RTOL * sv[0])) if sv.size and sv[0] > 0 else 0
            beta[keep] = vt[:rank].T @ ((u[:, :rank].T @ yc) / sv[:rank])
    coef = np.where(keep, beta / np.where(keep, std, 1.0), 0.0)
    intercept = ybar - float(coef @ mean)
    return intercept, coef


_MODEL_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
])


def fit_models(train_frame: DataFrame, *, reg_param: float = 0.0,
               group_keys=("station_id",)) -> DataFrame:
    """One model row per group of a model frame (label, features array):
    group keys, n_train, intercept, coefficients."""
    keys = list(group_keys)
    schema = T.StructType([train_frame.schema[k] for k in keys] + list(_MODEL_SCHEMA.fields[1:]))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.array(pdf["features"].tolist(), dtype=float)
        y = pdf["label"].to_numpy(dtype=float)
        order = np.lexsort((pdf["day"].to_numpy(),))
        intercept, coef = solve_baseline(x[order], y[order], reg_param)
        row = {k: [pdf[k].iloc[0]] for k in keys}
        row.update(n_train=[len(pdf)], intercept=[intercept], coefficients=[coef.tolist()])
        return pd.DataFrame(row)

    return (train_frame.select(*keys, "day", "label", "features")
            .groupBy(*keys).applyInPandas(solve, schema))


def predict(frame: DataFrame, models: DataFrame, *, keys=("station_id",)) -> DataFrame:
    """Adds ``prediction = intercept + coefficients . features`` (JVM-side)."""
    keys = list(keys)
    dot = F.aggregate(
        F.zip_with("coefficients", "features", lambda c, v: c * v),
        F.lit(0.0), lambda acc, v: acc + v,
    )
    return (frame.join(models.select(*keys, "intercept", "coefficients"), keys)
            .withColumn("prediction", F.col("intercept") + dot)
            .drop("intercept", "coefficients"))


def squared_residual(predicted: DataFrame) -> DataFrame:
    return predicted.withColumn("squared_residual", F.pow(F.col("prediction") - F.col("label"), 2))


def training_metrics(predicted_train: DataFrame, *, keys=("station_id",)) -> DataFrame:
    """n_train, RMSE and R^2 over the training rows (R^2 null when the label is
    constant)."""
    keys = list(keys)
    r2 = F.col("prediction") - F.col("label")
    return (
        predicted_train.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_train"), F.avg(r2 * r2).alias("_mse"),
             F.sum(r2 * r2).alias("_sse"), (F.var_pop("label") * F.count(F.lit(1))).alias("_sst"),
             (F.max("label") > F.min("label")).alias("_varies"))
        .select(*keys, "n_train", F.sqrt("_mse").alias("rmse"),
                F.when(F.col("_varies"), F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"))
    )


def check_training(models: DataFrame, *, n_coefficients: int = 38, require: bool = True) -> None:
    """Fail (with ``require``) when no station has a training day; warn for
    stations whose training days do not outnumber the coefficients.
    ``models`` is small (one row per station) and should be materialized by
    the caller."""
    few = F.when(F.col("n_train") <= n_coefficients, F.col("station_id"))
    summary = models.agg(F.count(F.lit(1)).alias("n"), F.count(few).alias("few"), F.min(few).alias("first")).first()
    if require and summary["n"] == 0:
        raise NoTrainingDaysError("no station has a complete feature day in the training range")
    if summary["few"]:
        msg = (f"{summary['few']} of {summary['n']} stations (the first is {summary['first']}) have no more training days "
               f"than the {n_coefficients} model coefficients; their models are least-norm solutions")
        warnings.warn(msg, stacklevel=2)
        log.warning(msg)


def models_long(models: DataFrame, *, label: str = config.LABEL, channels=config.CHANNELS) -> DataFrame:
    """Model rows as (station_id, term, coefficient), term 'intercept' or a
    feature name."""
    preds = config.predictor_columns(label, channels)
    terms = F.array(F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("coefficient")),
                    *[F.struct(F.lit(p).alias("term"), F.col("coefficients")[i].alias("coefficient"))
                      for i, p in enumerate(preds)])
    return models.select("station_id", F.inline(terms))


def models_from_long(long_models: DataFrame, *, label: str = config.LABEL,
                     channels=config.CHANNELS) -> DataFrame:
    """Inverse of ``models_long``; a term missing from the saved table counts as 0."""
    preds = config.predictor_columns(label, channels)
    aggs = [F.max(F.when(F.col("term") == "intercept", F.col("coefficient"))).alias("intercept")]
    aggs += [F.coalesce(F.max(F.when(F.col("term") == p, F.col("coefficient"))), F.lit(0.0)).alias(f"_c{i}")
             for i, p in enumerate(preds)]
    return (long_models.groupBy("station_id").agg(*aggs)
            .select("station_id", "intercept",
                    F.array(*[F.col(f"_c{i}") for i in range(len(preds))]).alias("coefficients")))


def baseline_models(table: DataFrame, *, label: str = config.LABEL, train_days=config.TRAIN_DAYS,
                    channels=config.CHANNELS, reg_param: float = 0.0) -> DataFrame:
    frame = model_frame(table.where(in_train_days(train_days)), label=label, channels=channels)
    return fit_models(frame, reg_param=reg_param)


def score_test_days(table: DataFrame, models: DataFrame, *, label: str = config.LABEL,
                    train_days=config.TRAIN_DAYS, channels=config.CHANNELS) -> DataFrame:
    """station_id, day, label, prediction, squared_residual for test days."""
    frame = model_frame(table.where(in_test_days(train_days)), label=label, channels=channels)
    return squared_residual(predict(frame, models)).select(
        "station_id", "day", "label", "prediction", "squared_residual")


def explain_scores(table: DataFrame, models: DataFrame, *, label: str = config.LABEL,
                   train_days=config.TRAIN_DAYS, channels=config.CHANNELS) -> DataFrame:
    """What each feature of a test day adds to prediction - label, compared with
    its mean over the station's training days. The contributions of a day sum up
    to its residual."""
    names = config.feature_columns(channels)
    means = table.where(in_train_days(train_days)).groupBy("station_id").agg(*[F.avg(c).alias(c) for c in names])
    usual = means.unpivot("station_id", names, "feature", "usual")
    weights = models_long(models, label=label, channels=channels).select("station_id", F.col("term").alias("feature"), "coefficient")
    days = table.where(in_test_days(train_days)).unpivot(["station_id", "day"], names, "feature", "value")
    change = F.col("value") - F.col("usual")
    return (days.join(usual.join(weights, ["station_id", "feature"], "left"), ["station_id", "feature"])
            .select("station_id", "day", "feature", "value", "usual",
                    F.when(F.col("feature") == label, -change).otherwise(F.col("coefficient") * change).alias("contribution")))


def all_channel_scores(table: DataFrame, *, train_days=config.TRAIN_DAYS,
                       channels=config.CHANNELS, reg_param: float = 0.0) -> DataFrame:
    """Test-day scores with each channel's amplitude in turn as the label."""
    frames = None
    for c in channels:
        f = model_frame(table, label=f"amplitude_{c}", channels=channels).withColumn("label_channel", F.lit(c))
        frames = f if frames is None else frames.unionByName(f)
    keys = ["station_id", "label_channel"]
    models = fit_models(frames.where(in_train_days(train_days)), reg_param=reg_param, group_keys=keys)
    scored = squared_residual(predict(frames.where(in_test_days(train_days)), models, keys=keys))
    return scored.select("station_id", "day", F.col("label_channel").cast("int"), "label",
                         "prediction", "squared_residual")


def rolling_scores(table: DataFrame, *, window_days: int = 31, label: str = config.LABEL,
                   channels=config.CHANNELS, reg_param: float = 0.0) -> DataFrame:
    """Score each complete day with a model fitted on the complete days in
    ``[day - window_days, day - 1]`` of its station.

    The training rows of each day are gathered with a range window frame
    (at most ``window_days`` distinct days each), then solved per row in
    Arrow batches."""
    frame = model_frame(table, label=label, channels=channels).where(~F.isnan("day"))
    w = (Window.partitionBy("station_id").orderBy("day")
         .rangeBetween(-int(window_days), -1))
    hist = frame.withColumn("_hist", F.collect_list(F.struct("day", "label", "features")).over(w))
    hist = hist.where(F.size("_hist") > 0)

    @F.pandas_udf(T.StructType([T.StructField("n_train", T.LongType()),
                                T.StructField("prediction", T.DoubleType())]))
    def solve(hists: pd.Series, feats: pd.Series) -> pd.DataFrame:
        n_out, p_out = [], []
        for h, f in zip(hists, feats):
            rows = sorted(h, key=lambda r: r["day"])
            x = np.array([list(r["features"]) for r in rows], dtype=float)
            y = np.array([r["label"] for r in rows], dtype=float)
            intercept, coef = solve_baseline(x, y, reg_param)
            n_out.append(len(rows))
            p_out.append(float(intercept + coef @ np.asarray(f, dtype=float)))
        return pd.DataFrame({"n_train": n_out, "prediction": p_out})

    out = hist.select("station_id", "day", "label", solve("_hist", "features").alias("_s"))
    return squared_residual(out.select("station_id", "day", F.col("_s.n_train").alias("n_train"), "label",
                                       F.col("_s.prediction").alias("prediction"))).select(
        "station_id", "day", "n_train", "label", "prediction", "squared_residual")


def cross_validate(table: DataFrame, reg_params: tuple[float, ...], *, label: str = config.LABEL,
                   train_days=config.TRAIN_DAYS, channels=config.CHANNELS) -> DataFrame:
    """Per station with at least two training days and ridge penalty: the error
    on each training day under the model of the others (``heldout_rmse``), the
    error of the model of all days on themselves, and whether the penalty has
    the least held-out error (ties: the greatest penalty)."""
    frame = model_frame(table.where(in_train_days(train_days)), label=label, channels=channels)

    def validate(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["day", "label"])
        x, y = np.array(pdf["features"].tolist(), dtype=float), pdf["label"].to_numpy(dtype=float)
        rows = []
        for reg_param in reg_params if len(y) > 1 else ():
            def error(train, test):
                intercept, coef = solve_baseline(x[train], y[train], reg_param)
                return intercept + x[test] @ coef - y[test]

            days = np.arange(len(y))
            heldout = np.array([error(days != d, d) for d in days])
            rows.append((pdf["station_id"].iloc[0], reg_param, len(y), np.sqrt(np.mean(heldout**2)),
                         np.sqrt(np.mean(error(days, days) ** 2))))
        out = pd.DataFrame(rows, columns=["station_id", "reg_param", "n_train", "heldout_rmse", "training_rmse"])
        ranked = out.sort_values(["heldout_rmse", "reg_param"], ascending=[True, False])
        return out.assign(best=out.index == (ranked.index[0] if rows else -1))

    return frame.select("station_id", "day", "label", "features").groupBy("station_id").applyInPandas(
        validate, "station_id long, reg_param double, n_train long, heldout_rmse double, training_rmse double, best boolean")
