"""The scoring path on the real tables, with a sample minimum that the test
data's sampling cadence can reach."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sunscore import config
from sunscore.plans import incremental, jobs
from sunscore.operators.regression import RANK_RTOL
from sunscore.plans.anomaly import Params, anomaly_scores
from sunscore.sources.tables import read_table

from helpers import assert_same_rows, spark_rows

P = Params(min_samples=10)


def tables(spark, base):
    return [read_table(spark, base, t) for t in ("irradiance_obs", "ratio_obs", "variability_obs")]


def test_models_are_least_norm_least_squares(spark, sf001):
    """Each station's model fits its training days as well as numpy's
    least-squares solution and has no larger norm on standardized features
    (the defining property of the least-norm solution); scores follow."""
    res = anomaly_scores(*tables(spark, sf001), P, require_training=False)
    table = res.table.toPandas()
    assert len(table) > 0
    preds = config.predictor_columns()
    models = {r["station_id"]: r for r in res.models.collect()}
    for sid, t in table.groupby("station_id"):
        train = t[(t["day"] >= 30) & (t["day"] <= 60)].sort_values("day")
        if train.empty:
            assert sid not in models
            continue
        x, y = train[preds].to_numpy(), train["amplitude_1"].to_numpy()
        mean, std = x.mean(0), x.std(0)
        keep = std > 0
        z = (x[:, keep] - mean[keep]) / std[keep]
        ref = np.linalg.pinv(z, rtol=RANK_RTOL) @ (y - y.mean())
        m = models[sid]
        coef = np.asarray(m["coefficients"])
        ours = (coef * std)[keep]
        assert np.all(coef[~keep] == 0)
        r_ours = y - (m["intercept"] + x @ coef)
        r_ref = (y - y.mean()) - z @ ref
        scale = np.linalg.norm(y - y.mean()) + 1e-12
        assert np.linalg.norm(r_ours) <= np.linalg.norm(r_ref) + 1e-6 * scale
        assert np.linalg.norm(ours) <= np.linalg.norm(ref) * (1 + 1e-6) + 1e-9
    for r in res.scores.collect():
        assert r["squared_residual"] == pytest.approx((r["prediction"] - r["label"]) ** 2, rel=1e-12)


def test_scores_do_not_depend_on_partitioning(spark, sf001):
    a = anomaly_scores(*tables(spark, sf001), P, require_training=False).scores
    shuffled = [t.repartition(11, F.rand(5)) for t in tables(spark, sf001)]
    b = anomaly_scores(*shuffled, P, require_training=False).scores
    assert_same_rows(spark_rows(a), spark_rows(b), rel=1e-7)


def test_saved_models_score_like_the_job(spark, sf001, scratch):
    res = anomaly_scores(*tables(spark, sf001), P, require_training=False)
    from sunscore.operators import regression
    regression.models_long(res.models).write.parquet(f"{scratch}/models")
    models = regression.models_from_long(spark.read.parquet(f"{scratch}/models"))
    again = regression.score_test_days(res.table, models)
    assert_same_rows(spark_rows(again), spark_rows(res.scores), rel=1e-9)


def test_ingest_store_skips_ingested_deliveries(spark, sf001, scratch):
    raw, d = read_table(spark, sf001, "raw_lines"), read_table(spark, sf001, "deliveries")
    half = raw.where(F.abs(F.hash("delivery_id")) % 2 == 0)
    incremental.ingest_new_lines(spark, scratch, half, d)
    incremental.ingest_new_lines(spark, scratch, raw, d)
    incremental.ingest_new_lines(spark, scratch, raw, d)
    got = incremental.read_ingested_lines(spark, scratch)
    expected = jobs.ingest_raw_files(spark, sf001)
    assert_same_rows(spark_rows(got.select(*expected.columns)), spark_rows(expected))
