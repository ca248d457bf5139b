"""The scoring jobs on one made-up station with full sampling: 39 complete days
but for a null ratio on day 40, and a loss of signal from day 62."""

import math
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sunscore import config
from sunscore.plans import jobs

DAYS = range(28, 67)


@pytest.fixture(scope="module")
def base(spark):
    folder = tempfile.mkdtemp(prefix="sunscore-planted-")
    days = spark.range(DAYS.start, DAYS.stop).select(F.col("id").cast("double").alias("day"))
    channels = spark.range(1, 7).select(F.col("id").cast("int").alias("channel"))
    key = F.lit(5).cast("long").alias("station_id")

    def times(n):
        return spark.range(n).select((0.3 + 0.4 * F.col("id") / n).alias("day_frac"), F.col("id").alias("i"))

    lost = F.when((F.col("day") >= 62) & (F.col("channel") == 2), 0.5).otherwise(1.0)
    product = F.col("day") * (F.col("channel") + 2)
    height = lost * (900 + 10 * F.col("channel") + F.pmod(product * 7, F.lit(31)))
    curve = F.cos((5 + F.pmod(product, F.lit(11)) / 20) * (F.col("day_frac") - 0.5 - F.pmod(product, F.lit(7)) / 900))
    noise = (F.pmod(F.col("i"), F.lit(4)) - 1.5) * (1 + F.pmod(product, F.lit(5)))
    irradiance = days.crossJoin(channels).crossJoin(times(40)).select(
        key, "channel", "day", "day_frac", F.lit(0.01).alias("variability"),
        (height * curve + noise).alias("irradiance"), F.lit(1).cast("long").alias("delivery_id"))
    level = 1 + F.pmod(F.col("day") * (F.col("channel") + 3), F.lit(17)) / 10 + F.pmod(F.col("i"), F.lit(2)) * F.col("day") / 1000
    ratio = days.crossJoin(channels).crossJoin(times(1001)).select(
        key, "channel", "day", "day_frac",
        F.when((F.col("day") == 40) & (F.col("channel") == 3) & (F.col("i") == 7), None).otherwise(level).alias("ratio"),
        F.lit(0.01).alias("variability"), F.lit(2).cast("long").alias("delivery_id"))
    variability = days.crossJoin(times(1001)).select(
        key, "day", "day_frac", (F.pmod(F.col("day"), F.lit(13)) / 20 + F.pmod(F.col("i"), F.lit(3)) / 100).alias("variability"),
        F.lit(3).cast("long").alias("delivery_id"))
    for name, table in [("irradiance_obs", irradiance), ("ratio_obs", ratio), ("variability_obs", variability)]:
        table.write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([(5, "AB1", "  Ridge Top ", 40.0)], "station_id long, site_code string, site_name string, latitude double").write.parquet(
        f"{folder}/stations.parquet")
    # made-up operator notes
    log = [(1, 5, 2, 61.0, None, "detector"), (2, 5, None, 30.0, 35.0, "shadow band"), (3, 6, None, 30.0, 35.0, "recal"), (4, 5, 2, 62.0, 70.0, "visit")]
    spark.createDataFrame(log, "entry_id long, station_id long, channel int, start_day double, end_day double, category string").write.parquet(
        f"{folder}/service_log.parquet")
    kinds = ["irradiance", "ratio", "variability"]
    records = [(i + 1, 5, kind, 1, 28.0, 66.0, "2025-04-01") for i, kind in enumerate(kinds)]
    spark.createDataFrame(records, "delivery_id long, station_id long, kind string, channel int, first_day double, last_day double, received_at string").withColumn(
        "received_at", F.col("received_at").cast("timestamp")).write.parquet(f"{folder}/deliveries.parquet")
    return folder


def test_scores_and_metrics_are_written(spark, base, scratch):
    scores = {r["day"]: r for r in jobs.anomaly_scores(spark, base, scratch).collect()}
    assert sorted(scores) == [28.0, 29.0, *map(float, range(61, 67))]
    written = {r["day"]: r["squared_residual"] for r in spark.read.parquet(f"{scratch}/scores").collect()}
    assert written == {d: r["squared_residual"] for d, r in scores.items()}
    assert spark.read.parquet(f"{scratch}/training_metrics").first()["n_train"] == 31
    clean = {r["day"]: r["squared_residual"] for r in jobs.anomaly_scores_clean_input(spark, base).collect()}
    assert clean == pytest.approx(written, rel=1e-4)
    top = jobs.top_anomalous_days(spark, base, k=2).orderBy("rank").collect()
    assert [r["day"] for r in top] == sorted(written, key=lambda d: (-written[d], d))[:2]


def test_a_null_ratio_makes_its_day_incomplete_but_is_not_scored(spark, base, scratch):
    table = jobs.daily_feature_table(spark, base, f"{scratch}/table")
    days = {r["day"] for r in spark.read.parquet(f"{scratch}/table").collect()}
    assert days == {float(d) for d in DAYS if d != 40} and table.count() == 38
    roles = {r["day"]: r["role"] for r in jobs.baseline_day_split(spark, base).collect()}
    assert roles == {d: "train" if 30 <= d <= 60 else "test" for d in days}
    short = jobs.complete_feature_days(spark, base).where("NOT complete").collect()
    assert [(r["day"], r["n_features"]) for r in short] == [(40.0, 36)]
    report = jobs.station_summary_report(spark, base).first()
    assert (report["site_name"], report["n_sample_days"], report["n_complete_days"]) == ("Ridge Top", 39, 38)
    # models are fitted without the incomplete day, scores with it
    models = {r["term"]: r["coefficient"] for r in jobs.train_baseline_models(spark, base, f"{scratch}/models").collect()}
    predicted = {r["day"]: r["prediction"] for r in jobs.score_with_saved_model(spark, base, f"{scratch}/models").collect()}
    for r in table.where("day > 60").collect():
        assert predicted[r["day"]] == pytest.approx(models["intercept"] + sum(c * r[t] for t, c in models.items() if t != "intercept"))
    scores = {r["day"]: r["prediction"] for r in jobs.test_day_predictions(spark, base).collect()}
    assert any(abs(scores[d] - predicted[d]) > 1e-6 for d in scores)
    by_channel = jobs.all_channel_anomaly_scores(spark, base).where("label_channel = 1").collect()
    assert {r["day"]: r["prediction"] for r in by_channel} == pytest.approx(scores)


def test_contributions_add_up_to_the_residual(spark, base):
    residuals = {r["day"]: r["prediction"] - r["label"] for r in jobs.anomaly_scores(spark, base).collect()}
    parts, names = defaultdict(float), defaultdict(set)
    for r in jobs.anomaly_explanations(spark, base, min_samples=1000).collect():
        parts[r["day"]] += r["contribution"]
        names[r["day"]].add(r["feature"])
        if r["feature"] == "amplitude_1":
            assert r["contribution"] == r["usual"] - r["value"]
    assert parts == pytest.approx(residuals, abs=1e-6)
    assert all(n == set(config.feature_columns()) for n in names.values())


def test_rolling_models_use_the_days_before(spark, base):
    rows = {r["day"]: r["n_train"] for r in jobs.rolling_baseline_scores(spark, base, window_days=5).collect()}
    assert rows == {float(d): min(5, d - 28) for d in DAYS if d > 28}


def test_losses_and_logged_faults(spark, base):
    got = sorted(map(tuple, jobs.fault_log_reconciliation(spark, base).collect()), key=lambda r: r[7])
    level = pytest.approx(0.5, abs=0.02)
    assert got == [
        ("logged", 5, 2, 62.0, 66.0, 5, level, 1, -1.0),
        ("unseen", 5, None, None, None, None, None, 2, None),
        ("no_data", 6, None, None, None, None, None, 3, None),
    ]
    assert jobs.alignment_faults(spark, base).count() == 0


def test_fit_residuals_and_features(spark, base):
    assert 6 < jobs.cosine_fit_residuals(spark, base).agg(F.max(F.abs("residual"))).first()[0] < 10
    fits = jobs.fit_features_long(spark, base).where("day = 30 AND channel = 2").collect()
    height, omega, phase = 900 + 20 + 120 * 7 % 31, 5 + 120 % 11 / 20, 0.5 + 120 % 7 / 900
    values = {r["feature"]: r["value"] for r in fits}
    assert values.pop("fit_error") == pytest.approx((1.25 / 40) ** 0.5, rel=0.05)
    assert values == {"amplitude": pytest.approx(height, abs=1), "omega": pytest.approx(omega, abs=0.02), "phase": pytest.approx(phase, abs=0.001)}
    sky = {r["day"]: r for r in jobs.daily_variability_stats(spark, base).collect()}
    values = [30 % 13 / 20 + i % 3 / 100 for i in range(1001)]
    mean = sum(values) / 1001
    assert (sky[30.0]["n"], sky[30.0]["variability_mean"]) == (1001, pytest.approx(mean))
    assert sky[30.0]["variability_std"] == pytest.approx(math.sqrt(sum((v - mean) ** 2 for v in values) / 1001))
    points = jobs.daily_series(spark, base).where("day = 30 AND channel = 2").first()["points"]
    assert len(points) == 40 and [p[0] for p in points] == sorted(p[0] for p in points)
    assert points[20][1] == pytest.approx(height, abs=3)
