"""Incremental stores give the same result as a full computation, whatever
the batches, and repeating a batch changes nothing."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from sunscore.operators.quality import IDENTITY
from sunscore.plans import incremental
from sunscore.plans.anomaly import Params, daily_features
from sunscore.sources.tables import read_table

from helpers import assert_same_rows, spark_rows


def batches(deliveries, n=3):
    w = Window.orderBy("received_at", "delivery_id")
    return deliveries.select("delivery_id", "received_at", F.ntile(n).over(w).alias("b"))


def test_merge_keeps_latest_delivery_with_rows(spark, sf001, scratch):
    d = read_table(spark, sf001, "deliveries")
    irr = read_table(spark, sf001, "irradiance_obs")
    b = batches(d)
    for k in (3, 1, 2, 2):  # out of order, with a repeat
        ids = b.where(F.col("b") == k).select("delivery_id")
        incremental.merge_typed_deliveries(spark, scratch, irr.join(ids, "delivery_id", "left_semi"), d, "irradiance")
    got = incremental.read_curated(spark, scratch)
    with_rows = d.where(F.col("kind") == "irradiance").join(irr.select("delivery_id").distinct(), "delivery_id", "left_semi")
    w = Window.partitionBy(*IDENTITY).orderBy(F.col("received_at").desc(), F.col("delivery_id").desc())
    latest = with_rows.withColumn("r", F.row_number().over(w)).where("r = 1").select("delivery_id")
    expected = irr.join(latest, "delivery_id", "left_semi").select(*irr.columns)
    assert_same_rows(spark_rows(got.select(*irr.columns)), spark_rows(expected))


def test_feature_upsert_equals_full_table(spark, sf001, scratch):
    p = Params(min_samples=10)
    d = read_table(spark, sf001, "deliveries")
    tabs = [read_table(spark, sf001, t) for t in ("irradiance_obs", "ratio_obs", "variability_obs")]
    b = batches(d).persist()
    known = d.select("delivery_id")
    for k in (1, 2, 3):
        mark = b.where(F.col("b") <= k).agg(F.max("received_at")).first()[0]
        seen = d.where(F.col("received_at") <= F.lit(mark))
        vis = [t.join(seen.select("delivery_id"), "delivery_id", "left_semi")
               .unionByName(t.join(known, "delivery_id", "left_anti")) for t in tabs]
        incremental.upsert_feature_table(spark, scratch, *vis, seen, p)
    got = incremental.read_feature_table(spark, scratch)
    full = daily_features(*tabs, p)
    assert full.count() > 0
    assert_same_rows(spark_rows(got.select(*full.columns)), spark_rows(full), rel=1e-7)
