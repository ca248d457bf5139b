"""Scores of earlier months equal a run over what had arrived by then."""

import datetime

from pyspark.sql import functions as F

from sunscore.operators.quality import TABLE_KINDS, deduplicate_samples
from sunscore.plans import history
from sunscore.plans.anomaly import Params, anomaly_scores
from sunscore.sources.tables import read_table

from helpers import assert_same_rows, spark_rows


def test_months_held_by_each_delivery(spark):
    def delivery(id_, month, day, channel=1):
        return id_, 1, "ratio", channel, 1.0, 9.0, datetime.datetime(2025, month, day)

    rows = [delivery(1, 1, 5), delivery(2, 3, 1), delivery(3, 3, 20), delivery(4, 12, 31), delivery(5, 2, 2, None)]
    d = spark.createDataFrame(rows, "delivery_id long, station_id long, kind string, channel int, first_day double, last_day double, received_at timestamp")
    first = 2025 * 12 + 1  # the start of February
    got = {r["delivery_id"]: (r["since"] - first, r["until"] and r["until"] - first) for r in history.months_held(d).collect()}
    assert got == {1: (0, 2), 3: (2, 11), 4: (11, None), 5: (1, None)}  # 2 was replaced within its month
    start = d.select(history._month_start(history._next_month("received_at")).alias("t")).where("delivery_id = 4").first()["t"]
    assert start == datetime.datetime(2026, 1, 1)


def test_history_equals_runs_at_each_month(spark, sf001):
    samples = {kind: read_table(spark, sf001, name) for name, kind in TABLE_KINDS.items()}
    # made-up receipts: half of the files come in July, and again in August with fewer samples
    d = read_table(spark, sf001, "deliveries")
    again = d.where("delivery_id % 2 = 0").withColumn("delivery_id", -F.col("delivery_id"))
    d = d.withColumn("received_at", F.when(F.col("delivery_id") % 2 == 0, F.lit("2025-07-09").cast("timestamp")).otherwise(F.lit("2025-06-09").cast("timestamp")))
    d = d.unionByName(again.withColumn("received_at", F.lit("2025-08-09").cast("timestamp")))
    samples = {kind: rows.unionByName(rows.where((F.col("delivery_id") % 2 == 0) & (F.floor(F.col("day_frac") * 10_000) % 7 > 0)).withColumn("delivery_id", -F.col("delivery_id")))
               for kind, rows in samples.items()}
    p = Params(min_samples=10)
    got = history.score_history(samples, d, p).cache()
    previous, n = {}, 0
    for month in (7, 8, 9):
        as_of = datetime.datetime(2025, month, 1)
        seen = d.where(F.col("received_at") < F.lit(as_of))
        clean = [deduplicate_samples(samples[k], seen, k) for k in ("irradiance", "ratio", "variability")]
        expected = spark_rows(anomaly_scores(*clean, p, require_training=False).scores)
        assert_same_rows(spark_rows(got.where(F.col("as_of") == F.lit(as_of)).drop("as_of")),
                         [(*r, previous.get(r[:2])) for r in expected], rel=1e-5)
        previous = {r[:2]: r[4] for r in expected}
        n += len(expected)
    assert got.count() == n > 0
