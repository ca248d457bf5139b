"""Streaming jobs, restarted between arrivals, equal their batch versions."""

from pyspark.sql import functions as F

from sunscore.operators.daily import ratio_daily_stats
from sunscore.sources.lines import ingest_lines
from sunscore.sources.tables import read_table, table_path
from sunscore.streaming import jobs

from helpers import assert_same_rows, spark_rows


def test_running_ratio_statistics(spark, sf001, scratch):
    rows = read_table(spark, sf001, "ratio_obs")
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    for k in range(3):
        rows.where(F.abs(F.hash("delivery_id", "day")) % 3 == k).write.mode("append").parquet(src)
        jobs.start_ratio_statistics(spark, src, out, ckpt).awaitTermination()
    jobs.start_ratio_statistics(spark, src, out, ckpt).awaitTermination()  # nothing new
    got = jobs.read_ratio_statistics(spark, out)
    expected = ratio_daily_stats(rows, min_samples=1).select(*got.columns)
    assert_same_rows(spark_rows(got), spark_rows(expected), rel=1e-9)


def test_line_ingest_once(spark, sf001, scratch):
    lines = read_table(spark, sf001, "raw_lines")
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    for k in range(2):
        lines.where(F.abs(F.hash("delivery_id")) % 2 == k).write.mode("append").parquet(src)
        jobs.start_line_ingest(spark, src, table_path(sf001, "deliveries"), out, ckpt,
                               max_files_per_trigger=1).awaitTermination()
    got = jobs.read_ingested(spark, out)
    expected, _ = ingest_lines(lines, read_table(spark, sf001, "deliveries"))
    assert_same_rows(spark_rows(got.select(*expected.columns)), spark_rows(expected))


def test_only_changed_buckets_are_rewritten(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"

    def arrive(*rows):
        spark.createDataFrame([(1, 1, day, 0.5, ratio, 0.01, 1) for day, ratio in rows], jobs.RATIO_SCHEMA).write.mode("append").parquet(src)
        jobs.start_ratio_statistics(spark, src, out, ckpt).awaitTermination()
        return {r["day"]: (r["n"], r["ratio_mean"]) for r in jobs.read_ratio_statistics(spark, out).collect()}

    first = {float(day): (1, 2.0) for day in range(40)} | {None: (1, 2.0)}
    assert arrive(*[(day, 2.0) for day in first]) == first
    before = jobs._bucket_versions(spark, out)
    assert arrive((7.0, 4.0), (None, 4.0)) == first | {7.0: (2, 3.0), None: (2, 3.0)}
    after = jobs._bucket_versions(spark, out)
    assert before.keys() == after.keys() and 1 <= sum(after[b] != before[b] for b in after) <= 2
