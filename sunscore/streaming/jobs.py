"""Streaming ingest of delivered CSV lines and running ratio statistics.

Sources are folders of Parquet files (new files are new arrivals, read in
arrival order). Sinks are batch-numbered Parquet folders written from
``foreachBatch``: a replayed micro-batch overwrites its own folder, so with
the checkpoint a restart neither loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sunscore import config
from sunscore.functions import nan_safe_double
from sunscore.operators.screening import filter_stable
from sunscore.sources.lines import parse_all_kinds, parse_once, split_lines

RAW_LINES_SCHEMA = "delivery_id bigint, line_no int, line string"
RATIO_SCHEMA = ("station_id bigint, channel int, day double, day_frac double, ratio double, "
                "variability double, delivery_id bigint")
RATIO_KEYS = ["station_id", "channel", "day"]
STATISTICS_SCHEMA = "station_id bigint, channel int, day double, n bigint, ratio_mean double, ratio_std double"


def start_line_ingest(spark: SparkSession, source: str, deliveries_path: str, out: str, checkpoint: str,
                      *, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Parse lines arriving in ``source`` into ``out/samples`` and quarantine
    rejected lines in ``out/rejected`` (with reason). The delivery records are
    re-read every micro-batch; lines that came before their delivery's record
    wait in ``out/pending`` and are tried again with the next micro-batch."""
    reader = spark.readStream.schema(RAW_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def batch(df: DataFrame, batch_id: int) -> None:
        deliveries = df.sparkSession.read.parquet(deliveries_path)
        if batch_id:
            df = df.unionByName(df.sparkSession.read.schema(RAW_LINES_SCHEMA).parquet(f"{out}/pending/batch_id={batch_id - 1}"))
        known = deliveries.select("delivery_id")
        good, bad = split_lines(parse_once(parse_all_kinds(df.join(known, "delivery_id", "left_semi"), deliveries)))
        good.write.mode("overwrite").parquet(f"{out}/samples/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{out}/rejected/batch_id={batch_id}")
        waiting = df.join(known, "delivery_id", "left_anti").select("delivery_id", "line_no", "line")
        waiting.write.mode("overwrite").parquet(f"{out}/pending/batch_id={batch_id}")

    w = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/samples").drop("batch_id")


def _bucket_versions(spark: SparkSession, out: str, before: int | None = None) -> dict[int, int]:
    """For every bucket of the result table, the micro-batch that wrote it last
    (up to the one before ``before``)."""
    maps = spark.read.parquet(f"{out}/versions")
    if before is not None:
        maps = maps.where(F.col("batch_id") < before)
    last = maps.agg(F.max("batch_id")).first()[0]
    return {r["bucket"]: r["version"] for r in maps.where(F.col("batch_id") == last).collect()}


def _read_buckets(spark: SparkSession, out: str, versions: dict[int, int]) -> DataFrame:
    paths = [f"{out}/table/batch_id={version}/bucket={bucket}" for bucket, version in versions.items()]
    return spark.read.schema(STATISTICS_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], STATISTICS_SCHEMA)


def start_ratio_statistics(spark: SparkSession, source: str, out: str, checkpoint: str, *,
                           window=config.WINDOW, max_variability=config.MAX_VARIABILITY, buckets: int = 64,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running count, mean and population standard deviation of stable-sky
    ratios per station, channel and day (no lateness cut-off: a late row
    updates its day).

    The result is a table of one row per key in hash buckets. A micro-batch
    rewrites only the buckets of the keys that it changed (``out/table``) and then
    lists every bucket's version (``out/versions``), which makes them visible; a
    replayed one starts from the versions before it. Keep ``buckets`` the same
    for the life of a table."""
    reader = spark.readStream.schema(RATIO_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    value = nan_safe_double("ratio")
    agg = (filter_stable(reader.parquet(source), window, max_variability)
           .groupBy(*RATIO_KEYS)
           .agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("ratio_mean"),
                F.stddev_pop(value).alias("ratio_std")))
    bucket = F.pmod(F.xxhash64(*RATIO_KEYS), F.lit(buckets)).cast("int").alias("bucket")

    def upsert(df: DataFrame, batch_id: int) -> None:
        session = df.sparkSession
        df = df.persist()
        changed = {r["bucket"] for r in df.select(bucket).distinct().collect()}
        versions = _bucket_versions(session, out, batch_id) if batch_id else {}
        old = _read_buckets(session, out, {b: v for b, v in versions.items() if b in changed})
        values = F.struct("n", "ratio_mean", "ratio_std")
        merged = (old.withColumn("_new", F.lit(False)).unionByName(df.withColumn("_new", F.lit(True)))
                  .groupBy(*RATIO_KEYS).agg(F.max_by(values, "_new").alias("_v")).select(*RATIO_KEYS, "_v.*", bucket))
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{out}/table/batch_id={batch_id}")
        versions |= dict.fromkeys(changed, batch_id)
        session.createDataFrame(list(versions.items()), "bucket int, version long").coalesce(1).write.mode("overwrite").parquet(
            f"{out}/versions/batch_id={batch_id}")
        df.unpersist()

    w = agg.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_ratio_statistics(spark: SparkSession, out: str) -> DataFrame:
    """The keyed result table, read from the latest version of every bucket."""
    return _read_buckets(spark, out, _bucket_versions(spark, out))
