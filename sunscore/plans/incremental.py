"""Incremental maintenance of the curated sample tables and of the stored
feature table, on plain Parquet folders.

Both stores are append-only logs with a commit table written last: a run
writes its data under a new run number, then appends its commit rows. A run
that stops before its commit is invisible and is simply redone, so a restart
neither loses nor duplicates rows, and readers only see committed runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sunscore.operators.quality import IDENTITY
from sunscore.plans.anomaly import Params, daily_features
from sunscore.sources.lines import parse_all_kinds, parse_once, split_lines


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table in ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _last_run(commits: DataFrame | None) -> int:
    if commits is None:
        return 0
    last = commits.agg(F.max("run")).first()[0]
    return int(last or 0)


# --- curated sample tables -------------------------------------------------------------------

def merge_typed_deliveries(spark: SparkSession, store: str, obs_batch: DataFrame, deliveries: DataFrame,
                           kind: str) -> int:
    """Upsert the rows of newly received typed deliveries of ``kind``.

    Each identity (station, kind, channel, first_day, last_day) is held by its
    latest delivery (received_at, then delivery_id) that has rows; a later one
    replaces the earlier one's rows entirely. Deliveries already merged are
    skipped. Returns the committed run number."""
    commits = _read_or_none(spark, f"{store}/commits")
    run = _last_run(commits) + 1
    d = deliveries.where(F.col("kind") == kind).select("delivery_id", *IDENTITY, "received_at")
    rows = obs_batch.join(d.select("delivery_id"), "delivery_id", "left_semi")
    if commits is not None:
        rows = rows.join(commits.select("delivery_id"), "delivery_id", "left_anti")
    rows = rows.persist()
    arrived = rows.select("delivery_id").distinct().join(d, "delivery_id")
    holders = arrived if commits is None else arrived.unionByName(
        spark.read.parquet(f"{store}/holders/run={run - 1}"))
    w = Window.partitionBy(*IDENTITY).orderBy(F.col("received_at").desc(), F.col("delivery_id").desc())
    latest = holders.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    rows.write.mode("overwrite").parquet(f"{store}/rows/run={run}")
    latest.write.mode("overwrite").parquet(f"{store}/holders/run={run}")
    (arrived.select(F.lit(run).alias("run"), "delivery_id")
     .unionByName(spark.createDataFrame([(run, None)], "run int, delivery_id long"))
     .write.mode("append").parquet(f"{store}/commits"))
    rows.unpersist()
    return run


def read_curated(spark: SparkSession, store: str) -> DataFrame:
    """The committed curated rows: every identity's holding delivery's rows."""
    run = _last_run(_read_or_none(spark, f"{store}/commits"))
    if run == 0:
        raise ValueError(f"nothing committed in {store}")
    holders = spark.read.parquet(f"{store}/holders/run={run}").select("delivery_id")
    rows = spark.read.parquet(f"{store}/rows").where(F.col("run") <= run).drop("run")
    return rows.join(holders, "delivery_id", "left_semi").select(*rows.columns)


# --- stored feature table ------------------------------------------------------------------

def upsert_feature_table(spark: SparkSession, store: str, irradiance: DataFrame, ratio: DataFrame,
                         variability: DataFrame, deliveries: DataFrame, p: Params = Params()) -> int:
    """Recompute the station-days that have rows of deliveries received since the
    previous run, or of deliveries not on record, from all their rows and merge
    them into the stored table; a
    touched day that is no longer complete is deleted, other rows stay. The
    first run builds the whole table. Records the last processed received_at.
    Returns the committed run number."""
    runs = _read_or_none(spark, f"{store}/runs")
    run = _last_run(runs) + 1
    received = F.col("received_at").cast("timestamp_ntz")
    high = deliveries.agg(F.max(received)).first()[0]
    if runs is None:
        merged = daily_features(irradiance, ratio, variability, p)
    else:
        mark = runs.where(F.col("run") == run - 1).first()["watermark"]
        keys = ["station_id", "day"]
        # as text, the mark keeps its value whatever the driver's time zone
        old = deliveries.where(received <= F.lit(str(mark)).cast("timestamp_ntz")) if mark is not None else deliveries.limit(0)
        new_days = [df.join(old.select("delivery_id"), "delivery_id", "left_anti").select(*keys).distinct()
                    for df in (irradiance, ratio, variability)]
        touched = new_days[0].unionAll(new_days[1]).unionAll(new_days[2]).distinct().persist()
        sub = [df.join(touched, keys, "left_semi") for df in (irradiance, ratio, variability)]
        fresh = daily_features(*sub, p)
        kept = spark.read.parquet(f"{store}/table/run={run - 1}").join(touched, keys, "left_anti")
        merged = kept.unionByName(fresh)
    merged.write.mode("overwrite").parquet(f"{store}/table/run={run}")
    spark.createDataFrame([(run, high)], "run int, watermark timestamp_ntz").write.mode("append").parquet(
        f"{store}/runs")
    return run


def read_feature_table(spark: SparkSession, store: str) -> DataFrame:
    run = _last_run(_read_or_none(spark, f"{store}/runs"))
    if run == 0:
        raise ValueError(f"nothing committed in {store}")
    return spark.read.parquet(f"{store}/table/run={run}")


# --- delivered CSV lines ----------------------------------------------------------------------

def ingest_new_lines(spark: SparkSession, store: str, raw_lines: DataFrame, deliveries: DataFrame) -> int:
    """Parse the lines of deliveries not yet ingested into ``store``: typed
    samples per kind (``samples/run=N/kind=...``) and rejected lines with their
    reason (``rejected/run=N``). Deliveries already ingested are skipped, and
    lines that came before their delivery's record wait for a later run; the
    commit rows (run, delivery_id) are appended last. Returns the run number."""
    commits = _read_or_none(spark, f"{store}/commits")
    run = _last_run(commits) + 1
    new = raw_lines if commits is None else raw_lines.join(commits.select("delivery_id"), "delivery_id", "left_anti")
    parsed = parse_once(parse_all_kinds(new, deliveries)).where("_status <> 'unknown_delivery'")
    good, bad = split_lines(parsed)
    good.write.mode("overwrite").partitionBy("kind").parquet(f"{store}/samples/run={run}")
    bad.write.mode("overwrite").parquet(f"{store}/rejected/run={run}")
    (parsed.select(F.lit(run).alias("run"), "delivery_id").distinct()
     .unionByName(spark.createDataFrame([(run, None)], "run int, delivery_id long"))
     .write.mode("append").parquet(f"{store}/commits"))
    return run


def read_ingested_lines(spark: SparkSession, store: str, what: str = "samples") -> DataFrame:
    """Committed ingested samples (or ``what='rejected'`` lines)."""
    run = _last_run(_read_or_none(spark, f"{store}/commits"))
    if run == 0:
        raise ValueError(f"nothing committed in {store}")
    return spark.read.parquet(f"{store}/{what}").where(F.col("run") <= run).drop("run")
