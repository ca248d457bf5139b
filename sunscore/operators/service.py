"""Operators' service log: normalization and comparison with the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Canonical service categories; the last three are instrument faults.
CATEGORIES = ("cleaning", "visit", "logger", "shadowband", "detector", "recalibration")
FAULTS = ("shadowband", "detector", "recalibration")
# Spellings that mean a canonical category (compared without case and white space).
ALIASES = {"recal": "recalibration"}


def service_log_normalized(log: DataFrame) -> DataFrame:
    """One row per entry, canonical category, explicit open end (null) and a
    fault flag; whole repeated entries appear once and notes are dropped."""
    key = F.lower(F.regexp_replace(F.col("category"), r"(?U)\s+", ""))
    canon = F.when(key.isin(*CATEGORIES), key)
    for alias, target in ALIASES.items():
        canon = F.when(key == alias, F.lit(target)).otherwise(canon)
    canon = F.coalesce(canon, F.lit("unknown"))
    return (log.dropDuplicates(["entry_id"])
            .select("entry_id", "station_id", "channel", "start_day", "end_day",
                    canon.alias("category"), canon.isin(*FAULTS).alias("is_fault")))


def _in_window(day="day"):
    return (F.col(day) >= F.col("start_day")) & (F.col("end_day").isNull() | (F.col(day) <= F.col("end_day")))


def service_window_scores(entries: DataFrame, scores: DataFrame) -> DataFrame:
    """Per fault entry: scored test days inside its window, their greatest and
    mean score (null if none)."""
    faults = entries.where("is_fault").select("entry_id", "station_id", "start_day", "end_day")
    s = scores.select("station_id", "day", "squared_residual")
    j = faults.join(s, (faults.station_id == s.station_id) & _in_window(), "left").drop(s.station_id)
    return j.groupBy("entry_id", faults.station_id).agg(
        F.count("squared_residual").alias("n_scored"), F.max("squared_residual").alias("max_score"),
        F.avg("squared_residual").alias("mean_score")).select(
        "entry_id", "station_id", "n_scored", "max_score", "mean_score")


def top_anomalous_days(scores: DataFrame, *, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring test days per station (ties: smaller day)."""
    w = Window.partitionBy("station_id").orderBy(F.col("squared_residual").desc(), F.col("day").asc())
    return (scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("station_id", F.col("rank").cast("int"), "day", "squared_residual"))


def anomaly_detection_quality(top: DataFrame, entries: DataFrame, *, channel: int = 1) -> DataFrame:
    """Per station with scores: how many top days fall in a fault window that
    concerns ``channel`` or the whole instrument."""
    faults = entries.where(F.col("is_fault") & (F.col("channel").isNull() | (F.col("channel") == channel)))
    fw = faults.select(F.col("station_id").alias("_sid"), "start_day", "end_day")
    hit = (top.join(fw, (top.station_id == fw._sid) & _in_window(), "left")
           .groupBy("station_id", "day").agg(F.max(F.col("_sid").isNotNull()).alias("_hit")))
    per_station = hit.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_top"), F.sum(F.when(F.col("_hit"), 1).otherwise(0)).cast("long").alias("n_top_in_fault"))
    n_faults = faults.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_fault_entries"))
    return (per_station.join(n_faults, "station_id", "left")
            .select("station_id", "n_top", "n_top_in_fault",
                    F.try_divide(F.col("n_top_in_fault").cast("double"), F.col("n_top")).alias("precision"),
                    F.coalesce(F.col("n_fault_entries"), F.lit(0)).cast("long").alias("n_fault_entries")))


def reconcile_faults(losses: DataFrame, levels: DataFrame, entries: DataFrame) -> DataFrame:
    """Lasting losses of signal against logged faults.

    A row per loss and fault that meet ('logged'), per loss that meets none
    ('unlogged') and per fault that meets none: 'unseen' if its station and
    channel have a level within its span, else 'no_data'. A fault without a
    channel concerns all of them, one without an end is open."""
    faults = entries.where("is_fault").select(
        "entry_id", F.col("station_id").alias("_station"), F.col("channel").alias("_channel"), "start_day", "end_day")
    same = (F.col("station_id") == F.col("_station")) & (F.col("_channel").isNull() | (F.col("_channel") == F.col("channel")))
    watched = (faults.join(levels.where(~F.isnan("day")).select("station_id", "channel", "day"), same & _in_window(), "left_semi")
               .select("entry_id", F.lit(True).alias("_watched")))
    meets = (F.col("start_day") <= F.col("loss_end")) & (F.col("end_day").isNull() | (F.col("end_day") >= F.col("loss_start")))
    status = (F.when(F.col("entry_id").isNull(), "unlogged").when(F.col("loss_start").isNotNull(), "logged")
              .when(F.col("_watched"), "unseen").otherwise("no_data"))
    return losses.join(faults, same & meets, "full_outer").join(watched, "entry_id", "left").select(
        status.alias("status"), F.coalesce("station_id", "_station").alias("station_id"),
        F.coalesce("channel", "_channel").alias("channel"), "loss_start", "loss_end", "n_days", "min_level", "entry_id",
        (F.col("start_day") - F.col("loss_start")).alias("delay_days"))


def with_log(spans: DataFrame, entries: DataFrame, category: str) -> DataFrame:
    """``spans`` (station_id, first_day, last_day) with ``logged``: whether an
    entry of ``category`` concerns the station within the span."""
    noted = entries.where(F.col("category") == category).select(F.col("station_id").alias("_station"), "start_day", "end_day")
    meets = ((F.col("station_id") == F.col("_station")) & (F.col("start_day") <= F.col("last_day"))
             & (F.col("end_day").isNull() | (F.col("end_day") >= F.col("first_day"))))
    logged = spans.join(noted, meets, "left_semi").select("station_id", "first_day", F.lit(True).alias("_logged"))
    return spans.join(logged, ["station_id", "first_day"], "left").select(
        *spans.columns, F.coalesce("_logged", F.lit(False)).alias("logged"))


# Reference SQL (DuckDB) of the normalized service log.
SERVICE_LOG_NORMALIZED_SQL = """
WITH e AS (
  SELECT DISTINCT ON (entry_id) entry_id, station_id, channel, start_day, end_day,
         lower(regexp_replace(category, '\\s', '', 'g')) AS k
  FROM service_log
), c AS (
  SELECT *, CASE WHEN k IN ('cleaning', 'visit', 'logger', 'shadowband', 'detector', 'recalibration') THEN k
                 WHEN k = 'recal' THEN 'recalibration' ELSE 'unknown' END AS category
  FROM e
)
SELECT entry_id, station_id, channel, start_day, end_day, category,
       category IN ('shadowband', 'detector', 'recalibration') AS is_fault
FROM c
"""
