"""Data-quality reports over deliveries and typed samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sunscore import config
from sunscore.functions import is_finite_value

#: The kind of delivery that each sample table holds, and its measured column.
TABLE_KINDS = {"irradiance_obs": "irradiance", "ratio_obs": "ratio", "variability_obs": "variability"}
SENTINEL = -9999.0

IDENTITY = ["station_id", "kind", "channel", "first_day", "last_day"]


def _days_since_epoch(ts: str, epoch: str = config.EPOCH):
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'{epoch}', CAST({ts} AS TIMESTAMP_NTZ))") / F.lit(8.64e10)


def lag_days(epoch: str = config.EPOCH):
    """Days between the end of a delivery's last covered day and its receipt."""
    return _days_since_epoch("received_at", epoch) - F.col("last_day")


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """The latest received delivery of every identity (station, kind, channel,
    first_day, last_day); ties go to the greater delivery_id."""
    w = Window.partitionBy(*IDENTITY).orderBy(F.col("received_at").desc(), F.col("delivery_id").desc())
    return deliveries.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def resent_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries whose identity repeats an earlier received one."""
    w = Window.partitionBy(*IDENTITY).orderBy(F.col("received_at"), F.col("delivery_id"))
    return deliveries.withColumn("_rank", F.row_number().over(w)).where("_rank > 1").drop("_rank")


def deduplicate_samples(samples: DataFrame, deliveries: DataFrame, kind: str) -> DataFrame:
    """Rows of the latest delivery of each identity only, one row per distinct
    full row (NaN equals NaN)."""
    keep = latest_deliveries(deliveries.where(F.col("kind") == kind)).select("delivery_id")
    return samples.join(keep, "delivery_id", "left_semi").distinct().select(*samples.columns)


def duplicate_sample_report(irradiance: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Exact repeats and re-sent rows and files per station and channel."""
    keys = ["station_id", "channel"]
    cols = irradiance.columns
    no_id = [c for c in cols if c != "delivery_id"]
    # One scan: rows are counted per distinct row, then without the delivery.
    distinct = irradiance.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    loose = distinct.groupBy(*no_id).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_versions"))
    counts = loose.groupBy(*keys).agg(
        F.sum("_n").alias("n_rows"), F.sum("_versions").alias("_d_all"), F.count(F.lit(1)).alias("_d_noid"))
    files = (resent_deliveries(deliveries.where(F.col("kind") == "irradiance"))
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("_files")))
    out = counts.join(files, keys, "left")
    n_exact = F.col("n_rows") - F.col("_d_all")
    return out.select(*keys, "n_rows", n_exact.alias("n_exact_extra"),
                      (F.col("n_rows") - F.col("_d_noid") - n_exact).alias("n_resent_extra"),
                      F.coalesce(F.col("_files"), F.lit(0)).cast("long").alias("n_resent_files"))


def with_fault(samples: DataFrame, deliveries: DataFrame, kind: str) -> DataFrame:
    """``samples`` with ``reason``, the first fault that a row has, null for a
    clean row: 'no_delivery', 'wrong_source' (its delivery is of another
    station, kind or channel), 'bad_time' or 'bad_value'."""
    source = deliveries.select("delivery_id", F.col("station_id").alias("_station"), F.col("kind").alias("_kind"),
                               F.col("channel").alias("_channel"), F.lit(True).alias("_known"))
    same = F.col("station_id").eqNullSafe(F.col("_station")) & F.col("_kind").eqNullSafe(F.lit(kind))
    if kind != "variability":
        same = same & F.coalesce(F.col("channel") == F.col("_channel"), F.lit(False))
    timed = is_finite_value("day") & is_finite_value("day_frac") & F.col("day_frac").between(0, 1)
    measured = F.lit(True)
    for value in sorted({kind, "variability"}):
        measured &= F.coalesce(is_finite_value(value) & (F.col(value) != SENTINEL), F.lit(False))
    reason = (F.when(F.col("_known").isNull(), "no_delivery").when(~same, "wrong_source")
              .when(~F.coalesce(timed, F.lit(False)), "bad_time")
              .when(~measured, "bad_value"))
    return samples.join(source, "delivery_id", "left").select(*samples.columns, reason.alias("reason"))


def delivery_freshness(deliveries: DataFrame, *, max_delay_days: float = 7.0,
                       epoch: str = config.EPOCH) -> DataFrame:
    """Per station and kind: deliveries, newest covered day, latest receipt and
    deliveries received more than ``max_delay_days`` after their last day."""
    late = lag_days(epoch) > F.lit(float(max_delay_days))
    return deliveries.groupBy("station_id", "kind").agg(
        F.count(F.lit(1)).alias("n_deliveries"), F.max("last_day").alias("newest_day"),
        F.max("received_at").alias("last_received"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("n_late"))


def late_delivery_report(deliveries: DataFrame, *, max_delay_days: float = 7.0,
                         epoch: str = config.EPOCH) -> DataFrame:
    """Deliveries received more than ``max_delay_days`` after their last day."""
    return (deliveries.withColumn("lag_days", lag_days(epoch))
            .where(F.col("lag_days") > F.lit(float(max_delay_days)))
            .select("delivery_id", "station_id", "kind", "channel", "last_day", "received_at", "lag_days"))


def delivery_reconciliation(deliveries: DataFrame, irradiance: DataFrame, ratio: DataFrame,
                            variability: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Each delivery's row count, rows outside its declared day span and
    whether it is empty; plus rows whose delivery is not on record (kind null).

    Rows are pre-aggregated per (delivery, day) before the join, so the join
    input is bounded by deliveries x days, not by samples."""
    def per_day(df, source):
        return df.groupBy("delivery_id", "day").agg(F.count(F.lit(1)).alias("_n")).withColumn("_src", F.lit(source))

    lines = (raw_lines.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("_n"))
             .select("delivery_id", F.lit(None).cast("double").alias("day"), "_n", F.lit("csv").alias("_src")))
    counts = (per_day(irradiance, "irradiance").unionByName(per_day(ratio, "ratio"))
              .unionByName(per_day(variability, "variability")).unionByName(lines))
    d = deliveries.select("delivery_id", "kind", "format", "first_day", "last_day",
                          F.lit(True).alias("_known"))
    j = counts.join(d, "delivery_id", "full_outer")
    mine = F.when(F.col("format") == "csv", F.col("_src") == "csv").otherwise(F.col("_src") == F.lower(F.col("kind")))
    outside = mine & (F.col("_src") != "csv") & ((F.col("day") < F.col("first_day")) | (F.col("day") > F.col("last_day")) | F.isnan("day"))
    total = j.groupBy("delivery_id", "kind", "_known").agg(
        F.coalesce(F.sum(F.when(F.col("_known").isNull() | mine, F.col("_n"))), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.when(outside, F.col("_n"))), F.lit(0)).alias("_outside"))
    return total.select("delivery_id", "kind", "n_rows", F.when(F.col("_known"), F.col("_outside")).alias("n_outside_span"),
                        (F.col("n_rows") == 0).alias("empty"))


def sample_quality_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Null, NaN, infinite, sentinel and out-of-range counts per table, station
    and DOUBLE column. One partial aggregate per table; the per-column rows
    are unpivoted from the small per-station result."""
    ranges = {"day_frac": (0.0, 1.0), "day": (1.0, 366.0)}
    parts = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for c in cols:
            v = F.col(c)
            rng = ranges.get(c)
            out = (v.isNotNull() & ~F.isnan(v) & ((v < rng[0]) | (v > rng[1]))) if rng else F.lit(False)
            aggs += [
                F.sum(F.when(v.isNull(), 1).otherwise(0)).cast("long").alias(f"{c}__null"),
                F.sum(F.when(F.isnan(v), 1).otherwise(0)).cast("long").alias(f"{c}__nan"),
                F.sum(F.when(F.abs(v) == F.lit(float("inf")), 1).otherwise(0)).cast("long").alias(f"{c}__inf"),
                F.sum(F.when(v == F.lit(-9999.0), 1).otherwise(0)).cast("long").alias(f"{c}__sentinel"),
                F.sum(F.when(out, 1).otherwise(0)).cast("long").alias(f"{c}__range"),
            ]
        per_station = df.groupBy("station_id").agg(*aggs)
        rows = F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("n_null"),
                     F.col(f"{c}__nan").alias("n_nan"), F.col(f"{c}__inf").alias("n_inf"),
                     F.col(f"{c}__sentinel").alias("n_sentinel"), F.col(f"{c}__range").alias("n_out_of_range"))
            for c in cols]))
        parts.append(per_station.select(F.lit(name).alias("table_name"), "station_id", "n_rows", rows))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "station_id", "column_name", "n_rows", "n_null", "n_nan",
                      "n_inf", "n_sentinel", "n_out_of_range")


# Reference SQL (DuckDB) of the delivery reports, with the default parameters.
DELIVERY_FRESHNESS_SQL = """
SELECT station_id, kind, count(*) AS n_deliveries, max(last_day) AS newest_day,
       max(received_at) AS last_received,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(TIMESTAMP '2025-01-01 00:00:00')) / 8.64e10
                              - last_day > 7) AS n_late
FROM deliveries GROUP BY station_id, kind
"""

LATE_DELIVERY_REPORT_SQL = """
SELECT delivery_id, station_id, kind, channel, last_day, received_at,
       (epoch_us(received_at) - epoch_us(TIMESTAMP '2025-01-01 00:00:00')) / 8.64e10 - last_day AS lag_days
FROM deliveries
WHERE (epoch_us(received_at) - epoch_us(TIMESTAMP '2025-01-01 00:00:00')) / 8.64e10 - last_day > 7
"""

DEDUPLICATED_SAMPLES_SQL = """
WITH latest AS (
  SELECT delivery_id FROM (
    SELECT delivery_id, row_number() OVER (
      PARTITION BY station_id, kind, channel, first_day, last_day
      ORDER BY received_at DESC, delivery_id DESC) AS r
    FROM deliveries WHERE kind = 'irradiance') WHERE r = 1
)
SELECT DISTINCT * FROM irradiance_obs WHERE delivery_id IN (SELECT delivery_id FROM latest)
"""

DUPLICATE_SAMPLE_REPORT_SQL = """
WITH tot AS (
  SELECT station_id, channel, count(*) AS n_rows FROM irradiance_obs GROUP BY ALL
), d_all AS (
  SELECT station_id, channel, count(*) AS d FROM (SELECT DISTINCT * FROM irradiance_obs) GROUP BY ALL
), d_noid AS (
  SELECT station_id, channel, count(*) AS d FROM (
    SELECT DISTINCT station_id, channel, day, day_frac, variability, irradiance FROM irradiance_obs) GROUP BY ALL
), files AS (
  SELECT station_id, channel, count(*) AS n FROM (
    SELECT station_id, channel, row_number() OVER (
      PARTITION BY station_id, kind, channel, first_day, last_day ORDER BY received_at, delivery_id) AS r
    FROM deliveries WHERE kind = 'irradiance') WHERE r > 1 GROUP BY ALL
)
SELECT tot.station_id, tot.channel, n_rows, n_rows - d_all.d AS n_exact_extra,
       n_rows - d_noid.d - (n_rows - d_all.d) AS n_resent_extra, coalesce(files.n, 0) AS n_resent_files
FROM tot JOIN d_all USING (station_id, channel) JOIN d_noid USING (station_id, channel)
LEFT JOIN files USING (station_id, channel)
"""
