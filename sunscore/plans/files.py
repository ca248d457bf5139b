"""Scoring from text: lines in a table of deliveries, or a folder of the files
that loggers keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunscore.plans import anomaly, export
from sunscore.plans.anomaly import Params
from sunscore.plans.storage import stored
from sunscore.sources import lines


def score_lines(accepted: DataFrame, out_dir: str, p: Params = Params(), *, require_training: bool = True) -> DataFrame:
    """Scores from accepted lines (station_id, kind, channel, day, day_frac,
    value, variability).

    Writes what ``anomaly.write_results`` writes, and the test days and scores as
    line-aligned text per station (``out_dir/test_days``,
    ``out_dir/squared_residuals``). Prints training RMSE and R^2."""
    def samples(kind: str) -> DataFrame:
        return accepted.where(F.lower(F.trim("kind")) == kind)

    irradiance = samples("irradiance").withColumn("irradiance", F.col("value"))
    ratio = samples("ratio").withColumn("ratio", F.col("value"))
    result = anomaly.anomaly_scores(irradiance, ratio, samples("variability"), p, require_training=require_training)
    scores = anomaly.write_results(result, out_dir)
    export.write_test_days(scores, f"{out_dir}/test_days", by_station=True)
    export.write_scores(scores, f"{out_dir}/squared_residuals", by_station=True)
    for r in accepted.sparkSession.read.parquet(f"{out_dir}/training_metrics").orderBy("station_id").collect():
        print(f"station {r['station_id']}: training RMSE {r['rmse']}, R2 {r['r2']}")
    return scores


def _parsed_table(parsed: DataFrame) -> DataFrame:
    """Parsed lines written once as a table, as scoring reads them several times
    and each time needs one kind and few columns."""
    return stored(lines.without_accepted_text(parsed), "parsed-lines")


def score_delivered_lines(spark: SparkSession, raw_lines: DataFrame, deliveries: DataFrame, out_dir: str,
                          p: Params = Params()) -> DataFrame:
    """Scores from delivered lines; those that do not parse go to
    ``out_dir/rejected_lines`` with their reason. Without a training day there
    are no scores."""
    parsed = _parsed_table(lines.parse_all_kinds(raw_lines, deliveries))
    lines.rejected(parsed).write.mode("overwrite").parquet(f"{out_dir}/rejected_lines")
    return score_lines(parsed.where("_status = 'ok'"), out_dir, p, require_training=False)


def score_logger_files(spark: SparkSession, folder: str, out_dir: str, p: Params = Params()) -> DataFrame:
    """Scores from a folder of text files as ``lines.read_logger_files``
    describes it. Files of one station, kind and channel are pooled, and repeated
    lines count each. Lines that do not parse go to ``out_dir/rejected_lines``
    with their file and reason. Fails when no station has a training day."""
    files = lines.read_logger_files(spark, folder)
    parsed = _parsed_table(lines.parse_by_kind(files, ("file",)))
    rejected = parsed.where(F.col("_status").isin(*lines.REJECT_REASONS))
    rejected.select("station_id", "file", F.col("_status").alias("reason"), "line").write.mode("overwrite").parquet(f"{out_dir}/rejected_lines")
    return score_lines(parsed.where("_status = 'ok'"), out_dir, p)
