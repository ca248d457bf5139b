"""Text outputs of the scoring job: the scored days and their scores as two
line-aligned text folders, one value per line, in ascending day order.

The order comes from one global sort (range partitioning), so part file i
holds the i-th range of days and line order inside each part file follows
the sort; both outputs use the same sort key, which keeps line i of the
days and of the scores on the same day whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _write_sorted(scores: DataFrame, column: str, path: str, by_station: bool) -> None:
    value = F.col(column).cast("string").alias("value")
    if by_station:
        # One folder per station (station_id=...); the global sort on
        # (station, day) already satisfies the writer's grouping, so the day
        # order inside each folder is kept.
        (scores.select("station_id", "day", column).orderBy("station_id", "day")
         .select("station_id", value).write.mode("overwrite").partitionBy("station_id").text(path))
    else:
        scores.select("day", column).orderBy("day").select(value).write.mode("overwrite").text(path)


def write_test_days(scores: DataFrame, path: str, *, by_station: bool = False) -> None:
    """One scored day per line, ascending (``scores`` of one station, or one
    folder per station with ``by_station``)."""
    _write_sorted(scores, "day", path, by_station)


def write_scores(scores: DataFrame, path: str, *, by_station: bool = False) -> None:
    """One squared residual per line, in the order of ``write_test_days``."""
    _write_sorted(scores, "squared_residual", path, by_station)


def read_numbered_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A text folder written by this module as (line_no, value) rows.

    Line numbers follow part-file order, then position in the file (the
    block start and the row order inside a file split)."""
    raw = spark.read.text(path).select(
        F.input_file_name().alias("_file"), F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_pos"), F.col("value"))
    w = Window.orderBy("_file", "_block", "_pos")
    return raw.select(F.row_number().over(w).cast("long").alias("line_no"),
                      F.col("value").cast("double").alias(name))


def read_station_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Text written with ``by_station``, as (station_id, line_no, value) rows."""
    raw = spark.read.text(path)
    if "station_id" not in raw.columns:  # no scores, so no station has a folder
        raw = raw.withColumn("station_id", F.lit(None))
    raw = raw.select(
        F.col("station_id").cast("long"), F.input_file_name().alias("_file"), F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_pos"), F.col("value").cast("double").alias(name))
    w = Window.partitionBy("station_id").orderBy("_file", "_block", "_pos")
    return raw.select("station_id", F.row_number().over(w).cast("long").alias("line_no"), name)
