"""Clean sample tables, and the rows kept out of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunscore.operators.quality import TABLE_KINDS, with_fault


def split_samples(spark: SparkSession, tables: dict[str, DataFrame], deliveries: DataFrame,
                  out_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write each table to ``out_dir/<table>``, parted by ``clean``, and return
    the clean rows by table and the others, in one table with their reason.
    Fails if the two do not add up to the input."""
    clean, bad = {}, []
    for name, samples in tables.items():
        kind = TABLE_KINDS[name]
        checked = with_fault(samples, deliveries, kind).withColumn("clean", F.col("reason").isNull())
        checked.write.partitionBy("clean").parquet(f"{out_dir}/{name}")
        written = spark.read.schema(checked.schema).parquet(f"{out_dir}/{name}")
        if written.count() != samples.count():
            raise RuntimeError(f"clean and quarantined rows of {name} do not add up to its rows")
        clean[name] = written.where("clean").select(samples.columns)
        own = kind != "variability"
        bad.append(written.where("NOT clean").select(
            F.lit(name).alias("table_name"), "station_id",
            (F.col("channel") if own else F.lit(None)).cast("int").alias("channel"), "day", "day_frac",
            (F.col(kind) if own else F.lit(None)).cast("double").alias("value"), "variability", "delivery_id", "reason"))
    return clean, reduce(DataFrame.unionAll, bad)
