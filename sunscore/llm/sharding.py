"""Shard assignment by jump consistent hashing.

A key's shard depends on the key and the number of shards alone. Each key
draws a growing sequence of shard numbers at which it would move; its shard is
the last of them below the number of shards. Appending a shard therefore moves
only the keys whose next draw is the new shard, one in ``shards + 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FIRST_STEPS = 16
ROWS_PER_SLOT_RANGE = 10_000


def _jump(state: Column, step: Column, key: Column, shards: int) -> Column:
    """One draw: from shard b the key next moves to floor((b + 1) / u), with u
    uniform in (0, 1] and set by the key and the step."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + F.lit(1)).cast("double") / F.lit(float(1 << 31))
    drawn = F.floor((state["next"] + F.lit(1)).cast("double") / uniform)
    return F.when(state["next"] >= F.lit(shards), state).otherwise(
        F.struct(state["next"].alias("shard"), F.least(drawn, F.lit(shards)).cast("long").alias("next"))
    )


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of ``key`` (any type that can be hashed; all
    nulls share one shard).

    A key makes about ln(shards) draws. The first 16 are made for every row,
    the rest only for the rare rows that still need them.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))

    def draws(state: Column, first: int, last: int) -> Column:
        return F.aggregate(F.sequence(F.lit(first), F.lit(last)), state, lambda s, i: _jump(s, i, key, shards))

    early = min(shards, _FIRST_STEPS)
    if early == shards:
        return draws(start, 1, shards)["shard"].cast("int")
    # an array of one value names the early state, so that it is computed once
    return F.transform(
        F.array(draws(start, 1, early)),
        lambda s: F.when(s["next"] >= F.lit(shards), s["shard"]).otherwise(draws(s, early + 1, shards)["shard"]),
    )[0].cast("int")


def number_slots(df: DataFrame, shard: str, key: str, shards: int, slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Rows are ordered by a hash range of the key and the key. Each range of a
    shard holds about 10,000 rows, whatever the shard's size, and is numbered
    by itself; the ranges' counts give their first numbers. Rows with equal
    keys get different numbers in no fixed order.
    """
    ranges = max(1, -(-df.count() // (shards * ROWS_PER_SLOT_RANGE)))
    ranged = df.withColumn("_range", F.pmod(F.xxhash64(F.lit("slot"), key), F.lit(ranges)))
    counts = ranged.groupBy(F.col(shard).alias("_shard"), F.col("_range").alias("_r")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_shard").orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("_shard", "_r", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy(shard, "_range").orderBy(key)
    numbered = ranged.withColumn("_at", F.row_number().over(within) - 1)
    joined = numbered.join(firsts, (F.col(shard) == F.col("_shard")) & (F.col("_range") == F.col("_r")))
    return joined.select(*df.columns, (F.col("_first") + F.col("_at")).cast("long").alias(slot))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its shard among ``shards``, its number within
    the shard and its shard once one more is appended.

    ``size`` is the text's UTF-8 length plus 16 bytes of record overhead. A
    null text has no bytes (checksum 0).
    """
    content = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(key).alias("doc_id"),
        (F.octet_length(content) + F.lit(16)).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard"),
    )
    return number_slots(placed, "shard", "doc_id", shards).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write ``docs`` to one Parquet folder per shard. Within a shard, rows are
    spread over tasks by key, so no shard is written by a single task."""
    placed = docs.withColumn("shard", jump_shard(F.col(key), shards))
    placed.repartition("shard", F.pmod(F.xxhash64(F.col(key)), F.lit(16))).write.partitionBy("shard").parquet(path)
