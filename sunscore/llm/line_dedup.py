"""Lines that many documents repeat, such as menus, notices and licence texts.

Long lines are hashed after trimming and case folding, and the documents that
hold each hash are counted. A line that enough documents hold stays only in the
document with the largest id. Only hashes and positions are shuffled on the way
there; the texts themselves move once, to meet the positions they lose.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunscore.plans.storage import stored

LEAST_CHARS = 40
LEAST_DOCS = 5
_BLANKS = " \t\n\x0b\x0c\r"


def _digest(name: str, *columns: str) -> tuple[Column, Column]:
    """Two independent 64-bit hashes, so that no two values share both."""
    return F.xxhash64(*columns).alias(f"{name}_a"), F.xxhash64(F.lit(1), *columns).alias(f"{name}_b")


def _long_lines(rows: DataFrame, least_chars: int) -> DataFrame:
    """Each long line's digest, with its place and its row's id and digest."""
    lines = rows.select("doc_id", *_digest("row", "doc_id", "text"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    folded = lines.withColumn("line", F.translate(F.btrim("line", F.lit(_BLANKS)), ascii_uppercase, ascii_lowercase))
    return folded.where(F.char_length("line") >= least_chars).select("doc_id", "row_a", "row_b", "place", *_digest("line", "line"))


def drop_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least_chars: int = LEAST_CHARS, least_docs: int = LEAST_DOCS
) -> DataFrame:
    """``doc_id``, ``text`` without repeated lines, ``n_lines`` (before) and
    ``n_dropped`` per row.

    Lines are compared without outer white space and the case of A to Z. Those
    of at least ``least_chars`` characters that at least ``least_docs``
    documents hold are dropped from all but the document with the largest id,
    which keeps each of its copies. A null or empty text is one empty line. Rows
    that share an id count as one document, as do all rows without an id.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    lines = _long_lines(rows, least_chars)
    line, row = ["line_a", "line_b"], ["row_a", "row_b"]
    repeated = (
        lines.select("doc_id", *line).distinct()
        .groupBy(*line).agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("docs") >= least_docs).select(*line, "keeper")
    )
    lost = lines.join(stored(repeated, "repeated-lines"), line).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    places = lost.groupBy(*row).agg(F.sort_array(F.collect_set("place")).alias("lost"))
    split = rows.select("*", *_digest("row", "doc_id", "text")).join(places, row, "left").withColumn("lines", F.split("text", "\n"))
    # One flag per line up to the last lost one: the kept lines before each, then itself.
    before = lambda i: F.coalesce(F.get("lost", i - 1), F.lit(-1))
    flags = F.flatten(F.transform("lost", lambda at, i: F.concat(F.array_repeat(F.lit(False), at - before(i) - 1), F.array(F.lit(True)))))
    kept = F.array_join(F.zip_with("lines", flags, lambda value, gone: F.when(~F.coalesce(gone, F.lit(False)), value)), "\n")
    return split.select(
        "doc_id",
        F.when(F.col("lost").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("lost"), F.lit(0)).cast("long").alias("n_dropped"),
    )
