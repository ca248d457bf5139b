"""Benchmark passages in training documents, found by winnowing.

Of every window of consecutive k-grams the one with the smallest hash is kept
as a fingerprint, on both sides. Two texts that share ``SPAN`` words share a
whole window and hence its fingerprint, so joining fingerprints misses no
shared span. Each joined pair is then extended word by word to both sides and
counts if at least ``SPAN`` words agree. Items of fewer words are looked for as
a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunscore.llm.bits import bit_table, may_hold
from sunscore.llm.texts import Words, hash_runs, hash_words
from sunscore.plans.storage import materialize

SPAN = 10
GRAM = 5
WINDOW = SPAN - GRAM + 1
SIDE = SPAN - GRAM

#: Stand for the words before and after a text; they match nothing.
_DOCUMENT_EDGE, _ITEM_EDGE = 0, 1

_PRINT = pa.struct([("print", pa.int64()), ("at", pa.int32()), ("run", pa.int32()), ("sides", pa.list_(pa.int64()))])
_PRINTS_SQL = "array<struct<print:bigint,at:int,run:int,sides:array<bigint>>>"


def winnow(grams: np.ndarray) -> np.ndarray:
    """For each window of k-gram hashes, the position of the smallest (of equal
    ones the first)."""
    n = len(grams) - WINDOW + 1
    if n <= 0:
        return np.empty(0, np.int64)
    least, at = grams[:n].copy(), np.arange(n)
    for j in range(1, WINDOW):
        other = grams[j : j + n]
        lower = np.flatnonzero(other < least)
        least[lower] = other[lower]
        at[lower] = lower + j
    return at


def _fingerprints(words: Words, runs: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, word positions and kinds: 0 for the winnowed k-grams, n for each
    run of n words, for the n in ``runs``."""
    ends = np.repeat(words.first[1:], np.diff(words.first))
    begins = np.arange(len(ends))
    grams = hash_runs(words.hashes, GRAM)
    at = winnow(grams)
    at = np.unique(at[begins[: len(at)] + SPAN <= ends[: len(at)]])
    found = [(grams[at], at, np.zeros(len(at), np.int32))]
    for n in runs:
        hashes = hash_runs(words.hashes, n)
        at = np.flatnonzero(begins[: len(hashes)] + n <= ends[: len(hashes)])
        found.append((hashes[at], at, np.full(len(at), n, np.int32)))
    hashes, at, kinds = (np.concatenate(x) for x in zip(*found))
    return hashes, at, kinds


def _scan(
    runs: list[int], edge: int, keep: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Batches of (id, text) to (id, number of words, fingerprints), with the
    ``SIDE`` words before (nearest first) and after each fingerprint. ``keep``
    takes hashes, kinds and the word counts of their texts."""
    reach = np.r_[np.arange(-1, -SIDE - 1, -1), np.arange(GRAM, GRAM + SIDE)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hash_words(batch.column(1)):
                counts = np.diff(words.first)
                hashes, at, kinds = _fingerprints(words, runs)
                row = np.searchsorted(words.first, at, "right") - 1
                kept = np.flatnonzero(keep(hashes, kinds, counts[row]))
                kept = kept[np.argsort(row[kept], kind="stable")]
                hashes, at, kinds, row = hashes[kept], at[kept], kinds[kept], row[kept]
                beside = at[:, None] + reach
                outside = (beside < words.first[row][:, None]) | (beside >= words.first[row + 1][:, None])
                near = np.full(beside.shape, edge, np.int64)
                near[~outside] = words.hashes.view(np.int64)[beside[~outside]]
                sides = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * 2 * SIDE, near.ravel())
                places = (at - words.first[row]).astype(np.int32)
                prints = pa.StructArray.from_arrays([hashes.view(np.int64), places, kinds, sides], fields=list(_PRINT))
                offsets = np.searchsorted(row, np.arange(len(counts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(words.row, len(counts)),
                        pa.array(counts.astype(np.int64)),
                        pa.ListArray.from_arrays(offsets, prints),
                    ],
                    names=["id", "n_words", "prints"],
                )

    return scan


def _scanned(df: DataFrame, key: str, text: str, scan: Callable) -> DataFrame:
    rows = df.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, n_words bigint, prints {_PRINTS_SQL}")


def _agreeing(first: int) -> Column:
    """Number of equal words from ``first`` on in the two arrays of sides."""
    equal = F.zip_with(
        F.slice("sides", first, SIDE), F.slice("item_sides", first, SIDE), lambda a, b: a == b
    )
    differs = F.array_position(equal, F.lit(False))
    return F.when(differs == 0, F.lit(SIDE)).otherwise(differs - 1).cast("int")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item_key: str = "item_id", text: str = "text"
) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside an
    occurrence of ``SPAN`` consecutive words of an item, or of a whole shorter
    item), ``items`` (distinct ids of those items, as sorted strings) and
    ``contaminated``.

    Null and empty texts have no words and match nothing; items without an id
    mark words but are not listed. Rows that repeat an id keep a result each.
    """
    item_scan = _scan(list(range(1, SPAN)), _ITEM_EDGE, lambda _, kinds, words: (kinds == 0) | (kinds == words))
    items = materialize(
        _scanned(benchmark, item_key, text, item_scan)
        .select(F.col("id").alias("item"), F.inline("prints"))
        .select("item", "print", "run", F.col("sides").alias("item_sides"))
        .distinct()
    )
    short = [r["run"] for r in items.select("run").where("run > 0").distinct().collect()]
    table = bit_table(items, "print")
    scanned = materialize(
        _scanned(docs, key, text, _scan(short, _DOCUMENT_EDGE, lambda hashes, *_: may_hold(table, hashes))).withColumn("row", F.monotonically_increasing_id())
    )
    hits = scanned.select("row", F.inline("prints")).join(items, ["print", "run"])
    before, after = _agreeing(1), _agreeing(SIDE + 1)
    spans = hits.select(
        "row",
        "item",
        F.when(F.col("run") > 0, F.col("at")).otherwise(F.col("at") - before).alias("begin"),
        F.when(F.col("run") > 0, F.col("run")).otherwise(before + after + GRAM).alias("words"),
        "run",
    ).where((F.col("run") > 0) | (F.col("words") >= SPAN))
    # hit words as bits of 64-word blocks, so that overlapping spans count once
    blocks = spans.withColumn(
        "block", F.explode(F.array_distinct(F.array(F.expr("begin div 64"), F.expr("(begin + words - 1) div 64"))))
    ).withColumn("shift", F.expr("cast(begin - 64 * block as int)"))
    bits = F.expr(
        "CASE WHEN shift >= 0 THEN shiftleft(shiftleft(1L, words) - 1, shift)"
        " ELSE shiftrightunsigned(shiftleft(1L, words) - 1, -shift) END"
    )
    found = (
        blocks.groupBy("row", "block")
        .agg(F.bit_count(F.bit_or(bits)).alias("n"), F.collect_set("item").alias("items"))
        .groupBy("row")
        .agg(F.sum("n").alias("n_hit"), F.flatten(F.collect_list("items")).alias("items"))
        .select("row", "n_hit", F.array_sort(F.array_distinct(F.transform("items", lambda i: i.cast("string")))).alias("items"))
    )
    return scanned.join(found, "row", "left").select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def summarize_contamination(found: DataFrame) -> DataFrame:
    """The result of ``find_contamination`` with the items counted and hashed
    instead of listed."""
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
