"""Compression of vectors to one byte per part.

Each vector is cut into equal parts, and each part replaced by the number of the
nearest entry in that part's codebook. Codebooks are searched by slicing and
intersecting bit masks: per component, the entries are sorted, and a mask per
place tells which entries come before it. The entries within a radius of a value
are the difference of two such masks; those of all components, ANDed, leave the
entries in a cube around the part, and only these are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunscore.llm.whole_vectors import floor_means, whole_vectors
from sunscore.plans.storage import materialize, stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Parts searched for at once.
BATCH = 2048


class Codebook:
    """The entries of one part (rows of whole numbers), searched by component."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        number = np.arange(len(entries))
        own_bit = np.zeros((len(entries), -(-len(entries) // 64)), np.uint64)
        own_bit[number, number // 64] = np.uint64(1) << (number % 64).astype(np.uint64)
        order = np.argsort(entries, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(entries.T, order, 1)
        nothing = np.zeros((len(order), 1, own_bit.shape[1]), np.uint64)
        self.before = np.concatenate([nothing, np.bitwise_or.accumulate(own_bit[order], axis=1)], 1)
        # Half of the entries have another one so near; their parts mostly do, too.
        distinct = np.unique(entries, axis=0)
        apart = ((distinct[:, None] - distinct) ** 2).sum(2)
        np.fill_diagonal(apart, np.iinfo(np.int64).max)
        self.radius = int(np.median(apart.min(1)) ** 0.5) + 1 if len(distinct) > 1 else 1

    def within(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """A mask per point of the entries that differ by at most ``radius`` in
        every component."""
        found = np.full((len(points), self.before.shape[2]), np.iinfo(np.uint64).max, np.uint64)
        for values, masks, own in zip(self.sorted, self.before, points.T):
            found &= masks[np.searchsorted(values, own + radius, "right")] ^ masks[np.searchsorted(values, own - radius, "left")]
        return found

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest entry (of equal ones the smallest) and its
        squared distance, per point."""
        best, distance = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        left, radius = np.arange(len(points)), np.full(len(points), self.radius)
        while len(left):
            masks = self.within(points[left], radius[left]).astype("<u8").view(np.uint8)
            near = np.unpackbits(masks, axis=1, count=len(self.entries), bitorder="little")
            point, entry = np.nonzero(near)
            apart = np.zeros(len(point), np.int64)
            for own, values in zip(points[left].T, self.entries.T):
                apart += (own[point] - values[entry]) ** 2
            table = np.full(near.shape, np.iinfo(np.int64).max)
            table[point, entry] = apart
            best[left], distance[left] = table.argmin(1), table.min(1)
            # An entry beyond the radius may not be the nearest, but none farther off can be.
            found = near.any(1)
            reached = found & (distance[left] <= radius[left] ** 2)
            radius[left] = np.where(found, np.ceil(np.sqrt(distance[left])).astype(np.int64) + 1, 2 * radius[left])
            left = left[~reached]
        return best, distance


def _encode(codebooks: list[Codebook], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers and squared distances, a column per part."""
    parts = np.split(vectors, len(codebooks), axis=1)
    blocks = [
        [book.nearest(part[at : at + BATCH]) for at in range(0, len(part), BATCH)] or [(np.empty(0, np.int64),) * 2]
        for book, part in zip(codebooks, parts)
    ]
    return tuple(np.stack([np.concatenate([b[i] for b in own]) for own in blocks], 1) for i in (0, 1))


def _usual_length(rows: DataFrame) -> int:
    """The length that most vectors have; of equally frequent ones the smallest."""
    lengths = rows.groupBy(F.size("vector").alias("length")).count().where("length > 0")
    found = lengths.orderBy(F.desc("count"), "length").first()
    return found["length"] if found else 0


def _first_vectors(rows: DataFrame, most: int, length: int) -> np.ndarray:
    """The usable vectors with the smallest ids."""

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, whole = whole_vectors(batch.column(0), SCALE, length)
            yield pa.RecordBatch.from_arrays([batch.column(1).take(pa.array(kept)), pa.array(whole.tolist(), pa.list_(pa.int64()))], names=["id", "vector"])

    found = rows.select("vector", "id").mapInArrow(smallest, "id long, vector array<long>")
    first = found.orderBy(F.asc_nulls_last("id"), "vector").limit(most).collect()
    return np.array([r["vector"] for r in first], np.int64).reshape(-1, length)


def _next_codebooks(rows: DataFrame, entries: np.ndarray) -> np.ndarray:
    """``entries`` (part, entry, component) moved to the means of their parts."""
    parts, number, width = entries.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(e) for e in entries]
        total = np.zeros((parts * number, 1 + width), np.int64)
        for batch in batches:
            vectors = whole_vectors(batch.column(0), SCALE, parts * width)[1]
            codes = _encode(codebooks, vectors)[0]
            for part, own in enumerate(np.split(vectors, parts, axis=1)):
                np.add.at(total, part * number + codes[:, part], np.column_stack([np.ones(len(own), np.int64), own]))
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].tolist(), pa.list_(pa.int64()))], names=["entry", "total"])

    sums = rows.select("vector").mapInArrow(add, "entry long, total array<long>")
    table = np.zeros((parts * number, 1 + width), np.int64)
    for entry, total in sums.groupBy("entry").agg(F.array(*[F.sum(F.col("total")[i]) for i in range(1 + width)])).collect():
        table[entry] = total
    return floor_means(table[:, 1:], table[:, 0], entries.reshape(-1, width)).reshape(entries.shape)


def compress_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS,
    entries: int = ENTRIES, rounds: int = ROUNDS,
) -> DataFrame:
    """``vec_id``, ``code`` (two hex digits per part), ``error`` (squared
    distance to the code's entries), ``label_error`` (errors summed over all
    rows of the same label, or without one) and ``codebooks_sha256`` per vector.

    Components are ``floor(1024 * x)``. Codebooks start as the parts of the
    vectors with the smallest ids, fewer than ``entries`` if there are fewer
    vectors, and move to the rounded-down means of their parts in every round.
    Of equally near entries the first is taken. Vectors that are null, empty or
    hold null or non-finite components are left out, as are those of another
    length than most, which must divide into ``parts``. Rows that repeat an id
    count each.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    length = _usual_length(rows)
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    first = _first_vectors(rows, entries, length) if length else []
    if not len(first):
        return vectors.sparkSession.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    books = np.stack(np.split(first, parts, axis=1))
    for _ in range(rounds):
        books = _next_codebooks(rows, books)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(e) for e in books]
        for batch in batches:
            kept, whole = whole_vectors(batch.column(1), SCALE, length)
            codes, distances = _encode(codebooks, whole)
            hexes = pa.array([c.tobytes().hex() for c in codes.astype(np.uint8)], pa.string())
            own = pa.array(kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(own), batch.column(2).take(own), hexes, pa.array(distances.sum(1))], names=["vec_id", "label", "code", "error"]
            )

    kind = rows.schema["label"].dataType.simpleString()
    encoded = materialize(rows.mapInArrow(encode, f"vec_id long, label {kind}, code string, error long"))
    per_label = encoded.groupBy(F.col("label").alias("own_label")).agg(F.sum("error").alias("label_error"))
    return encoded.join(stored(per_label, "label-errors"), F.col("label").eqNullSafe(F.col("own_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
