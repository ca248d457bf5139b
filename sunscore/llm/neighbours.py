"""Approximate nearest neighbours by cosine, on pruned graphs.

Vectors are dealt evenly into as few shards as memory and free cores allow, since
every query visits each of them. Each shard links its
distinct vectors into a directed graph: a greedy search proposes neighbours, and
pruning drops a proposal if a kept neighbour is clearly closer to it, which
leaves long and short links. A beam search through every shard's graph answers
each query, and the best answers of all shards are merged. Scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A shard has at most so many vectors. It has fewer only where cores would be
#: idle otherwise, and while there are few shards to search.
MOST_VECTORS, FEWEST_VECTORS = 32_768, 8192
IDLE_SHARDS = 64
DEGREE = 32
BEAM = 96
RELAXATION = 1.2
ENTRIES = 16
#: Vectors searched for, and vectors newly linked, at once.
BATCH = 256
BLOCK = 2048
#: Unvisited candidates that one search step follows at once.
_STEP = 8


class GraphIndex:
    """A graph over the rows of ``vectors``, which have unit length."""

    def __init__(self, vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relaxation: float = RELAXATION):
        self.vectors, self.beam, self.relaxation = vectors, beam, relaxation
        n = len(vectors)
        degree = min(degree, max(1, n - 1))
        random = np.random.default_rng(11)
        self.entries = random.permutation(n)[:ENTRIES]
        self.links = random.integers(0, n, (n, degree))
        self._seen = np.zeros((BATCH, n), bool)
        order = random.permutation(n)
        for at in range(0, n, BLOCK):
            self._link(order[at : at + BLOCK])

    def _link(self, nodes: np.ndarray) -> None:
        """Give nodes new links, and link back from each to them."""
        for at in range(0, len(nodes), BATCH):
            some = nodes[at : at + BATCH]
            found = self.search(self.vectors[some])[0]
            self.links[some] = self._prune(some, np.concatenate([found, self.links[some]], 1))
        targets, sources = self.links[nodes].ravel(), np.repeat(nodes, self.links.shape[1])
        order = np.argsort(targets, kind="stable")
        targets, sources = targets[order], sources[order]
        back, first, counts = np.unique(targets, return_index=True, return_counts=True)
        rank = np.arange(len(targets)) - np.repeat(first, counts)
        for begin in range(0, int(counts.max()), self.beam):  # a popular target takes its new links in turns
            own = (rank >= begin) & (rank < begin + self.beam)
            more = np.unique(targets[own])
            proposed = np.repeat(more[:, None], self.beam, 1)
            proposed[np.searchsorted(more, targets[own]), rank[own] - begin] = sources[own]
            for at in range(0, len(more), BATCH):
                some = slice(at, at + BATCH)
                self.links[more[some]] = self._prune(more[some], np.concatenate([proposed[some], self.links[more[some]]], 1))

    def _prune(self, nodes: np.ndarray, proposed: np.ndarray) -> np.ndarray:
        """The kept neighbours of each node, nearest first; free places repeat
        the nearest one."""
        proposed = np.sort(proposed, 1)
        usable = proposed != nodes[:, None]
        usable[:, 1:] &= proposed[:, 1:] != proposed[:, :-1]
        near = self.vectors[proposed]
        distance = np.where(usable, 1 - np.einsum("nd,ncd->nc", self.vectors[nodes], near), np.inf)
        rows = np.arange(len(nodes))
        kept = np.empty((len(nodes), self.links.shape[1]), np.int64)
        for place in range(kept.shape[1]):
            best = distance.argmin(1)
            left = np.isfinite(distance[rows, best])
            if not left.any():
                kept[:, place:] = kept[:, :1] if place else nodes[:, None]
                break
            kept[:, place] = np.where(left, proposed[rows, best], kept[:, 0] if place else nodes)
            apart = 1 - np.einsum("nd,ncd->nc", near[rows, best], near)
            distance[self.relaxation * apart <= distance] = np.inf
            distance[rows, best] = np.inf
        return kept

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosine distances of the ``beam`` nearest found per query (at
        most ``BATCH`` queries), nearest first. Fewer vectors than that fill up with repeats at infinity."""
        m, width = len(queries), self.beam
        rows = np.arange(m)[:, None]
        seen, visited = self._seen, []
        ids = np.zeros((m, width), np.int64)
        distance = np.full((m, width), np.inf, np.float32)
        open_ = np.zeros((m, width), bool)
        fresh, active = np.broadcast_to(self.entries, (m, len(self.entries))), np.arange(m)
        while len(active):
            fresh = np.sort(fresh, 1)
            new = ~seen[active[:, None], fresh]
            new[:, 1:] &= fresh[:, 1:] != fresh[:, :-1]
            seen[active[:, None], fresh] = True
            visited.append((active, fresh))
            apart = 1 - np.einsum("nd,ncd->nc", queries[active], self.vectors[fresh])
            all_ids = np.concatenate([ids[active], fresh], 1)
            all_distance = np.concatenate([distance[active], np.where(new, apart, np.inf)], 1)
            all_open = np.concatenate([open_[active], new], 1)
            best = np.argsort(all_distance, 1, kind="stable")[:, :width]
            ids[active] = np.take_along_axis(all_ids, best, 1)
            distance[active] = np.take_along_axis(all_distance, best, 1)
            open_[active] = np.take_along_axis(all_open, best, 1)
            active = np.flatnonzero(open_.any(1))
            next_ = np.argsort(~open_[active], 1, kind="stable")[:, :_STEP]
            following = np.where(open_[active[:, None], next_], ids[active[:, None], next_], ids[active[:, None], next_[:, :1]])
            open_[active[:, None], next_] = False
            fresh = self.links[following].reshape(len(active), following.shape[1] * self.links.shape[1])
        for active, fresh in visited:  # only what this search touched is cleared
            seen[active[:, None], fresh] = False
        return ids, distance


def _unit(vectors: np.ndarray) -> np.ndarray:
    exact = vectors.astype(np.float64)
    return (exact / np.linalg.norm(exact, axis=1, keepdims=True)).astype(np.float32)


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row in double precision, the same for the same pair anywhere."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    return (a * b).sum(-1) / (np.sqrt((a * a).sum(-1)) * np.sqrt((b * b).sum(-1)))


class _Shard:
    """The graph of a shard's distinct vectors, and the ids of each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        self.vectors, which = np.unique(vectors, axis=0, return_inverse=True)
        which = which.ravel()
        order = np.argsort(which, kind="stable")
        first = np.searchsorted(which[order], np.arange(len(self.vectors)))
        rank = np.arange(len(order)) - first[which[order]]
        # one more than asked for, as a query's own id does not count
        self.ids = np.full((len(self.vectors), k + 1), -1, np.int64)
        self.held = np.zeros((len(self.vectors), k + 1), bool)
        low = rank <= k
        self.ids[which[order][low], rank[low]] = ids[order][low]
        self.held[which[order][low], rank[low]] = True
        self.graph = GraphIndex(_unit(self.vectors))
        self.k = k

    def answer(self, query_ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, vector ids and cosines of each query's ``k`` best."""
        found, distance = self.graph.search(_unit(queries))
        query, place = np.nonzero(np.isfinite(distance))
        row = found[query, place]
        score = _cosines(queries[query], self.vectors[row])
        ids, held = self.ids[row], self.held[row] & (self.ids[row] != query_ids[query][:, None])
        pick, copy = np.nonzero(held)
        query, score, ids = query[pick], score[pick], ids[pick, copy]
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < self.k
        return query_ids[query[best]], ids[best], score[best]


def shard_count(vectors: int, cores: int) -> int:
    least = -(-vectors // MOST_VECTORS)
    return max(1, least, min(IDLE_SHARDS, cores, -(-vectors // FEWEST_VECTORS)))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k``
    nearest vectors found for each row of ``queries``, its own id left out; of
    equal scores the smaller id comes first.

    Vectors that are null, empty, zero or hold null or non-finite components take
    no part, on either side. All others must have the same length. Rows that
    repeat an id and vector count once each.
    """

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        kept = df.where(F.col(key).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
        return kept.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("vector"))

    base = usable(vectors)
    shards = shard_count(base.count(), vectors.sparkSession.sparkContext.defaultParallelism)
    dealt = base.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "id", "vector")
    everywhere = usable(queries).select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), "id", "vector")
    ordered = dealt.unionAll(everywhere).repartitionById(shards, "shard").sortWithinPartitions("asks")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, shard = [], [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            asks = batch.column(1).to_numpy(zero_copy_only=False)
            own = batch.column(2).to_numpy()
            values = batch.column(3).flatten().to_numpy().reshape(len(own), -1)
            if not asks.all():
                ids.append(own[~asks])
                parts.append(values[~asks])
            if not asks.any() or not ids:
                continue
            shard = shard or _Shard(np.concatenate(ids), np.concatenate(parts), k)
            query_ids, queries = own[asks], values[asks]
            for at in range(0, len(query_ids), BATCH):
                columns = shard.answer(query_ids[at : at + BATCH], queries[at : at + BATCH])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    best = ordered.mapInArrow(answer, "query_id long, vec_id long, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.select("query_id", F.row_number().over(ranked).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
