"""Approximate nearest neighbours by navigable small-world graphs.

The vectors are dealt evenly over shards of bounded size. Each shard holds a
hierarchy of graphs, stored as flat arrays of neighbours. A query descends
through the levels of every shard, and the shards' best are merged. Equal
vectors of a shard are one node, so a vector with many copies leaves its graph sound.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .storage import saved

SHARD_ROWS = 8192
LINKS = 16
CANDIDATES = 64
BREADTH = 160
QUERIES_AT_ONCE = 20_000
_SHARDS = ("shard bigint, width int, vectors binary, ids binary, ends binary, "
           "level_nodes array<binary>, level_links array<binary>")
_FOUND = "query_id bigint, vec_id bigint, score double"


def _usable(vector: str) -> F.Column:
    """Whether a vector has a direction: finite values throughout, and one that isn't zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def _spread_out(near: np.ndarray, vectors: np.ndarray, distances: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` neighbours in different directions, then the nearest of the rest.

    A candidate in ``near`` (nearest first) is taken if it is nearer to the node than to all taken ones.
    """
    own = vectors[near]
    between = _distances(own, own)
    taken, open_ = [], np.ones(len(near), bool)
    for k in range(len(near)):
        if open_[k]:
            taken.append(k)
            if len(taken) == most:
                break
            open_ &= between[k] >= distances
    rest = [k for k in range(len(near)) if k not in set(taken)]
    return near[(taken + rest)[:most]]


def link_level(vectors: np.ndarray, most: int) -> np.ndarray:
    """Neighbours of each node, ``2 * most`` at the most, padded with -1.

    Nodes join one after the other, each linked both ways to near earlier ones.
    """
    n = len(vectors)
    links: list[list[int]] = [[] for _ in range(n)]
    for at in range(0, n, 512):
        stop = min(at + 512, n)
        block = _distances(vectors[at:stop], vectors[:stop])
        for i in range(max(at, 1), stop):
            row = block[i - at, :i]
            near = np.argpartition(row, CANDIDATES)[:CANDIDATES] if i > CANDIDATES else np.arange(i)
            near = near[np.argsort(row[near], kind="stable")]
            for j in _spread_out(near, vectors, row[near], most).tolist():
                links[i].append(j)
                links[j].append(i)
    flat = np.full((n, 2 * most), -1, np.int32)
    for i, own in enumerate(links):
        near = np.array(own, np.int64)
        if len(near) > 2 * most:
            distances = _distances(vectors[i:i + 1], vectors[near])[0]
            order = np.argsort(distances, kind="stable")
            near = _spread_out(near[order], vectors, distances[order], 2 * most)
        flat[i, :len(near)] = near
    return flat


def _build(table: pa.Table) -> pa.Table:
    """The graph of one shard's rows."""
    ids = table.column("vec_id").to_numpy()
    every = np.stack(table.column("vector").to_pylist()).astype(np.float64)
    draws = np.random.default_rng(3)
    vectors, node = np.unique(every, axis=0, return_inverse=True)
    shuffled = draws.permutation(len(vectors))
    vectors, node = vectors[np.argsort(shuffled)], shuffled[node.ravel()]
    order = np.lexsort([ids, node])
    ends = np.cumsum(np.bincount(node, minlength=len(vectors)))
    levels = np.floor(-np.log(1 - draws.random(len(vectors))) / np.log(LINKS)).astype(int)
    nodes, links = [], []
    for level in range(levels.max() + 1):
        nodes.append(np.flatnonzero(levels >= level).astype(np.int32))
        links.append(link_level(vectors[nodes[-1]].astype(np.float32), LINKS))
    return pa.table({
        "shard": pa.array([table.column("shard")[0].as_py()], pa.int64()),
        "width": pa.array([every.shape[1]], pa.int32()), "vectors": [vectors.tobytes()],
        "ids": [ids[order].astype(np.int64).tobytes()], "ends": [ends.astype(np.int64).tobytes()],
        "level_nodes": [[x.tobytes() for x in nodes]], "level_links": [[x.tobytes() for x in links]],
    })


@dataclass
class Graph:
    """One shard, ready for queries."""

    vectors: np.ndarray
    ids: np.ndarray
    ends: np.ndarray
    nodes: list[np.ndarray]
    links: list[np.ndarray]

    @classmethod
    def read(cls, row: dict) -> Graph:
        return cls(np.frombuffer(row["vectors"]).reshape(-1, row["width"]), np.frombuffer(row["ids"], np.int64),
                   np.frombuffer(row["ends"], np.int64), [np.frombuffer(x, np.int32) for x in row["level_nodes"]],
                   [np.frombuffer(x, np.int32).reshape(-1, 2 * LINKS) for x in row["level_links"]])

    def __post_init__(self) -> None:
        self.light = self.vectors.astype(np.float32)

    def _level(self, query: np.ndarray, level: int, start: int, breadth: int) -> list[tuple[float, int]]:
        """The nearest nodes that a search from ``start`` meets, as places in the level."""
        vectors, links = self.light if not level else self.light[self.nodes[level]], self.links[level]
        away = vectors[start] - query
        first = (float(away @ away), start)
        seen = np.zeros(len(links), bool)
        seen[start] = True
        queue, best = [first], [(-first[0], start)]
        while queue:
            distance, at = heapq.heappop(queue)
            if distance > -best[0][0] and len(best) >= breadth:
                break
            near = links[at]
            near = near[near >= 0]
            near = near[~seen[near]]
            if not len(near):
                continue
            seen[near] = True
            away = vectors[near] - query
            for d, j in zip(np.einsum("nd,nd->n", away, away).tolist(), near.tolist(), strict=True):
                if len(best) < breadth:
                    heapq.heappush(best, (-d, j))
                    heapq.heappush(queue, (d, j))
                elif d < -best[0][0]:
                    heapq.heapreplace(best, (-d, j))
                    heapq.heappush(queue, (d, j))
        return [(-d, j) for d, j in best]

    def nearest(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact distances of the ``k`` nearest rows found, without the row ``own``."""
        light, start = query.astype(np.float32), 0
        for level in range(len(self.nodes) - 1, 0, -1):
            found = min(self._level(light, level, start, 1))[1]
            start = int(np.searchsorted(self.nodes[level - 1], self.nodes[level][found]))
        nodes = np.array([j for _, j in self._level(light, 0, start, max(BREADTH, 4 * k))])
        distances = np.sqrt(((self.vectors[nodes] - query) ** 2).sum(axis=1))
        near = np.argsort(distances, kind="stable")[:4 * k]
        begins = np.where(nodes > 0, self.ends[nodes - 1], 0)
        ids = [self.ids[begins[j]:min(self.ends[nodes[j]], begins[j] + k + 1)] for j in near]
        scores = np.repeat(distances[near], [len(i) for i in ids])
        ids = np.concatenate(ids)
        scores, ids = scores[ids != own], ids[ids != own]
        order = np.lexsort([ids, scores])[:k]
        return ids[order], scores[order]


def build_graphs(vectors: DataFrame, column: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Index every usable row of ``vectors`` (``vec_id`` and a vector), a row for each shard.

    Rows without an id or with a null, zero or non-finite vector take no part.
    Shards get about ``shard_rows`` rows by a hash of the id; vectors of different length never share one.
    """
    rows = (vectors.where(F.col("vec_id").isNotNull() & _usable(column))
            .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col(column).cast("array<double>").alias("vector")))
    shards = -(-rows.count() // shard_rows) or 1
    dealt = rows.withColumn("shard", F.size("vector") * F.lit(shards).cast("bigint")
                            + F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    return saved(dealt.groupBy("shard").applyInArrow(_build, _SHARDS), "vector-graphs")


def nearest_neighbours(graphs: DataFrame, queries: DataFrame, k: int = 10, column: str = "embedding") -> DataFrame:
    """The ``k`` nearest indexed rows of each query, by Euclidean distance.

    ``queries`` has ``vec_id`` and a vector; a row is never its own neighbour.
    The queries are sent to all shards in blocks of 20,000. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the distance; ties go to the smaller id.
    """

    def search(ids: list[int], asked: list[np.ndarray]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(batch.num_rows):
                    graph = Graph.read(batch.slice(at, 1).to_pylist()[0])
                    own = [(i, q) for i, q in zip(ids, asked, strict=True) if len(q) == graph.vectors.shape[1]]
                    found = [graph.nearest(q, i, k) for i, q in own]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat([i for i, _ in own], [len(f[0]) for f in found]).astype(np.int64)),
                        pa.array(np.concatenate([np.zeros(0, np.int64), *(f[0] for f in found)])),
                        pa.array(np.concatenate([np.zeros(0), *(f[1] for f in found)])),
                    ], ["query_id", "vec_id", "score"])

        return graphs.mapInArrow(run, _FOUND)

    found = graphs.sparkSession.createDataFrame([], _FOUND)
    ids: list[int] = []
    asked: list[np.ndarray] = []
    graphs = graphs.repartition(max(1, graphs.count()), "shard")
    for row in queries.where(F.col("vec_id").isNotNull() & _usable(column)).select("vec_id", column).toLocalIterator():
        ids.append(row[0])
        asked.append(np.array(row[1], np.float64))
        if len(ids) == QUERIES_AT_ONCE:
            found, ids, asked = found.unionByName(search(ids, asked)), [], []
    if ids:
        found = found.unionByName(search(ids, asked))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
