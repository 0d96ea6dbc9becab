"""Approximate nearest neighbours with learned partitions.

The neighbour graph of a bounded sample is cut into balanced parts with few edges
between them.  A small classifier learns the part from the vector; it assigns every
vector to a part and routes each query to its most probable parts, whose vectors are
all compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 8192  # vectors the partitions are learned from, at most
ROWS_PER_PART = 800  # until the sample allows no more parts
_CANDIDATES, _QUERIES = 8192, 1024  # rows compared at once, at most about


def _nearest(vectors: np.ndarray, k: int) -> np.ndarray:
    """Indices of the k nearest other rows of unit vectors, in blocks."""
    out = np.empty((len(vectors), k), np.int64)
    for at in range(0, len(vectors), 1024):
        near = vectors[at : at + 1024] @ vectors.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -2
        out[at : at + 1024] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def _bisect(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Equal parts by repeated cuts along the direction of widest spread."""
    part = np.zeros(len(vectors), np.int64)

    def cut(rows: np.ndarray, first: int, n: int) -> None:
        part[rows] = first
        if n > 1:
            centred = vectors[rows] - vectors[rows].mean(0)
            axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            rows = rows[np.argsort(centred @ axis, kind="stable")]
            middle = len(rows) * (n // 2) // n
            cut(rows[:middle], first, n // 2)
            cut(rows[middle:], first + n // 2, n - n // 2)

    cut(np.arange(len(vectors)), 0, parts)
    return part


def _partition(vectors: np.ndarray, near: np.ndarray, parts: int, rounds: int = 30) -> np.ndarray:
    """Balanced parts of the neighbour graph: move rows to where most neighbours are, while there is room."""
    n, part = len(vectors), _bisect(vectors, parts)
    room = int(np.ceil(1.15 * n / parts))
    a = np.concatenate([np.repeat(np.arange(n), near.shape[1]), near.ravel()])
    b = np.concatenate([near.ravel(), np.repeat(np.arange(n), near.shape[1])])
    rng = np.random.default_rng(5)
    for _ in range(rounds):
        votes = np.bincount(a * parts + part[b], minlength=n * parts).reshape(n, parts)
        best = votes.argmax(1)
        gain = votes[np.arange(n), best] - votes[np.arange(n), part]
        size = np.bincount(part, minlength=parts)
        movers = np.flatnonzero((gain > 0) & (rng.random(n) < 0.7))
        moved = 0
        for x in movers[np.argsort(-gain[movers], kind="stable")]:
            if size[best[x]] < room:
                size[part[x]] -= 1
                size[best[x]] += 1
                part[x] = best[x]
                moved += 1
        if moved < n // 1000 + 1:
            break
    return part


def _classify(vectors: np.ndarray, part: np.ndarray, parts: int, steps: int = 300) -> np.ndarray:
    """Weights of a softmax classifier from vectors to parts (Adam, all rows at each step)."""
    x = np.column_stack([vectors, np.ones(len(vectors))])
    w, m, v = (np.zeros((x.shape[1], parts)) for _ in range(3))
    rows = np.arange(len(x))
    for t in range(1, steps + 1):
        z = x @ w
        p = np.exp(z - z.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        p[rows, part] -= 1
        g = x.T @ p / len(x) + 1e-5 * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= 0.3 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return w


@dataclass
class Router:
    """Orders the parts for a vector by how probable they are; ``probes`` of them reach the aimed recall."""

    weights: np.ndarray
    probes: int

    def order(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-(vectors @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn(sample: np.ndarray, parts: int, recall: float = 0.95, k: int = 5) -> Router:
    """Learn the parts from sample vectors and measure on them how many to search."""
    sample = _unit(np.unique(sample, axis=0))
    parts = min(parts, len(sample) // 16)
    if parts < 2:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1)
    near = _nearest(sample, 10)
    weights = _classify(sample, _partition(sample, near, parts), parts)
    order = Router(weights, 1).order(sample)
    rank = np.argsort(order, axis=1)  # rank[i, p]: when row i would search part p
    needed = rank[np.arange(len(sample))[:, None], order[near[:, :k], 0]]
    found = np.cumsum(np.bincount(needed.ravel(), minlength=parts)) / needed.size
    return Router(weights, int(np.searchsorted(found, recall)) + 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _usable(vectors: DataFrame, is_query: Column) -> DataFrame:
    """Rows with an id and a finite vector that is not zero: vec_id, vector of doubles, and whether it asks."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN counts as above infinity
    good = finite & F.exists(vector, lambda x: x != 0)
    asks = F.coalesce(is_query, F.lit(False)).alias("asks")
    return vectors.where(F.col("vec_id").isNotNull() & good).select(F.col("vec_id").cast("long"), vector.alias("vector"), asks)


def _route(usable: DataFrame, router: Router, counts: np.ndarray, k: int) -> DataFrame:
    """Add each vector's own part and the parts to search for it, enough of them to hold k others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            order = router.order(_unit(_matrix(batch.column("vector"))))
            probes = np.maximum((np.cumsum(counts[order], axis=1) <= k).sum(1) + 1, router.probes)
            lists = [row[:n] for row, n in zip(order, probes)]
            part = [pa.array(order[:, 0], pa.int64()), pa.array(lists, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *part], ["vec_id", "vector", "asks", "part", "probes"])

    return usable.mapInArrow(run, "vec_id long, vector array<double>, asks boolean, part long, probes array<long>")


def _search(groups: DataFrame, k: int) -> DataFrame:
    """Compare the queries and candidates of each unit; rows of a unit arrive together."""

    def best(ids: np.ndarray, vectors: np.ndarray, asks: np.ndarray) -> Iterator[tuple[int, int, float]]:
        order = np.lexsort((ids, asks))
        ids, vectors, asks = ids[order], vectors[order], asks[order]
        split = int(np.searchsorted(asks, True))
        query_ids, queries, ids, vectors = ids[split:], vectors[split:], ids[:split], vectors[:split]
        if not len(ids) or not len(query_ids):
            return
        # of equal vectors the k smallest ids can be among the nearest, and one more if a query is its own neighbour
        _, same = np.unique(vectors, axis=0, return_inverse=True)
        by = np.argsort(same.ravel(), kind="stable")
        start = np.concatenate(([0], np.flatnonzero(np.diff(same.ravel()[by])) + 1))
        place = np.arange(len(by)) - np.repeat(start, np.diff(np.append(start, len(by))))
        keep = np.sort(by[place <= k])
        ids, vectors = ids[keep], vectors[keep]
        norms = np.sqrt((vectors * vectors).sum(1))
        near = _unit(queries) @ (vectors / norms[:, None]).T
        near[query_ids[:, None] == ids[None, :]] = -2
        top = min(k, len(ids))
        least = -np.partition(-near, top - 1, axis=1)[:, top - 1] - 1e-9
        for q, query_id, row, limit in zip(queries, query_ids, near, least):
            at = np.flatnonzero((row >= limit) & (row > -2))
            score = (vectors[at] * q).sum(1) / (norms[at] * np.sqrt((q * q).sum()))
            for i in np.lexsort((ids[at], -score))[:k]:
                yield int(query_id), int(ids[at[i]]), float(score[i])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(parts).combine_chunks()
            ids, asks = (table.column(c).to_numpy() for c in ("vec_id", "asks"))
            vectors = np.concatenate([_matrix(c) for c in table.column("vector").chunks])
            columns = list(zip(*best(ids, vectors, asks))) or [[], [], []]
            kinds = (pa.int64(), pa.int64(), pa.float64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["query_id", "vec_id", "score"])

        unit, parts = None, []
        for batch in batches:
            units = batch.column("unit").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(units)) + 1).tolist(), len(units)]
            for a, b in zip(edges[:-1], edges[1:]):
                if a == b:
                    continue
                if units[a] != unit and parts:
                    yield result(parts)
                    parts = []
                unit = units[a]
                parts.append(batch.slice(a, b - a))
        if parts:
            yield result(parts)

    return (
        groups.repartition("unit")
        .sortWithinPartitions("unit")
        .select("unit", "vec_id", "vector", "asks")
        .mapInArrow(run, "query_id long, vec_id long, score double")
    )


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, recall: float = 0.95) -> DataFrame:
    """The k nearest other rows of every query row by cosine, about ``recall`` of them the true ones.

    ``vectors`` needs vec_id and embedding; ``is_query`` picks the queries.  Vectors of
    different lengths have no cosine, so each length is searched on its own, one after
    the other.  Returns query_id, rank (from 1), vec_id and score (the cosine in
    double precision), nearest first, ties to the smaller vec_id.  Rows without id and
    vectors that are NULL, zero or hold a NULL or non-finite component take no part.

    The parts are learned from at most SAMPLE rows, chosen by a hash of vec_id; every row
    is indexed.  Parts of any size are compared in blocks, so many equal vectors cost
    one task no more than others do.
    """
    usable = _usable(vectors, is_query)
    lengths = [r[0] for r in usable.select(F.size("vector")).distinct().collect()]
    found = [_of_one_length(usable.where(F.size("vector") == n), k, recall) for n in sorted(lengths)]
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(nearest))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _of_one_length(usable: DataFrame, k: int, recall: float) -> DataFrame:
    """The nearest rows of each query among the parts searched for it: (query_id, vec_id, score)."""
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").collect()
    rows = usable.count()
    known = np.array([r["vector"] for r in sample])
    router = learn(known, max(1, rows // ROWS_PER_PART), recall, k)

    def per_part(counted: DataFrame) -> np.ndarray:
        out = np.zeros(router.weights.shape[1], np.int64)  # at most a sixteenth of SAMPLE
        for part, n in counted.groupBy("part").count().collect():
            out[part] = n
        return out

    parts = per_part(_route(usable, router, np.full(router.weights.shape[1], k + 1), k))
    routed = _route(usable, router, parts, k)
    asked = per_part(routed.where("asks").select(F.explode("probes").alias("part")))

    def dealt(df: DataFrame, asks: bool, own: np.ndarray, own_block: int, others: np.ndarray, other_block: int) -> DataFrame:
        """Each row goes to one block of its kind in a part, against every block of the other kind."""
        blocks = F.array(*[F.lit(int(-(-n // own_block)) or 1) for n in own])[F.col("part").cast("int")]
        against = F.array(*[F.lit(int(-(-n // other_block))) for n in others])[F.col("part").cast("int")]
        mine = F.pmod(F.xxhash64("vec_id"), blocks)
        df = df.withColumn("mine", mine).withColumn("against", against).where("against > 0")
        df = df.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("against") - 1)))
        first, second = ("other", "mine") if asks else ("mine", "other")
        unit = F.xxhash64("part", F.col(first).cast("long"), F.col(second).cast("long"))
        return df.select(unit.alias("unit"), "vec_id", "vector", F.lit(asks).alias("asks"))

    candidates = dealt(routed, False, parts, _CANDIDATES, asked, _QUERIES)
    queries = routed.where("asks").select("vec_id", "vector", F.explode("probes").alias("part"))
    queries = dealt(queries, True, asked, _QUERIES, parts, _CANDIDATES)
    return _search(candidates.unionByName(queries), k)
