"""Exact search for the largest inner products, with pivots that rule vectors out.

Each vector's distances to the pivots are computed once and stored, and vectors near
the same pivot lie together in cells. By the triangle inequality the largest
difference between a query's distances to the pivots and those of a cell is a
lower bound of their distance, and so gives an upper bound of the inner
products. Cells are evaluated in the order of this bound until it falls below
the k-th score found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.storage import stored

#: Queries are searched in blocks of at most about this many rows, each in one pass over all vectors.
BLOCK_ROWS = 8192
PIVOTS = 16
#: So many vectors share a bound and are evaluated together.
CELL_ROWS = 256

TABLE = "vec_id long, vector array<long>, far binary"
FOUND = "query_id long, vec_id long, score long"


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows, shorter ones padded with zeros."""
    flat, sizes = vectors.flatten().to_numpy(zero_copy_only=False), vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distances (pivot, point)."""
    x, p = points.astype(np.float64), pivots.astype(np.float64)
    square = (p * p).sum(1)[:, None] + (x * x).sum(1) - 2 * p @ x.T
    return np.sqrt(np.maximum(square, 0))


class Best:
    """The k largest scores for each of several places, ties to smaller ids; what cannot enter is left out early."""

    def __init__(self, places: int, k: int):
        self.k = k
        self.least = np.full(places, np.iinfo(np.int64).min)
        self.held = [np.zeros(0, np.int64)] * 3

    def add(self, place: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        able = score >= self.least[place]
        if not able.any():
            return
        place, ids, score = (
            np.concatenate([old, new[able].astype(np.int64)]) for old, new in zip(self.held, (place, ids, score), strict=True)
        )
        order = np.lexsort((ids, -score, place))
        place, ids, score = place[order], ids[order], score[order]
        starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        rank = np.arange(len(place)) - np.repeat(starts, np.diff(starts, append=len(place)))
        self.held = [x[rank < self.k] for x in (place, ids, score)]
        full = rank == self.k - 1
        self.least[place[full]] = score[full]

    def batch(self) -> pa.RecordBatch:
        return pa.record_batch([pa.array(x) for x in self.held], names=["place", "vec_id", "score"])


def pivot_table(pivots: np.ndarray):
    """An Arrow function that adds the distances to all pivots, and puts vectors with the same nearest one together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = distances(matrix(batch.column("vector"), pivots.shape[1]), pivots)
            order = np.lexsort((far.min(axis=0), far.argmin(axis=0))) if len(pivots) else np.arange(len(batch))
            batch = batch.take(pa.array(order))
            yield batch.append_column("far", pa.array([x.tobytes() for x in far.T[order]], pa.binary()))

    return run


def cell_bounds(far: np.ndarray, lengths: np.ndarray, table: np.ndarray, sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Upper bounds (query, cell) of the inner products.

    far (query, pivot) and table (vector, pivot) are distances, lengths and sizes
    the squared lengths of queries and vectors; a cell begins at each start.
    """
    low, high = np.minimum.reduceat(table, starts), np.maximum.reduceat(table, starts)
    gap = np.zeros((len(far), len(starts)))
    for pivot in range(far.shape[1]):
        own = far[:, pivot][:, None]
        np.maximum(gap, np.maximum(own - high[:, pivot], low[:, pivot] - own), out=gap)
    both = lengths[:, None] + np.maximum.reduceat(sizes, starts)
    # Rounding must not push a bound below the score.
    return (both - gap * gap) / 2 + 1 + 1e-9 * both


def search_cells(best: Best, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, bounds: np.ndarray) -> None:
    """Add the products of queries and rows to best, cells with the highest bounds first, until none can matter."""
    rank = np.empty(bounds.shape, np.int64)
    np.put_along_axis(rank, np.argsort(-bounds, axis=1), np.arange(bounds.shape[1])[None, :], axis=1)
    done, step = 0, 1
    while done < bounds.shape[1]:
        able = (rank >= done) & (rank < done + step) & (bounds >= best.least[:, None])
        if not able.any():
            break
        found = []
        for cell in np.flatnonzero(able.any(axis=0)):
            part, asking = slice(cell * CELL_ROWS, (cell + 1) * CELL_ROWS), np.flatnonzero(able[:, cell])
            scores = queries[asking] @ rows[part].T
            query, row = np.nonzero(scores >= best.least[asking][:, None])
            other = query_ids[asking[query]] != ids[part][row]
            query, row = query[other], row[other]
            found.append((asking[query], ids[part][row], scores[query, row]))
        best.add(*map(np.concatenate, zip(*found, strict=True)))
        done, step = done + step, 2 * step


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k largest inner products of each query with all vectors but those of its own id.

    Both tables have vec_id and vector (array of long); ids are those of
    queries, too. Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id, and a query with fewer than k partners gets all. Null vectors, vectors holding null and rows
    without an id take no part; a shorter vector counts as padded with zeros. Rows that repeat an id
    are candidates of their own; repeated queries give one result. Scores must fit 64 bits.

    Queries are read in blocks of bounded size; each block visits every task's
    vectors, and only the k best of a task leave it.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
        return rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull))

    spark = vectors.sparkSession
    vectors = stored(usable(vectors), "vectors")
    queries = stored(usable(queries).dropDuplicates(["vec_id"]), "queries")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(width, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    pivots = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(PIVOTS).toArrow()
    pivots = matrix(pivots.column("vector").combine_chunks(), width)
    vectors = stored(vectors.mapInArrow(pivot_table(pivots), TABLE), "pivot-table")
    blocks = -(-queries.count() // BLOCK_ROWS)
    found = spark.createDataFrame([], FOUND)
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        asked = spark.sparkContext.broadcast(
            (rows.column("vec_id").to_numpy(), matrix(rows.column("vector").combine_chunks(), width))
        )

        def search(batches: Iterator[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
            query_ids, points = asked.value
            far, lengths = distances(points, pivots).T, (points.astype(np.float64) ** 2).sum(1)
            best = Best(len(points), k)
            for batch in batches:
                ids, rows = batch.column("vec_id").to_numpy(), matrix(batch.column("vector"), width)
                table = np.frombuffer(b"".join(batch.column("far").to_pylist()), np.float64).reshape(len(rows), len(pivots))
                sizes = (rows.astype(np.float64) ** 2).sum(1)
                bounds = cell_bounds(far, lengths, table, sizes, np.arange(0, len(rows), CELL_ROWS))
                # Sums of products are at most the product of both lengths; below 2**53 doubles hold them exactly, and are faster.
                exact = np.sqrt(lengths.max(initial=0)) * np.sqrt(sizes.max(initial=0)) < 2**52
                rows, asking = (rows.astype(np.float64), points.astype(np.float64)) if exact else (rows, points)
                search_cells(best, query_ids, asking, ids, rows, bounds)
            place, found, scores = best.held
            yield pa.record_batch([pa.array(query_ids[place]), pa.array(found), pa.array(scores)], names=["query_id", "vec_id", "score"])

        found = found.unionByName(stored(vectors.mapInArrow(search, FOUND), "found"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
