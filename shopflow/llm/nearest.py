"""Nearest vectors by cosine, exactly, in blocks.

Queries and candidates are dealt into blocks, and every block of queries meets every
block of candidates once.  There, unit vectors rounded to one byte a component are
multiplied tile by tile.  The lengths of the rounding errors bound how far such a product
can be from the cosine, which rules out nearly all pairs; the rest are computed again from the
vectors themselves and compete in one heap per query.

The rows that cross the network number queries times blocks of candidates, plus candidates
times blocks of queries; larger blocks mean fewer rows and more memory per task.
"""

from __future__ import annotations

import heapq
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.common import read_corpus, saved, shard_count
from shopflow.llm.vectors import components, usable_vectors

NEIGHBOURS = 5
QUERY_EVERY = 50
# Rows of a block, on either side: 64 MB of doubles at 64 components.
BLOCK_ROWS = 1 << 17
# Queries and candidates multiplied in one go.
QUERY_TILE, CANDIDATE_TILE = 512, 4096
# Pairs computed again in one go.
PAIR_CHUNK = 1 << 15


class Rounded:
    """Vectors with their lengths, and their unit vectors as whole steps from -127 to 127."""

    def __init__(self, ids: pa.ChunkedArray, vectors: pa.ChunkedArray) -> None:
        self.ids = ids.to_numpy()
        self.vectors = components(vectors)
        # a power of two changes no digit, but squares of very large or small numbers would get lost
        self.vectors = np.ldexp(self.vectors, -np.frexp(np.abs(self.vectors).max(axis=1))[1][:, None])
        self.lengths = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        unit = self.vectors / self.lengths[:, None]
        self.step = np.abs(unit).max(axis=1) / 127
        self.steps = np.rint(unit / self.step[:, None]).astype(np.int8)
        self.error = np.linalg.norm(unit - self.steps * self.step[:, None], axis=1)

    def cosines(self, rows: np.ndarray, others: Rounded, at: np.ndarray) -> np.ndarray:
        """Cosines of the pairs ``rows[i], at[i]``; equal vectors give equal results."""
        parts = [(self.vectors[rows[s:s + PAIR_CHUNK]] * others.vectors[at[s:s + PAIR_CHUNK]]).sum(axis=1)
                 for s in range(0, len(rows), PAIR_CHUNK)]
        return np.concatenate(parts or [np.empty(0)]) / (self.lengths[rows] * others.lengths[at])


def _survivors(queries: Rounded, candidates: Rounded, q: slice, c: slice, least: np.ndarray,
               count: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a tile that may be among the ``count`` nearest and reach ``least``, by query."""
    left, right = queries.steps[q].astype(np.float32), candidates.steps[c].astype(np.float32)
    near = (left @ right.T) * queries.step[q, None].astype(np.float32) * candidates.step[c].astype(np.float32)
    near[queries.ids[q, None] == candidates.ids[c]] = -np.inf
    # |u.v - u'.v'| <= |u - u'| + |u'| |v - v'|, and some room for the rounding of sums
    room = 2.0**-21 * left.shape[1]
    own, others = queries.error[q, None] + room, candidates.error[c]
    far = (1 + own) * others.max(initial=0) + own
    # the best of each strip are so many different candidates: the least of the nearest strips
    # is no nearer than the last of the nearest candidates
    strips = np.maximum.reduceat(near, np.arange(0, near.shape[1], max(1, near.shape[1] // (16 * count))), axis=1)
    if strips.shape[1] >= count:
        least = np.maximum(least, np.partition(strips, -count, axis=1)[:, -count] - far[:, 0])
    return np.nonzero((near + far >= least[:, None]) & (near > -np.inf))


def nearest_in_block(queries: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    """The ``count`` nearest candidates of each query of two blocks."""
    rows: list[tuple[int, int, float]] = []
    if len(queries) and len(candidates):
        asked, there = (Rounded(x.column("vec_id"), x.column("embedding")) for x in (queries, candidates))
        heaps: list[list[tuple[float, int]]] = [[] for _ in asked.ids]  # least near first
        for c in range(0, len(there.ids), CANDIDATE_TILE):
            for q in range(0, len(asked.ids), QUERY_TILE):
                tile = slice(q, q + QUERY_TILE)
                least = np.array([h[0][0] if len(h) == count else -np.inf for h in heaps[tile]])
                row, at = _survivors(asked, there, tile, slice(c, c + CANDIDATE_TILE), least, count)
                scores = asked.cosines(row + q, there, at + c)
                good = scores >= least[row]
                for r, score, vec_id in zip((row[good] + q).tolist(), scores[good].tolist(),
                                            there.ids[at[good] + c].tolist()):
                    if len(heaps[r]) < count:
                        heapq.heappush(heaps[r], (score, -vec_id))
                    elif (score, -vec_id) > heaps[r][0]:
                        heapq.heapreplace(heaps[r], (score, -vec_id))
        rows = [(q, -c, score) for q, heap in zip(asked.ids.tolist(), heaps) for score, c in heap]
    query_ids, vec_ids, scores = zip(*rows) if rows else ((), (), ())
    return pa.table({"query_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(vec_ids, pa.int64()),
                     "score": pa.array(scores, pa.float64())})


def nearest_neighbours(vectors: DataFrame, is_query: str, count: int = NEIGHBOURS,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``count`` rows nearest by cosine to each row for which the SQL condition ``is_query`` holds.

    ``vectors`` has ``vec_id`` (a whole number) and ``embedding``; other columns may be used in
    ``is_query`` alone.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine;
    equally near ones are ranked by ``vec_id``.  A query is never its own neighbour.  With
    fewer candidates than ``count`` all are returned.  Vectors that are null, zero or hold null or
    non-finite components take no part.  A row that repeats an id and its vector counts once.  If an
    id has several vectors, each is a candidate, and the smallest is the query.
    """
    usable = saved(usable_vectors(vectors).where(F.exists("embedding", lambda x: x != 0))
                   .select(F.col("vec_id").cast("long").alias("vec_id"), "embedding",
                           F.expr(is_query).alias("is_query")), "vectors")
    # of equal vectors only those with the smallest ids can be among the nearest
    ids = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = saved(usable.select("vec_id", "embedding", F.dense_rank().over(ids).alias("place"))
                       .where(F.col("place") <= count + 1)
                       .groupBy("embedding", "vec_id").agg(F.lit(0)).select("vec_id", "embedding"), "candidates")
    queries = usable.where("is_query").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    query_blocks = max(1, -(-usable.where("is_query").count() // block_rows))
    candidate_blocks = max(shard_count(vectors.sparkSession), -(-candidates.count() // block_rows))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return rows.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own),
                           F.explode(F.expr(f"sequence(0L, {others - 1}L)")).alias(other))

    asked = dealt(queries, "query_block", query_blocks, "block", candidate_blocks)
    there = dealt(candidates, "block", candidate_blocks, "query_block", query_blocks)
    found = (asked.groupBy("query_block", "block").cogroup(there.groupBy("query_block", "block"))
             .applyInArrow(partial(nearest_in_block, count=count), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest of all other embeddings for every 50th id."""
    return nearest_neighbours(read_corpus(spark, tables_dir, "embeddings"), f"vec_id % {QUERY_EVERY} = 0")
