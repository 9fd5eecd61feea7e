"""Nearest vectors by collision counting over random projections.

Every block of vectors is projected onto a fixed set of random lines. A query
opens a window around its own value on every line. A vector that falls into
enough windows at once is probably near and is compared exactly. The k-th best
vector found tells how far the windows must still reach, and they are widened
to that distance, which has the effect of hashing again with wider buckets
without building new tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINES = 128
# Half a window's width over the distance it covers. A vector within that
# distance then falls into a window with probability 0.866 or more.
WIDTH = 1.5
HIT_CHANCE = 0.8664
# Standard deviations below the expected hits at which a vector still counts
# as a candidate: 2 keep about 97 of 100 vectors within the distance.
SLACK = 2.0
ENOUGH = LINES * HIT_CHANCE - SLACK * (LINES * HIT_CHANCE * (1 - HIT_CHANCE)) ** 0.5
FIRST_DISTANCE, GROWTH = 1.0, 1.2
# Values on a line are kept as one of 256 steps, so that one machine
# instruction tests many; nearly all lie between -4 and 4.
STEPS_PER_UNIT, MIDDLE = 32, 128
# Vectors indexed at a time: few enough to stay in a core's cache.
BLOCK = 2_048
# Queries sent to every executor at a time; more queries take more passes.
QUERIES_PER_PASS = 8_192
SEED = 11


def steps(places: np.ndarray) -> np.ndarray:
    """The step of every value on its line."""
    return np.clip(np.floor(places * STEPS_PER_UNIT) + MIDDLE, 0, 255).astype(np.uint8)


class Block:
    """An index over one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, lines: np.ndarray):
        self.ids, self.vectors, self.longest, self.lines = ids, vectors, longest, lines
        # One more component gives all vectors the same length, so that the
        # largest inner product is also the smallest distance.
        rest = np.sqrt(np.maximum(0.0, 1.0 - (vectors**2).sum(axis=1) / longest**2))
        self.steps = steps(np.column_stack([vectors / longest, rest]) @ lines).T.copy()
        self.offsets = np.empty_like(self.steps)
        self.inside = np.empty(self.steps.shape, dtype=bool)

    def hits(self, centre: np.ndarray, half: float) -> np.ndarray:
        """How many windows of a query every vector falls into."""
        low, high = steps(centre - half)[:, None], steps(centre + half)[:, None]
        # Below the window the unsigned difference wraps around to a large one.
        np.subtract(self.steps, low, out=self.offsets)
        np.less_equal(self.offsets, high - low, out=self.inside)
        return np.add.reduce(self.inside.view(np.uint8), axis=0, dtype=np.uint8)

    def reach(self, product: float, length: float) -> float:
        """The distance at which a vector has this inner product with a query."""
        return np.sqrt(max(0.0, 2.0 - 2.0 * product / (length * self.longest)))

    def search(self, query_id: int, query: np.ndarray, k: int, known: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best other vectors found.

        ``known`` is an inner product that ``k`` vectors of other blocks
        reach, or minus infinity; vectors below it are of no use.
        """
        length = float(np.sqrt((query**2).sum()))
        centre = np.append(query / length, 0.0) @ self.lines
        count = len(self.ids)
        compared = self.ids == query_id
        scores = np.full(count, -np.inf)
        distance = FIRST_DISTANCE if known == -np.inf else self.reach(known, length)
        while True:
            # Two unit vectors are never further apart than 2.
            last = distance >= 2.0 or (count <= k and known == -np.inf)
            near = last or self.hits(centre, WIDTH * distance) >= ENOUGH
            new = np.flatnonzero(near & ~compared)
            compared[new] = True
            scores[new] = self.vectors[new] @ query
            kth = max(known, np.partition(scores, count - k)[count - k]) if count > k else known
            needed = self.reach(kth, length)
            if last or needed <= distance:
                break
            # With fewer than k found, all distances are still needed.
            distance = needed if kth > -np.inf else distance * GROWTH
        found = np.flatnonzero((scores > -np.inf) & (scores >= kth - 1e-9 * length * self.longest))
        # Summed row by row, equal vectors have equal scores to the last bit.
        exact = (self.vectors[found] * query).sum(axis=1)
        best = np.lexsort((self.ids[found], -exact))[:k]
        return self.ids[found][best], exact[best]

    def improve(
        self, best: tuple[np.ndarray, np.ndarray], query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of ``best``, found in other blocks, and of this block, best first."""
        found, scores = self.search(query_id, query, k, best[1][-1] if len(best[1]) == k else -np.inf)
        if not len(found):
            return best
        found, scores = np.concatenate([best[0], found]), np.concatenate([best[1], scores])
        first = np.lexsort((found, -scores))[:k]
        return found[first], scores[first]


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows (``id``, ``vector``) with finite components that are not all zero."""
    x = F.col(vector).cast("array<double>")
    unusable = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.select(F.col(key).cast("bigint").alias("id"), x.alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & ~unusable & F.exists(x, lambda v: v != 0)
    )


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller id. All of ``vectors``
    is searched, except rows with the query's own id. Vectors that are NULL,
    all zero or hold NULL or non-finite components take no part, nor do those
    whose number of components is not the most common one. The search is
    approximate: a near vector is missed when it falls outside too many
    windows.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors, key, vector).withColumn("length", F.size("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)
    common = (
        usable.groupBy("length")
        .agg(F.count("*").alias("n"), F.max(F.sqrt(squares)).alias("longest"))
        .orderBy(F.desc("n"), "length")
        .first()
    )
    if common is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    length, longest = common["length"], common["longest"]
    fitting = usable.where(F.col("length") == length).select("id", "vector")
    asked = usable_vectors(queries, key, vector).where(F.size("vector") == length).distinct()
    lines = np.random.default_rng(SEED).standard_normal((length + 1, LINES))

    def search_for(part: DataFrame) -> DataFrame:
        rows = part.collect()
        shared = spark.sparkContext.broadcast(
            (np.array([r.id for r in rows], dtype=np.int64), np.array([r.vector for r in rows]))
        )

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_ids, query_vectors = shared.value
            best = [(np.empty(0, dtype=np.int64), np.empty(0))] * len(query_ids)
            for batch in batches:
                values = batch.column("vector").flatten().to_numpy().reshape(-1, length)
                ids = batch.column("id").to_numpy()
                for start in range(0, len(ids), BLOCK):
                    part = slice(start, start + BLOCK)
                    block = Block(ids[part], values[part], longest, lines)
                    for i, (query_id, query) in enumerate(zip(query_ids, query_vectors, strict=True)):
                        best[i] = block.improve(best[i], query_id, query, k)
            if len(query_ids):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(query_ids, [len(found) for found, _ in best])),
                        pa.array(np.concatenate([found for found, _ in best])),
                        pa.array(np.concatenate([scores for _, scores in best])),
                    ],
                    ["query_id", "vec_id", "score"],
                )

        return fitting.mapInArrow(search, "query_id bigint, vec_id bigint, score double")

    passes = max(1, -(-asked.count() // QUERIES_PER_PASS))
    found = reduce(
        DataFrame.unionByName,
        [search_for(asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == i)) for i in range(passes)],
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
