"""Exact top-k search by inner product, with branch and bound over blocks of dimensions.

Candidates lie in columns: one row per dimension. For a query, scores are summed up one block of
dimensions at a time. What the other dimensions can still add is bounded by the product of both
vectors' remaining lengths, so after each block the candidates that can't reach the k-th best
score any more are dropped, and the survivors are moved together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.tables import load_table

SCALE = 1024
BLOCK = 16  # dimensions
QUERIES = 1 << 16  # sent to the executors at once; more queries take further passes
CANDIDATES = 1 << 13  # searched at once
TOP = 10


def scaled(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector): components times ``SCALE``, rounded down, of the vectors that take part.

    Null and empty vectors, and those with a null, infinite or undefined component, are left out.
    """
    x = lambda v: v.cast("double")
    whole = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(x(v)) < float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & whole)
    return rows.select("vec_id", F.transform("embedding", lambda v: F.floor(x(v) * SCALE).cast("long")).alias("vector"))


def search_columns(query: np.ndarray, ids: np.ndarray, columns: np.ndarray, own: int, k: int, least: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the candidates that may be among the ``k`` best for ``query``.

    ``columns`` has a row per dimension, ``own`` is the query's id, which is skipped, and ``least``
    a score that ``k`` candidates elsewhere already reach.
    """
    alive = np.flatnonzero(ids != own)
    score = np.zeros(len(alive), np.int64)
    squares = columns.astype(np.float64) ** 2
    return _narrow(query, ids, columns, np.sqrt(_after(squares)), alive, score, k, least)


def _after(squares: np.ndarray) -> np.ndarray:
    """Row ``i``: the sum of the dimensions from the ``i``-th block on."""
    blocks = np.add.reduceat(squares, np.arange(0, len(squares), BLOCK), axis=0)
    return np.vstack([np.cumsum(blocks[::-1], axis=0)[::-1], np.zeros((1, squares.shape[1]))])


def _narrow(query, ids, columns, rest, alive, score, k, least):
    query_rest = np.sqrt(_after(query.astype(np.float64)[:, None] ** 2))[:, 0]
    for i, start in enumerate(range(0, len(query), BLOCK)):
        part = columns[start : start + BLOCK]
        score = score + query[start : start + BLOCK] @ (part if len(alive) == part.shape[1] else part[:, alive])
        reach = query_rest[i + 1] * rest[i + 1, alive] * (1 + 1e-9) + 1e-6
        bound = least
        if len(alive) > k:  # k candidates surely end up with at least this
            sure = int(np.floor(np.partition(score - reach, len(alive) - k)[len(alive) - k]))
            bound = sure if bound is None else max(bound, sure)
        if bound is not None:
            keep = score + reach >= bound
            alive, score = alive[keep], score[keep]
    return ids[alive], score


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def exact_top_k(candidates: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's ``k`` highest inner products.

    Both tables are (vec_id, vector of long). A query isn't its own result; ties go to the smaller
    vec_id; vectors of another length than the query's don't count; scores must fit 64 bits. The
    queries are sent out in blocks of at most ``QUERIES``, each of which passes over all candidates.
    """
    spark = candidates.sparkSession
    n_blocks = max(1, -(-queries.count() * 5 // (4 * QUERIES)))

    def search(block: dict[int, tuple[np.ndarray, np.ndarray]]):
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            for batch in batches:
                for first in range(0, batch.num_rows, CANDIDATES):
                    part = batch.slice(first, CANDIDATES)
                    length = pa.compute.list_value_length(part.column("vector")).to_numpy(zero_copy_only=False)
                    for size in np.unique(length):
                        own = part.filter(pa.array(length == size))
                        ids = own.column("vec_id").to_numpy()
                        columns = np.ascontiguousarray(pa.compute.list_flatten(own.column("vector")).to_numpy().reshape(-1, size).T)
                        rest = np.sqrt(_after(columns.astype(np.float64) ** 2))
                        query_ids, vectors = shared.value.get(int(size), ((), ()))
                        for name, query in zip(query_ids, vectors):
                            known_ids, known = best.get(name, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
                            alive = np.flatnonzero(ids != name)
                            found, score = _narrow(query, ids, columns, rest, alive, np.zeros(len(alive), np.int64), k, int(known[-1]) if len(known) == k else None)
                            found, score = np.append(known_ids, found), np.append(known, score)
                            at = best_of(found, score, k)
                            best[name] = found[at], score[at]
            names = [name for name, (found, _) in best.items() for _ in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()), *(pa.array(np.concatenate([b[i] for b in best.values()] or [np.zeros(0, np.int64)])) for i in (0, 1))],
                names=["query_id", "vec_id", "score"],
            )

        return candidates.mapInArrow(run, "query_id long, vec_id long, score long")

    found = None
    for i in range(n_blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == i).toArrow()
        length = pa.compute.list_value_length(rows.column("vector")).to_numpy()
        block = {}
        for size in np.unique(length):
            own = rows.filter(pa.array(length == size))
            block[int(size)] = own.column("vec_id").to_pylist(), pa.compute.list_flatten(own.column("vector")).to_numpy().reshape(-1, size)
        found = search(block) if found is None else found.unionAll(search(block))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best matches of every hundredth vector among all other vectors."""
    vectors = scaled(load_table(spark, tables_dir, "embeddings"))
    return exact_top_k(vectors, vectors.where("vec_id % 100 = 0"))
