"""Exact top-k inner-product search with MaxScore bounds, in blocks of queries and candidates.

A query's terms are the dimensions in which it isn't zero; a dimension's
posting list holds every candidate's component there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .scratch import read_table, stored

#: Candidates scored between two looks at the threshold.
STEP = 4096


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Rows of components; shorter vectors end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), max(1, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _essential(query: np.ndarray, norm: float, threshold: float) -> tuple[np.ndarray, float]:
    """The terms that a candidate needs for ``threshold``, and the most that all others can add.

    Terms are taken from the weakest. Together they add at most the length of
    the query in those dimensions times that of the longest candidate.
    """
    order = np.argsort(np.abs(query), kind="stable")
    bounds = np.sqrt(np.cumsum(query[order].astype(float) ** 2)) * norm
    weak = int(np.searchsorted(bounds, threshold)) if threshold > 0 else 0
    return order[weak:], float(bounds[weak - 1]) + 1 if weak else 0.0


def best_matches(query: np.ndarray, own: int, ids: np.ndarray, postings: np.ndarray, norms: np.ndarray, k: int):
    """(ids, scores) of the ``k`` best candidates but ``own``, ties to the smaller id.

    ``postings`` has a row per dimension; ``norms`` the longest candidate of each step.
    """
    best_ids, best = np.empty(0, ids.dtype), np.empty(0, np.int64)
    for n, at in enumerate(range(0, len(ids), STEP)):
        part = slice(at, at + STEP)
        threshold = float(best[-1]) if len(best) == k else -np.inf
        terms, rest = _essential(query, norms[n], threshold)
        scores = query[terms] @ postings[terms, part]
        hopeful = np.flatnonzero(scores + rest >= threshold)
        if len(terms) < len(query) and len(hopeful):  # probe the other terms only for candidates still in the race
            others = np.setdiff1d(np.arange(len(query)), terms)
            scores = scores[hopeful] + query[others] @ postings[others, part][:, hopeful]
        else:
            scores = scores[hopeful]
        found = ids[part][hopeful]
        keep = (found != own) & (scores >= threshold)
        best_ids = np.concatenate([best_ids, found[keep]])
        best = np.concatenate([best, scores[keep].astype(np.int64)])
        order = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[order], best[order]
    return best_ids, best


def _search(k: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = table.column("asks").to_numpy()
        ids = table.column("id").to_numpy()
        vectors = _matrix(table.column("vector").combine_chunks())
        largest = int(np.abs(vectors).max(initial=0))
        # Sums of integers are exact in floating point up to these sizes, and faster.
        most = vectors.shape[1] * largest * largest
        vectors = vectors.astype(np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64)
        postings = np.ascontiguousarray(vectors[~asks].T)
        lengths = np.sqrt((vectors[~asks].astype(float) ** 2).sum(axis=1))
        norms = [lengths[at:at + STEP].max() for at in range(0, len(lengths), STEP)]
        out = [(q, *best_matches(v, q, ids[~asks], postings, norms, k)) for q, v in zip(ids[asks], vectors[asks])]
        sizes = [len(found) for _, found, _ in out]
        join = lambda i: np.concatenate([x[i] for x in out]) if out else np.empty(0, np.int64)
        return pa.table({"query_id": np.repeat(ids[asks], sizes), "vec_id": join(1).astype(np.int64),
                         "score": join(2).astype(np.int64)})
    return run


def nearest(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "vector",
            block: int = 16_384) -> DataFrame:
    """The ``k`` highest inner products of every query row with all other rows.

    ``vectors`` has a long id and an array of longs; ``queries`` says which
    rows are queries. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id, and a query with fewer candidates gets
    them all. Rows with a null id, vector or component take no part; missing
    components at a vector's end count as 0. Scores have to fit 64 bits. Other
    columns are ignored.

    Queries and candidates are dealt into blocks of about ``block`` rows, every
    pair of blocks is searched by one task, and the best of the blocks merged.
    """
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = stored(rows.where("id is not null and vector is not null").where(~F.exists("vector", F.isnull)), "vectors")
    n = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    across, down = (max(1, -(-x // block)) for x in (n["all"], n["asking"]))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    home = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    candidates = rows.select("id", "vector", F.lit(False).alias("asks"), home(across).alias("i"), every(down).alias("j"))
    asking = rows.where("asks").select("id", "vector", "asks", every(across).alias("i"), home(down).alias("j"))
    found = (candidates.unionByName(asking).repartition(min(across * down, 100_000), "i", "j").groupBy("i", "j")
             .applyInArrow(_search(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score")
            .where(F.col("rank") <= k))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each twentieth embedding, the 20 others with the highest inner product of components in 64ths."""
    rows = read_table(spark, data_dir, "embeddings")
    unfit = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    return nearest(rows.where(~unfit).select("vec_id", whole.alias("vector")), F.col("vec_id") % 20 == 0)
