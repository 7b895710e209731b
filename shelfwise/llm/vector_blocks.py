"""Compare a set of query vectors with all vectors of a table, block by block.

Vectors are packed into blocks of bounded size; each pair of a query block and a candidate
block is one row of work that yields the best candidates it holds, and those are merged.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PACKED = "dim int, block long, ids binary, vectors binary"


def _pack(block: pd.DataFrame, copies: int) -> pd.DataFrame:
    """One row holding a block's vectors by id; of equal vectors only the first `copies`."""
    ids = block["vec_id"].to_numpy(np.int64)
    vectors = np.stack(block["vector"].to_numpy()).astype(np.float64)
    order = np.lexsort((*vectors.T[::-1], ids)) if len(set(ids.tolist())) < len(ids) else np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    once = np.append(True, ids[1:] != ids[:-1])
    ids, vectors = ids[once], vectors[once]
    if copies:
        kind = pd.Series([vector.tobytes() for vector in vectors + 0.0])
        few = (kind.groupby(kind).cumcount() < copies).to_numpy()
        ids, vectors = ids[few], vectors[few]
    return pd.DataFrame({"dim": block["dim"].iloc[:1], "block": block["block"].iloc[:1], "ids": [ids.tobytes()], "vectors": [vectors.tobytes()]})


def _blocks(vectors: DataFrame, rows: int, copies: int) -> tuple[DataFrame, int]:
    n = max(1, -(-vectors.count() // rows))
    packed = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n))).groupBy("dim", "block")
    return packed.applyInPandas(partial(_pack, copies=copies), _PACKED), n


def _tiles(batches, k: int, best: Callable):
    for batch in batches:
        for row in batch.itertuples(index=False):
            shape = (-1, row.dim)
            query_ids, ids = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.ids, np.int64)
            queries, vectors = np.frombuffer(row.queries).reshape(shape), np.frombuffer(row.vectors).reshape(shape)
            q, v, score = best(query_ids, queries, ids, vectors, k)
            yield pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[v], "score": score})


def nearest(vectors: DataFrame, is_query: Column, k: int, best: Callable, score_type: str, keep_zero: bool,
            block_rows: int = 16384, query_rows: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` best other vectors of each query, ties to the smaller vec_id.

    `best(query_ids, queries, ids, vectors, k)` returns the positions and scores of at least
    the best k of a block. Null vectors and those with null or non-finite components take no
    part, nor do zero vectors unless `keep_zero`. Vectors are compared with those of equal
    length. Of rows that share a vec_id one counts.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", bad))
    if not keep_zero:
        usable = usable.where(F.exists("vector", lambda x: x != 0))
    usable = usable.withColumn("dim", F.size("vector"))
    candidates, n_blocks = _blocks(usable, block_rows, copies=k + 1)
    queries, _ = _blocks(usable.where(is_query), query_rows, copies=0)
    queries = queries.select("dim", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                             F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("block"))
    found = queries.join(candidates, ["dim", "block"]).mapInPandas(
        partial(_tiles, k=k, best=best), f"query_id long, vec_id long, score {score_type}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def first_k(q: np.ndarray, v: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int):
    """Keep the k best rows of each query."""
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    start = np.searchsorted(q, q)
    kept = np.arange(len(q)) - start < k
    return q[kept], v[kept], score[kept]
